"""DataFrame operators: each takes and returns DataFrames, column names as arguments."""
