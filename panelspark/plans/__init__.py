"""Jobs: each reads the source tables of a data folder and returns (or stores) a result.

Every job takes ``(spark, data_dir)`` plus keyword parameters with the defaults
of the study, so a scheduler can call any of them the same way.
"""
