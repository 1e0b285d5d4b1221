"""panelspark: security-panel and market-index analytics on Spark DataFrames.

The package turns monthly security files, name spells, delistings and index
membership spells into a point-in-time panel, rebuilds equal-, value- and
membership-weighted indices from it, and measures how closely they track the
published series. Underneath sit reusable DataFrame operators: gap-aware lags,
resampling onto calendar grids, compounding, weighted statistics with exact and
skew-safe quantiles, interval joins and table reconciliation.

Every operator is a ``DataFrame -> DataFrame`` function or a ``Column`` builder
written with built-in Spark expressions, so Catalyst can push filters and
projections into the scans and keep the work inside whole-stage code generation.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
