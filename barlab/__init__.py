"""barlab: Spark-native analytics for multi-asset one-minute price bars.

The library cleans and gap-fills bars, computes per-asset rolling and
recursive indicators and cross-sectional features, builds leak-safe
time-series validation splits, trains linear and boosted-tree return
models scored by weighted correlation, and runs the same feature logic on a
live feed with Structured Streaming.

Every job is a composition of DataFrame operations.  Per-asset ordered work
is cut into row-count chunks (``barlab.operators.series``) so that no single
task ever holds a whole asset's history.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
