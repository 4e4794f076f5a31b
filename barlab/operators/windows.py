"""Row-count windows over one asset's bars, as built-in window expressions.

All helpers take the ordered per-asset window ``w`` (normally the chunk
window from ``barlab.operators.series``) and count rows, not minutes, so a
lookback reaches across time gaps.  Warm-up rules are explicit:

* zero-padded: divide by the full window even when fewer rows exist;
* strict: NULL until the frame holds ``n`` non-NULL values;
* partial: the mean of whatever values the frame holds.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from barlab.functions.columns import col, safe_log


def trailing(w: WindowSpec, n: int) -> WindowSpec:
    """The current row and the n-1 rows before it."""
    return w.rowsBetween(-(n - 1), 0)


def lag(c, k: int, w: WindowSpec) -> Column:
    return F.lag(col(c), k).over(w)


def log_return(c, k: int, w: WindowSpec) -> Column:
    """ln(x) - ln(x k rows back); NULL on the first k rows or a bad price."""
    return safe_log(c) - safe_log(F.lag(col(c), k).over(w))


def moving_average(c, n: int, w: WindowSpec) -> Column:
    """Zero-padded trailing mean: sum of up to n rows divided by n; NULL if
    the frame holds a NULL."""
    f = trailing(w, n)
    c = col(c)
    return F.when(F.count(c).over(f) == F.count(F.lit(1)).over(f), F.sum(c).over(f) / F.lit(float(n)))


def rolling_mean_strict(c, n: int, w: WindowSpec) -> Column:
    """Mean over exactly n rows, NULL unless all n exist and are non-NULL."""
    f = trailing(w, n)
    c = col(c)
    return F.when(F.count(c).over(f) == n, F.avg(c).over(f))


def rolling_mean_partial(c, n: int, w: WindowSpec) -> Column:
    """Mean of the non-NULL values among the current and n-1 previous rows."""
    return F.avg(col(c)).over(trailing(w, n))


def centered_mean(c, n: int, w: WindowSpec) -> Column:
    """Centred zero-padded mean over n rows (reads future rows)."""
    f = w.rowsBetween(-(n // 2), (n - 1) // 2)
    c = col(c)
    return F.when(F.count(c).over(f) == F.count(F.lit(1)).over(f), F.sum(c).over(f) / F.lit(float(n)))


def moving_std(c, n: int, w: WindowSpec) -> Column:
    """Sample standard deviation over up to n rows; NULL with one value."""
    return F.stddev_samp(col(c)).over(trailing(w, n))


def realized_volatility(r, n: int, w: WindowSpec) -> Column:
    """Population deviation of r over exactly n non-NULL rows."""
    f = trailing(w, n)
    r = col(r)
    return F.when(F.count(r).over(f) == n, F.stddev_pop(r).over(f))


def rolling_sum_zero(c, n: int, w: WindowSpec) -> Column:
    """Sum over the current and n-1 previous rows, NULLs counting as 0."""
    return F.sum(F.coalesce(col(c), F.lit(0.0))).over(trailing(w, n))


def forward_fill(c, w: WindowSpec, start_value: float | None = None) -> Column:
    """Latest non-NULL value at or before the row within the window's
    partition (``start_value`` when none)."""
    from pyspark.sql import Window

    v = F.last(col(c), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return v if start_value is None else F.coalesce(v, F.lit(float(start_value)))
