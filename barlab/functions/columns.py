"""Scalar Column helpers with the library's missing-value rules.

NULL is the only missing value: NaN and infinities become NULL on read, a
division by zero or NULL gives NULL, and the log of a non-positive number
gives NULL.  Everything here is a built-in Spark expression, so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c) -> Column:
    """The value when it is a finite number, else NULL."""
    c = col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(INF)), c)


def safe_div(a, b) -> Column:
    """a / b, NULL when b is zero or either side is NULL."""
    return F.try_divide(col(a), col(b))


def safe_log(c) -> Column:
    """Natural log, NULL for non-positive or NULL input."""
    c = col(c)
    return F.when(c > 0, F.log(c))


def null_greatest(*cols) -> Column:
    """greatest() that is NULL when any input is NULL (NumPy's maximum)."""
    cs = [col(c) for c in cols]
    cond = cs[0].isNotNull()
    for c in cs[1:]:
        cond = cond & c.isNotNull()
    return F.when(cond, F.greatest(*cs))


def null_least(*cols) -> Column:
    """least() that is NULL when any input is NULL (NumPy's minimum)."""
    cs = [col(c) for c in cols]
    cond = cs[0].isNotNull()
    for c in cs[1:]:
        cond = cond & c.isNotNull()
    return F.when(cond, F.least(*cs))


def upper_shadow(high="high", close="close", open_="open") -> Column:
    """How far the high reaches above the bar's body."""
    return col(high) - null_greatest(close, open_)


def lower_shadow(low="low", close="close", open_="open") -> Column:
    """How far the low reaches below the bar's body."""
    return null_least(close, open_) - col(low)


def high_low_div(high="high", low="low") -> Column:
    return safe_div(high, low)


def open_close_div(open_="open", close="close") -> Column:
    return safe_div(open_, close)


def hlco_ratio(open_="open", close="close", high="high", low="low") -> Column:
    """(open - close) / (high - low): positive on a falling bar, NULL on a flat one."""
    return safe_div(col(open_) - col(close), col(high) - col(low))


def epoch_to_datetime(c="ts") -> Column:
    """Epoch seconds to a timestamp (read in the UTC session zone)."""
    return F.timestamp_seconds(col(c))


def date_to_epoch(c, fmt: str = "dd/MM/yyyy") -> Column:
    """Parse a day/month/year string as a UTC date and return epoch seconds
    (whole days since the epoch, so the session time zone plays no part)."""
    return F.unix_date(F.to_date(col(c), fmt)).cast("long") * 86400


def utc_day(c="ts") -> Column:
    """UTC calendar date of an epoch-seconds column (independent of the
    session time zone: whole days since the epoch)."""
    return F.date_from_unix_date(F.floor(col(c) / 86400).cast("int"))


def utc_month(c="ts") -> Column:
    """'YYYY-MM' of an epoch-seconds column, in UTC."""
    return F.date_format(utc_day(c), "yyyy-MM")


def row_mean(*cols) -> Column:
    """Mean of the non-NULL inputs of a row, NULL if all are NULL."""
    arr = F.filter(F.array(*[col(c) for c in cols]), lambda x: x.isNotNull())
    return F.when(F.size(arr) > 0, F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x) / F.size(arr))


def row_median(*cols) -> Column:
    """Median of the non-NULL inputs of a row (mean of the middle two for an
    even count), NULL if all are NULL."""
    arr = F.array_sort(F.filter(F.array(*[col(c) for c in cols]), lambda x: x.isNotNull()))
    n = F.size(arr)
    lo = F.element_at(arr, F.floor((n + 1) / 2).cast("int"))
    hi = F.element_at(arr, F.floor(n / 2).cast("int") + 1)
    return F.when(n > 0, (lo + hi) / 2)
