"""Cross-sectional operators: across the assets that share a timestamp.

A timestamp holds at most one row per asset, so windows partitioned by
``ts`` are small and evenly spread whatever the asset mix.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from barlab.functions.columns import col


def average_rank(c, by: str = "ts") -> Column:
    """Ascending 1-based rank among rows with the same ``by`` and a non-NULL
    value, ties sharing their mean position; NULL stays NULL."""
    x = col(c)
    ordered = Window.partitionBy(by).orderBy(x.asc_nulls_last())
    ties = F.count(F.lit(1)).over(Window.partitionBy(by, x))
    return F.when(x.isNotNull(), (F.rank().over(ordered) + (ties - 1) / 2.0).cast("double"))


def average_ranks(cols, by: str = "ts") -> dict:
    """Average-tie ranks of several columns at once, as ``average_rank``.

    A timestamp holds at most one row per asset, so each row can see the
    values of its timestamp as a short array (its length is bounded by the
    number of assets) and count those below and equal to its own.  All
    columns share one unordered window over ``by``: one exchange and one sort
    for every rank, instead of a sort per ranked column.
    """
    w = Window.partitionBy(by)
    out = {}
    for name, c in cols.items():
        x = col(c)
        seen = F.collect_list(x).over(w)
        below = F.size(F.filter(seen, lambda v: v < x))
        equal = F.size(F.filter(seen, lambda v: v == x))
        out[name] = F.when(x.isNotNull(), (below + (equal + 1) / 2.0).cast("double"))
    return out


def market_return(r, weight="weight", by: str = "ts") -> Column:
    """Weighted mean return per timestamp: sum(weight * r) over the sum of all
    weights present at that timestamp (assets whose r is NULL still count in
    the denominator); 0 in the numerator when no term exists."""
    w = Window.partitionBy(by)
    num = F.coalesce(F.sum(col(weight) * col(r)).over(w), F.lit(0.0))
    return F.try_divide(num, F.sum(col(weight)).over(w))
