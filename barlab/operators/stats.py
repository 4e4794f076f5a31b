"""Aggregate statistics: the weighted-correlation score, Pearson
correlations, summaries and missing-value audits.

All are ``groupBy().agg`` plans with map-side partial aggregation; nothing
collects a group.  The weighted correlation centres before multiplying
(two passes over the input joined on the small table of group means), so a
large common offset cannot cancel the covariance.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlab.functions.columns import col


def attach_row(df: DataFrame, one: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate to every row of ``df``
    (an equi-join on a constant key against the broadcast single row)."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(one.withColumn("_one", F.lit(1))), "_one").drop("_one")


def weighted_corr(df: DataFrame, a: str, b: str, w: str, by=(), n_name: str = "n", out: str = "wcorr") -> DataFrame:
    """Weighted Pearson correlation of ``a`` and ``b`` per group.

    Over rows where a, b and w are all non-NULL: W = sum w; means
    ma = sum(w a) / W and mb likewise; cov = sum(w (a - ma)(b - mb)) / W, va
    and vb likewise; corr = cov / sqrt(va vb), NULL when va vb = 0.  Groups
    with no such row are absent.
    """
    by = list(by)
    rows = df.select(*by, col(a).alias("_a"), col(b).alias("_b"), col(w).alias("_w")).filter(
        F.col("_a").isNotNull() & F.col("_b").isNotNull() & F.col("_w").isNotNull()
    )
    means = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias(n_name),
        F.sum("_w").alias("_wsum"),
        F.try_divide(F.sum(F.col("_w") * F.col("_a")), F.sum("_w")).alias("_ma"),
        F.try_divide(F.sum(F.col("_w") * F.col("_b")), F.sum("_w")).alias("_mb"),
    )
    joined = rows.join(means, by, "inner") if by else attach_row(rows, means)
    da = F.col("_a") - F.col("_ma")
    db = F.col("_b") - F.col("_mb")
    moments = joined.groupBy(*by).agg(
        F.first(n_name).alias(n_name),
        F.first("_wsum").alias("_wsum"),
        F.sum(F.col("_w") * da * db).alias("_cov"),
        F.sum(F.col("_w") * da * da).alias("_va"),
        F.sum(F.col("_w") * db * db).alias("_vb"),
    )
    prod = F.col("_va") * F.col("_vb")
    corr = F.when(prod > 0, F.col("_cov") / F.sqrt(prod))
    return moments.select(*by, F.col(n_name).cast("long").alias(n_name), corr.alias(out))


def weighted_corr_value(df: DataFrame, a: str, b: str, w: str) -> DataFrame:
    """Pooled weighted correlation as a one-row DataFrame (n, wcorr); n = 0
    and a NULL score when no row qualifies."""
    res = weighted_corr(df, a, b, w)
    empty = df.sparkSession.createDataFrame([(0,)], "n long").select("n", F.lit(None).cast("double").alias("wcorr"))
    return res.unionByName(empty).groupBy().agg(F.max("n").alias("n"), F.first("wcorr", ignorenulls=True).alias("wcorr"))


def pearson(a, b) -> Column:
    """Pearson correlation with population moments over pairwise non-NULL
    rows; NULL when a variance is 0 or no row qualifies."""
    a, b = col(a), col(b)
    both = a.isNotNull() & b.isNotNull()
    aa = F.when(both, a)
    bb = F.when(both, b)
    return F.when(
        (F.var_pop(aa) > 0) & (F.var_pop(bb) > 0),
        F.covar_pop(aa, bb) / (F.stddev_pop(aa) * F.stddev_pop(bb)),
    )


def pairwise_count(a, b) -> Column:
    a, b = col(a), col(b)
    return F.count(F.when(a.isNotNull() & b.isNotNull(), F.lit(1)))


def unpivot_stats(df: DataFrame, names, stats, name_col: str = "column_name") -> DataFrame:
    """Turn a one-row aggregate with columns ``{name}__{stat}`` into one row
    per name, with a column per stat."""
    structs = [
        F.struct(F.lit(n).alias(name_col), *[F.col(f"{n}__{s}").alias(s) for s in stats]) for n in names
    ]
    return df.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def describe(df: DataFrame, columns, exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per column.

    Exact quartiles interpolate linearly between order statistics; the
    approximate ones come from Spark's quantile sketch (rank error about
    1 / accuracy of the count) and never sort the table.
    """
    aggs = []
    for c in columns:
        x = F.col(c)
        aggs += [
            F.count(x).alias(f"{c}__n"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__std"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            if exact:
                aggs.append(F.percentile(x, F.lit(q)).alias(f"{c}__{name}"))
            else:
                aggs.append(F.percentile_approx(x, F.lit(q), F.lit(accuracy)).cast("double").alias(f"{c}__{name}"))
    one = df.agg(*aggs)
    out = unpivot_stats(one, columns, ["n", "mean", "std", "min", "p25", "p50", "p75", "max"])
    return out.select(
        "column_name",
        F.col("n").cast("long").alias("n"),
        *[F.col(s).cast("double").alias(s) for s in ["mean", "std", "min", "p25", "p50", "p75", "max"]],
    )


def null_profile(df: DataFrame, columns, missing, names=("n_missing", "share", "all_missing")) -> DataFrame:
    """Per column: missing count, share of rows and whether all are missing,
    plus the count of rows with nothing missing (same on every row).

    ``missing`` maps a column name to the Column predicate that marks its
    missing values.
    """
    n_miss, share, all_miss = names
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        aggs.append(F.count_if(missing(c)).alias(f"{c}__m"))
    complete = reduce(lambda x, y: x & y, [~missing(c) for c in columns])
    aggs.append(F.count_if(complete).alias("_complete"))
    one = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__m").alias("m")) for c in columns]
    out = one.select("_rows", "_complete", F.explode(F.array(*structs)).alias("_r"))
    return out.select(
        F.col("_r.column_name").alias("column_name"),
        F.col("_r.m").cast("long").alias(n_miss),
        F.try_divide(F.col("_r.m").cast("double"), F.col("_rows").cast("double")).alias(share),
        ((F.col("_r.m") == F.col("_rows")) & (F.col("_rows") > 0)).alias(all_miss),
        F.col("_complete").cast("long").alias("complete_rows"),
    )
