"""Data audits of the bars: quality counts, summaries, coverage, gaps and
missing values.  All are aggregates; per-asset ordered steps (previous
bar, file order) use the chunked series layout."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlab.functions.columns import INF, epoch_to_datetime, safe_log, utc_day
from barlab.operators import series as S
from barlab.operators import stats
from barlab.operators.quantiles import exact_quantiles
from barlab.operators.series import DEFAULT_LAYOUT, SeriesLayout
from barlab.plans import features as FS
from barlab.plans.sql_common import DISTINCT_BARS_CTE, finite_select
from barlab.sources.schemas import BAR_DOUBLE_COLUMNS
from barlab.sources.tables import distinct_bars, read_assets, read_bars

DESCRIBED = BAR_DOUBLE_COLUMNS
FILE_CHUNK_ROWS = 1 << 20


def _prev(bars: DataFrame, cols, layout: SeriesLayout) -> DataFrame:
    """Distinct bars with ``prev_<c>`` (the asset's previous row) added."""
    rows, w = S.chunk_rows(bars, before=1, layout=layout)
    rows = rows.withColumns({f"prev_{c}": F.lag(c, 1).over(w) for c in cols})
    return S.drop_helpers(S.finish(rows))


def describe_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact quartiles of each
    bar column over the distinct bars."""
    bars = distinct_bars(spark, data_dir)
    moments = stats.describe(bars, DESCRIBED, exact=False).drop("p25", "p50", "p75")
    longf = bars.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in DESCRIBED])).alias("r")).select("r.*")
    qs = exact_quantiles(longf, "column_name", "v", [0.25, 0.5, 0.75])
    wide = qs.groupBy("column_name").pivot("q", [0.25, 0.5, 0.75]).agg(F.first("quantile"))
    wide = wide.toDF("column_name", "p25", "p50", "p75")
    out = moments.join(wide, "column_name", "left")
    return out.select("column_name", "n", "mean", "std", "min", "p25", "p50", "p75", "max")


def approx_describe_bars(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """As ``describe_bars`` with sketch quartiles (rank error about
    n / accuracy), for tables too large to sort."""
    return stats.describe(distinct_bars(spark, data_dir), DESCRIBED, exact=False, accuracy=accuracy)


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (NULL or NaN; infinities are values) per column of the
    raw bars, repeats included."""
    raw = read_bars(spark, data_dir)
    types = dict(raw.dtypes)

    def missing(c):
        x = F.col(c)
        return (x.isNull() | F.isnan(x)) if types[c] in ("double", "float") else x.isNull()

    return stats.null_profile(raw, raw.columns, missing)


def feature_missing_profile(spark: SparkSession, data_dir: str, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """NULL counts per column of the full feature table."""
    from barlab.plans.feature_tables import all_features

    feats = all_features(spark, data_dir, layout)
    cols = [c for c in feats.columns if c not in ("asset_id", "ts")]
    return stats.null_profile(feats, cols, lambda c: F.col(c).isNull(), names=("n_null", "share", "all_null"))


def asset_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars and first and last minute per asset of the dimension, plus an
    overall row with a NULL asset."""
    bars = distinct_bars(spark, data_dir).select("asset_id", "ts")
    assets = read_assets(spark, data_dir).select("asset_id", "asset_name")
    per = bars.groupBy("asset_id").agg(F.count(F.lit(1)).alias("n_rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    rows = assets.join(per, "asset_id", "left").withColumn("n_rows", F.coalesce("n_rows", F.lit(0)).cast("long"))
    total = bars.agg(F.count(F.lit(1)).alias("n_rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")).select(
        F.lit(None).cast("long").alias("asset_id"), F.lit(None).cast("string").alias("asset_name"), "n_rows", "first_ts", "last_ts"
    )
    out = rows.select("asset_id", "asset_name", "n_rows", "first_ts", "last_ts").unionByName(total)
    return out.select(
        "asset_id",
        "asset_name",
        F.col("n_rows").cast("long").alias("n_rows"),
        "first_ts",
        "last_ts",
        epoch_to_datetime("first_ts").alias("first_time"),
        epoch_to_datetime("last_ts").alias("last_time"),
    )


def _gaps(spark, data_dir, layout):
    bars = distinct_bars(spark, data_dir).select("asset_id", "ts")
    g = _prev(bars, ["ts"], layout)
    return g.withColumn("gap_seconds", F.col("ts") - F.col("prev_ts")).filter(F.col("gap_seconds").isNotNull())


def gap_counts(spark: SparkSession, data_dir: str, layout: SeriesLayout = DEFAULT_LAYOUT, top: int = 5) -> DataFrame:
    """The most frequent spacings between an asset's consecutive bars."""
    counts = _gaps(spark, data_dir, layout).groupBy("asset_id", "gap_seconds").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("asset_id").orderBy(F.col("n").desc(), F.col("gap_seconds").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= top)
        .select("asset_id", F.col("rank").cast("int").alias("rank"), "gap_seconds", F.col("n").cast("long").alias("n"))
    )


def gap_histogram(spark: SparkSession, data_dir: str, layout: SeriesLayout = DEFAULT_LAYOUT, below: int = 360) -> DataFrame:
    """Counts of spacings below six minutes, all assets pooled."""
    g = _gaps(spark, data_dir, layout).filter(F.col("gap_seconds") < below)
    return g.groupBy("gap_seconds").agg(F.count(F.lit(1)).cast("long").alias("n"))


def missing_target_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars and bars without a label per asset and UTC day."""
    bars = distinct_bars(spark, data_dir)
    return bars.groupBy("asset_id", utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"), F.count_if(F.col("target").isNull()).cast("long").alias("n_target_null")
    )


def open_gap_bars(spark: SparkSession, data_dir: str, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Per asset, how many bars open exactly at the previous bar's close."""
    bars = distinct_bars(spark, data_dir).select("asset_id", "ts", "open", "close")
    g = _prev(bars, ["close"], layout)
    out = g.groupBy("asset_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_bars"),
        F.count("prev_close").cast("long").alias("n_with_prev"),
        F.count_if(F.col("open") == F.col("prev_close")).cast("long").alias("n_open_eq_prev"),
    )
    return out.withColumn("share", F.try_divide(F.col("n_open_eq_prev").cast("double"), F.col("n_with_prev").cast("double")))


def scaled_volatility(spark: SparkSession, data_dir: str, layout: SeriesLayout = DEFAULT_LAYOUT, periods: int = 240) -> DataFrame:
    """sqrt(240) times the sample deviation of one-step log returns, per asset."""
    bars = distinct_bars(spark, data_dir).select("asset_id", "ts", "close")
    g = _prev(bars, ["close"], layout).withColumn("r", safe_log("close") - safe_log("prev_close"))
    return g.groupBy("asset_id").agg(
        F.count("r").cast("long").alias("n_returns"), (F.lit(math.sqrt(periods)) * F.stddev_samp("r")).alias("scaled_volatility")
    )


def bar_quality_report(spark: SparkSession, data_dir: str, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Validation counts per asset on the raw bars, before any cleaning.

    ``late`` needs file order: each row takes its position from its file's
    path and its place in that file.
    The running maximum of ``ts`` per asset in that order is computed per
    (asset, file block) and carried across blocks through a small table of
    block maxima, so no task holds a whole asset.
    """
    raw = read_bars(spark, data_dir).select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_pos"))
    raw = raw.withColumn("_blk", F.struct("_file", F.shiftright("_pos", 20)))
    wb = Window.partitionBy("asset_id", "_blk").orderBy("_pos")
    raw = raw.withColumn("_run", F.max("ts").over(wb.rowsBetween(Window.unboundedPreceding, -1)))
    blocks = raw.groupBy("asset_id", "_blk").agg(F.max("ts").alias("_bmax"))
    wk = Window.partitionBy("asset_id").orderBy("_blk")
    blocks = blocks.withColumn("_prior", F.max("_bmax").over(wk.rowsBetween(Window.unboundedPreceding, -1))).drop("_bmax")
    raw = raw.join(blocks, ["asset_id", "_blk"], "left")
    late = raw.withColumn("_late", F.col("ts") < F.greatest("_run", "_prior")).groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("_late")).alias("late")
    )
    d = read_bars(spark, data_dir).dropDuplicates(["asset_id", "ts"])
    v, t = F.col("vwap"), F.col("target")
    o, h, lo, c = F.col("open"), F.col("high"), F.col("low"), F.col("close")
    all_ok = o.isNotNull() & h.isNotNull() & lo.isNotNull() & c.isNotNull()
    per = d.groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("_distinct"),
        F.count_if(v.isNull()).alias("vwap_null"),
        F.count_if(F.isnan(v)).alias("vwap_nan"),
        F.count_if(F.abs(v) == F.lit(INF)).alias("vwap_inf"),
        F.count_if(t.isNull() | F.isnan(t)).alias("target_null"),
        F.count_if((o == h) & (h == lo) & (lo == c)).alias("flat"),
        F.count_if(all_ok & ((h < F.greatest(o, c, lo)) | (lo > F.least(o, c)))).alias("bad_candle"),
        F.count_if(F.col("volume") == 0).alias("zero_volume"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    out = late.join(per, "asset_id", "inner")
    longs = ["n_rows", "n_repeats", "vwap_null", "vwap_nan", "vwap_inf", "target_null", "flat", "bad_candle", "zero_volume", "late"]
    out = out.withColumn("n_repeats", F.col("n_rows") - F.col("_distinct"))
    return out.select("asset_id", *[F.col(c).cast("long").alias(c) for c in longs], "first_ts", "last_ts")


_INT_TYPES = [
    ("tinyint", -(2**7), 2**7 - 1),
    ("smallint", -(2**15), 2**15 - 1),
    ("int", -(2**31), 2**31 - 1),
    ("bigint", -(2**63), 2**63 - 1),
]


def narrow_bar_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each numeric column, the narrowest type whose range strictly
    contains its values (integers only; doubles stay double)."""
    raw = read_bars(spark, data_dir)
    numeric = [(f.name, f.dataType) for f in raw.schema.fields if isinstance(f.dataType, T.NumericType)]
    aggs = []
    for name, dt in numeric:
        x = F.col(name)
        ok = x if not isinstance(dt, (T.DoubleType, T.FloatType)) else F.when(~F.isnan(x), x)
        aggs += [F.min(ok).cast("double").alias(f"{name}__min"), F.max(ok).cast("double").alias(f"{name}__max")]
    one = raw.agg(*aggs)
    rows = []
    for name, dt in numeric:
        lo, hi = F.col(f"{name}__min"), F.col(f"{name}__max")
        if isinstance(dt, T.IntegralType):
            choice = F.lit(None).cast("string")
            for tname, tmin, tmax in reversed(_INT_TYPES):
                choice = F.when((lo > F.lit(float(tmin))) & (hi < F.lit(float(tmax))), F.lit(tname)).otherwise(choice)
        else:
            choice = F.lit(dt.simpleString())
        rows.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(dt.simpleString()).alias("source_type"),
                lo.alias("min_value"),
                hi.alias("max_value"),
                choice.alias("narrowed_type"),
            )
        )
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def narrowed_schema(df: DataFrame, choices: DataFrame) -> DataFrame:
    """Apply a ``narrow_bar_types`` result to a frame before writing it."""
    mapping = {r["column_name"]: r["narrowed_type"] for r in choices.collect()}
    return df.select(*[F.col(c).cast(mapping[c]).alias(c) if c in mapping else F.col(c) for c in df.columns])


def feature_columns_for_audit():
    return list(FS.ALL_FEATURES)


GAP_COUNTS_SQL = f"""
WITH {DISTINCT_BARS_CTE},
g AS (SELECT asset_id, ts - lag(ts) OVER (PARTITION BY asset_id ORDER BY ts) AS gap_seconds FROM bars),
c AS (SELECT asset_id, gap_seconds, count(*) AS n FROM g WHERE gap_seconds IS NOT NULL GROUP BY 1, 2)
SELECT asset_id, CAST(rank AS INTEGER) AS rank, gap_seconds, n FROM (
  SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY n DESC, gap_seconds) AS rank FROM c)
WHERE rank <= 5
"""

GAP_HISTOGRAM_SQL = f"""
WITH {DISTINCT_BARS_CTE},
g AS (SELECT ts - lag(ts) OVER (PARTITION BY asset_id ORDER BY ts) AS gap_seconds FROM bars)
SELECT gap_seconds, count(*) AS n FROM g WHERE gap_seconds < 360 GROUP BY 1
"""

MISSING_TARGET_TIMELINE_SQL = f"""
WITH {DISTINCT_BARS_CTE}
SELECT asset_id, CAST(make_timestamp(ts * 1000000) AS DATE) AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE target IS NULL) AS n_target_null
FROM bars GROUP BY 1, 2
"""

OPEN_GAP_BARS_SQL = f"""
WITH {DISTINCT_BARS_CTE},
p AS (SELECT asset_id, open, lag(close) OVER (PARTITION BY asset_id ORDER BY ts) AS prev_close FROM bars)
SELECT asset_id, count(*) AS n_bars, count(prev_close) AS n_with_prev,
       count(*) FILTER (WHERE open = prev_close) AS n_open_eq_prev,
       CAST(count(*) FILTER (WHERE open = prev_close) AS DOUBLE) / nullif(count(prev_close), 0) AS share
FROM p GROUP BY 1
"""

SCALED_VOLATILITY_SQL = f"""
WITH {DISTINCT_BARS_CTE},
r AS (SELECT asset_id, CASE WHEN close > 0 THEN ln(close) END
        - lag(CASE WHEN close > 0 THEN ln(close) END) OVER (PARTITION BY asset_id ORDER BY ts) AS r FROM bars)
SELECT asset_id, count(r) AS n_returns, sqrt(240) * stddev_samp(r) AS scaled_volatility FROM r GROUP BY 1
"""

ASSET_COVERAGE_SQL = f"""
WITH {DISTINCT_BARS_CTE},
per AS (SELECT asset_id, count(*) AS n, min(ts) AS lo, max(ts) AS hi FROM bars GROUP BY 1)
SELECT a.asset_id, a.asset_name, coalesce(per.n, 0) AS n_rows, per.lo AS first_ts, per.hi AS last_ts,
       make_timestamp(per.lo * 1000000) AS first_time, make_timestamp(per.hi * 1000000) AS last_time
FROM asset_details a LEFT JOIN per USING (asset_id)
UNION ALL
SELECT NULL, NULL, count(*), min(ts), max(ts), make_timestamp(min(ts) * 1000000), make_timestamp(max(ts) * 1000000) FROM bars
"""

MISSING_PROFILE_SQL = """
WITH t AS (SELECT * FROM train_bars),
m AS (
  SELECT count(*) AS rows_,
    count(*) FILTER (WHERE ts IS NULL) AS m_ts, count(*) FILTER (WHERE asset_id IS NULL) AS m_asset_id,
    count(*) FILTER (WHERE trade_count IS NULL OR isnan(trade_count)) AS m_trade_count,
    count(*) FILTER (WHERE open IS NULL OR isnan(open)) AS m_open,
    count(*) FILTER (WHERE high IS NULL OR isnan(high)) AS m_high,
    count(*) FILTER (WHERE low IS NULL OR isnan(low)) AS m_low,
    count(*) FILTER (WHERE close IS NULL OR isnan(close)) AS m_close,
    count(*) FILTER (WHERE volume IS NULL OR isnan(volume)) AS m_volume,
    count(*) FILTER (WHERE vwap IS NULL OR isnan(vwap)) AS m_vwap,
    count(*) FILTER (WHERE target IS NULL OR isnan(target)) AS m_target,
    count(*) FILTER (WHERE ts IS NOT NULL AND asset_id IS NOT NULL
      AND NOT (trade_count IS NULL OR isnan(trade_count)) AND NOT (open IS NULL OR isnan(open))
      AND NOT (high IS NULL OR isnan(high)) AND NOT (low IS NULL OR isnan(low))
      AND NOT (close IS NULL OR isnan(close)) AND NOT (volume IS NULL OR isnan(volume))
      AND NOT (vwap IS NULL OR isnan(vwap)) AND NOT (target IS NULL OR isnan(target))) AS complete
  FROM t),
u AS (UNPIVOT m ON m_ts, m_asset_id, m_trade_count, m_open, m_high, m_low, m_close, m_volume, m_vwap, m_target
      INTO NAME col VALUE n_missing)
SELECT substr(col, 3) AS column_name, n_missing, CAST(n_missing AS DOUBLE) / rows_ AS share,
       n_missing = rows_ AND rows_ > 0 AS all_missing, complete AS complete_rows
FROM u
"""

DESCRIBE_BARS_SQL = f"""
WITH {DISTINCT_BARS_CTE},
u AS (UNPIVOT bars ON trade_count, open, high, low, close, volume, vwap, target INTO NAME column_name VALUE v)
SELECT c.column_name, count(u.v) AS n, avg(u.v) AS mean, stddev_samp(u.v) AS std, min(u.v) AS min,
       quantile_cont(u.v, 0.25) AS p25, quantile_cont(u.v, 0.5) AS p50, quantile_cont(u.v, 0.75) AS p75, max(u.v) AS max
FROM (VALUES ('trade_count'), ('open'), ('high'), ('low'), ('close'), ('volume'), ('vwap'), ('target')) c(column_name)
LEFT JOIN u USING (column_name) GROUP BY c.column_name
"""


def _narrow(col: str, kind: str) -> str:
    lo = f"min({col})" if kind == "bigint" else f"min(CASE WHEN NOT isnan({col}) THEN {col} END)"
    hi = f"max({col})" if kind == "bigint" else f"max(CASE WHEN NOT isnan({col}) THEN {col} END)"
    if kind == "bigint":
        choice = (
            f"CASE WHEN {lo} > -128 AND {hi} < 127 THEN 'tinyint' WHEN {lo} > -32768 AND {hi} < 32767 THEN 'smallint' "
            f"WHEN {lo} > -2147483648 AND {hi} < 2147483647 THEN 'int' ELSE 'bigint' END"
        )
    else:
        choice = "'double'"
    return f"SELECT '{col}' AS column_name, '{kind}' AS source_type, CAST({lo} AS DOUBLE) AS min_value, CAST({hi} AS DOUBLE) AS max_value, {choice} AS narrowed_type FROM train_bars"


NARROW_BAR_TYPES_SQL = " UNION ALL ".join(
    [_narrow("ts", "bigint"), _narrow("asset_id", "bigint")] + [_narrow(c, "double") for c in BAR_DOUBLE_COLUMNS]
)



def _feature_missing_sql() -> str:
    from barlab.plans.feature_tables import ALL_FEATURES_SQL

    cols = [c for c in FS.ALL_FEATURES]
    complete = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    rows = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null FROM a" for c in cols
    )
    return f"""
WITH a AS ({ALL_FEATURES_SQL}),
tot AS (SELECT count(*) AS n, count(*) FILTER (WHERE {complete}) AS complete_rows FROM a),
per AS ({rows})
SELECT column_name, n_null, CAST(n_null AS DOUBLE) / n AS share, n_null = n AND n > 0 AS all_null, complete_rows
FROM per, tot
"""


FEATURE_MISSING_PROFILE_SQL = _feature_missing_sql()
