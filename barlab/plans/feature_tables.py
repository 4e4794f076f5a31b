"""Feature-set jobs, the gap-filled baseline inputs and the rebuilt label.

The seven stored sets, ``all_features`` and ``model_features`` are presets
of ``barlab.plans.features.build_features`` on raw prices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlab.functions import columns as C
from barlab.operators import series as S
from barlab.operators.gaps import fill_gaps as fill_gaps_op
from barlab.operators.series import DEFAULT_LAYOUT, SeriesLayout
from barlab.plans import features as FS
from barlab.plans.sql_common import DISTINCT_BARS_CTE, finite_select
from barlab.sources.tables import attach_weights, distinct_bars, read_assets

FILL_START = 1619827200  # 2021-05-01 00:00 UTC
FILL_END = 1625011200  # 2021-06-30 00:00 UTC


def _weighted(spark, data_dir):
    return attach_weights(distinct_bars(spark, data_dir), read_assets(spark, data_dir))


def _set(spark, data_dir, name, layout):
    return FS.build_features(_weighted(spark, data_dir), FS.FEATURE_SETS[name], layout)


def base_features(spark: SparkSession, data_dir: str, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Bar columns with UTC calendar time and the asset's metric weight."""
    return _set(spark, data_dir, "base_features", layout)


def shadow_features(spark: SparkSession, data_dir: str, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Upper and lower candle shadows."""
    return _set(spark, data_dir, "shadow_features", layout)


def ratio_features(spark: SparkSession, data_dir: str, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Within-bar price ratios."""
    return _set(spark, data_dir, "ratio_features", layout)


def window_features(spark: SparkSession, data_dir: str, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Rolling deviation, RSI, price and volume over moving averages, ranks."""
    return _set(spark, data_dir, "window_features", layout)


def trend_features(spark: SparkSession, data_dir: str, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """MACD line, signal, histogram and ADX."""
    return _set(spark, data_dir, "trend_features", layout)


def market_features(spark: SparkSession, data_dir: str, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Trailing returns, weighted market return, rolling beta, return rank."""
    return _set(spark, data_dir, "market_features", layout)


def volatility_features(spark: SparkSession, data_dir: str, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """One-step return, realized volatility and its ranks."""
    return _set(spark, data_dir, "volatility_features", layout)


def all_features(spark: SparkSession, data_dir: str, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """All seven sets in one pass over the bars."""
    return FS.build_features(_weighted(spark, data_dir), FS.ALL_FEATURES, layout)


def model_features(spark: SparkSession, data_dir: str, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """The per-asset model input table on raw prices."""
    return FS.build_features(_weighted(spark, data_dir), FS.MODEL_FEATURES, layout)


def fill_gaps(spark: SparkSession, data_dir: str, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Each asset on a one-minute grid for May and June 2021, missing minutes
    copying the latest earlier bar."""
    return fill_gaps_op(distinct_bars(spark, data_dir), FILL_START, FILL_END, 60, layout)


def baseline_frame(bars: DataFrame, start: int, end: int, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """The four baseline inputs on gap-filled bars for minutes [start, end]."""
    grid = fill_gaps_op(bars, start - 300, end, 60, layout)
    rows, w = S.chunk_rows(grid.drop("source_ts", "filled"), before=5, layout=layout)
    lv = C.safe_log("vwap")
    rows = rows.withColumns(
        {
            "vwap_log_return_5": lv - C.safe_log(F.lag("vwap", 5).over(w)),
            "vwap_abs_log_return_1": F.abs(lv - C.safe_log(F.lag("vwap", 1).over(w))),
            "upper_shadow": C.upper_shadow(),
            "lower_shadow": C.lower_shadow(),
        }
    )
    out = S.drop_helpers(S.finish(rows)).filter(F.col("ts").between(start, end))
    return out.select("asset_id", "ts", "vwap_log_return_5", "vwap_abs_log_return_1", "upper_shadow", "lower_shadow", "target")


def baseline_features(spark: SparkSession, data_dir: str, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Five-minute and absolute one-minute VWAP log returns and both shadows
    on gap-filled bars for May and June 2021."""
    return baseline_frame(distinct_bars(spark, data_dir), FILL_START, FILL_END, layout)


def residual_target(
    spark: SparkSession,
    data_dir: str,
    layout: SeriesLayout = DEFAULT_LAYOUT,
    horizon: int = 960,
    delay: int = 60,
    beta_minutes: int = 3750,
) -> DataFrame:
    """Rebuild the label from prices: the 15-minute forward log return minus
    its rolling beta times the weighted market forward return.

    Offsets are exact minutes.  The beta sums are running-sum differences
    over a time-range frame, so each row costs O(1) whatever the window.
    """
    return residual_of(_weighted(spark, data_dir), layout, horizon, delay, beta_minutes)


def residual_of(bars: DataFrame, layout: SeriesLayout = DEFAULT_LAYOUT, horizon: int = 960, delay: int = 60, beta_minutes: int = 3750) -> DataFrame:
    """``residual_target`` of any distinct bars with their asset's ``weight``."""
    step = 60
    ahead = horizon // step
    rows, w = S.chunk_rows(bars.select("asset_id", "ts", "close", "weight"), before=0, after=ahead, layout=layout)

    def close_at(offset):
        return F.first("close").over(w.rangeBetween(offset, offset))

    rows = rows.withColumn("forward_return", C.safe_log(C.safe_div(close_at(horizon), close_at(delay))))
    frame = S.finish(rows)
    wt = Window.partitionBy("ts")
    ok = F.col("forward_return").isNotNull() & F.col("weight").isNotNull()
    frame = frame.withColumn(
        "market_forward_return",
        F.try_divide(
            F.sum(F.when(ok, F.col("weight") * F.col("forward_return"))).over(wt),
            F.sum(F.when(ok, F.col("weight"))).over(wt),
        ),
    )
    span = (beta_minutes - 1) * step
    rows, w2 = S.rechunk_rows(frame, before=beta_minutes - 1, layout=layout)
    both = F.col("forward_return").isNotNull() & F.col("market_forward_return").isNotNull()
    mr = F.when(both, F.col("market_forward_return") * F.col("forward_return")).otherwise(0.0)
    mm = F.when(both, F.col("market_forward_return") * F.col("market_forward_return")).otherwise(0.0)
    run = w2.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({"_c1": F.sum(mr).over(run), "_c2": F.sum(mm).over(run), "_cn": F.sum(F.when(both, 1).otherwise(0)).over(run)})
    before_frame = w2.rangeBetween(Window.unboundedPreceding, -(span + 1))
    s1 = F.col("_c1") - F.coalesce(F.last("_c1").over(before_frame), F.lit(0.0))
    s2 = F.col("_c2") - F.coalesce(F.last("_c2").over(before_frame), F.lit(0.0))
    cnt = F.col("_cn") - F.coalesce(F.last("_cn").over(before_frame), F.lit(0))
    rows = rows.withColumn("beta", F.when((cnt > 0) & (s2 != 0), s1 / s2))
    out = S.drop_helpers(S.finish(rows))
    return out.select(
        "asset_id",
        "ts",
        "forward_return",
        "market_forward_return",
        "beta",
        (F.col("forward_return") - F.col("beta") * F.col("market_forward_return")).alias("residual"),
    )


BASE_FEATURES_SQL = f"""
WITH {DISTINCT_BARS_CTE}
SELECT b.asset_id, b.ts, trade_count, open, high, low, close, volume, vwap, target,
       make_timestamp(b.ts * 1000000) AS datetime, a.weight
FROM bars b LEFT JOIN asset_details a USING (asset_id)
"""

SHADOW_FEATURES_SQL = f"""
WITH {DISTINCT_BARS_CTE}
SELECT asset_id, ts, high - greatest(close, open) AS upper_shadow, least(close, open) - low AS lower_shadow FROM bars
"""

RATIO_FEATURES_SQL = f"""
WITH {DISTINCT_BARS_CTE}
SELECT asset_id, ts, high / nullif(low, 0) AS high_low_div, open / nullif(close, 0) AS open_close_div,
       (open - close) / nullif(high - low, 0) AS hlco_ratio
FROM bars
"""

_RANK = "CASE WHEN {x} IS NOT NULL THEN rank() OVER (PARTITION BY ts ORDER BY {x} ASC NULLS LAST) + (count(*) OVER (PARTITION BY ts, {x}) - 1) / 2.0 END"

VOLATILITY_FEATURES_SQL = f"""
WITH {DISTINCT_BARS_CTE},
l AS (SELECT asset_id, ts, CASE WHEN close > 0 THEN ln(close) END AS lc FROM bars),
r AS (SELECT asset_id, ts, lc - lag(lc) OVER (PARTITION BY asset_id ORDER BY ts) AS log_return_1 FROM l),
v AS (SELECT asset_id, ts, log_return_1,
  CASE WHEN count(log_return_1) OVER w5 = 5 THEN stddev_pop(log_return_1) OVER w5 END AS realized_volatility_5,
  CASE WHEN count(log_return_1) OVER w15 = 15 THEN stddev_pop(log_return_1) OVER w15 END AS realized_volatility_15,
  CASE WHEN count(log_return_1) OVER w60 = 60 THEN stddev_pop(log_return_1) OVER w60 END AS realized_volatility_60
  FROM r WINDOW w5 AS (PARTITION BY asset_id ORDER BY ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
               w15 AS (PARTITION BY asset_id ORDER BY ts ROWS BETWEEN 14 PRECEDING AND CURRENT ROW),
               w60 AS (PARTITION BY asset_id ORDER BY ts ROWS BETWEEN 59 PRECEDING AND CURRENT ROW))
SELECT asset_id, ts, log_return_1, realized_volatility_5, realized_volatility_15, realized_volatility_60,
  {_RANK.format(x="realized_volatility_5")} AS rv_5_rank,
  {_RANK.format(x="realized_volatility_15")} AS rv_15_rank,
  {_RANK.format(x="realized_volatility_60")} AS rv_60_rank
FROM v
"""

MARKET_FEATURES_SQL = f"""
WITH {DISTINCT_BARS_CTE},
l AS (SELECT b.asset_id, b.ts, a.weight, CASE WHEN close > 0 THEN ln(close) END AS lc
      FROM bars b LEFT JOIN asset_details a USING (asset_id)),
r AS (SELECT asset_id, ts, weight,
        lc - lag(lc, 5) OVER w AS log_return_5, lc - lag(lc, 15) OVER w AS log_return_15,
        lc - lag(lc, 60) OVER w AS log_return_60
      FROM l WINDOW w AS (PARTITION BY asset_id ORDER BY ts)),
m AS (SELECT *, weight * log_return_15 AS w_log_return_15,
        coalesce(sum(weight * log_return_15) OVER (PARTITION BY ts), 0) / nullif(sum(weight) OVER (PARTITION BY ts), 0)
          AS market_return_causal
      FROM r),
t AS (SELECT *, log_return_15 * market_return_causal AS raw_market_return_causal,
        market_return_causal * market_return_causal AS market_return_causal_square FROM m)
SELECT asset_id, ts, log_return_5, log_return_15, log_return_60, w_log_return_15, market_return_causal,
  raw_market_return_causal, market_return_causal_square,
  sum(coalesce(raw_market_return_causal, 0)) OVER b / nullif(sum(coalesce(market_return_causal_square, 0)) OVER b, 0) AS beta_causal,
  {_RANK.format(x="log_return_15")} AS close_diff1_rank
FROM t WINDOW b AS (PARTITION BY asset_id ORDER BY ts ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
"""


_GRID_VALUES = "b.trade_count, b.open, b.high, b.low, b.close, b.volume, b.vwap, b.target"


def _grid_sql(start: int, end: int) -> str:
    return f"""
span AS (SELECT asset_id, min(ts) AS lo, max(ts) AS hi FROM bars GROUP BY 1),
grid AS (SELECT s.asset_id, g.t AS ts FROM span s, generate_series({start}, {end}, 60) g(t) WHERE g.t BETWEEN s.lo AND s.hi),
filled AS (SELECT g.asset_id, g.ts, {_GRID_VALUES}, b.ts AS source_ts, b.ts <> g.ts AS filled
           FROM grid g ASOF LEFT JOIN bars b ON g.asset_id = b.asset_id AND g.ts >= b.ts)
"""


FILL_GAPS_SQL = f"""
WITH {DISTINCT_BARS_CTE}, {_grid_sql(FILL_START, FILL_END)}
SELECT * FROM filled
"""

BASELINE_FEATURES_SQL = f"""
WITH {DISTINCT_BARS_CTE}, {_grid_sql(FILL_START - 300, FILL_END)},
lv AS (SELECT *, CASE WHEN vwap > 0 THEN ln(vwap) END AS l FROM filled),
f AS (SELECT asset_id, ts, target,
        l - lag(l, 5) OVER w AS vwap_log_return_5, abs(l - lag(l, 1) OVER w) AS vwap_abs_log_return_1,
        high - greatest(close, open) AS upper_shadow, least(close, open) - low AS lower_shadow
      FROM lv WINDOW w AS (PARTITION BY asset_id ORDER BY ts))
SELECT asset_id, ts, vwap_log_return_5, vwap_abs_log_return_1, upper_shadow, lower_shadow, target
FROM f WHERE ts BETWEEN {FILL_START} AND {FILL_END}
"""

RESIDUAL_TARGET_SQL = f"""
WITH {DISTINCT_BARS_CTE},
l AS (SELECT b.asset_id, b.ts, a.weight, b.close FROM bars b LEFT JOIN asset_details a USING (asset_id)),
p AS (SELECT l.asset_id, l.ts, l.weight,
        CASE WHEN p1.close <> 0 AND p16.close / p1.close > 0 THEN ln(p16.close / p1.close) END AS forward_return
      FROM l LEFT JOIN l p1 ON p1.asset_id = l.asset_id AND p1.ts = l.ts + 60
             LEFT JOIN l p16 ON p16.asset_id = l.asset_id AND p16.ts = l.ts + 960),
m AS (SELECT *,
        sum(CASE WHEN forward_return IS NOT NULL AND weight IS NOT NULL THEN weight * forward_return END) OVER (PARTITION BY ts)
        / nullif(sum(CASE WHEN forward_return IS NOT NULL AND weight IS NOT NULL THEN weight END) OVER (PARTITION BY ts), 0)
          AS market_forward_return
      FROM p),
b AS (SELECT *,
        sum(CASE WHEN forward_return IS NOT NULL AND market_forward_return IS NOT NULL THEN market_forward_return * forward_return END) OVER w AS s1,
        sum(CASE WHEN forward_return IS NOT NULL AND market_forward_return IS NOT NULL THEN market_forward_return * market_forward_return END) OVER w AS s2
      FROM m WINDOW w AS (PARTITION BY asset_id ORDER BY ts RANGE BETWEEN 224940 PRECEDING AND CURRENT ROW))
SELECT asset_id, ts, forward_return, market_forward_return,
       CASE WHEN s2 <> 0 THEN s1 / s2 END AS beta,
       forward_return - (CASE WHEN s2 <> 0 THEN s1 / s2 END) * market_forward_return AS residual
FROM b
"""



def _compose_indicator_sql():
    from barlab.plans.indicators import ADX_SQL, MACD_SQL, RSI_SQL

    trend = f"""
WITH mc AS ({MACD_SQL}), ax AS ({ADX_SQL})
SELECT asset_id, ts, macd, macd_signal, macd_hist, adx FROM mc JOIN ax USING (asset_id, ts)
"""
    rank = "CASE WHEN {x} IS NOT NULL THEN rank() OVER (PARTITION BY ts ORDER BY {x} ASC NULLS LAST) + (count(*) OVER (PARTITION BY ts, {x}) - 1) / 2.0 END"
    win_cols = []
    for n in (5, 15, 60):
        win_cols += [
            f"stddev_samp(close) OVER w{n} AS moving_std_{n}",
            f"CASE WHEN count(close) OVER w{n} = count(*) OVER w{n} THEN sum(close) OVER w{n} / {n} END AS ma_{n}",
            f"CASE WHEN count(volume) OVER w{n} = count(*) OVER w{n} THEN sum(volume) OVER w{n} / {n} END AS vma_{n}",
        ]
    windows = ", ".join(f"w{n} AS (PARTITION BY asset_id ORDER BY ts ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)" for n in (5, 15, 60))
    window = f"""
WITH {DISTINCT_BARS_CTE},
r AS ({RSI_SQL}),
m AS (SELECT asset_id, ts, close, volume, {", ".join(win_cols)} FROM bars WINDOW {windows}),
j AS (SELECT m.*, r.rsi_5, r.rsi_15, r.rsi_60,
        {", ".join(f"close / nullif(ma_{n}, 0) AS close_div_ma_{n}, volume / nullif(vma_{n}, 0) AS volume_div_ma_{n}" for n in (5, 15, 60))}
      FROM m JOIN r USING (asset_id, ts))
SELECT asset_id, ts,
  {", ".join(f"moving_std_{n}, rsi_{n}, close_div_ma_{n}, volume_div_ma_{n}" for n in (5, 15, 60))},
  {rank.format(x="rsi_5")} AS rsi_5_rank, {rank.format(x="rsi_15")} AS rsi_15_rank, {rank.format(x="rsi_60")} AS rsi_60_rank,
  {rank.format(x="close_div_ma_15")} AS close_div_ma_15_rank, {rank.format(x="volume_div_ma_15")} AS volume_div_ma_15_rank
FROM j
"""
    return trend, window


TREND_FEATURES_SQL, WINDOW_FEATURES_SQL = _compose_indicator_sql()



def _compose_feature_table_sql():
    from barlab.plans.indicators import MOVING_AVERAGE_SQL

    parts = {
        "b": BASE_FEATURES_SQL,
        "sh": SHADOW_FEATURES_SQL,
        "ra": RATIO_FEATURES_SQL,
        "wi": WINDOW_FEATURES_SQL,
        "tr": TREND_FEATURES_SQL,
        "mk": MARKET_FEATURES_SQL,
        "vo": VOLATILITY_FEATURES_SQL,
    }
    ctes = ", ".join(f"{k} AS ({v})" for k, v in parts.items())
    joins = " ".join(f"JOIN {k} USING (asset_id, ts)" for k in list(parts)[1:])
    all_sql = f"WITH {ctes} SELECT asset_id, ts, {', '.join(FS.ALL_FEATURES)} FROM b {joins}"
    model_sql = (
        f"WITH {ctes}, ma AS ({MOVING_AVERAGE_SQL}) SELECT asset_id, ts, {', '.join(FS.MODEL_FEATURES)} "
        f"FROM b {joins} JOIN ma USING (asset_id, ts)"
    )
    return all_sql, model_sql


ALL_FEATURES_SQL, MODEL_FEATURES_SQL = _compose_feature_table_sql()
