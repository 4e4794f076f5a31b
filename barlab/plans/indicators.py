"""Per-asset indicator jobs over the distinct training bars.

Each job reads ``train_bars`` from the given folder, cleans it (distinct
rows, NaN and infinities as NULL) and returns one row per bar with the
indicator columns.  Rows are counted per asset in time order across gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlab.functions import columns as C
from barlab.operators import recursive as R
from barlab.operators.relay import TURNS, trendlines
from barlab.operators import windows as Wn
from barlab.operators.series import DEFAULT_LAYOUT, SeriesLayout
from barlab.plans.features import WINDOWS, build_features
from barlab.plans.sql_common import DISTINCT_BARS_CTE
from barlab.sources.tables import distinct_bars


def _bars(spark, data_dir):
    return distinct_bars(spark, data_dir)


def rsi(spark: SparkSession, data_dir: str, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Wilder RSI of close over 5, 15 and 60 rows."""
    return build_features(_bars(spark, data_dir), ["rsi_5", "rsi_15", "rsi_60"], layout)


def macd(spark: SparkSession, data_dir: str, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """MACD line, signal and histogram of close (12, 26, 9)."""
    return build_features(_bars(spark, data_dir), ["macd", "macd_signal", "macd_hist"], layout)


def adx(spark: SparkSession, data_dir: str, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Average directional index over 14 rows."""
    return build_features(_bars(spark, data_dir), ["adx"], layout)


def _kernel_job(spark, data_dir, specs, layout):
    names = [n for s in specs for n in s.names]
    return build_features(_bars(spark, data_dir), names, layout, extra_specs=specs)


def rsi_backfilled(spark: SparkSession, data_dir: str, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """The hand-written RSI(14) variant: seeded from the first 15 changes and
    back-filled over the first rows (it reads future rows)."""
    return _kernel_job(spark, data_dir, [R.rsi_backfilled_spec(14)], layout)


def ema(spark: SparkSession, data_dir: str, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """EMA(30) of close seeded by a simple mean."""
    return _kernel_job(spark, data_dir, [R.ema_spec(30)], layout)


def ewm_mean(spark: SparkSession, data_dir: str, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Weight-normalised exponential mean with spans 5, 15, 60."""
    return _kernel_job(spark, data_dir, [R.ewm_spec(n) for n in WINDOWS], layout)


def dema(spark: SparkSession, data_dir: str, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Double exponential moving average for periods 5, 15, 60."""
    return _kernel_job(spark, data_dir, [R.dema_spec(n) for n in WINDOWS], layout)


def kama(spark: SparkSession, data_dir: str, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Kaufman adaptive moving average for periods 5, 15, 60."""
    return _kernel_job(spark, data_dir, [R.kama_spec(n) for n in WINDOWS], layout)


def hilbert_trendline(spark: SparkSession, data_dir: str, layout: SeriesLayout = TURNS) -> DataFrame:
    """Ehlers' instantaneous trendline of close; first value at row 63."""
    return trendlines(_bars(spark, data_dir).select("asset_id", "ts", "close"), layout)


def rolling_mean(spark: SparkSession, data_dir: str, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Strict 5-row and partial 60-row rolling means of close."""
    extra = {
        "close_mean_5_strict": lambda w: Wn.rolling_mean_strict("close", 5, w),
        "close_mean_60_partial": lambda w: Wn.rolling_mean_partial("close", 60, w),
    }
    return build_features(_bars(spark, data_dir), list(extra), layout, extra_asset=extra)


def moving_average(spark: SparkSession, data_dir: str, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Zero-padded moving averages of close and volume over 5, 15, 60 rows."""
    names = [f"moving_average_{n}" for n in WINDOWS] + [f"volume_moving_average_{n}" for n in WINDOWS]
    return build_features(_bars(spark, data_dir), names, layout)


def centered_mean(spark: SparkSession, data_dir: str, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Centred zero-padded 15-row mean of close (reads 7 future rows)."""
    extra = {"centered_mean_15": lambda w: Wn.centered_mean("close", 15, w)}
    return build_features(_bars(spark, data_dir), list(extra), layout, extra_asset=extra, after=7)


def bollinger_bands(spark: SparkSession, data_dir: str, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Zero-padded moving average plus or minus two sample deviations."""
    names = [f"moving_average_{n}" for n in WINDOWS] + [f"moving_std_{n}" for n in WINDOWS]
    f = build_features(_bars(spark, data_dir), names, layout)
    out = []
    for n in WINDOWS:
        m, s = F.col(f"moving_average_{n}"), F.col(f"moving_std_{n}")
        out += [(m + 2 * s).alias(f"bb_upper_{n}"), (m - 2 * s).alias(f"bb_lower_{n}")]
    return f.select("asset_id", "ts", *out)


def mean_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-wise mean and median of open, high, low and close."""
    prices = ["open", "high", "low", "close"]
    return _bars(spark, data_dir).select(
        "asset_id", "ts", C.row_mean(*prices).alias("mean_price"), C.row_median(*prices).alias("median_price")
    )


_BARS_SQL = f"WITH {DISTINCT_BARS_CTE}"

ROLLING_MEAN_SQL = _BARS_SQL + """
SELECT asset_id, ts,
  CASE WHEN count(close) OVER w5 = 5 THEN avg(close) OVER w5 END AS close_mean_5_strict,
  avg(close) OVER w60 AS close_mean_60_partial
FROM bars
WINDOW w5 AS (PARTITION BY asset_id ORDER BY ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
       w60 AS (PARTITION BY asset_id ORDER BY ts ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
"""

MOVING_AVERAGE_SQL = _BARS_SQL + """
SELECT asset_id, ts,
  CASE WHEN count(close) OVER w5 = count(*) OVER w5 THEN sum(close) OVER w5 / 5 END AS moving_average_5,
  CASE WHEN count(close) OVER w15 = count(*) OVER w15 THEN sum(close) OVER w15 / 15 END AS moving_average_15,
  CASE WHEN count(close) OVER w60 = count(*) OVER w60 THEN sum(close) OVER w60 / 60 END AS moving_average_60,
  CASE WHEN count(volume) OVER w5 = count(*) OVER w5 THEN sum(volume) OVER w5 / 5 END AS volume_moving_average_5,
  CASE WHEN count(volume) OVER w15 = count(*) OVER w15 THEN sum(volume) OVER w15 / 15 END AS volume_moving_average_15,
  CASE WHEN count(volume) OVER w60 = count(*) OVER w60 THEN sum(volume) OVER w60 / 60 END AS volume_moving_average_60
FROM bars
WINDOW w5 AS (PARTITION BY asset_id ORDER BY ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
       w15 AS (PARTITION BY asset_id ORDER BY ts ROWS BETWEEN 14 PRECEDING AND CURRENT ROW),
       w60 AS (PARTITION BY asset_id ORDER BY ts ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
"""

CENTERED_MEAN_SQL = _BARS_SQL + """
SELECT asset_id, ts,
  CASE WHEN count(close) OVER w = count(*) OVER w THEN sum(close) OVER w / 15 END AS centered_mean_15
FROM bars
WINDOW w AS (PARTITION BY asset_id ORDER BY ts ROWS BETWEEN 7 PRECEDING AND 7 FOLLOWING)
"""

BOLLINGER_BANDS_SQL = _BARS_SQL + """
, s AS (
  SELECT asset_id, ts,
    CASE WHEN count(close) OVER w5 = count(*) OVER w5 THEN sum(close) OVER w5 / 5 END AS m5,
    CASE WHEN count(close) OVER w15 = count(*) OVER w15 THEN sum(close) OVER w15 / 15 END AS m15,
    CASE WHEN count(close) OVER w60 = count(*) OVER w60 THEN sum(close) OVER w60 / 60 END AS m60,
    stddev_samp(close) OVER w5 AS s5, stddev_samp(close) OVER w15 AS s15, stddev_samp(close) OVER w60 AS s60
  FROM bars
  WINDOW w5 AS (PARTITION BY asset_id ORDER BY ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         w15 AS (PARTITION BY asset_id ORDER BY ts ROWS BETWEEN 14 PRECEDING AND CURRENT ROW),
         w60 AS (PARTITION BY asset_id ORDER BY ts ROWS BETWEEN 59 PRECEDING AND CURRENT ROW))
SELECT asset_id, ts, m5 + 2 * s5 AS bb_upper_5, m5 - 2 * s5 AS bb_lower_5,
  m15 + 2 * s15 AS bb_upper_15, m15 - 2 * s15 AS bb_lower_15,
  m60 + 2 * s60 AS bb_upper_60, m60 - 2 * s60 AS bb_lower_60
FROM s
"""

MEAN_MEDIAN_PRICE_SQL = _BARS_SQL + """
SELECT asset_id, ts,
  (coalesce(open, 0) + coalesce(high, 0) + coalesce(low, 0) + coalesce(close, 0))
    / nullif((open IS NOT NULL)::int + (high IS NOT NULL)::int + (low IS NOT NULL)::int + (close IS NOT NULL)::int, 0)
    AS mean_price,
  list_median([x for x in [open, high, low, close] if x IS NOT NULL]) AS median_price
FROM bars
"""


def _wilder_rsi_sql(n: int) -> str:
    return f"""
seed{n} AS (SELECT asset_id, {n} AS k, avg(gain) AS g, avg(loss) AS l FROM chg WHERE k BETWEEN 1 AND {n}
            GROUP BY asset_id HAVING count(*) = {n}),
rec{n}(asset_id, k, g, l) AS (
  SELECT asset_id, k, g, l FROM seed{n}
  UNION ALL
  SELECT r.asset_id, r.k + 1, r.g + (c.gain - r.g) / {n}, r.l + (c.loss - r.l) / {n}
  FROM rec{n} r JOIN chg c ON c.asset_id = r.asset_id AND c.k = r.k + 1)"""


RSI_SQL = f"""
WITH RECURSIVE {DISTINCT_BARS_CTE},
idx AS (SELECT asset_id, ts, close, row_number() OVER (PARTITION BY asset_id ORDER BY ts) - 1 AS k,
          close - lag(close) OVER (PARTITION BY asset_id ORDER BY ts) AS d FROM bars),
chg AS (SELECT asset_id, k, greatest(d, 0) AS gain, greatest(-d, 0) AS loss FROM idx WHERE k >= 1),
{_wilder_rsi_sql(5)},
{_wilder_rsi_sql(15)},
{_wilder_rsi_sql(60)}
SELECT i.asset_id, i.ts,
  CASE WHEN r5.g + r5.l = 0 THEN 0 ELSE 100 * r5.g / (r5.g + r5.l) END AS rsi_5,
  CASE WHEN r15.g + r15.l = 0 THEN 0 ELSE 100 * r15.g / (r15.g + r15.l) END AS rsi_15,
  CASE WHEN r60.g + r60.l = 0 THEN 0 ELSE 100 * r60.g / (r60.g + r60.l) END AS rsi_60
FROM idx i
LEFT JOIN rec5 r5 USING (asset_id, k) LEFT JOIN rec15 r15 USING (asset_id, k) LEFT JOIN rec60 r60 USING (asset_id, k)
"""

EMA_SQL = f"""
WITH RECURSIVE {DISTINCT_BARS_CTE},
idx AS (SELECT asset_id, ts, close, row_number() OVER (PARTITION BY asset_id ORDER BY ts) - 1 AS k FROM bars),
seed AS (SELECT asset_id, 29 AS k, avg(close) AS e FROM idx WHERE k <= 29 GROUP BY asset_id HAVING count(*) = 30),
rec(asset_id, k, e) AS (
  SELECT asset_id, k, e FROM seed
  UNION ALL
  SELECT r.asset_id, r.k + 1, r.e + (2.0 / 31) * (i.close - r.e) FROM rec r JOIN idx i ON i.asset_id = r.asset_id AND i.k = r.k + 1)
SELECT i.asset_id, i.ts, r.e AS ema_30 FROM idx i LEFT JOIN rec r USING (asset_id, k)
"""


MACD_SQL = f"""
WITH RECURSIVE {DISTINCT_BARS_CTE},
idx AS (SELECT asset_id, ts, close, row_number() OVER (PARTITION BY asset_id ORDER BY ts) - 1 AS k FROM bars),
seed AS (SELECT asset_id, 25 AS k, avg(close) FILTER (WHERE k >= 14) AS f, avg(close) AS sl FROM idx WHERE k <= 25
         GROUP BY asset_id HAVING count(*) = 26),
ema(asset_id, k, f, sl) AS (
  SELECT asset_id, k, f, sl FROM seed
  UNION ALL
  SELECT e.asset_id, e.k + 1, e.f + (2.0 / 13) * (i.close - e.f), e.sl + (2.0 / 27) * (i.close - e.sl)
  FROM ema e JOIN idx i ON i.asset_id = e.asset_id AND i.k = e.k + 1),
line AS (SELECT asset_id, k, f - sl AS line FROM ema),
sseed AS (SELECT asset_id, 33 AS k, avg(line) AS sg FROM line WHERE k BETWEEN 25 AND 33 GROUP BY asset_id HAVING count(*) = 9),
sig(asset_id, k, sg) AS (
  SELECT asset_id, k, sg FROM sseed
  UNION ALL
  SELECT s.asset_id, s.k + 1, s.sg + 0.2 * (l.line - s.sg) FROM sig s JOIN line l ON l.asset_id = s.asset_id AND l.k = s.k + 1)
SELECT i.asset_id, i.ts,
  CASE WHEN i.k >= 33 THEN l.line END AS macd, s.sg AS macd_signal,
  CASE WHEN i.k >= 33 THEN l.line - s.sg END AS macd_hist
FROM idx i LEFT JOIN line l USING (asset_id, k) LEFT JOIN sig s USING (asset_id, k)
"""


def _kama_sql(n: int) -> str:
    return f"""
er{n} AS (SELECT asset_id, k, close, chg,
            sum(step) OVER (PARTITION BY asset_id ORDER BY k ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) AS vol
          FROM (SELECT asset_id, k, close, abs(close - lag(close, {n}) OVER w) AS chg, abs(close - lag(close) OVER w) AS step
                FROM idx WINDOW w AS (PARTITION BY asset_id ORDER BY k))),
sc{n} AS (SELECT asset_id, k, close,
            power(CASE WHEN vol = 0 THEN 1.0 ELSE chg / vol END * (2.0 / 3 - 2.0 / 31) + 2.0 / 31, 2) AS sc FROM er{n}),
kama{n}(asset_id, k, v) AS (
  SELECT asset_id, k, close FROM idx WHERE k = {n - 1}
  UNION ALL
  SELECT r.asset_id, r.k + 1, r.v + s.sc * (s.close - r.v) FROM kama{n} r JOIN sc{n} s ON s.asset_id = r.asset_id AND s.k = r.k + 1)"""


KAMA_SQL = f"""
WITH RECURSIVE {DISTINCT_BARS_CTE},
idx AS (SELECT asset_id, ts, close, row_number() OVER (PARTITION BY asset_id ORDER BY ts) - 1 AS k FROM bars),
{_kama_sql(5)},
{_kama_sql(15)},
{_kama_sql(60)}
SELECT i.asset_id, i.ts,
  CASE WHEN i.k >= 5 THEN a.v END AS kama_5, CASE WHEN i.k >= 15 THEN b.v END AS kama_15, CASE WHEN i.k >= 60 THEN c.v END AS kama_60
FROM idx i LEFT JOIN kama5 a USING (asset_id, k) LEFT JOIN kama15 b USING (asset_id, k) LEFT JOIN kama60 c USING (asset_id, k)
"""


def _ewm_sql(n: int) -> str:
    a = 2 / (n + 1)
    return f"""
ewm{n}(asset_id, k, num, den) AS (
  SELECT asset_id, k, CAST(close AS DOUBLE), CAST(1.0 AS DOUBLE) FROM idx WHERE k = 0
  UNION ALL
  SELECT r.asset_id, r.k + 1, {1 - a!r} * r.num + i.close, {1 - a!r} * r.den + 1.0
  FROM ewm{n} r JOIN idx i ON i.asset_id = r.asset_id AND i.k = r.k + 1)"""


EWM_MEAN_SQL = f"""
WITH RECURSIVE {DISTINCT_BARS_CTE},
idx AS (SELECT asset_id, ts, close, row_number() OVER (PARTITION BY asset_id ORDER BY ts) - 1 AS k FROM bars),
{_ewm_sql(5)},
{_ewm_sql(15)},
{_ewm_sql(60)}
SELECT i.asset_id, i.ts,
  CASE WHEN i.k + 1 >= 5 THEN a.num / a.den END AS ewm_mean_5,
  CASE WHEN i.k + 1 >= 15 THEN b.num / b.den END AS ewm_mean_15,
  CASE WHEN i.k + 1 >= 60 THEN c.num / c.den END AS ewm_mean_60
FROM idx i LEFT JOIN ewm5 a USING (asset_id, k) LEFT JOIN ewm15 b USING (asset_id, k) LEFT JOIN ewm60 c USING (asset_id, k)
"""


def _dema_sql(n: int) -> str:
    a = 2 / (n + 1)
    return f"""
e1_{n}(asset_id, k, e) AS (
  SELECT asset_id, {n - 1}, avg(close) FROM idx WHERE k <= {n - 1} GROUP BY asset_id HAVING count(*) = {n}
  UNION ALL
  SELECT r.asset_id, r.k + 1, r.e + {a!r} * (i.close - r.e) FROM e1_{n} r JOIN idx i ON i.asset_id = r.asset_id AND i.k = r.k + 1),
e2_{n}(asset_id, k, e) AS (
  SELECT asset_id, {2 * n - 2}, avg(e) FROM e1_{n} WHERE k <= {2 * n - 2} GROUP BY asset_id HAVING count(*) = {n}
  UNION ALL
  SELECT r.asset_id, r.k + 1, r.e + {a!r} * (x.e - r.e) FROM e2_{n} r JOIN e1_{n} x ON x.asset_id = r.asset_id AND x.k = r.k + 1)"""


DEMA_SQL = f"""
WITH RECURSIVE {DISTINCT_BARS_CTE},
idx AS (SELECT asset_id, ts, CAST(close AS DOUBLE) AS close, row_number() OVER (PARTITION BY asset_id ORDER BY ts) - 1 AS k FROM bars),
{_dema_sql(5)},
{_dema_sql(15)},
{_dema_sql(60)}
SELECT i.asset_id, i.ts,
  2 * a1.e - a2.e AS dema_5, 2 * b1.e - b2.e AS dema_15, 2 * c1.e - c2.e AS dema_60
FROM idx i
LEFT JOIN e1_5 a1 USING (asset_id, k) LEFT JOIN e2_5 a2 USING (asset_id, k)
LEFT JOIN e1_15 b1 USING (asset_id, k) LEFT JOIN e2_15 b2 USING (asset_id, k)
LEFT JOIN e1_60 c1 USING (asset_id, k) LEFT JOIN e2_60 c2 USING (asset_id, k)
"""

_RSI_VALUE = "CASE WHEN {d} = 0 THEN CASE WHEN {u} > 0 THEN 100.0 END ELSE 100 - 100 / (1 + {u} / {d}) END"

RSI_BACKFILLED_SQL = f"""
WITH RECURSIVE {DISTINCT_BARS_CTE},
idx AS (SELECT asset_id, ts, close, row_number() OVER (PARTITION BY asset_id ORDER BY ts) - 1 AS k,
          close - lag(close) OVER (PARTITION BY asset_id ORDER BY ts) AS c FROM bars),
chg AS (SELECT asset_id, k, greatest(c, 0) AS gain, greatest(-c, 0) AS loss FROM idx WHERE k >= 1),
sizes AS (SELECT asset_id, count(*) AS m FROM idx GROUP BY asset_id),
seed AS (SELECT c.asset_id, sum(gain) / 14.0 AS u, sum(loss) / 14.0 AS d FROM chg c JOIN sizes s USING (asset_id)
         WHERE k BETWEEN 1 AND 15 AND s.m >= 16 GROUP BY c.asset_id),
rec(asset_id, k, u, d) AS (
  SELECT asset_id, 13, u, d FROM seed
  UNION ALL
  SELECT r.asset_id, r.k + 1, (r.u * 13 + c.gain) / 14, (r.d * 13 + c.loss) / 14
  FROM rec r JOIN chg c ON c.asset_id = r.asset_id AND c.k = r.k + 1)
SELECT i.asset_id, i.ts,
  CASE WHEN i.k < 13 THEN {_RSI_VALUE.format(u="s.u", d="s.d")} ELSE {_RSI_VALUE.format(u="r.u", d="r.d")} END AS rsi_backfilled_14
FROM idx i LEFT JOIN seed s USING (asset_id) LEFT JOIN rec r USING (asset_id, k)
"""

ADX_SQL = f"""
WITH RECURSIVE {DISTINCT_BARS_CTE},
idx AS (SELECT asset_id, ts, high, low, close, row_number() OVER (PARTITION BY asset_id ORDER BY ts) - 1 AS k,
          lag(high) OVER w AS hp, lag(low) OVER w AS lp, lag(close) OVER w AS cp
        FROM bars WINDOW w AS (PARTITION BY asset_id ORDER BY ts)),
mv AS (SELECT asset_id, k, greatest(high - low, abs(high - cp), abs(low - cp)) AS tr,
         CASE WHEN high - hp > lp - low AND high - hp > 0 THEN high - hp ELSE 0 END AS pdm,
         CASE WHEN lp - low > high - hp AND lp - low > 0 THEN lp - low ELSE 0 END AS mdm
       FROM idx WHERE k >= 1),
sizes AS (SELECT asset_id, count(*) AS m FROM idx GROUP BY asset_id),
sm(asset_id, k, st, sp, sn) AS (
  SELECT v.asset_id, 13, sum(tr) / 14, sum(pdm) / 14, sum(mdm) / 14 FROM mv v JOIN sizes z USING (asset_id)
  WHERE k BETWEEN 1 AND 13 AND z.m >= 28 GROUP BY v.asset_id
  UNION ALL
  SELECT r.asset_id, r.k + 1, r.st + (v.tr - r.st) / 14, r.sp + (v.pdm - r.sp) / 14, r.sn + (v.mdm - r.sn) / 14
  FROM sm r JOIN mv v ON v.asset_id = r.asset_id AND v.k = r.k + 1),
dx AS (SELECT asset_id, k,
         CASE WHEN st <> 0 THEN CASE WHEN (sp + sn) / st = 0 THEN 0 ELSE 100 * abs(sp - sn) / (sp + sn) END END AS dx
       FROM sm WHERE k >= 14),
ax(asset_id, k, a) AS (
  SELECT asset_id, 27, avg(dx) FROM dx WHERE k BETWEEN 14 AND 27 GROUP BY asset_id
  UNION ALL
  SELECT r.asset_id, r.k + 1, CASE WHEN d.dx IS NULL THEN r.a ELSE r.a + (d.dx - r.a) / 14 END
  FROM ax r JOIN dx d ON d.asset_id = r.asset_id AND d.k = r.k + 1)
SELECT i.asset_id, i.ts, CASE WHEN d.dx IS NOT NULL THEN x.a END AS adx
FROM idx i LEFT JOIN ax x USING (asset_id, k) LEFT JOIN dx d USING (asset_id, k)
"""
