"""Validation split jobs on the labelled training bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlab.functions.columns import utc_day
from barlab.operators import splits as SP
from barlab.plans.sql_common import DISTINCT_BARS_CTE, finite_select
from barlab.sources.tables import distinct_bars

HOLDOUT_TS = 1623542400  # 2021-06-13 00:00 UTC
N_SPLITS = 5
GAP_DAYS = 50
TRIM_ROWS = 50


def date_role(ts="ts", cutoff: int = HOLDOUT_TS):
    """'train' before the cutoff, 'test' from it (half-open)."""
    return F.when(F.col(ts) < cutoff, F.lit("train")).otherwise(F.lit("test"))


def date_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each bar as training or test by the fixed holdout date."""
    return distinct_bars(spark, data_dir).select("asset_id", "ts", date_role().alias("role"))


def labelled_training_rows(spark: SparkSession, data_dir: str, cutoff: int = HOLDOUT_TS) -> DataFrame:
    """Distinct bars with a label, before the holdout date."""
    bars = distinct_bars(spark, data_dir)
    return bars.filter(F.col("target").isNotNull() & (F.col("ts") < cutoff))


def purged_holdout(spark: SparkSession, data_dir: str, valid_share: float = 0.2, purge_rows: int = 43_201) -> DataFrame:
    """Fit, purged and validation parts of the labelled training rows by
    position in (ts, asset_id) order."""
    rows = labelled_training_rows(spark, data_dir).select("asset_id", "ts")
    return SP.purged_holdout_roles(rows, valid_share, purge_rows).select("asset_id", "ts", "role")


FOLD_SCHEMA = "fold int, asset_id long, ts long, role string"


def group_folds(rows: DataFrame, n_splits: int = N_SPLITS, gap: int = 0, trim: int = 0, strict: bool = False, max_train_size: int | None = None) -> DataFrame:
    """Tag rows (with ts and asset_id) for purged group time-series folds
    over UTC days, with at most ``max_train_size`` training rows each, the latest.

    When the days cannot hold the folds (fewer than k + 1 days, or a gap
    that leaves a training range empty) the split has no rows; with
    ``strict`` it raises instead.
    """
    pos = SP.with_positions(rows)
    starts = SP.day_starts(pos)
    try:
        bounds = SP.fold_bounds(len(starts), n_splits, gap=gap)
    except ValueError:
        if strict:
            raise
        return rows.sparkSession.createDataFrame([], FOLD_SCHEMA)
    return SP.tag_folds(pos, bounds, test_trim_rows=trim, day_start_of=starts, max_train_size=max_train_size)


def group_time_series_split(spark: SparkSession, data_dir: str, max_train_size: int | None = None) -> DataFrame:
    """Five folds over calendar days, which train on all earlier rows or on
    the last ``max_train_size`` of them."""
    rows = labelled_training_rows(spark, data_dir).select("asset_id", "ts")
    return group_folds(rows, max_train_size=max_train_size).select("fold", "asset_id", "ts", "role")


def purged_group_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five purged folds: 50-day gap before each test block, 50-row trim at
    its start."""
    rows = labelled_training_rows(spark, data_dir).select("asset_id", "ts")
    return group_folds(rows, gap=GAP_DAYS, trim=TRIM_ROWS).select("fold", "asset_id", "ts", "role")


def fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, days and time range of each purged fold and role."""
    tagged = purged_group_split(spark, data_dir)
    return tagged.groupBy("fold", "role").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.countDistinct(utc_day("ts")).cast("long").alias("n_days"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


DATE_HOLDOUT_SQL = f"""
WITH {DISTINCT_BARS_CTE}
SELECT asset_id, ts, CASE WHEN ts < 1623542400 THEN 'train' ELSE 'test' END AS role FROM bars
"""

PURGED_HOLDOUT_SQL = f"""
WITH {DISTINCT_BARS_CTE},
r AS (SELECT asset_id, ts, row_number() OVER (ORDER BY ts, asset_id) - 1 AS pos, count(*) OVER () AS n
      FROM bars WHERE target IS NOT NULL AND ts < 1623542400)
SELECT asset_id, ts, CASE WHEN pos >= n - ceil(0.2 * n) THEN 'valid'
                          WHEN pos >= n - ceil(0.2 * n) - 43201 THEN 'purged' ELSE 'fit' END AS role
FROM r
"""


GROUP_TIME_SERIES_SPLIT_SQL = f"""
WITH {DISTINCT_BARS_CTE},
r AS (SELECT asset_id, ts, floor(ts / 86400) AS cal FROM bars WHERE target IS NOT NULL AND ts < 1623542400),
d AS (SELECT cal, row_number() OVER (ORDER BY cal) - 1 AS day FROM (SELECT DISTINCT cal FROM r)),
gs AS (SELECT count(*) AS g FROM d),
rr AS (SELECT r.asset_id, r.ts, d.day, gs.g, gs.g // 6 AS size FROM r JOIN d USING (cal), gs)
SELECT CAST(i AS INTEGER) AS fold, asset_id, ts, CASE WHEN day < g - (5 - i) * size THEN 'train' ELSE 'test' END AS role
FROM rr, range(5) t(i) WHERE day < g - (4 - i) * size AND g >= 6
"""
