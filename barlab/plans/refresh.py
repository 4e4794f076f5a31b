"""Bring stored features up to date by recomputing only what changed bars reach.

A stored set remembers which state of the bar table it was computed from.  Only
months with another version since then are compared.  From the bars that differ:

1. the per-day row counts tell which days lie within the set's reach, so no other
   bars are read for the recomputation;
2. rows of the same asset that look back on a changed bar are recomputed;
3. ranks are recomputed at these rows' minutes, for which the other assets' stored
   values serve.

Years without such minutes keep their stored files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlab.functions import columns as C
from barlab.operators import series as S
from barlab.operators.series import DEFAULT_LAYOUT, SeriesLayout
from barlab.plans import features as FS
from barlab.plans.bars import merge_delivery, store_training_bars, stored_bars_path
from barlab.plans.store import generate_feature_sets, built_in_set, store_dir, write_set
from barlab.session import materialize
from barlab.sources import versioned

SET = "volatility_features"
# The set reads closes up to this many rows back.
REACH = max(FS.WINDOWS)
OWN = ["log_return_1", *(f"realized_volatility_{n}" for n in FS.WINDOWS)]
KEYS = ["asset_id", "ts"]
TOLERANCE = 1e-9


def changed_bars(spark: SparkSession, path: str, old: versioned.State, new: versioned.State) -> DataFrame:
    """Keys of bars that are new in ``new`` or have another close than in ``old``."""
    months = versioned.changed_periods(old, new)
    before = versioned.read(spark, path, old, months).select(*KEYS, F.col("close").alias("was"), F.lit(True).alias("known"))
    now = versioned.read(spark, path, new, months).select(*KEYS, "close")
    return now.join(before, KEYS, "left").filter(F.col("known").isNull() | ~F.col("close").eqNullSafe(F.col("was"))).select(*KEYS)


def reached_bars(bars: DataFrame, changed: DataFrame, reach: int, layout: SeriesLayout) -> DataFrame:
    """The bars of all days with a row at most ``reach`` rows away from a changed
    one, with ``changed`` marked.

    A changed bar's day counts as changed whole, so whatever lies between it and
    a row that looks back on it is included."""
    day = F.floor(F.col("ts") / layout.bucket_seconds).cast("long").alias("_bucket")
    touched = changed.select("asset_id", day).distinct().withColumn("touched", F.lit(True))
    days = S.layout_table(bars, layout).select("asset_id", "_bucket", "_bstart", (F.col("_bstart") + F.col("_bn") - 1).alias("_bend"))
    days = days.join(touched, ["asset_id", "_bucket"], "left")
    by_day = Window.partitionBy("asset_id").orderBy("_bucket")
    last = F.max(F.when(F.col("touched"), F.col("_bend"))).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    following = F.min(F.when(F.col("touched"), F.col("_bstart"))).over(by_day.rowsBetween(0, Window.unboundedFollowing))
    near = (F.col("_bstart") - last <= reach) | (following - F.col("_bend") <= reach)
    wanted = days.withColumn("near", near).filter("near").select("asset_id", "_bucket")
    rows = bars.withColumn("_bucket", F.floor(F.col("ts") / layout.bucket_seconds).cast("long")).join(wanted, ["asset_id", "_bucket"], "left_semi").drop("_bucket")
    return rows.join(changed.withColumn("changed", F.lit(1)), KEYS, "left")


def updated_features(stored: DataFrame, bars: DataFrame, changed: DataFrame, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """The volatility features at every minute where a changed bar makes a
    difference, for all assets with a bar there.

    ``stored`` holds the features over the earlier bars; ``bars`` are all bars
    now, of which ``changed`` names the keys of new and revised ones."""
    rows = reached_bars(bars.select(*KEYS, "close"), changed, REACH, layout)
    looks_back = lambda w: F.max("changed").over(w.rowsBetween(-REACH, 0))
    own = FS.build_features(rows, OWN, layout, extra_asset={"affected": looks_back}, keep=["affected"]).filter("affected = 1")
    own = materialize(own.select(*KEYS, *OWN))
    minutes = own.select("ts").distinct()
    others = stored.select(*KEYS, *OWN).join(minutes, "ts", "left_semi").join(own.select(*KEYS), KEYS, "left_anti")
    return FS.cross_stage(own.unionByName(others), FS.needs(FS.VOLATILITY)).select(*KEYS, *FS.VOLATILITY)


def moved(column: str) -> F.Column:
    """Whether a feature came, went, or moved by more than the tolerance."""
    new, old = F.col(f"new.{column}"), F.col(f"old.{column}")
    return (new.isNull() != old.isNull()) | F.coalesce(F.abs(new - old) > TOLERANCE, F.lit(False))


def refresh_stored_features(spark: SparkSession, data_dir: str, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Merge the supplemental bars into the stored bar table and bring the stored
    volatility features up to date.

    Returns the refreshed set with ``status``: 'new' for rows that the set lacked,
    'changed' where a feature differs, else 'same'.  A second run finds all
    rows 'same'.  Other stored sets stay as they are."""
    bars_path, set_path = stored_bars_path(spark, data_dir), f"{store_dir(spark, data_dir)}/{SET}"
    marks = f"{store_dir(spark, data_dir)}/_bars_behind/{SET}"
    if versioned.state(spark, set_path) is None:
        generate_feature_sets(spark, data_dir, sets=[built_in_set(SET, layout)])
    stored_state = versioned.state(spark, set_path)
    known = versioned.state(spark, marks)
    mark = known and versioned.read(spark, marks, known).first()
    if mark and mark["set_state"] == stored_state.number:
        behind = versioned.state(spark, bars_path, mark["bars_state"])
    else:  # not refreshed since it was computed from the training bars
        behind = store_training_bars(spark, data_dir)
    now = merge_delivery(spark, data_dir)
    stored = versioned.read(spark, set_path, stored_state)
    changed = materialize(changed_bars(spark, bars_path, behind, now))
    fresh = materialize(updated_features(stored, versioned.read(spark, bars_path, now), changed, layout))
    years = {str(r["year"]) for r in fresh.select(F.year(C.utc_day("ts")).alias("year")).distinct().collect()}
    kept = versioned.read(spark, set_path, stored_state, years).join(fresh.select(*KEYS), KEYS, "left_anti")
    refreshed = write_set(kept.unionByName(fresh), set_path, replace=False)
    mark = spark.createDataFrame([(SET, refreshed.number, now.number)], "name string, set_state int, bars_state int")
    versioned.publish(mark, marks, "name", replace=True)

    compared = fresh.alias("new").join(stored.withColumn("known", F.lit(True)).alias("old"), KEYS, "left")
    differs = moved(FS.VOLATILITY[0])
    for column in FS.VOLATILITY[1:]:
        differs = differs | moved(column)
    status = F.when(F.col("old.known").isNull(), "new").when(differs, "changed")
    other = compared.select(*KEYS, status.alias("status")).filter("status IS NOT NULL")
    rows = versioned.read(spark, set_path, refreshed).join(other, KEYS, "left")
    return rows.select(*KEYS, *FS.VOLATILITY, F.coalesce("status", F.lit("same")).alias("status"))
