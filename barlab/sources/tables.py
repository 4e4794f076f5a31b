"""Readers for the bar tables and the standard cleaning of raw bars.

Every reader takes the folder that holds the tables and reads with a
declared schema.  ``distinct_bars`` is the common starting point of almost
every job: exact repeats collapse (rows with equal asset and minute are
copies), and NaN and infinities become NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlab.functions.columns import finite
from barlab.sources import schemas

MAX_BROADCAST_ROWS = 100_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_bars(spark: SparkSession, data_dir: str, table: str = "train_bars") -> DataFrame:
    """Raw bars (``train_bars`` or ``extra_bars``) with the declared schema."""
    return spark.read.schema(schemas.BARS).parquet(table_path(data_dir, table))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.FEED).parquet(table_path(data_dir, "feed_bars"))


def read_prediction_template(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.PREDICTION_TEMPLATE).parquet(table_path(data_dir, "prediction_template"))


def read_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.ASSETS).parquet(table_path(data_dir, "asset_details"))


def read_feature_memo(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.FEATURE_CATALOG).parquet(table_path(data_dir, "feature_memo"))


def replace_non_finite(df: DataFrame, columns=None) -> DataFrame:
    """NaN, +Infinity and -Infinity become NULL in the given double columns."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")]
    return df.withColumns({c: finite(c) for c in columns})


def dedupe_keys(df: DataFrame, keys=("asset_id", "ts")) -> DataFrame:
    """One row per key.  Rows sharing a key are copies, so any one is kept.

    ``dropDuplicates`` plans as a hash aggregate with a map-side partial
    step, so a key repeated a huge number of times collapses before the
    shuffle instead of landing whole in one task.
    """
    return df.dropDuplicates(list(keys))


def clean_bars(df: DataFrame) -> DataFrame:
    return dedupe_keys(replace_non_finite(df, schemas.BAR_DOUBLE_COLUMNS))


def distinct_bars(spark: SparkSession, data_dir: str, table: str = "train_bars") -> DataFrame:
    """Distinct bars with NaN and infinities read as NULL."""
    return clean_bars(read_bars(spark, data_dir, table))


def checked_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast a dimension table after checking that it is small.

    The count runs on the (tiny) dimension only.  Beyond the bound the
    table is returned as is and the planner picks a shuffle join.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def attach_weights(bars: DataFrame, assets: DataFrame) -> DataFrame:
    """Left lookup of each asset's metric weight; unknown assets get NULL."""
    w = assets.select("asset_id", "weight").dropDuplicates(["asset_id"])
    return bars.join(checked_broadcast(w), "asset_id", "left")
