"""Declared schemas of the bar tables; sources are never read with inference."""

from __future__ import annotations

from pyspark.sql import types as T

PRICE_COLUMNS = ["open", "high", "low", "close"]
BAR_VALUE_COLUMNS = ["trade_count", "open", "high", "low", "close", "volume", "vwap"]
BAR_DOUBLE_COLUMNS = BAR_VALUE_COLUMNS + ["target"]
BAR_COLUMNS = ["ts", "asset_id"] + BAR_DOUBLE_COLUMNS
KEYS = ["asset_id", "ts"]


def _doubles(names):
    return [T.StructField(n, T.DoubleType(), True) for n in names]


BARS = T.StructType(
    [T.StructField("ts", T.LongType(), True), T.StructField("asset_id", T.LongType(), True)]
    + _doubles(BAR_DOUBLE_COLUMNS)
)

FEED = T.StructType(
    [
        T.StructField("row_id", T.LongType(), True),
        T.StructField("group_num", T.LongType(), True),
        T.StructField("ts", T.LongType(), True),
        T.StructField("asset_id", T.LongType(), True),
    ]
    + _doubles(BAR_VALUE_COLUMNS)
)

PREDICTION_TEMPLATE = T.StructType(
    [
        T.StructField("row_id", T.LongType(), True),
        T.StructField("group_num", T.LongType(), True),
        T.StructField("target", T.DoubleType(), True),
    ]
)

ASSETS = T.StructType(
    [
        T.StructField("asset_id", T.LongType(), True),
        T.StructField("weight", T.DoubleType(), True),
        T.StructField("asset_name", T.StringType(), True),
    ]
)

FEATURE_CATALOG = T.StructType(
    [
        T.StructField("name", T.StringType(), True),
        T.StructField("description", T.StringType(), True),
        T.StructField("columns", T.ArrayType(T.StringType(), True), True),
    ]
)
