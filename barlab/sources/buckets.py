"""Parquet tables dealt into buckets by a key.

Tables with the same keys and number of buckets join without a shuffle, and any
other side is shuffled to the buckets alone.  Spark keeps the layout in its
catalog only, so it is declared anew whenever such a folder is read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def write_buckets(df: DataFrame, path: str, keys: list[str], buckets: int) -> DataFrame:
    """Write ``df`` to ``path`` in buckets and read it back."""
    name = f"writing_{uuid.uuid4().hex}"
    df.write.format("parquet").bucketBy(buckets, *keys).option("path", path).option("compression", "zstd").saveAsTable(name)
    return _detached(df.sparkSession, name)


def read_buckets(spark: SparkSession, path: str, schema: str, keys: list[str], buckets: int) -> DataFrame:
    """Read a folder that ``write_buckets`` wrote with the same keys and number."""
    name = f"reading_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {name} ({schema}) USING parquet CLUSTERED BY ({', '.join(keys)}) INTO {buckets} BUCKETS LOCATION '{path}'")
    return _detached(spark, name)


def _detached(spark: SparkSession, name: str) -> DataFrame:
    """The table without its name in the catalog.  Its files stay, and the
    returned rows keep their layout."""
    rows = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return rows
