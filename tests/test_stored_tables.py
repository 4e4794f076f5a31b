"""Versioned and bucketed tables, and features refreshed from changed bars."""

import pytest
from pyspark.sql import functions as F

from barlab.operators.series import SeriesLayout
from barlab.plans import features
from barlab.sources import buckets


def test_bucketed_tables_join_without_a_shuffle(spark, tmp_path):
    path = str(tmp_path / "rows")
    left = buckets.write_buckets(spark.range(100).withColumn("x", F.col("id") * 2), path, ["id"], 8)
    right = buckets.read_buckets(spark, path, "id long, x long", ["id"], 8).withColumnRenamed("x", "y")
    joined = left.hint("merge").join(right, "id")
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.filter("x = y").count() == 100
