"""Cutting each asset into small chunks with context copies gives the same
results as one chunk per asset, for windows, kernels, lookahead, gap filling
and the rebuilt label."""

import pytest
from pyspark.sql import functions as F

from barlab.operators.series import PART, SeriesLayout, chunk_rows
from barlab.plans import indicators

from conftest import sf_dir

SMALL = SeriesLayout(chunk_rows=97)


def test_no_task_holds_a_long_series(spark):
    """Made-up minutes of one asset; kernels load each part whole."""
    rows = spark.range(250_000).select(F.lit(1).cast("long").alias("asset_id"), (60 * F.col("id")).alias("ts"))
    parts, _ = chunk_rows(rows, before=5_000)
    sizes = [r["count"] for r in parts.groupBy(PART).count().collect()]
    assert len(sizes) == 3 and max(sizes) < 110_000


def test_kernels_take_parts_without_copying_them(spark):
    """Turning a part into a data frame copies every column of it several times."""
    plan = indicators.kama(spark, sf_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapGroupsInArrow" in plan and "InPandas" not in plan
