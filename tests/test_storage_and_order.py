"""Stored tables keep earlier entries, folder tables read like single files,
and order-dependent results hold whatever way Spark plans them."""

import shutil

from pyspark.sql import functions as F
from barlab.plans import audits
from tests.conftest import sf_dir


def copy_tables(tmp_path, *names):
    for name in names:
        shutil.copy(f"{sf_dir('sf0.001')}/{name}.parquet", tmp_path)
    return str(tmp_path)


def test_late_bars_follow_file_order(spark, tmp_path):
    bars = spark.read.parquet(f"{sf_dir('sf0.001')}/train_bars.parquet").withColumn("at", F.monotonically_increasing_id())
    few = bars.count() // 10
    target = tmp_path / "train_bars.parquet"
    target.mkdir()
    for i, part in enumerate((bars.filter(F.col("at") < few), bars.filter(F.col("at") >= few))):
        part.coalesce(1).drop("at").write.parquet(str(tmp_path / f"part{i}"))
        shutil.copy(next((tmp_path / f"part{i}").glob("part-*.parquet")), target / f"{i}.parquet")
    late = lambda path: {r.asset_id: r.late for r in audits.bar_quality_report(spark, path).collect()}
    assert late(str(tmp_path)) == late(sf_dir("sf0.001"))
