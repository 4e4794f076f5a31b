"""Physical-plan properties of the fused feature plan: no exchange to a
single partition, per-asset windows keyed by chunk, the minute cross-section
in one window, and column pruning at the scan."""

import re

from barlab.plans import feature_tables

from conftest import sf_dir


def test_all_features_plan(spark):
    df = feature_tables.all_features(spark, sf_dir("sf0.01"))
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert re.search(r"hashpartitioning\(asset_id#\d+L, _part#\d+L", plan)
    assert re.search(r"hashpartitioning\(ts#\d+L, \d+\)", plan)
    assert len(re.findall(r"Window \[", plan)) <= 8
    assert "ReadSchema: struct<ts:bigint,asset_id:bigint>" in plan
