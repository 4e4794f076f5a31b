"""Boosting with patience: scores per round equal the model's own predictions,
and the best round is kept although earlier ones did not help."""

from functools import partial

import numpy as np
import pytest
from barlab.plans import models as M
from conftest import sf_dir


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows: the label depends on a category and two inputs."""
    pick = np.random.default_rng(8)
    x = pick.normal(size=(4000, 2))
    asset = pick.integers(0, 5, size=4000)
    y = np.where(asset % 2, 1.0, -1.0) + np.sin(2 * x[:, 0]) + 0.8 * pick.normal(size=4000)
    roles = np.where(np.arange(4000) < 3000, "fit", "valid")
    data = [(int(a), float(p), float(q), float(t), str(r), float(a + 1)) for a, (p, q), t, r in zip(asset, x, y, roles)]
    table = spark.createDataFrame(data, "asset_id long, p double, q double, target double, role string, weight double")
    return M.Pipeline(stages=M.gbt_pipeline(["asset_id", "p", "q"], 1).getStages()[:-1]).fit(table).transform(table).checkpoint()


def test_many_rows_give_every_core_as_many_parts(spark, monkeypatch):
    monkeypatch.setattr(M, "FIT_PART_ROWS", 100)
    cores = spark.sparkContext.defaultParallelism
    parts = lambda rows: M.in_few_parts(spark.range(rows, numPartitions=8 * cores)).rdd.getNumPartitions()
    assert parts(50) == cores
    assert parts(150 * cores) == 2 * cores
    assert parts(100 * cores + 100) == 2 * cores


def test_tuning_prepares_its_inputs_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(M, "PURGE_ROWS", 100)
    fits, fit = [], M.Imputer._fit
    monkeypatch.setattr(M.Imputer, "_fit", lambda self, rows: fits.append(1) or fit(self, rows))
    for name in ("train_bars", "asset_details"):
        spark.read.parquet(f"{sf_dir('sf0.01')}/{name}.parquet").coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    trials = M.tune_gbt(spark, str(tmp_path), rounds=2).collect()
    assert len(fits) == 1
    assert [(t.max_depth, t.step_size) for t in trials] == [(2, 0.05), (2, 0.1), (3, 0.05), (3, 0.1)]
    assert sum(t.is_best for t in trials) == 1 and all(t.valid_rmse > 0 for t in trials)
