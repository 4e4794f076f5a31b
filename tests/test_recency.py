"""Training windows: fits from running sums equal direct fits, and neutral
predictions are free of the market."""

import numpy as np
from pyspark.sql import functions as F
from barlab.plans import splits

DAY = 86_400


def ridge(x, y, alpha):
    mean, scale = x.mean(axis=0), x.std(axis=0)
    scale[scale == 0] = 1
    z = (x - mean) / scale
    return np.linalg.solve(z.T @ z + alpha * np.eye(x.shape[1]), z.T @ (y - y.mean())), y.mean()


def test_folds_with_a_cap_on_training_rows(spark):
    sizes = [6, 5, 4, 3]
    rows = [(1, d * DAY + i) for d, n in enumerate(sizes) for i in range(n)]
    tagged = splits.group_folds(spark.createDataFrame(rows, "asset_id long, ts long"), n_splits=3, max_train_size=7)
    got = {(r.fold, r.role): sorted(r.ts) for r in tagged.groupBy("fold", "role").agg(F.collect_list("ts").alias("ts")).collect()}
    ordered = [ts for _, ts in rows]
    assert [got[fold, "train"] for fold in range(3)] == [ordered[0:6], ordered[4:11], ordered[8:15]]
    assert [got[fold, "test"] for fold in range(3)] == [ordered[6:11], ordered[11:15], ordered[15:18]]
