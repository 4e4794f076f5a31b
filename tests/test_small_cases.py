"""Operators on small frames built here, with hand-worked expected values and
odd rows (NULLs, flat bars, gaps)."""

import math

import pytest

from barlab.functions import columns as C
from barlab.operators import cross_section as X
from barlab.operators import stats
from barlab.operators.series import SeriesLayout, chunk_rows, finish
from barlab.operators import windows as Wn

CLOSES = [10, 11, 10, 12, 13, 12, 14, 15]


def series(spark, values, asset=1):
    return spark.createDataFrame([(asset, 60 * i, float(v)) for i, v in enumerate(values)], "asset_id long, ts long, close double")


def r6(v):
    return None if v is None else round(v, 6)


@pytest.mark.parametrize("chunk", [1000, 3])
def test_windows_example(spark, chunk):
    rows, w = chunk_rows(series(spark, CLOSES), before=3, after=1, layout=SeriesLayout(chunk_rows=chunk))
    rows = rows.withColumns(
        {
            "ma": Wn.moving_average("close", 3, w),
            "strict": Wn.rolling_mean_strict("close", 3, w),
            "partial": Wn.rolling_mean_partial("close", 3, w),
            "centred": Wn.centered_mean("close", 3, w),
            "std": Wn.moving_std("close", 3, w),
            "lr": Wn.log_return("close", 1, w),
        }
    )
    rows = rows.withColumn("rv", Wn.realized_volatility("lr", 3, w))
    out = finish(rows).orderBy("ts").collect()
    assert [r6(r.ma) for r in out] == [3.333333, 7, 10.333333, 11, 11.666667, 12.333333, 13, 13.666667]
    assert [r6(r.strict) for r in out] == [None, None, 10.333333, 11, 11.666667, 12.333333, 13, 13.666667]
    assert [r6(r.partial) for r in out] == [10, 10.5, 10.333333, 11, 11.666667, 12.333333, 13, 13.666667]
    assert [r6(r.centred) for r in out] == [7, 10.333333, 11, 11.666667, 12.333333, 13, 13.666667, 9.666667]
    assert [r6(r.std) for r in out] == [None, 0.707107, 0.57735, 1, 1.527525, 0.57735, 1, 1.527525]
    assert [r6(r.rv) for r in out] == [None, None, None, 0.115944, 0.114644, 0.107973, 0.097733, 0.096787]
    assert [r._idx for r in out] == list(range(8))


def test_candle_functions(spark):
    # made-up bars for the test: a normal one, a flat one, one with a NULL
    df = spark.createDataFrame(
        [(10.0, 14.0, 8.0, 12.0), (10.0, 10.0, 10.0, 10.0), (10.0, None, 8.0, 12.0)], "open double, high double, low double, close double"
    )
    out = df.select(
        C.upper_shadow().alias("u"), C.lower_shadow().alias("l"), C.high_low_div().alias("hl"),
        C.open_close_div().alias("oc"), C.hlco_ratio().alias("r"),
    ).collect()
    assert [r6(x) for x in out[0]] == [2, 2, 1.75, 0.833333, -0.333333]
    assert out[1].r is None
    assert out[2].u is None and out[2].r is None


def test_rank_and_market_return(spark):
    df = spark.createDataFrame(
        [(1, 0, 5.0, 0.1, 1.0), (2, 0, 7.0, None, 2.0), (3, 0, 7.0, -0.2, 1.0), (4, 0, None, None, None), (5, 0, 9.0, None, None)],
        "asset_id long, ts long, x double, r double, weight double",
    )
    out = df.select("asset_id", X.average_rank("x").alias("rk"), X.market_return("r").alias("m")).orderBy("asset_id").collect()
    assert [r.rk for r in out] == [1.0, 2.5, 2.5, None, 4.0]
    assert all(r6(r.m) == -0.025 for r in out)


def test_weighted_corr_example(spark):
    df = spark.createDataFrame([(1.0, 1.0, 1.0), (2.0, 3.0, 2.0), (3.0, 2.0, 3.0), (4.0, 5.0, 4.0), (None, 1.0, 1.0)], "a double, b double, w double")
    row = stats.weighted_corr_value(df, "a", "b", "w").first()
    assert row.n == 4 and r6(row.wcorr) == 0.807207
    p = df.agg(stats.pearson("a", "b").alias("p")).first().p
    assert r6(p) == 0.831522
    const = spark.createDataFrame([(1.0, 2.0, 1.0), (1.0, 3.0, 1.0)], "a double, b double, w double")
    assert stats.weighted_corr_value(const, "a", "b", "w").first().wcorr is None
