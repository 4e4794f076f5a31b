"""Series whose chunks must run one after the other.

Where a value depends on the whole past in a way that can't be combined from
separate parts, each asset's chunks take turns: the first chunks of all assets run
together, then the second ones with the states that the first ones left, and so
on.  There are as many turns as the longest asset has chunks.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlab.functions.shipping import ship_with_tasks
from barlab.operators import series as S
from barlab.operators.recursive import TREND_SERIES, hilbert_trendline
from barlab.operators.series import SeriesLayout
from barlab.session import materialize

ship_with_tasks(__name__)

# Chunks hold prices only, and every turn is a job, so they are larger than others.
TURNS = SeriesLayout(chunk_rows=500_000)
SLICE_ROWS = 20_000


def trendline_in_slices(price: np.ndarray, before: np.ndarray | None = None, row: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """``hilbert_trendline`` with its working lists held for a slice at a time."""
    values = []
    for start in range(0, len(price), SLICE_ROWS):
        found, before = hilbert_trendline(price[start : start + SLICE_ROWS], before, row + start)
        values.append(found)
    return np.concatenate(values), before


def trendlines(prices: DataFrame, layout: SeriesLayout = TURNS) -> DataFrame:
    """``hilbert_trendline`` of ``close`` for every asset and time; missing
    prices give none for as long as the trendline looks back on them."""
    key, order = layout.key, layout.order
    rows, _ = S.chunk_rows(prices, before=0, layout=layout)
    rows = materialize(rows.select(key, order, "close", S.PART, S.IDX))
    turns = rows.select(key, S.PART).distinct().withColumn("turn", F.dense_rank().over(Window.partitionBy(key).orderBy(S.PART)))
    rows = materialize(rows.join(turns, [key, S.PART]))
    schema = f"{key} long, {order} long, hilbert_trendline double, state array<double>"

    row_index = S.IDX

    def run(chunk: pd.DataFrame, earlier: pd.DataFrame) -> pd.DataFrame:
        if chunk.empty:
            return pd.DataFrame({key: [], order: [], "hilbert_trendline": [], "state": pd.Series(dtype=object)})
        chunk = chunk.sort_values(order, kind="mergesort")
        before = np.asarray(earlier["state"].iloc[0]).reshape(TREND_SERIES, -1) if len(earlier) else None
        values, after = trendline_in_slices(chunk["close"].to_numpy(dtype=float, na_value=np.nan), before, int(chunk[row_index].iloc[0]))
        state = pd.Series([None] * (len(chunk) - 1) + [after.ravel().tolist()], index=chunk.index, dtype=object)
        return chunk[[key, order]].assign(hilbert_trendline=np.where(np.isfinite(values), values, np.nan), state=state)

    done = []
    states = prices.sparkSession.createDataFrame([], schema)
    for turn in range(1, max(1, rows.agg(F.max("turn")).first()[0] or 0) + 1):
        chunks = rows.filter(F.col("turn") == turn)
        done.append(materialize(chunks.groupBy(key).cogroup(states.groupBy(key)).applyInPandas(run, schema)))
        states = done[-1].filter("state IS NOT NULL")
    return reduce(DataFrame.union, done).drop("state")
