"""Exact indicator states at the start of every chunk.

A smoothed value follows ``s[k] = a[k] * s[k-1] + b[k]``, so all rows of a
bucket (a UTC day) together act on it as one such step.  Assets that fill more
than one chunk are reduced to a step per bucket, those steps are followed in
order per asset, in a table with a row per asset and day, and every chunk
looks up the states at its first row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlab.functions.shipping import ship_with_tasks
from barlab.operators import series as S
from barlab.operators.recursive import ROW, input_columns, series_arrays, state_names

ship_with_tasks(__name__)


def bucket_steps(frame: DataFrame, specs, layout: S.SeriesLayout, before_frame: DataFrame | None) -> DataFrame:
    """Per (key, bucket) of the long assets: the frame's ``row`` it starts at and
    for every state the step of that row and the joint step of the others."""
    key, order = layout.key, layout.order
    inputs = input_columns(specs)
    rows, _ = S.chunk_rows(frame.select(key, order, *inputs), before=1, layout=layout, long_only=True)
    if before_frame is None:
        rows = rows.withColumn(ROW, F.lit(0).cast("long"))
    else:
        rows = rows.join(before_frame.select(key, ROW), key, "left").fillna(0, [ROW])

    rows = rows.select(key, S.PART, order, *inputs, S.IDX, S.CTX, ROW)
    row_index, context, seconds = S.IDX, S.CTX, layout.bucket_seconds

    def reduce(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="mergesort").reset_index(drop=True)
        index = pdf[row_index].to_numpy()
        steps = [step for s in specs for step in s.steps(series_arrays(pdf, specs), index + pdf[ROW].to_numpy())]
        bucket = pdf[order].to_numpy() // seconds
        edges = np.flatnonzero(np.diff(bucket, prepend=bucket[0] - 1)).tolist() + [len(pdf)]
        out = []
        for lo, hi in zip(edges, edges[1:]):
            if pdf[context].iloc[lo]:
                continue
            joint = []
            for factor, term in steps:
                # What is left of each row's term after the rows that follow it.
                left = np.cumprod(np.append(1.0, factor[lo + 1 : hi][::-1]))[::-1]
                joint.append((factor[lo], term[lo], left[0], float(left[1:] @ term[lo + 1 : hi])))
            out.append((pdf[key].iloc[0], index[lo], *map(list, zip(*joint))))
        return pd.DataFrame(out, columns=[key, "row", "factor", "term", "rest_factor", "rest_term"])

    kinds = "row long, factor array<double>, term array<double>, rest_factor array<double>, rest_term array<double>"
    return rows.groupBy(key, S.PART).applyInPandas(reduce, f"{key} {frame.schema[key].dataType.simpleString()}, {kinds}")


def chunk_starts(frame: DataFrame, specs, before: int, after: int = 0, layout: S.SeriesLayout = S.DEFAULT_LAYOUT, initial: DataFrame | None = None) -> DataFrame | None:
    """For the chunks that ``series.chunk_rows`` cuts with the same arguments:
    key, ``PART``, the number of the first row in its asset (``ROW``) and all
    ``states`` after that row.  Chunks that start at an asset's first row have
    no entry.

    ``initial`` has the key, ``ROW`` and ``states`` of assets whose first row in
    ``frame`` continues an earlier series.  Rows are counted first: if every
    asset fits into one chunk, there is nothing to compute."""
    specs = [s for s in specs if s.states]
    if not specs:
        return None
    key, width = layout.key, len(state_names(specs))
    longest = frame.groupBy(key).count().agg(F.max("count")).first()[0] or 0
    if longest <= layout.chunk_rows:
        return None if initial is None else initial.select(key, F.lit(0).cast("long").alias(S.PART), ROW, "states")
    steps = bucket_steps(frame, specs, layout, initial)
    if initial is None:
        steps = steps.withColumns({ROW: F.lit(None).cast("long"), "states": F.lit(None).cast("array<double>")})
    else:
        steps = steps.join(initial.select(key, ROW, "states"), key, "left")

    def follow(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("row")
        state, out = np.zeros(width), []
        known, skipped = pdf["states"].iloc[0], pdf[ROW].iloc[0]
        for i, step in enumerate(pdf.itertuples()):
            state = np.array(known) if i == 0 and known is not None else np.array(step.factor) * state + step.term
            out.append((getattr(step, key), step.row, step.row + (0 if known is None else int(skipped)), state.tolist()))
            state = np.array(step.rest_factor) * state + step.rest_term
        return pd.DataFrame(out[1:], columns=[key, "row", ROW, "states"])

    kind = frame.schema[key].dataType.simpleString()
    found = steps.groupBy(key).applyInPandas(follow, f"{key} {kind}, row long, {ROW} long, states array<double>")
    if initial is not None:
        found = found.unionByName(initial.select(key, F.lit(0).cast("long").alias("row"), ROW, "states"))
    return S.first_rows(frame, before, after, layout).join(found, [key, "row"]).select(key, S.PART, ROW, "states")
