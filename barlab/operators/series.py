"""Per-asset ordered windows that scale past one task per asset.

A plain ``Window.partitionBy("asset_id").orderBy("ts")`` sorts each asset's
whole history inside one task.  With a handful of assets, one of which may
hold a third of all rows, that task is the whole job.  This module cuts each
asset's rows into chunks of about ``chunk_rows`` consecutive rows and gives
each chunk copies of the rows just before it (and, for the few centred or
forward-looking operators, just after it).  Windows and per-chunk kernels
then run per ``(asset, chunk)``; the copies are dropped afterwards.

How chunks are found without sorting an asset in one place:

1. ``layout`` counts rows per (asset, UTC day bucket): a small table whose
   size grows with the time span, not with the rows.
2. A running sum over that table gives each bucket's first row index, and a
   bucket belongs to chunk ``floor(first_index / chunk_rows)``.
3. Each row is joined to its bucket (the planner broadcasts the small table
   when its measured size allows) and exploded to its own chunk plus every
   chunk for which its bucket lies in the before- or after-context.
4. One shuffle by ``(asset, chunk)``; inside it the exact row index within
   the asset is the first bucket start plus the row number.

The row index ``_idx`` (0-based within the asset, in ``ts`` order) is kept
for later stages: warm-up rules ("NULL before row n") use it, and later
stages re-chunk from it without another layout pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

IDX = "_idx"
CHUNK = "_chunk"
PART = "_part"
LAST_CHUNK = "_last_chunk"
MAX_BUCKET = "_maxb"
CTX = "_ctx"
HELPERS = [IDX, CHUNK, LAST_CHUNK, MAX_BUCKET]


@dataclass(frozen=True)
class SeriesLayout:
    """How per-asset series are cut.  ``chunk_rows`` should be well above the
    largest context any stage asks for; small values are for tests.  Kernels hold a
    whole chunk with all its columns in memory, in every running task."""

    key: str = "asset_id"
    order: str = "ts"
    bucket_seconds: int = 86_400
    chunk_rows: int = 100_000


DEFAULT_LAYOUT = SeriesLayout()


def layout_table(df: DataFrame, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Rows per (key, bucket) with each bucket's first row index and chunk.

    The input must already be unique on (key, order).
    """
    k, L = layout.key, layout.chunk_rows
    counts = df.groupBy(k, F.floor(F.col(layout.order) / layout.bucket_seconds).cast("long").alias("_bucket")).agg(
        F.count(F.lit(1)).alias("_bn")
    )
    wk = Window.partitionBy(k).orderBy("_bucket")
    counts = counts.withColumn(
        "_bstart", F.coalesce(F.sum("_bn").over(wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("long")
    )
    counts = counts.withColumn(CHUNK, F.floor(F.col("_bstart") / L).cast("long"))
    wall = Window.partitionBy(k)
    return counts.withColumns(
        {LAST_CHUNK: F.max(CHUNK).over(wall), MAX_BUCKET: F.max("_bn").over(wall)}
    )


def _targets(first: Column, last: Column, chunk: Column, before: int, after: int, layout: SeriesLayout) -> Column:
    """Chunks a row range [first, last] must be copied to (own chunk included)."""
    L = layout.chunk_rows
    hi = chunk
    if before > 0:
        hi = F.least(F.col(LAST_CHUNK), F.greatest(chunk, F.floor((last + before) / L).cast("long")))
    lo = chunk
    if after > 0:
        reach = first - after - F.col(MAX_BUCKET) + 1
        lo = F.least(chunk, F.greatest(F.lit(0).cast("long"), F.ceil(reach / L).cast("long") - 1))
    return F.sequence(lo, hi)


def _chunk_window(layout: SeriesLayout):
    return Window.partitionBy(layout.key, PART).orderBy(layout.order)


def _bucket_targets(before: int, after: int, layout: SeriesLayout) -> Column:
    first = F.col("_bstart")
    return F.explode(_targets(first, first + F.col("_bn") - 1, F.col(CHUNK), before, after, layout))


def first_rows(df: DataFrame, before: int, after: int = 0, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Per (key, chunk) of ``chunk_rows``: the index of its first ``row``,
    context included."""
    parts = layout_table(df, layout).withColumn(PART, _bucket_targets(before, after, layout))
    return parts.groupBy(layout.key, PART).agg(F.min("_bstart").alias("row"))


def chunk_rows(df: DataFrame, before: int, after: int = 0, layout: SeriesLayout = DEFAULT_LAYOUT, long_only: bool = False):
    """Cut unique-key rows into chunks with context copies.  ``long_only``
    leaves out keys that fit into one chunk.

    Returns ``(frame, window)``: ``frame`` has every input column plus the
    helpers, ``_idx`` and the flag ``_ctx`` (True on context copies), and is
    meant to be used with ``window`` (partitioned by key and chunk, ordered by
    time).  Call ``finish`` to drop the copies.
    """
    k = layout.key
    buckets = layout_table(df, layout)
    if long_only:
        buckets = buckets.filter(F.col(LAST_CHUNK) > 0)
    rows = df.withColumn("_bucket", F.floor(F.col(layout.order) / layout.bucket_seconds).cast("long")).join(
        buckets, [k, "_bucket"], "inner"
    )
    rows = rows.withColumn(PART, _bucket_targets(before, after, layout))
    rows = rows.withColumn(CTX, F.col(PART) != F.col(CHUNK))
    w = _chunk_window(layout)
    rows = rows.withColumn(
        IDX,
        (F.min("_bstart").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)) + F.row_number().over(w) - 1).cast(
            "long"
        ),
    ).drop("_bucket", "_bstart", "_bn")
    return rows, w


def rechunk_rows(df: DataFrame, before: int, after: int = 0, layout: SeriesLayout = DEFAULT_LAYOUT):
    """Like ``chunk_rows`` for rows that already carry ``_idx`` and the chunk
    helpers from an earlier stage: no layout pass, one shuffle."""
    rows = df.withColumn(PART, F.explode(_targets(F.col(IDX), F.col(IDX), F.col(CHUNK), before, after, layout)))
    rows = rows.withColumn(CTX, F.col(PART) != F.col(CHUNK))
    return rows, _chunk_window(layout)


def finish(df: DataFrame, keep_helpers: bool = True) -> DataFrame:
    """Drop context copies (and, optionally, the chunk helpers)."""
    out = df.filter(~F.col(CTX)).drop(CTX, PART)
    if not keep_helpers:
        out = out.drop(*[c for c in HELPERS if c in out.columns])
    return out


def drop_helpers(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in HELPERS + [CTX, PART] if c in df.columns])


def with_row_index(df: DataFrame, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Add ``_idx``, the 0-based position of each row within its key in time
    order, computed chunk-wise (no context needed)."""
    rows, _ = chunk_rows(df, before=0, after=0, layout=layout)
    return finish(rows)
