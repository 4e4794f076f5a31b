"""Stupid-backoff language-model scores of documents under their own corpus.

Every word is scored by how often it follows its last words in all *other*
documents, backing off to shorter contexts at a factor of 0.4 each; a document
never vouches for itself.  Counts are over the whole corpus.

Spark deals out packed arrays, and NumPy counts, looks up and sums what is in
them.  Texts are put together in blocks, each of which lists its distinct n-grams
with their counts, packed into one row for every part of the count table that it
has any for.  Those parts, split by n-gram hash, add up what all blocks list and
return the totals, and the blocks look up each of their words in them.  A block
lists even the commonest n-gram once, so no part of the count table is much larger
than another.  The count table is made in slices, one after the other, so that only
one slice of the lists takes up disk.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlab.functions.shipping import ship_with_tasks
from barlab.llm.common import free_shuffles, read_table, shared_path, stored
from barlab.llm.repeats import from_bytes, to_bytes
from barlab.llm.words import hashed_words, mixed
from barlab.sources.buckets import write_buckets

ship_with_tasks(__name__)

ORDER = 3
BACKOFF = 0.4
BLOCK_BYTES = 8 << 20
SLICES = 4


class BlockGrams:
    """The n-grams of a block of texts.

    ``grams[k][i]`` is the hash of the k-gram that ends with word i, which counts
    if ``valid[k][i]``: word i has enough words before it in its document.  The one
    0-gram stands for any word, so its count is the number of words.
    """

    def __init__(self, texts: list[str | None], order: int):
        found = [(words.hashes, words.text) for words in hashed_words(texts)]
        hashes, self.doc = (np.concatenate(column) for column in zip(*found))
        self.sizes = np.bincount(self.doc, minlength=len(texts))
        n = len(hashes)
        place = np.arange(n) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        self.grams, self.valid = [np.zeros(n, dtype=np.uint64)], [np.ones(n, dtype=bool)]
        for k in range(1, order + 1):
            before = np.concatenate((self.grams[0][:1], self.grams[-1][:-1])) if k > 1 else self.grams[0]
            self.grams.append(mixed(before * np.uint64(0x9E3779B97F4A7C15) + hashes + np.uint64(k)))
            self.valid.append(place >= k - 1)

    def listed(self, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        """The distinct n-grams with hashes from ``low`` to below ``high``, and
        how often each occurs."""
        inside = [g[v & (g >= np.uint64(low)) & (g <= np.uint64(high - 1))] for g, v in zip(self.grams, self.valid)]
        return np.unique(np.concatenate(inside), return_counts=True)

    def looked_up(self, totals: np.ndarray) -> list[np.ndarray]:
        """For each k and word, how often its k-gram occurs in other documents,
        given the ``totals`` of the distinct n-grams in the order of their hashes."""
        _, inverse = np.unique(np.concatenate([g[v] for g, v in zip(self.grams, self.valid)]), return_inverse=True)
        others = []
        for v in self.valid:
            at, inverse = inverse[: v.sum()], inverse[v.sum() :]
            _, own, counts = np.unique(self.doc[v] << 32 | at, return_inverse=True, return_counts=True)
            other = np.zeros(len(v), dtype=np.int64)
            other[v] = totals[at] - counts[own]
            others.append(other)
        return others


def log_scores(grams: BlockGrams, totals: np.ndarray, order: int) -> np.ndarray:
    """Sum of the logarithms of each document's word scores.  A word that is in
    no other document scores as if seen once, backed off once more."""
    others = grams.looked_up(totals)
    score = BACKOFF**order / (others[0] + 1)
    for k in range(1, order + 1):
        context = others[0] if k == 1 else np.concatenate(([0], others[k - 1][:-1]))
        seen = others[k] > 0
        score[seen] = BACKOFF ** (order - k) * others[k][seen] / np.maximum(context, others[k])[seen]
    return np.bincount(grams.doc, weights=np.log(score), minlength=len(grams.sizes))


def text_blocks(documents: DataFrame) -> DataFrame:
    """Documents put together in blocks of about ``BLOCK_BYTES``: ``block``,
    ``ids`` and ``texts``."""

    def join_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for doc_id, text, length in batch.itertuples(index=False, name=None):
                ids.append(doc_id)
                texts.append(text)
                size += length
                if size >= BLOCK_BYTES:
                    yield pd.DataFrame({"block": [number], "ids": [ids], "texts": [texts]})
                    number, ids, texts, size = number + 1, [], [], 0
        if ids:
            yield pd.DataFrame({"block": [number], "ids": [ids], "texts": [texts]})

    rows = documents.select(F.col("doc_id").cast("string").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.withColumn("length", F.octet_length("text")).mapInPandas(join_texts, "block long, ids array<string>, texts array<string>")


def score_texts(documents: DataFrame, order: int = ORDER) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_score`` (natural logarithm, summed over
    the words) and ``mean_log_score`` (null without words).

    Words are separated by white space.  Null texts have no words; repeated
    rows are documents of their own, so copies vouch for each other.
    """
    spark = documents.sparkSession
    parts = SLICES * ((documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // (SLICES * BLOCK_BYTES) + 1)
    blocks = write_buckets(text_blocks(documents), shared_path(spark, "texts"), ["block"], max(parts, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    bounds = [(i << 64) // parts for i in range(parts + 1)]

    def listed(wanted: range):
        def lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for block, texts in zip(batch["block"], batch["texts"]):
                    keys, counts = BlockGrams(texts, order).listed(bounds[wanted[0]], bounds[wanted[-1] + 1])
                    cuts = np.append(np.searchsorted(keys, np.array([bounds[p] for p in wanted], dtype=np.uint64)), len(keys))
                    found = [(block, part, b - a, to_bytes(np.diff(keys[a:b], prepend=np.uint64(0))), to_bytes(counts[a:b])) for part, a, b in zip(wanted, cuts, cuts[1:]) if b > a]
                    yield pd.DataFrame(found, columns=["block", "part", "n", "grams", "counts"])

        return lists

    def added(part: pd.DataFrame) -> pd.DataFrame:
        keys = np.concatenate([np.cumsum(from_bytes(b, n), dtype=np.uint64) for b, n in zip(part["grams"], part["n"])])
        _, inverse = np.unique(keys, return_inverse=True)
        totals = np.bincount(inverse, weights=np.concatenate([from_bytes(b, n) for b, n in zip(part["counts"], part["n"])]))[inverse].astype(np.uint64)
        return part[["block", "part", "n"]].assign(totals=[to_bytes(t) for t in np.split(totals, np.cumsum(part["n"])[:-1])])

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, texts, counted in zip(batch["ids"], batch["texts"], batch["counted"]):
                grams = BlockGrams(texts, order)
                totals = [from_bytes(c["totals"], c["n"]).astype(np.int64) for c in sorted(counted if counted is not None else [], key=lambda c: c["part"])]
                yield pd.DataFrame({"doc_id": ids, "n_words": grams.sizes, "log_score": log_scores(grams, np.concatenate(totals), order) if totals else 0.0})

    counts = []
    for start in range(0, parts, parts // SLICES):
        lists = blocks.select("block", "texts").mapInPandas(listed(range(start, start + parts // SLICES)), "block long, part int, n int, grams binary, counts binary")
        counts.append(stored(lists.groupBy("part").applyInPandas(added, "block long, part int, n int, totals binary")))
        free_shuffles(spark)
    counted = reduce(DataFrame.union, counts).groupBy("block").agg(F.collect_list(F.struct("part", "n", "totals")).alias("counted"))
    scores = blocks.join(counted.hint("shuffle_hash"), "block", "left").select("ids", "texts", "counted").mapInPandas(scored, "doc_id string, n_words long, log_score double")
    return scores.select(F.col("doc_id").cast("long").alias("doc_id"), "n_words", "log_score", F.try_divide("log_score", "n_words").alias("mean_log_score"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all of the folder's documents."""
    return score_texts(read_table(spark, folder, "documents"))
