"""Removal of passages that repeat across documents, byte by byte.

A byte goes if it lies in a string of ``WINDOW`` bytes that also starts in a
document with a smaller id.  That is a question about suffixes: which ones tie
with another document's over that length?  Sorting all of them would take many
times the space of the texts, so it is done in steps.

* Whole copies of earlier documents go at once.

* Only suffixes at the positions of a difference cover are ranked first.  Any
  two places in any two texts are followed, within a period, by a sample at the same
  distance from both.  Where two suffixes tie over a whole window, those samples tie
  over the rest of it.  So a suffix without such a sample close behind it ties
  with nothing and is not sorted.
* The others are dealt into buckets, and each bucket is sorted on its own.

Suffixes are compared by hashes of the compared length, as only ties matter and
not the order.  A block of texts asks each bucket one question: its sorted hashes,
stored as differences.  The bucket answers with a bit for each.  Texts stay
where they are, in a table of blocks to which the answers are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlab.functions.shipping import ship_with_tasks
from barlab.llm.common import read_table, shared_path, stored
from barlab.sources.buckets import write_buckets

ship_with_tasks(__name__)

WINDOW = 50
# A difference cover: every distance modulo the period lies between two of its
# members.
PERIOD, COVER = 21, (3, 6, 7, 12, 14)
SAMPLE_BITS, WINDOW_BITS = 48, 64
BLOCK_BYTES = 1 << 23
NO_ID = 2**63 - 1
QUESTIONS = "block long, part int, n int, names binary, firsts binary, least long"
ANSWERS = "block long, part int, n int, bits binary"


def text_blocks(documents: DataFrame) -> DataFrame:
    """Documents put together in blocks of about ``BLOCK_BYTES``: ``block``,
    ``ids``, two hashes of each text, ``ends`` (where each text ends) and ``body``,
    all texts in UTF-8."""

    def join_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, rows, size = TaskContext.get().partitionId() << 32, [], 0

        def block() -> pd.DataFrame:
            ids, hashes, others, texts = zip(*rows)
            return pd.DataFrame({"block": [number], "ids": [ids], "hashes": [hashes + others], "ends": [np.cumsum([len(t) for t in texts])], "body": [b"".join(texts)]})

        for batch in batches:
            for row in batch.itertuples(index=False, name=None):
                rows.append(row)
                size += len(row[-1])
                if size >= BLOCK_BYTES:
                    yield block()
                    number, rows, size = number + 1, [], 0
        if rows:
            yield block()

    text = F.coalesce("text", F.lit(""))
    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.xxhash64(text).alias("hash"), F.xxhash64(F.lit(1), text).alias("other"), text.cast("binary").alias("text"))
    return rows.mapInPandas(join_texts, "block long, ids array<long>, hashes array<long>, ends array<long>, body binary")


class Groups(NamedTuple):
    """Equal names: ``order`` sorts the places, ``starts`` says where in it
    each of the distinct ``names`` begins."""

    order: np.ndarray
    starts: np.ndarray
    names: np.ndarray

    @classmethod
    def of(cls, names: np.ndarray) -> Groups:
        order = np.argsort(names)
        names = names[order]
        new = np.ones(len(names), dtype=bool)
        np.not_equal(names[1:], names[:-1], out=new[1:])
        starts = np.flatnonzero(new)
        return cls(order, starts, names[starts])

    def spread(self, values: np.ndarray) -> np.ndarray:
        """A value per distinct name, given to all of its places."""
        out = np.empty(len(self.order), dtype=values.dtype)
        out[self.order] = np.repeat(values, np.diff(np.append(self.starts, len(self.order))))
        return out


class Texts:
    """The suffixes of a block of texts, without those of ``copies``."""

    def __init__(self, ends: np.ndarray, body: bytes, copies: np.ndarray):
        self.ends, self.size = np.asarray(ends, dtype=np.int64), len(body)
        self.text = np.frombuffer(body + bytes(8), dtype=np.uint8)
        self.lengths = np.diff(self.ends, prepend=0)
        self.sampled = ~copies

    def fitting(self, wanted: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The places marked in ``wanted`` with at least ``length`` bytes left,
        and the document of each."""
        at = np.flatnonzero(wanted)
        document = np.repeat(np.arange(len(self.ends), dtype=np.int32), np.diff(np.searchsorted(at, self.ends), prepend=0))
        fits = at + length <= self.ends[document]
        return at[fits], document[fits]

    def names(self, at: np.ndarray, length: int, bits: int) -> np.ndarray:
        """A hash of the ``length`` bytes from every place in ``at`` on."""
        words = np.ndarray(len(self.text) - 7, dtype="<u8", buffer=self.text, strides=(1,))
        found = np.full(len(at), length, dtype=np.uint64)
        for i in [*range(0, length - 7, 8), length - 8]:
            found ^= words[at + i]
            found *= np.uint64(0x9E3779B97F4A7C15)
            found ^= found >> np.uint64(32)
        found *= np.uint64(0xD6E8FEB86659FD93)
        return (found ^ found >> np.uint64(32)) >> np.uint64(64 - bits)

    def samples(self) -> tuple[np.ndarray, np.ndarray, Groups]:
        """The places of the difference cover, their documents, and their
        suffixes in groups."""
        member = np.isin(np.arange(PERIOD), COVER)
        places = [np.resize(member, n) if sampled else np.zeros(n, dtype=bool) for n, sampled in zip(self.lengths, self.sampled)]
        at, document = self.fitting(np.concatenate(places), WINDOW - PERIOD + 1)
        return at, document, Groups.of(self.names(at, WINDOW - PERIOD + 1, SAMPLE_BITS))

    def windows(self, tied: np.ndarray) -> tuple[np.ndarray, np.ndarray, Groups]:
        """The same for the places followed by a ``tied`` sample."""
        count = np.zeros(self.size + PERIOD + 1, dtype=np.int32)
        count[tied + 1] = 1
        np.cumsum(count, out=count)
        at, document = self.fitting(count[PERIOD : PERIOD + self.size] > count[: self.size], WINDOW)
        return at, document, Groups.of(self.names(at, WINDOW, WINDOW_BITS))


def to_bytes(values: np.ndarray) -> bytes:
    """Unsigned integers in as few bytes each as the largest needs, all lowest
    bytes first, so that equal high bytes compress."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def from_bytes(data: bytes, n: int) -> np.ndarray:
    out = np.zeros((n, 8), dtype=np.uint8)
    planes = np.frombuffer(data, dtype=np.uint8).reshape(-1, n)
    out[:, : len(planes)] = planes.T
    return out.view("<u8")[:, 0]


def questions(block: int, names: np.ndarray, firsts: np.ndarray, bits: int, parts: int) -> pd.DataFrame:
    """A row for every bucket that some of a block's distinct names fall into."""
    bounds = np.array([(i << bits) // parts for i in range(parts)], dtype=np.uint64)
    cuts = np.append(np.searchsorted(names, bounds), len(names))
    rows = []
    for part in np.flatnonzero(np.diff(cuts)):
        inside = slice(cuts[part], cuts[part + 1])
        least = firsts[inside].min()
        rows.append((block, part, cuts[part + 1] - cuts[part], to_bytes(np.diff(names[inside], prepend=bounds[part])), to_bytes((firsts[inside] - least).astype(np.uint64)), least))
    return pd.DataFrame(rows, columns=["block", "part", "n", "names", "firsts", "least"])


def answered(asked: DataFrame, decide: Callable[[np.ndarray, np.ndarray, Groups], np.ndarray]) -> DataFrame:
    """Sort every bucket on its own and answer each block's question with a bit per name."""

    def sort_bucket(rows: pd.DataFrame) -> pd.DataFrame:
        names = np.concatenate([np.cumsum(from_bytes(b, n), dtype=np.uint64) for b, n in zip(rows["names"], rows["n"])])
        firsts = np.concatenate([from_bytes(b, n).astype(np.int64) + least for b, n, least in zip(rows["firsts"], rows["n"], rows["least"])])
        bits = decide(firsts, Groups.of(names))
        return rows[["block", "part", "n"]].assign(bits=[np.packbits(b).tobytes() for b in np.split(bits, np.cumsum(rows["n"])[:-1])])

    return stored(asked.groupBy("part").applyInPandas(sort_bucket, ANSWERS))


def in_several(flags: np.ndarray, groups: Groups) -> np.ndarray:
    """Names that several blocks ask about, or one for several documents."""
    if not len(flags):
        return flags.astype(bool)
    return groups.spread((np.diff(np.append(groups.starts, len(flags))) > 1) | np.maximum.reduceat(flags[groups.order], groups.starts).astype(bool))


def starts_earlier(firsts: np.ndarray, groups: Groups) -> np.ndarray:
    """Names for which another block has a document with a smaller id."""
    if not len(firsts):
        return firsts.astype(bool)
    return groups.spread(np.minimum.reduceat(firsts[groups.order], groups.starts)) < firsts


def lowest(values: np.ndarray, groups: Groups) -> np.ndarray:
    return np.minimum.reduceat(values[groups.order], groups.starts) if len(values) else values


def later(ids: np.ndarray, groups: Groups, earlier_elsewhere: np.ndarray) -> np.ndarray:
    """Whether a document with a smaller id has the same, in this block or,
    by the answers, in another one."""
    return groups.spread(earlier_elsewhere) | (groups.spread(lowest(ids, groups)) < ids)


class Block:
    """A row of the table of texts, with the answers given so far."""

    def __init__(self, row: tuple):
        self.number, self.ids, self.row = row.block, np.asarray(row.ids, dtype=np.int64), row
        self.hashed = [Groups.of(h) for h in np.split(np.asarray(row.hashes, dtype=np.int64).view(np.uint64), 2)]

    def bits(self, step: int) -> np.ndarray:
        """The answers of a step, in the order of the names asked about."""
        found = sorted((a["part"], a["n"], a["bits"]) for a in self.row.answers if a["step"] == step)
        return np.concatenate([np.unpackbits(np.frombuffer(b, dtype=np.uint8), count=n) for _, n, b in found] or [np.empty(0, np.uint8)]).astype(bool)

    def texts(self) -> Texts:
        """The texts, with whole copies of earlier ones marked: those for which
        both hashes say so."""
        answers = np.split(self.bits(0), [len(self.hashed[0].names)])
        copies = np.logical_and(*(later(self.ids, groups, a) for groups, a in zip(self.hashed, answers)))
        return Texts(self.row.ends, self.row.body, copies & (np.diff(self.row.ends, prepend=0) >= WINDOW))

    def windows(self) -> tuple[Texts, np.ndarray, np.ndarray, Groups]:
        texts = self.texts()
        at, _, groups = texts.samples()
        at, document, groups = texts.windows(at[groups.spread(self.bits(1))])
        return texts, at, self.ids[document], groups


def without_repeats(documents: DataFrame) -> DataFrame:
    """Remove every byte covered by a ``WINDOW``-byte string that also starts in
    a document with a smaller ``doc_id``.

    Returns ``doc_id``, ``n_bytes``, ``spans`` (start and end of every removed
    run) and ``kept``, the remaining bytes; a cut may fall inside a character.
    Strings are judged on the texts as given, and never reach across documents.  A null
    text counts as empty.  A row without an id comes after all others; rows with
    equal ids take nothing from each other.  A text shorter than a window stays.
    """
    spark = documents.sparkSession
    parts = (documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    blocks = write_buckets(text_blocks(documents), shared_path(spark, "texts"), ["block"], max(parts, int(spark.conf.get("spark.sql.shuffle.partitions"))))

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[Block]:
        return (Block(row) for batch in batches for row in batch.itertuples())

    def ask_copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in each(batches):
            for i, groups in enumerate(block.hashed):
                asked = questions(block.number, groups.names, lowest(block.ids, groups), 64, parts)
                yield asked.assign(part=asked["part"] + i * parts)

    def ask_samples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in each(batches):
            _, document, groups = block.texts().samples()
            several = lowest(document, groups) < -lowest(-document, groups)
            yield questions(block.number, groups.names, several.astype(np.int64), SAMPLE_BITS, parts)

    def ask_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in each(batches):
            _, _, ids, groups = block.windows()
            yield questions(block.number, groups.names, lowest(ids, groups), WINDOW_BITS, parts)

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in each(batches):
            texts, at, ids, groups = block.windows()
            repeated = at[later(ids, groups, block.bits(2))]
            depth = np.zeros(texts.size + 1, dtype=np.int32)
            depth[repeated] += 1
            depth[repeated + WINDOW] -= 1
            gone = np.cumsum(depth, out=depth)[:-1] > 0
            found = []
            for doc_id, n, end, sampled in zip(block.ids, texts.lengths, texts.ends, texts.sampled):
                out = gone[end - n : end] if sampled else np.ones(n, dtype=bool)
                edges = np.flatnonzero(np.diff(out, prepend=False, append=False)).reshape(-1, 2)
                found.append((doc_id, n, [{"start": a, "end": b} for a, b in edges.tolist()], texts.text[end - n : end][~out].tobytes()))
            yield pd.DataFrame(found, columns=["doc_id", "n_bytes", "spans", "kept"])

    def joined(*steps: DataFrame) -> DataFrame:
        answers = [a.select("block", F.struct(F.lit(i).alias("step"), "part", "n", "bits").alias("answer")) for i, a in enumerate(steps)]
        gathered = reduce(DataFrame.union, answers).groupBy("block").agg(F.collect_list("answer").alias("answers"))
        return blocks.join(gathered.hint("shuffle_hash"), "block")

    copies = answered(blocks.select("block", "ids", "hashes").mapInPandas(ask_copies, QUESTIONS), starts_earlier)
    samples = answered(joined(copies).mapInPandas(ask_samples, QUESTIONS), in_several)
    windows = answered(joined(copies, samples).mapInPandas(ask_windows, QUESTIONS), starts_earlier)
    found = joined(copies, samples, windows).mapInPandas(remove, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")
    return found.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each of the folder's documents without passages of
    earlier ones: counts, and a digest of the remaining bytes."""
    found = without_repeats(read_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
