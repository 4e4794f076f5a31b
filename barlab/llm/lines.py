"""Removal of lines that nearly repeat an earlier line of the corpus.

Two lines match if the Jaccard similarity of their word sets is at least 0.8.
All matches are found by an exact set-similarity join.  A line's words are put
in order of rarity; two matching lines must then share one of their first few
words, their sizes must be close, and enough words must follow the shared one.
Nor may 128-bit sketches of their word sets differ in more bits than the sets can
differ in words.  Lines that pass these filters are compared again by their words, and
the later line of every match goes.

Equal word sets are reduced to their first line beforehand.  A line goes if it
matches any earlier one, so all joins are semi joins: they stop at a line's first
match and never list the pairs of a large group of similar lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlab.functions.shipping import ship_with_tasks
from barlab.llm.common import free_shuffles, read_table, stored
from barlab.llm.words import Words, hashed_words, mixed

ship_with_tasks(__name__)

SIMILARITY = 0.8
# Hashed word counters.  They only order words, so words that share a counter
# cost some speed but no match.
COUNTERS = 1 << 18
# Small sides of joins are broadcast up to this many rows, at most 100 MB.
MOST_BROADCAST = 1_000_000
NO_ID = -(1 << 63)
# Words are joined in so many slices, one after the other.
SLICES = 4


def if_small(table: DataFrame, rows: int) -> DataFrame:
    """``table``, to be broadcast if its counted size allows."""
    return F.broadcast(table) if rows <= MOST_BROADCAST else table


def with_key(documents: DataFrame) -> DataFrame:
    """The whole row and its text, with ``doc`` and ``content`` to tell documents
    apart, also those without an id or sharing one.  Rows equal in both count as
    one document."""
    return documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), F.xxhash64("text").alias("content"), "text", F.struct("*").alias("row"))


def word_ranks(documents: DataFrame) -> np.ndarray:
    """The counters' order by how often their words occur in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for words in hashed_words(batch["text"].to_pylist()):
                totals += np.bincount((words.hashes % COUNTERS).astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"slot": used.astype(np.int32), "n": totals[used]})

    totals = np.zeros(COUNTERS, dtype=np.int64)
    for slot, n in documents.select("text").mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n")).collect():
        totals[slot] = n
    ranks = np.empty(COUNTERS, dtype=np.int64)
    ranks[np.argsort(totals, kind="stable")] = np.arange(COUNTERS)
    return ranks


def line_sets(words: Words, ranks: np.ndarray, similarity: float) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """The text of every line that has words, and the columns of ``word_sets``
    that describe the line."""
    new = (np.diff(words.line, prepend=-1) != 0) | (np.diff(words.text, prepend=-1) != 0)
    row = np.cumsum(new) - 1
    # Rarity first, then the rest of the hash: together they name a word.
    rarity = ranks[(words.hashes % COUNTERS).astype(np.int64)].astype(np.uint64) * np.uint64((1 << 64) // COUNTERS)
    order = np.argsort(rarity | (words.hashes // np.uint64(COUNTERS)))
    order = order[np.argsort(row[order].astype(np.min_scalar_type(row[-1])), kind="stable")]
    hashes, row = words.hashes[order], row[order]
    distinct = np.ones(len(row), dtype=bool)
    distinct[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    hashes, row = hashes[distinct], row[distinct]
    sizes = np.bincount(row)
    starts = np.cumsum(sizes) - sizes
    prefixes = sizes - np.ceil(similarity * sizes - 1e-9).astype(np.int64) + 1
    in_prefix = np.arange(len(row)) - starts[row] < prefixes[row]
    half, bit = hashes >> np.uint64(63), np.uint64(1) << ((hashes >> np.uint64(57)) & np.uint64(63))
    sketch = lambda wanted: pa.array(np.bitwise_xor.reduceat(np.where(half == wanted, bit, np.uint64(0)), starts).view(np.int64))
    return words.text[new], {
        "line": pa.array(words.line[new].astype(np.int32)),
        "key": pa.array(np.add.reduceat(mixed(hashes), starts).view(np.int64)),
        "other": pa.array(np.add.reduceat(mixed(~hashes), starts).view(np.int64)),
        "size": pa.array(sizes.astype(np.int32)),
        "left": sketch(0),
        "right": sketch(1),
        "prefix": pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(prefixes)).astype(np.int32)), pa.array(hashes[in_prefix].astype(np.uint32).view(np.int32))),
    }


def word_sets(documents: DataFrame, similarity: float) -> DataFrame:
    """Every line that has words: ``doc``, ``content``, ``line`` (from 0),
    ``key`` and ``other`` (two hashes of its word set), ``size``, ``left`` and ``right``
    (a sketch in which each word flips one bit) and ``prefix``, short hashes of its
    rarest words."""
    ranks = word_ranks(documents)

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch["text"].to_pylist()):
                if len(words.hashes):
                    text, columns = line_sets(words, ranks, similarity)
                    yield pa.RecordBatch.from_pydict({"doc": batch["doc"].take(pa.array(text)), "content": batch["content"].take(pa.array(text))} | columns)

    return with_key(documents).drop("row").mapInArrow(lines, "doc long, content long, line int, key long, other long, size int, left long, right long, prefix array<int>")


def numbered(first: DataFrame) -> DataFrame:
    """``id``, a number in the order of ``doc``, ``content`` and ``line``, so
    that the many rows made from a line can do without those."""
    place = ["doc", "content", "line"]
    return stored(first.repartitionByRange(*place).sortWithinPartitions(*place).withColumn("id", F.monotonically_increasing_id()))


def line_words(wanted: DataFrame, documents: DataFrame) -> DataFrame:
    """``id`` and the different ``words`` of the ``wanted`` lines (``id``, ``doc``,
    ``content``, ``line``), as 64-bit hashes."""
    wanted = stored(wanted.groupBy("doc", "content").agg(F.collect_list(F.struct("id", "line")).alias("lines")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, wanted in zip(batch["text"], batch["lines"]):
                lines = text.split("\n")
                rows += [(line["id"], list(set(lines[line["line"]].split()))) for line in wanted]
            yield pd.DataFrame(rows, columns=["id", "words"])

    holders = with_key(documents).drop("row").join(if_small(wanted, wanted.agg(F.sum(F.size("lines"))).first()[0] or 0), ["doc", "content"])
    found = holders.select("text", "lines").mapInPandas(cut, "id long, words array<string>")
    return stored(found.select("id", F.transform("words", lambda word: F.xxhash64(word)).alias("words")).dropDuplicates(["id"]))


def may_match(a: str, b: str, similarity: float) -> Column:
    """Filters for two lines that share a word: their sizes are close, enough
    words are left from there on in both, and their sketches are close."""
    size, other = F.col(f"{a}.size"), F.col(f"{b}.size")
    needed = F.ceil(similarity / (1 + similarity) * (size + other) - 1e-9)
    close = F.least(size, other) >= similarity * F.greatest(size, other) - 1e-9
    left = F.least(size - F.col(f"{a}.at"), other - F.col(f"{b}.at"))
    differing = sum(F.bit_count(F.col(f"{a}.{half}").bitwiseXOR(F.col(f"{b}.{half}"))) for half in ("left", "right"))
    return close & (left >= needed) & (differing <= size + other - 2 * needed)


def earlier_match(a: str, b: str, similarity: float) -> Column:
    """Whether ``a`` is an earlier line than ``b`` with a common word, and may match it."""
    return (F.col(f"{a}.word") == F.col(f"{b}.word")) & (F.col(f"{a}.id") < F.col(f"{b}.id")) & may_match(a, b, similarity)


def similar(a: str, b: str, similarity: float) -> Column:
    """Whether the ``words`` of two lines match."""
    common = F.size(F.array_intersect(f"{a}.words", f"{b}.words"))
    return common >= similarity * (F.size(f"{a}.words") + F.size(f"{b}.words") - common) - 1e-9


def possible_matches(postings: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame]:
    """The postings of lines that may match an earlier one, and those of the
    earlier ones.  Found for one slice of all words after the other, so that
    only that slice's postings take up disk."""
    later, earlier = [], []
    near = earlier_match("a", "b", similarity)
    for number in range(SLICES):
        part = postings.filter(F.pmod("word", F.lit(SLICES)) == number)
        later.append(stored(part.alias("b").join(part.alias("a"), near, "left_semi")))
        earlier.append(stored(part.alias("a").join(if_small(later[-1], later[-1].count()).alias("b"), near, "left_semi")))
        free_shuffles(postings.sparkSession)
    return reduce(DataFrame.union, later), reduce(DataFrame.union, earlier)


def repeated_lines(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc``, ``content`` and ``line`` of every line that matches an earlier
    one.  Lines are ordered by document id and position."""
    sets = stored(word_sets(documents, similarity))
    first = sets.groupBy("key", "other").agg(F.min(F.struct("doc", "content", "line")).alias("place"), *(F.first(c).alias(c) for c in ("size", "left", "right", "prefix")))
    first = numbered(first.select("place.*", "size", "left", "right", "prefix"))
    free_shuffles(documents.sparkSession)
    lines = first.select("id", "doc", "content", "line")

    # Columns in stored order, so that both sides of a join share one shuffle.
    later, earlier = possible_matches(first.select("size", "left", "right", "id", F.posexplode("prefix").alias("at", "word")), similarity)
    words = line_words(later.union(earlier).select("id").distinct().join(lines, "id"), documents)
    matches = earlier_match("a", "b", similarity) & similar("a", "b", similarity)
    matched = later.join(words, "id").alias("b").join(earlier.join(words, "id").alias("a"), matches, "left_semi").select("id").distinct()

    kept = lines.join(stored(matched), "id", "left_anti").select("doc", "content", "line")
    return sets.select("doc", "content", "line").join(kept, ["doc", "content", "line"], "left_anti")


def without_repeated_lines(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``row`` (the original one), ``text`` without the lines that match an
    earlier one, and ``removed``, their numbers from 0.

    Lines without words stay.  Null and empty texts stay as they are; a document
    whose lines all repeat earlier ones ends up empty.
    """
    lines = stored(repeated_lines(documents, similarity))
    removed = lines.groupBy("doc", "content").agg(F.array_sort(F.collect_set("line")).alias("removed"))

    @F.pandas_udf("string")
    def rest(texts: pd.Series, removed: pd.Series) -> pd.Series:
        out = []
        for text, numbers in zip(texts, removed):
            if numbers is not None and len(numbers):
                gone = set(numbers.tolist())
                text = "\n".join(line for number, line in enumerate(text.split("\n")) if number not in gone)
            out.append(text)
        return pd.Series(out, dtype=object)

    return with_key(documents).join(if_small(removed, lines.count()), ["doc", "content"], "left").select("row", rest("text", "removed").alias("text"), F.coalesce("removed", F.array().cast("array<int>")).alias("removed"))


def deduplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All of the folder's documents without repeated lines: ``doc_id``,
    ``text`` and the numbers of the lines ``removed``."""
    return without_repeated_lines(read_table(spark, folder, "documents")).select("row.doc_id", "text", "removed")
