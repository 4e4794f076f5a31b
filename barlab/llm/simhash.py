"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority vote of the hashes of a text's
word shingles.  Fingerprints that differ in at most three bits are linked, and
links are followed to whole groups.

Pairs are found exactly and without comparing all of them.  Three differing
bits leave at least two of five bands untouched, so linked fingerprints share
one of ten keys made of two bands.  Within a key, a table of distances decides:
each fingerprint's Hamming distances to sixteen reference fingerprints are
computed once, and as no such distance can change by more than the number of
differing bits, a pair that is further apart in any column is discarded before
its bits are compared.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, islice, repeat
from operator import and_

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlab.functions.shipping import ship_with_tasks
from barlab.llm.common import read_table, stored
from barlab.llm.graph import connected_components

ship_with_tasks(__name__)

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
BANDS = [(0, 13), (13, 13), (26, 13), (39, 13), (52, 12)]
REFERENCES = [xxhash.xxh64_intdigest(str(i)) - (1 << 63) for i in range(16)]
TOGETHER = 1 << 17


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as a signed 64-bit integer; 0 without words.  Words are
    lower-cased in ASCII; texts shorter than a shingle hash as a whole."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(shingle_words)))) if n > 1 else iter([b" ".join(words)])
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    ones = np.zeros(64, dtype=np.int64)
    for size in [TOGETHER] * (n // TOGETHER) + [n % TOGETHER]:
        part = np.fromiter(islice(hashes, size), dtype="<u8", count=size)
        ones += np.unpackbits(part.view(np.uint8).reshape(size, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def simhashes(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return simhashes(text)


def linked_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs of distinct fingerprints with at most ``max_bits`` (up to 3)
    differing bits.

    ``prints`` has ``print`` and ``first`` (a number standing for it); returns
    ``a`` and ``b``, the numbers of each pair.  A fingerprint has at most
    43,744 others in reach, whatever the number of documents.
    """
    if not 0 <= max_bits <= len(BANDS) - 2:
        raise ValueError(f"max_bits must be from 0 to {len(BANDS) - 2}")
    distance = lambda i: F.bit_count(F.col("print").bitwiseXOR(F.lit(REFERENCES[i]))).cast("long")
    packed = [reduce(lambda x, i: x.bitwiseOR(F.shiftleft(distance(i), 8 * (i % 8))), range(k + 1, k + 8), distance(k)).alias(f"far{k // 8}") for k in (0, 8)]
    band = lambda b: F.shiftrightunsigned("print", b[0]).bitwiseAND(F.lit((1 << b[1]) - 1))
    keys = F.array(*(F.lit(i << 26).cast("long") + F.shiftleft(band(x), 13) + band(y) for i, (x, y) in enumerate(combinations(BANDS, 2))))
    table = prints.select("print", "first", *packed).select("*", F.explode(keys).alias("key"))
    a, b = table.alias("a"), table.alias("b")
    column = lambda side, i: F.shiftright(F.col(f"{side}.far{i // 8}"), 8 * (i % 8)).bitwiseAND(F.lit(127))
    near = reduce(and_, (F.abs(column("a", i) - column("b", i)) <= max_bits for i in range(16)))
    same = F.bit_count(F.col("a.print").bitwiseXOR(F.col("b.print"))) <= max_bits
    return a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.first") < F.col("b.first")) & near & same).select(F.col("a.first").alias("a"), F.col("b.first").alias("b"))


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The near-duplicate group of every document.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` that links reach from it.  Texts
    without words all have fingerprint zero and are linked like any others.
    A row without an id gets its group but is no group's representative.
    """
    prints = stored(documents.select(F.col("doc_id").cast("long").alias("doc_id"), fingerprint(F.col("text"), shingle_words).alias("print")))
    classes = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first")))
    found = connected_components(linked_pairs(classes.filter("first IS NOT NULL"), max_bits))
    classes = classes.join(found, classes["first"] == found["node"], "left").select("print", F.coalesce("component", "first").alias("component_id"))
    return prints.join(classes, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all of the folder's documents."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def keep_one_per_group(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near-duplicates of one with a smaller id,
    otherwise unchanged.  Rows without an id stay, as do all rows that share
    the id of a document that stays."""
    later = near_duplicate_groups(documents, shingle_words, max_bits).filter("doc_id > component_id").select("doc_id").distinct()
    return documents.join(later, "doc_id", "left_anti").select(*documents.columns)
