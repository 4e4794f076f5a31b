"""Best-fit packing of tokenized documents into training sequences.

Documents longer than a sequence are cut; all pieces are then placed by
best-fit decreasing: longest first, each into the fullest sequence that still
has room for it.  That order depends on the pieces' lengths alone, and there
are at most ``capacity`` different ones, so the plan is made exactly for the
whole corpus from one count per length.  Its size, too, depends on the capacity
and not on the number of documents.  Every piece then finds its place in the
plan by its length and its number among the pieces of that length.
"""

from __future__ import annotations

import unicodedata
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barlab.functions.shipping import ship_with_tasks
from barlab.llm.common import read_table, stored, tokenizer_file

ship_with_tasks(__name__)

TOKENIZER_FILE = "word_bpe_49k.json"
CAPACITY = 2048
END_OF_DOCUMENT = 0
REMEMBERED = 400_000
# How the tokenizer splits normalized text, and the last character for which
# its normalization is known to be plain lower case.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
LAST_LATIN = "ɏ"


def byte_letters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary:
    printable ones for themselves, the others, in order, from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class PieceIds(dict):
    """Token ids of lower-case Latin pieces, as little-endian unsigned 32-bit
    integers."""

    def __init__(self, tokenizer: Tokenizer):
        self.merge = tokenizer.model.tokenize
        self.letters = byte_letters()

    def __missing__(self, piece: str) -> bytes:
        letters = piece if piece.isalpha() and piece.isascii() else piece.encode().decode("latin-1").translate(self.letters)
        self[piece] = found = array("I", [token.id for token in self.merge(letters)]).tobytes()
        return found


class WordIds(dict):
    """Token ids of words without spaces.  Words of Latin letters go straight
    to the tokenizer's merges; anything else takes its full path."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.pieces = PieceIds(self.tokenizer)
        self.pieces_of = regex.compile(SPLIT_PATTERN).findall

    def __missing__(self, word: str) -> bytes:
        if word.isascii() or (max(word) <= LAST_LATIN and unicodedata.is_normalized("NFC", word)):
            word_ids = b"".join(map(self.pieces.__getitem__, self.pieces_of(word.lower())))
        else:
            word_ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = word_ids
        return word_ids

    def trim(self) -> None:
        """Forget everything once too much is remembered."""
        if len(self) > REMEMBERED:
            self.clear()
            self.pieces.clear()


def token_pieces(documents: DataFrame, definition: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize documents and cut those longer than ``capacity`` tokens.

    ``definition`` is a tokenizer in JSON.  Every document ends with token 0.
    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (binary).
    A null text counts as empty, so it is one piece of one token.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordIds(definition)
        end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = b"".join(map(known.__getitem__, (text or "").replace("\n", " ").split(" "))) + end
                rows += [(doc_id, i, i * capacity, len(ids[at : at + 4 * capacity]) // 4, ids[at : at + 4 * capacity]) for i, at in enumerate(range(0, len(ids), 4 * capacity))]
                known.trim()
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"]).astype({"doc_id": "Int64"})

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(cut, "doc_id long, piece int, start long, length long, ids binary")


class PackingPlan(NamedTuple):
    """Runs of equal pieces that fill equal sequences alike.

    Run i places the pieces of one length numbered from ``key[i] & (2**40 - 1)``
    on (``key[i] >> 40`` is the length): ``each[i]`` side by side, from
    ``offset[i]``, into every sequence from ``sequence[i]`` on.
    """

    key: np.ndarray
    sequence: np.ndarray
    each: np.ndarray
    offset: np.ndarray


class OpenSequences:
    """Open sequences by remaining capacity, in a segment tree that finds the
    smallest sufficient one.  Sequences filled alike are kept as ranges."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.any = [False] * (2 * self.size)
        self.ranges: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _mark(self, room: int) -> None:
        node = room + self.size
        self.any[node] = bool(self.ranges[room])
        while node > 1:
            node //= 2
            self.any[node] = self.any[2 * node] or self.any[2 * node + 1]

    def add(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.ranges[room].append((first, count))
            self._mark(room)

    def take(self, room: int) -> tuple[int, int]:
        found = self.ranges[room].pop()
        self._mark(room)
        return found

    def tightest(self, length: int) -> int | None:
        """The smallest remaining capacity of at least ``length``."""
        node = length + self.size
        while not self.any[node]:
            while node & 1:
                node //= 2
            if node < 2:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if self.any[2 * node] else 2 * node + 1
        return node - self.size


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> PackingPlan:
    """Place ``counts[n]`` pieces of every length n.  Equal pieces are placed
    in one step, which leaves each where it would go on its own."""
    sequences, runs, following = OpenSequences(capacity), [], 0
    for length in sorted(counts, reverse=True):
        number, left = 0, counts[length]
        while left:
            room = sequences.tightest(length)
            if room is None:
                room, needed = capacity, -(-left // (capacity // length))
                sequences.add(room, following, needed)
                following += needed
            first, count = sequences.take(room)
            each = min(room // length, left)
            used = min(count, left // each)
            runs.append((length << 40 | number, first, each, capacity - room))
            sequences.add(room, first + used, count - used)
            sequences.add(room - each * length, first, used)
            number, left = number + used * each, left - used * each
    return PackingPlan(*(np.array(c, dtype=np.int64) for c in zip(*sorted(runs)))) if runs else PackingPlan(*[np.empty(0, np.int64)] * 4)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` in it.

    ``pieces`` has a ``length`` from 1 to ``capacity`` and should be a stored
    table, as it is read twice.  Repeated rows are packed like any others.
    Pieces of one length are numbered in as many parts as there are shuffle
    partitions, so a length that most pieces share is spread out too.
    """
    parts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = pieces.columns
    dealt = pieces.select(F.struct(*columns).alias("row"), F.col("length").alias("size")).withColumn("part", F.pmod(F.xxhash64("row"), F.lit(parts)))
    tally = stored(dealt.groupBy("size", "part").count())
    plan = best_fit_decreasing({r["size"]: r["n"] for r in tally.groupBy("size").agg(F.sum("count").alias("n")).collect()}, capacity)
    before = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = tally.select("size", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    number = F.row_number().over(Window.partitionBy("size", "part").orderBy("row")) - 1

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, number: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(plan.key, size.to_numpy() << 40 | number.to_numpy(), side="right") - 1
        sequence, at = np.divmod(number.to_numpy() - (plan.key[run] & ((1 << 40) - 1)), plan.each[run])
        return pd.DataFrame({"sequence_id": plan.sequence[run] + sequence, "offset": plan.offset[run] + at * size.to_numpy()})

    numbered = dealt.withColumn("number", number).join(starts, ["size", "part"])
    return numbered.select("row.*", place("size", F.col("first") + F.col("number")).alias("place")).select(*columns, "place.sequence_id", "place.offset")


def pack_table(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize, cut and pack documents.

    Returns ``doc_id``, ``piece``, ``start`` (tokens of the document before the
    piece), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.
    """
    definition = "\n".join(r.value for r in documents.sparkSession.read.text(tokenizer_path).collect())
    pieces = token_pieces(documents, definition, capacity)
    return pack(stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))), capacity)


def pack_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Pack all of the folder's documents into sequences of 2,048 tokens."""
    return pack_table(read_table(spark, folder, "documents"), tokenizer_file(TOKENIZER_FILE, tokenizers))
