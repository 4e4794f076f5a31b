"""Byte-level byte-pair encoding and decoding with published merge ranks.

Texts are split into pieces by a pattern; each piece starts as bytes, and the
adjacent pair whose concatenation has the lowest rank, the leftmost of equals,
is merged until no pair is in the vocabulary.  A segment tree over the byte
positions keeps the leftmost lowest-ranked pair at its root, so a merge costs
a few logarithmic point updates of the live neighbours even in a piece of a
million bytes.  Many short pieces of similar length are merged at once, one tree
per matrix row, and pieces already encoded are remembered.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlab.functions.shipping import ship_with_tasks
from barlab.llm.common import read_table, tokenizer_file

ship_with_tasks(__name__)

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters split before their pieces are encoded together, pieces merged
# together, and bytes of words and pieces remembered, each with so many bytes of
# its own: these bound a task's memory.
TEXT_CHARS, TOGETHER, REMEMBERED, ENTRY = 1_000_000, 4_000, 100_000_000, 200
# Pieces of more bytes than this are merged one by one.
LONG = 256
NO_PAIR = np.iinfo(np.int64).max


class Vocabulary(NamedTuple):
    """``tokens[i]`` is token i's bytes; ``pairs`` holds every mergeable pair
    as ``left << 32 | right`` in ascending order, ``merged`` its result."""

    tokens: list[bytes]
    pairs: np.ndarray
    merged: np.ndarray


def read_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Read a rank file: a line holds a token in base64 and its rank."""
    lines = [r.value.split() for r in spark.read.text(path).collect() if r.value.strip()]
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    pairs = sorted((ranks[t[:i]] << 32 | ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks)
    return Vocabulary(tokens, np.array([p for p, _ in pairs], dtype=np.int64), np.array([r for _, r in pairs], dtype=np.int64))


def pair_ranks(vocabulary: Vocabulary, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Rank of each pair's concatenation, or ``NO_PAIR``; a right side of -1
    means that there is no neighbour."""
    wanted = left << 32 | right
    at = np.minimum(np.searchsorted(vocabulary.pairs, wanted), len(vocabulary.pairs) - 1)
    return np.where((right >= 0) & (left >= 0) & (vocabulary.pairs[at] == wanted), vocabulary.merged[at], NO_PAIR)


def merge_pieces(pieces: list[bytes], width: int, byte_ids: np.ndarray, vocabulary: Vocabulary) -> list[bytes]:
    """Token ids of pieces of at most ``width`` bytes, a power of two.

    Each piece has a row in every matrix, which are kept flat.  Column ``width``
    of the token matrix is a border that pairs with nothing.  Tree nodes hold
    ``rank * width + position``, so the smallest is also the leftmost.
    """
    n, span = len(pieces), width + 1
    sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=n)
    tokens = np.full((n, span), -1, dtype=np.int64)
    tokens[:, :width][np.arange(width) < sizes[:, None]] = byte_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
    after = np.tile(np.minimum(np.arange(1, span + 1), width), n)
    before = np.tile(np.concatenate(([width], np.arange(width))), n)
    tree = np.full((n, 2 * width), NO_PAIR)
    ranks = pair_ranks(vocabulary, tokens[:, :-1], tokens[:, 1:])
    np.copyto(tree[:, width:], ranks * width + np.arange(width), where=ranks != NO_PAIR)
    level = width
    while level > 1:
        np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2], out=tree[:, level // 2 : level])
        level //= 2
    tokens, tree = tokens.ravel(), tree.ravel()

    def update(roots: np.ndarray, at: np.ndarray, ranks: np.ndarray) -> None:
        """Give positions a new pair rank.  ``roots`` are the trees' offsets."""
        node = at + width
        tree[roots + node] = np.where(ranks == NO_PAIR, NO_PAIR, ranks * width + at)
        for _ in range(width.bit_length() - 1):
            node >>= 1
            left = roots + 2 * node
            tree[roots + node] = np.minimum(tree[left], tree[left + 1])

    rows = np.flatnonzero(tree[1 :: 2 * width] != NO_PAIR)
    while len(rows):
        roots, base = rows * (2 * width), rows * span
        merged, at = np.divmod(tree[roots + 1], width)
        here = base + at
        gone, previous = after[here], before[here]
        following = after[base + gone]
        tokens[here], tokens[base + gone] = merged, -1
        after[here], before[base + following] = following, at
        update(roots, gone, np.full(len(rows), NO_PAIR))
        update(roots, at, pair_ranks(vocabulary, merged, tokens[base + following]))
        inner = np.flatnonzero(previous < width)
        left = previous[inner]
        update(roots[inner], left, pair_ranks(vocabulary, tokens[base[inner] + left], merged[inner]))
        rows = rows[tree[roots + 1] != NO_PAIR]
    tokens = tokens.reshape(n, span)
    live = tokens >= 0
    ids, ends = tokens[live].astype("<u4").tobytes(), (4 * np.cumsum(live.sum(axis=1))).tolist()
    return [ids[start:end] for start, end in zip([0, *ends], ends)]


def merge_long_piece(piece: bytes, byte_ids: np.ndarray, pairs: dict[int, int]) -> bytes:
    """Token ids of one piece, with the same tree as ``merge_pieces``."""
    width = 1 << (len(piece) - 1).bit_length()
    none = 1 << 62
    tokens = byte_ids[np.frombuffer(piece, dtype=np.uint8)].tolist() + [-1]
    border = len(piece)
    after, before = list(range(1, border + 2)), [border, *range(border)]
    key = lambda left, right, at: pairs[pair] * width + at if right >= 0 <= left and (pair := left << 32 | right) in pairs else none
    tree = [none] * width + [key(tokens[i], tokens[i + 1], i) for i in range(border)] + [none] * (width - border)
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    while tree[1] != none:
        merged, at = divmod(tree[1], width)
        gone, previous = after[at], before[at]
        following = after[gone]
        tokens[at], tokens[gone] = merged, -1
        after[at], before[following] = following, at
        changed = [(gone, none), (at, key(merged, tokens[following], at))]
        if previous != border:
            changed.append((previous, key(tokens[previous], merged, previous)))
        for node, value in changed:
            node += width
            tree[node] = value
            while node > 1:
                node >>= 1
                low = min(tree[2 * node], tree[2 * node + 1])
                if tree[node] == low:
                    break
                tree[node] = low
    return np.array([t for t in tokens if t >= 0], dtype="<u4").tobytes()


class TextEncoder:
    """Encodes texts, remembering a bounded number of words and pieces.

    A single space between two other characters always begins a piece, so texts
    are cut there first, and only words not seen before are split by the
    pattern.
    """

    def __init__(self, vocabulary: Vocabulary, pattern: str):
        self.vocabulary = vocabulary
        self.whole = {token: rank for rank, token in enumerate(vocabulary.tokens) if token}
        self.byte_ids = np.array([self.whole[bytes([b])] for b in range(256)], dtype=np.int64)
        self.pairs: dict[int, int] = {}
        self.pieces_of = regex.compile(pattern).findall
        self.words_of = re.compile(r"(?<=\S) (?=\S)").split
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.held = 0

    def learn_pieces(self, pieces: set[str]) -> None:
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            raw = piece.encode("utf-8", "surrogatepass")
            if raw in self.whole:
                self.pieces[piece] = self.whole[raw].to_bytes(4, "little")
            elif len(raw) > LONG:
                self.pairs = self.pairs or dict(zip(self.vocabulary.pairs.tolist(), self.vocabulary.merged.tolist()))
                self.pieces[piece] = merge_long_piece(raw, self.byte_ids, self.pairs)
            else:
                by_width.setdefault(1 << (len(raw) - 1).bit_length(), []).append((piece, raw))
        for width, group in by_width.items():
            together = max(1, TOGETHER * 16 // width)
            for start in range(0, len(group), together):
                part = group[start : start + together]
                for (piece, _), ids in zip(part, merge_pieces([raw for _, raw in part], width, self.byte_ids, self.vocabulary)):
                    self.pieces[piece] = ids

    def encode(self, texts: list[str]) -> list[bytes]:
        if self.held > REMEMBERED:
            self.words, self.pieces, self.held = {}, {}, 0
        split = [self.words_of(text) for text in texts]
        first = [self.pieces_of(words[0]) for words in split]
        spelled = {word: self.pieces_of(" " + word) for word in set().union(*(islice(words, 1, None) for words in split)) - self.words.keys()}
        new = set().union(*first, *spelled.values()) - self.pieces.keys()
        self.learn_pieces(new)
        self.held += sum(ENTRY + 5 * len(known) for known in chain(new, spelled))
        piece, word = self.pieces.__getitem__, self.words.__getitem__
        self.words.update((w, b"".join(map(piece, pieces))) for w, pieces in spelled.items())
        return [b"".join(chain(map(piece, pieces), map(word, islice(words, 1, None)))) for pieces, words in zip(first, split)]


def encode_in_steps(encoder: TextEncoder, texts: pd.Series) -> Iterator[list[bytes]]:
    """Token ids of the texts, in order, for about ``TEXT_CHARS`` at a time."""
    waiting, chars = [], 0
    for text in texts:
        waiting.append(text or "")
        chars += len(waiting[-1])
        if chars > TEXT_CHARS:
            yield encoder.encode(waiting)
            waiting, chars = [], 0
    yield encoder.encode(waiting)


def encode(text: Column, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of a text as little-endian unsigned 32-bit integers.  Null
    and empty texts have none.  Strings of special tokens are ordinary text."""

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = TextEncoder(vocabulary, pattern)
        for texts in batches:
            yield pd.Series(list(chain.from_iterable(encode_in_steps(encoder, texts))), dtype=object)

    return ids(text)


def decoded(ids: bytes, vocabulary: Vocabulary) -> bytes:
    return b"".join(map(vocabulary.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The bytes that token ids stand for; null for null."""

    @F.pandas_udf("binary")
    def raw(batches: pd.Series) -> pd.Series:
        return pd.Series([None if b is None else decoded(b, vocabulary) for b in batches], dtype=object)

    return raw(ids)


def round_trip(text: Column, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN) -> Column:
    """What ``encode`` and ``decode`` give, as a number of tokens and digests, in
    one pass that holds few texts' ids at a time."""

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder, sha = TextEncoder(vocabulary, pattern), lambda data: hashlib.sha256(data).hexdigest()
        for texts in batches:
            rows = [(len(ids) // 4, sha(ids), sha(decoded(ids, vocabulary))) for step in encode_in_steps(encoder, texts) for ids in step]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)


def encode_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document and decode it again.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``
    (lower-case hex digests of the little-endian 32-bit ids and of the decoded
    bytes).  A null text counts as empty; repeated rows each get a row.
    """
    vocabulary = read_vocabulary(spark, tokenizer_file(RANKS_FILE, tokenizers))
    return read_table(spark, folder, "documents").select("doc_id", round_trip(F.col("text"), vocabulary).alias("found")).select("doc_id", "found.*")
