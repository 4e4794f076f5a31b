"""Words of texts as 64-bit hashes, found in many texts at once.

Words are what ``str.split`` returns.  Texts are read as bytes in pieces of
about ``PIECE_BYTES``, cut between lines, so memory grows with the longest line
and not with the longest text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import xxhash

from barlab.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)

PIECE_BYTES = 1 << 20
# White space that is not a single byte of UTF-8, or that bytes.split keeps.
OTHER_SPACES = re.compile("[" + "".join(c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \t\n\r\x0b\x0c") + "]")
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
BYTE_VALUES = np.array([0 if IS_SPACE[b] else xxhash.xxh64_intdigest(bytes([b])) for b in range(256)], dtype=np.uint64)
# An odd factor has an inverse modulo 2**64.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


class Words(NamedTuple):
    """The words of a piece: ``hashes``, and the numbers of the ``text`` and of
    its ``line`` that each word is in, from 0."""

    hashes: np.ndarray
    text: np.ndarray
    line: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def cut(texts: Iterable[str | None]) -> Iterator[tuple[int, int, bytes]]:
    """The number of each text, with the number of the first line and the bytes
    of each of its parts."""
    for number, text in enumerate(texts):
        body = OTHER_SPACES.sub(" ", text or "").encode("utf-8", "surrogatepass")
        line, start, end = 0, 0, 0
        while end >= 0:
            end = body.find(b"\n", start + PIECE_BYTES)
            part = body[start:] if end < 0 else body[start:end]
            yield number, line, part
            line, start = line + part.count(b"\n") + 1, end + 1


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of ``FACTOR`` and of its inverse."""
    return tuple(np.cumprod(np.full(size, base, dtype=np.uint64)) for base in (FACTOR, INVERSE))


def hashed(parts: list[tuple[int, int, bytes]], up: np.ndarray, down: np.ndarray) -> Words:
    """A word's hash is a polynomial of its bytes, scrambled.  ``up`` and ``down``
    are ``powers``, at least one for each byte and line break."""
    numbers, lines, bodies = zip(*parts)
    body = np.frombuffer(b"\n".join(bodies) + b"\n", dtype=np.uint8)
    inside = ~IS_SPACE[body]
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    if not len(starts):
        return Words(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))
    hashes = mixed(np.add.reduceat(BYTE_VALUES[body] * up[: len(body)], starts) * down[starts])
    breaks, begins = np.flatnonzero(body == 10), np.cumsum([0] + [len(b) + 1 for b in bodies[:-1]])
    part = np.searchsorted(begins, starts, side="right") - 1
    first = np.array(lines) - np.searchsorted(breaks, begins)
    return Words(hashes, np.array(numbers)[part], np.searchsorted(breaks, starts) + first[part])


def hashed_words(texts: Iterable[str | None]) -> Iterator[Words]:
    """All words in order, a piece at a time.  No line is in two pieces."""
    parts, size, known = [], 0, powers(0)
    for part in cut(texts):
        parts.append(part)
        size += len(part[2]) + 1
        if size >= PIECE_BYTES:
            known = known if size <= len(known[0]) else powers(size)
            yield hashed(parts, *known)
            parts, size = [], 0
    if parts:
        yield hashed(parts, *(known if size <= len(known[0]) else powers(size)))
