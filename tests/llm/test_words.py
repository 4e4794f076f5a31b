"""Words hashed from bytes are those that str.split finds."""

import sys

import numpy as np

from barlab.llm import words


def found(texts):
    pieces = list(words.hashed_words(texts))
    return [np.concatenate(column).tolist() for column in zip(*pieces)]


def test_words_lines_and_texts_agree_with_split(monkeypatch):
    monkeypatch.setattr(words, "PIECE_BYTES", 40)
    spaces = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isspace())
    texts = ["a b\n\n  b a\n", None, "", " \n ", "x".join(spaces), "one line that is longer than a whole piece of bytes is\nnext \x00 \ud800", "\n".join("ab ba é 字" for _ in range(30))]
    hashes, text, line = found(texts)
    want = [(w, i, n) for i, t in enumerate(texts) for n, l in enumerate((t or "").split("\n")) for w in l.split()]
    assert list(zip(text, line)) == [(i, n) for _, i, n in want]
    assert len(set(zip(hashes, (w for w, _, _ in want)))) == len(set(hashes)) == len({w for w, _, _ in want})


def test_no_words():
    assert found([None, "", "\n \t"]) == [[], [], []]
    assert list(words.hashed_words([])) == []
