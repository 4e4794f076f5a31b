"""Prefix trees, repeated passages and whitening against brute force.

All conversations, texts and vectors here are made up for the tests.
"""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from barlab.llm import prefix_tree, repeats, whitening

TURNS = "conv_id long, turn long, role string, text string, node string"


def tree_by_hand(conversations):
    members, children, totals = defaultdict(list), defaultdict(list), {}
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    for path in sorted(members, key=len, reverse=True):
        own = (len(members[path]) - 1) * (len(path[-1][1].encode()) if path else 0)
        totals[path] = (sum(totals[c][0] for c in children[path]) or 1, own + sum(totals[c][1] for c in children[path]))

    def ends(path):
        return hashlib.sha256(",".join(str(c) for c in sorted(members[path]) if len(conversations[c]) == len(path)).encode()).hexdigest()

    return {(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), *totals[p], ends(p)) for p, m in members.items()}


def grown(spark, conversations):
    rows = [(c, None if i == 0 else i, role or None, text or None, "") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return [tuple(r) for r in prefix_tree.conversation_tree(spark.createDataFrame(rows[::-1], TURNS), everyone).collect()]


def test_prefix_tree_matches_brute_force(spark):
    pick = np.random.default_rng(1)
    conversations = {int(c) * 7: [("user", "abcä"[: int(x)]) for x in pick.integers(0, 3, size=pick.integers(0, 7))] for c in range(80)}
    # Long chains, branches far down, copies, and conversations without turns.
    chain = [("assistant", f"turn {i}") for i in range(60)]
    conversations |= {1001: chain, 1002: chain[:40] + [("user", "")], 1003: chain, 1004: chain[:41], 1005: [], 1006: [("", "")]}
    got = grown(spark, conversations)
    assert len(got) == len(set(got)) and set(got) == tree_by_hand(conversations)


def test_prefix_tree_without_turns_or_conversations(spark):
    assert grown(spark, {}) == []
    assert grown(spark, {5: [], 6: []}) == [(5, 0, None, 2, 0, 1, 0, hashlib.sha256(b"5,6").hexdigest())]


def kept_by_hand(documents, window):
    first = {}
    for i, text in sorted(documents):
        for k in range(len(text) - window + 1):
            first.setdefault(text[k : k + window], i)
    for i, text in documents:
        gone = np.zeros(len(text), dtype=bool)
        for k in range(len(text) - window + 1):
            if first[text[k : k + window]] < i:
                gone[k : k + window] = True
        yield i, bytes(b for b, out in zip(text, gone) if not out)


@pytest.mark.parametrize("block", [300, 1 << 20])
def test_repeated_passages_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block)
    pick = np.random.default_rng(2)
    passages = ["".join(pick.choice(list("abcdefgh é"), size=n)) for n in (30, 49, 50, 51, 70, 200)]
    texts = ["".join(str(pick.choice(passages)) + "".join(pick.choice(list("xyz"), size=pick.integers(0, 9))) for _ in range(pick.integers(0, 6))) for _ in range(60)]
    texts += [texts[3], texts[3], "a" * 500, "a" * 500, "a" * 49, "a" * 49, "", None, "ab" * 30_000]
    ids = [int(i) for i in pick.permutation(len(texts))]
    table = spark.createDataFrame([(i, t, 1) for i, t in zip(ids, texts)], "doc_id long, text string, block int").repartition(3)
    got = {r.doc_id: r for r in repeats.without_repeats(table).collect()}
    want = dict(kept_by_hand([(i, (t or "").encode()) for i, t in zip(ids, texts)], repeats.WINDOW))
    assert {i: bytes(r.kept) for i, r in got.items()} == want
    assert all(r.n_bytes == len(r.kept) + sum(s.end - s.start for s in r.spans) for r in got.values())


def test_repeated_passages_with_odd_ids(spark):
    text = "passage " * 10
    table = spark.createDataFrame([(None, text), (4, text), (4, text), (9, text)], "doc_id long, text string")
    assert sorted((str(r.doc_id), len(r.kept)) for r in repeats.without_repeats(table).collect()) == [("4", 80), ("4", 80), ("9", 0), ("None", 0)]
    assert repeats.without_repeats(table.limit(0)).count() == 0


def test_whitening_matches_a_dense_solution(spark):
    pick = np.random.default_rng(3)
    vectors = pick.normal(size=(300, 70)) * np.linspace(5, 0.1, 70)
    vectors[200:] = vectors[7]
    odd = [(1000, None), (1001, [None] * 70), (1002, [float("nan")] * 70), (1003, [1.0]), (None, vectors[0].tolist())]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    got = whitening.whiten(whitening.whole_vectors(table)).toPandas()
    x = np.floor(64 * vectors).astype(int) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    rows = got[got["vec_id"].notna()].pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    want = (x - sums / n) @ axes[:, :16] / np.sqrt(values[:16])
    assert np.allclose(np.abs(rows), np.abs(want), atol=1e-6) and np.allclose(np.abs((rows * want).sum(axis=0)), (want**2).sum(axis=0))
    assert len(got) == 301 * 16 and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    assert got.drop_duplicates("vec_id").set_index("vec_id")["deviation"][5] == ((n * x[5] - sums) ** 2).sum()
    assert np.allclose(got.drop_duplicates("component").sort_values("component")["explained"], values[:16] / values.sum())


def test_whitening_of_few_directions(spark):
    def components(vectors):
        table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
        return [r.component for r in whitening.whiten(whitening.whole_vectors(table)).collect()]

    assert components([]) == components([[1.0, 2.0]] * 3) == []
    assert components([[0.0, 1.0, 2.0], [1.0, 1.0, 3.0]]) == [1, 1]
