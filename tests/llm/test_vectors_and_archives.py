"""Vector search against brute force, and archives written and read back."""

import base64
import hashlib
import io

import numpy as np
from pyspark.sql import functions as F

from barlab.llm import search, warc

VECTORS = "vec_id long, embedding array<float>, block int, v string"


def vectors(spark, n=400, seed=4):
    """Random vectors of very different lengths, with ties, and rows that take
    no part."""
    pick = np.random.default_rng(seed)
    x = pick.normal(size=(n, 8)) * pick.lognormal(sigma=1.0, size=(n, 1))
    x[50:90] = x[50]
    x = x.astype(np.float32).astype(float)
    odd = [(n, None, 1, ""), (n + 1, [None] * 8, 1, ""), (n + 2, [float("nan")] * 8, 1, ""), (n + 3, [float("inf")] * 8, 1, "")]
    return x, spark.createDataFrame([(i, row.tolist(), 1, "") for i, row in enumerate(x)] + odd, VECTORS)


def nearest(x, query, k):
    scores = x @ x[query]
    return [(int(i), scores[i]) for i in np.lexsort((np.arange(len(x)), -scores)) if i != query][:k]


def by_query(rows):
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return found


def test_exact_search_matches_brute_force(spark):
    x, table = vectors(spark)
    got = by_query(search.exact_top_k(table, F.col("vec_id") % 10 == 0).collect())
    whole = np.floor(x * 1024)
    assert got == {q: nearest(whole, q, 10) for q in range(0, 400, 10)}


def test_approximate_search_finds_most(spark):
    x, table = vectors(spark)
    x /= np.linalg.norm(x, axis=1)[:, None]
    table = spark.createDataFrame([(i, row.tolist(), 1, "") for i, row in enumerate(x)] + [(1000, [0.0] * 8, 1, "")], VECTORS.replace("float", "double"))
    got = by_query(search.approximate_top_k(table, F.col("vec_id") % 10 == 0).collect())
    hits = [len({i for i, _ in got[q]} & {i for i, _ in nearest(x, q, 20)}) / 20 for q in got]
    assert len(got) == 40 and np.mean(hits) > 0.9


def test_searches_take_few_and_no_vectors(spark):
    for rows in ([], [(0, [1.0, 2.0], 1, ""), (3, [0.5], 1, "")]):
        table = spark.createDataFrame(rows, VECTORS)
        for operator in (search.exact_top_k, search.approximate_top_k):
            assert operator(table, F.col("vec_id") % 10 == 0).count() == len(rows) // 2


def test_archives_return_every_payload(spark, tmp_path):
    pages = ["<p>é</p>", None, "", "x" * 200_000, "<p>é</p>", "WARC/1.1\r\n\r\n", "x" * warc.CHUNK_BYTES]
    table = spark.createDataFrame([(i, f"http://example.org/a b\r\n{i}" if i else None, html, 0) for i, html in enumerate(pages)], "page_id long, url string, html string, size int")
    files = warc.write_archives(warc.with_revisits(table, min_bytes=1), f"{tmp_path}/archives")
    chunks = warc.read_archives(files).collect()
    for i, html in enumerate(pages):
        payload, own = (html or "").encode(), sorted((c for c in chunks if c.record_id == f"{warc.RECORD_ID}{i}"), key=lambda c: c.chunk)
        last = own[-1]
        assert [c.last for c in own] == [False] * (len(own) - 1) + [True]
        assert (last.payload_bytes, last.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (last.record_type, last.refers_to) == (("revisit", f"{warc.RECORD_ID}0") if i == 4 else ("response", None))
        assert i == 4 or b"".join(bytes(c.data) for c in own) == payload


def test_every_payload_of_a_repeated_page_is_archived(spark, tmp_path):
    table = spark.createDataFrame([(3, "", "<p>a</p>"), (7, "", "<p>a</p>"), (7, "", "<p>b</p>")], "page_id long, url string, html string")
    chunks = warc.read_archives(warc.write_archives(warc.with_revisits(table), f"{tmp_path}/archives")).collect()
    got = sorted((c.record_id.removeprefix(warc.RECORD_ID), c.record_type, bytes(c.data)) for c in chunks)
    assert got == [("3", "response", b"<p>a</p>"), ("7", "response", b"<p>b</p>"), ("7", "revisit", b"")]


def test_cut_archives_are_an_error():
    head = warc.record_head(1, None, 10, hashlib.sha1(b"").hexdigest(), None, "2024-01-01T00:00:00Z")
    try:
        list(warc.record_chunks(io.BufferedReader(io.BytesIO(head + b"abc"))))
    except ValueError as e:
        assert "cut short" in str(e)
    else:
        raise AssertionError("no error")
