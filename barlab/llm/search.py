"""Vector search: every query against every vector, in blocks.

``exact_top_k`` returns the true nearest vectors.  Vectors are grouped by
length; in each group a query needs a certain cosine to enter its current best
k, and depending on how high that is, vectors are ruled out by their length or
by their values in the query's largest coordinates before any product is
computed.

``approximate_top_k`` uses a permutation index: every vector is represented by
the order in which it sees a set of pivots, kept as one inverted file per pivot
with each vector's place for it.  Vectors are ranked by the footrule distance
between their order and the query's, and the best share is compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlab.functions.shipping import ship_with_tasks
from barlab.llm.common import read_table, stored

ship_with_tasks(__name__)

BLOCK_ROWS, BLOCK_QUERIES = 8192, 8192
# Lengths of one group differ by at most this factor.
LENGTH_STEP = 1.05
# Cosines from which coordinates rule out more than lengths do.
COORDINATES_FROM = 0.25
FOCUS = 3
PIVOTS = 128
RERANKED = 0.25


def finite_vectors(table: DataFrame, component: Callable[[Column], Column]) -> DataFrame:
    """``vec_id`` and ``v``, the embedding with ``component`` applied; rows
    without an id and vectors that are null or hold a null or non-finite
    component are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.filter(F.col("vec_id").isNotNull() & finite).select(F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", lambda x: component(x.cast("double"))).alias("v"))


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled with zeros."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        close = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return close[np.lexsort((ids[close], -scores[close]))[:k]]
    return np.lexsort((ids, -scores))


def search_blocks(vectors: DataFrame, queries: DataFrame, blocks: int, k: int, search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], score: str) -> DataFrame:
    """Run ``search(block, queries)`` for every block of vectors and every
    block of queries, and keep each query's k best results.

    ``vectors`` has a ``block``, numbered from 0 to ``blocks - 1``.  ``search``
    returns ``query_id``, ``vec_id`` and ``score``.
    """
    parts = max(1, -(-queries.count() // BLOCK_QUERIES))
    left = vectors.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    right = queries.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(max(blocks, 1) - 1))))
    found = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInPandas(search, f"query_id long, vec_id long, score {score}")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def results(found: list[tuple[int, np.ndarray, np.ndarray]], kind: str) -> pd.DataFrame:
    if not found:
        return pd.DataFrame({"query_id": pd.Series(dtype="int64"), "vec_id": pd.Series(dtype="int64"), "score": pd.Series(dtype=kind)})
    return pd.DataFrame({"query_id": np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]), "vec_id": np.concatenate([i for _, i, _ in found]), "score": np.concatenate([s for _, _, s in found]).astype(kind)})


def products(rows: np.ndarray, query: np.ndarray, bound: float) -> np.ndarray:
    """Exact inner products of whole numbers; ``bound`` is at least the largest
    one's size.  Doubles are exact below 2**53."""
    if bound < 2**53:
        return rows @ query
    return np.array([sum(int(a) * int(b) for a, b in zip(row, query)) for row in rows], dtype=object)


def search_group(block: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """Exact search in vectors of similar length."""
    if not len(block) or not len(queries):
        return results([], "int64")
    width = max(block["v"].map(len).max(), queries["v"].map(len).max())
    block = block.sort_values("length", ascending=False)
    rows, ids, lengths = matrix(block["v"], width), block["vec_id"].to_numpy(), block["length"].to_numpy()
    directions = rows / np.maximum(lengths, 1e-300)[:, None]
    columns = np.ascontiguousarray(directions.T)
    found = []
    for query_id, query, length, enough in zip(queries["vec_id"], matrix(queries["v"], width), queries["length"], queries["enough"]):
        longest = length * lengths[0]
        needed = enough / longest if longest else -math.inf
        if needed > 1 + 1e-9:
            continue
        if needed < COORDINATES_FROM:
            places = np.arange(len(ids) if enough <= 0 else np.searchsorted(-lengths, -enough / length * (1 - 1e-9), side="right"))
        else:
            # With cosine c or more to the query q, coordinate x lies within
            # q*c -+ sqrt((1-q*q)(1-c*c)), or reaches 1 where q itself is in reach.
            inside = np.ones(len(ids), dtype=bool)
            unit = query / length
            c = min(needed, 1.0)
            for i in np.argsort(-np.abs(unit))[:FOCUS]:
                q, spread = abs(unit[i]), math.sqrt(max(0.0, (1 - unit[i] ** 2) * (1 - c * c)))
                column = columns[i] if unit[i] >= 0 else -columns[i]
                inside &= column >= q * c - spread - 1e-9
                if q < c:
                    inside &= column <= q * c + spread + 1e-9
            places = np.flatnonzero(inside)
        places = places[ids[places] != query_id]
        if len(places):
            scores = products(rows[places], query, longest)
            top = best(ids[places], scores, k)
            found.append((query_id, ids[places][top], scores[top]))
    return results(found, "int64")


def exact_top_k(table: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """Each query's k highest inner products over all other vectors.

    Components count as the whole numbers ``floor(scale * x)``.  ``is_query``
    tells, from ``vec_id``, which vectors are queries.  Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller
    ``vec_id``.  A vector is never its own result, nor are other rows with its
    id.  Vectors of different dimension are filled with zeros.
    """
    vectors = finite_vectors(table, lambda x: F.floor(x * scale))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    group = F.when(F.col("length") > 0, F.floor(F.log("length") / math.log(LENGTH_STEP))).otherwise(-1_000_000)
    vectors = stored(vectors.withColumn("length", length).withColumn("group", group.cast("int")))
    groups = sorted(((r["group"], r["count"]) for r in vectors.groupBy("group").count().collect()), reverse=True)
    first, sizes, blocks = {}, {}, 0
    for group, count in groups:
        first[group], sizes[group] = blocks, -(-count // BLOCK_ROWS)
        blocks += sizes[group]
    look_up = lambda values: F.element_at(F.create_map(*(F.lit(x) for pair in values.items() for x in pair)), F.col("group")) if values else F.lit(0)
    vectors = vectors.withColumn("block", (look_up(first) + F.pmod(F.xxhash64("vec_id"), look_up(sizes))).cast("int"))

    # The longest vectors give every query a first k-th best score.
    seeds = vectors.orderBy(F.desc("length"), "vec_id").select("vec_id", "v").limit(BLOCK_ROWS // 4).toPandas()

    def bound(batches):
        for batch in batches:
            width = max([len(v) for v in seeds["v"]] + [len(v) for v in batch["v"]], default=0)
            scores = matrix(batch["v"], width) @ matrix(seeds["v"], width).T
            scores[batch["vec_id"].to_numpy()[:, None] == seeds["vec_id"].to_numpy()] = -np.inf
            yield batch.assign(enough=np.partition(scores, -k, axis=1)[:, -k] if len(seeds) >= k else -np.inf)

    queries = stored(vectors.filter(is_query).select("vec_id", "v", "length").mapInPandas(bound, "vec_id long, v array<bigint>, length double, enough double"))
    return search_blocks(vectors.select("block", "vec_id", "v", "length"), queries, blocks, k, lambda block, queries: search_group(block, queries, k), "long")


def places_of_pivots(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each row, the place of every pivot in its order of nearness."""
    order = np.argsort(-(rows @ pivots.T), axis=1, kind="stable")
    places = np.empty(order.shape, dtype=np.uint8)
    np.put_along_axis(places, order, np.arange(len(pivots), dtype=np.uint8)[None, :], axis=1)
    return places


def approximate_top_k(table: DataFrame, is_query: Column, k: int = 20, reranked: float = RERANKED) -> DataFrame:
    """Each query's k largest inner products among the ``reranked`` share of
    all vectors whose pivot order is closest to the query's.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the exact
    product; ties go to the smaller ``vec_id``.  Zero vectors take no part.  The
    pivots are a bounded sample, ``PIVOTS`` different vectors; every vector is
    indexed.  Vectors equally close at the share's edge are all compared.
    """
    vectors = stored(finite_vectors(table, lambda x: x).filter(F.exists("v", lambda x: x != 0)))
    blocks = -(-vectors.count() // BLOCK_ROWS)
    vectors = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(max(1, blocks))).cast("int"))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").select("v").limit(32 * PIVOTS).collect()
    chosen = pd.Series(list(dict.fromkeys(tuple(r.v) for r in sample))[:PIVOTS], dtype=object)

    def search(block: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(block) or not len(queries):
            return results([], "float64")
        width = max(s.map(len).max() for s in (block["v"], queries["v"], chosen))
        rows, ids, pivots = matrix(block["v"], width), block["vec_id"].to_numpy(), matrix(chosen, width)
        files = np.ascontiguousarray(places_of_pivots(rows, pivots).T)
        wanted = min(len(ids), max(4 * k, math.ceil(reranked * len(ids))))
        asked, found = matrix(queries["v"], width), []
        for query_id, query, places in zip(queries["vec_id"], asked, places_of_pivots(asked, pivots)):
            away = np.zeros(len(ids), dtype=np.uint16)
            for file, place in zip(files, places):
                away += np.maximum(file, place) - np.minimum(file, place)
            near = np.flatnonzero((away <= np.partition(away, wanted - 1)[wanted - 1]) & (ids != query_id))
            if len(near):
                scores = rows[near] @ query
                top = best(ids[near], scores, k)
                found.append((query_id, ids[near][top], scores[top]))
        return results(found, "float64")

    return search_blocks(vectors.select("block", "vec_id", "v"), vectors.filter(is_query).select("vec_id", "v"), blocks, k, search, "double")


def exact_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 best matches of every hundredth embedding, exactly."""
    return exact_top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches found for every twentieth embedding."""
    return approximate_top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
