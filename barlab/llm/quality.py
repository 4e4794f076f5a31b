"""Quality classifier: a linear support-vector machine over naive Bayes
scaled character n-grams.

A document is the set of its character 1-, 2- and 3-grams, hashed into 65,536
buckets, some of which tell instead how many of its word pairs repeat one word
and how varied its words are.  Each indicator is scaled by the log ratio of its
smoothed frequency in good and in bad documents; a hinge-loss linear model is
then fitted by dual coordinate descent, and its margins are turned into
probabilities by a logistic curve fitted on documents the model has not seen.

Only the fit uses a bounded sample (``max_labelled`` labelled documents, 8 KB
each at most); every document is scored over its whole text.
"""

from __future__ import annotations

import zlib
from itertools import islice
from operator import eq
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlab.functions.shipping import ship_with_tasks
from barlab.llm.common import id_remainder, read_table

ship_with_tasks(__name__)

BUCKETS = 1 << 16
CHUNK = 1 << 20
# Steps in which the shares of repeated and of different words are told apart.
LEVELS = 16
# Words among which different ones are counted.
STRETCH = 200
MAX_LABELLED = 20_000
ACCEPT_FROM = 0.3


class QualityModel(NamedTuple):
    """``score = 1 / (1 + exp(-(slope * (w . x + bias) + offset)))``"""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float


def word_variety(words: list[str]) -> float:
    """Share of different words in a stretch of ``STRETCH`` words, averaged over
    the whole text.  The share in the text as a whole would fall with its
    length.  The last stretch ends with the text and may overlap the one before."""
    starts = [*range(0, len(words) - STRETCH, STRETCH), max(0, len(words) - STRETCH)]
    return sum(len(set(words[i : i + STRETCH])) for i in starts) / (len(starts) * min(STRETCH, len(words)))


def gram_flags(text: str | None) -> np.ndarray:
    """Which n-gram buckets occur in a text.  Long texts are read in
    overlapping chunks, so memory stays bounded."""
    seen = np.zeros(BUCKETS, dtype=bool)
    for start in range(0, len(text or ""), CHUNK):
        codes = np.frombuffer(text[start : start + CHUNK + 2].encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        grams = codes * np.uint32(0x9E3779B1)
        seen[grams >> 16] = True
        for n in (1, 2):
            grams = (grams[:-1] ^ (grams[:-1] >> 15)) * np.uint32(0x85EBCA6B) + codes[n:] * np.uint32(0xC2B2AE35)
            seen[(grams ^ (grams >> 13)) * np.uint32(0x27D4EB2F) >> 16] = True
    words = (text or "").split()
    seen[: 2 * LEVELS] = False
    if len(words) > 1:
        repeated = sum(map(eq, words, islice(words, 1, None))) / (len(words) - 1)
        seen[int(repeated * (LEVELS - 1))] = True
        seen[LEVELS + int(word_variety(words) * (LEVELS - 1))] = True
    return seen


def dual_coordinate_descent(rows: list[np.ndarray], values: np.ndarray, labels: np.ndarray, cost: float = 1.0, epochs: int = 12, seed: int = 7) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear model with hinge loss.

    ``rows`` lists each example's active features, ``values`` the value a
    feature has wherever it is active, ``labels`` are -1 or 1.  One dual
    variable per example is optimised in turn, in random order.
    """
    norms = np.array([np.square(values[r]).sum() + 1.0 for r in rows])
    weights, bias, alpha = np.zeros(len(values)), 0.0, np.zeros(len(rows))
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            r = rows[i]
            gradient = labels[i] * (weights[r] @ values[r] + bias) - 1.0
            moved = min(max(alpha[i] - gradient / norms[i], 0.0), cost)
            step = (moved - alpha[i]) * labels[i]
            if step:
                alpha[i] = moved
                weights[r] += step * values[r]
                bias += step
    return weights, bias


def logistic_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset turning margins into probabilities (Newton steps on
    the log loss with slightly softened targets, so that separable margins
    keep a finite slope)."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x, beta = np.column_stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    loss = lambda b: np.logaddexp(0, x @ b).sum() - target @ (x @ b)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -40, 40)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-6 * np.eye(2), x.T @ (p - target))
        size = 1.0
        while size > 1e-4 and loss(beta - size * step) > loss(beta):
            size /= 2
        beta = beta - size * step
        if np.abs(size * step).max() < 1e-8:
            break
    return float(max(beta[0], 0.0)), float(beta[1])


def fit(flags: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Fit on the active buckets of each document.  With documents of one
    class only (or none), the model gives that class's smoothed share."""
    if good.all() or not good.any():
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(BUCKETS), 0.0, 0.0, float(np.log(share / (1 - share))))
    counts = np.ones((2, BUCKETS))
    for r, g in zip(flags, good):
        counts[int(g)][r] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    labels = np.where(good, 1.0, -1.0)
    seen = np.arange(len(flags)) % 5 > 0
    probe = dual_coordinate_descent([r for r, s in zip(flags, seen) if s], ratio, labels[seen])
    unseen = [r for r, s in zip(flags, seen) if not s]
    slope, offset = logistic_curve(np.array([probe[0][r] @ ratio[r] + probe[1] for r in unseen]), good[~seen])
    weights, bias = dual_coordinate_descent(flags, ratio, labels)
    return QualityModel(weights * ratio, bias, slope, offset)


def train_quality_model(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Fit on documents with a 0/1 ``quality`` label.  Of more than
    ``max_labelled`` labels, those with the smallest id hashes are used."""
    chosen = (
        labels.select(F.col("doc_id").alias("id"), F.col("quality").cast("int").alias("good"))
        .filter("id IS NOT NULL AND good IN (0, 1)")
        .orderBy(F.xxhash64("id"), "id", "good")
        .limit(max_labelled)
    )

    def pack(batches):
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "good": batch["good"], "flags": [zlib.compress(np.packbits(gram_flags(t)).tobytes(), 1) for t in batch["text"]]})

    texts = documents.select(F.col("doc_id").alias("id"), "text").join(F.broadcast(chosen), "id")
    rows = sorted(texts.select("id", "good", "text").mapInPandas(pack, "id long, good int, flags binary").collect())
    unpack = lambda b: np.flatnonzero(np.unpackbits(np.frombuffer(zlib.decompress(b), dtype=np.uint8)))
    return fit([unpack(r.flags) for r in rows], np.array([r.good == 1 for r in rows], dtype=bool))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability that a text is good; null texts score as empty ones."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        margins = np.array([model.weights[gram_flags(t)].sum() for t in texts]) + model.bias
        return pd.Series(1 / (1 + np.exp(-np.clip(model.slope * margins + model.offset, -40, 40))))

    return score(text)


def model_from_folder(spark: SparkSession, folder: str) -> QualityModel:
    """The model fitted on the folder's labelled documents, without those
    held out for evaluation (id remainder 0 of 5)."""
    labels = read_table(spark, folder, "labels").filter(id_remainder(F.col("doc_id"), 5) != 0)
    return train_quality_model(read_table(spark, folder, "documents"), labels)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document.

    Returns ``doc_id``, ``held_out`` (not used for fitting), ``score`` (0 to 1)
    and ``predicted`` (1 from a score of 0.3).  Null and empty texts score as
    documents without n-grams; repeated rows each get a row; without labels
    every score is 0.5.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = documents.select("doc_id", quality_score(F.col("text"), model_from_folder(spark, folder)).alias("score"))
    return scored.select("doc_id", (id_remainder(F.col("doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= ACCEPT_FROM).cast("int").alias("predicted"))


def keep_good(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents whose quality score is at least 0.3, unchanged."""
    return documents.filter(quality_score(F.col("text"), model_from_folder(spark, folder)) >= ACCEPT_FROM)
