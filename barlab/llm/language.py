"""Language identification by rank-order n-gram profiles.

Every language is described by its most frequent character n-grams (one to
three characters, inside words, with word borders) in order of frequency.  A
document's own most frequent n-grams are ranked the same way; the language
whose ranks are the least out of place wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlab.functions.shipping import ship_with_tasks
from barlab.llm.common import id_remainder, read_table

ship_with_tasks(__name__)

PROFILE_SIZE = 400
CHUNK = 1 << 20
UNKNOWN = "und"
# Similarity below which a text is taken to be in none of the languages.
ACCEPT_FROM = 0.15


class LanguageProfiles(NamedTuple):
    """``ranks[i, j]`` is the rank of ``grams[j]`` in language ``i``, or
    ``PROFILE_SIZE`` if it is not in that language's profile."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray


def letter_table() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def _merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, where = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(where, weights=np.concatenate([c for _, c in parts])).astype(np.int64)


def count_grams(text: str | None, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text, as integers of 21 bits per character, and
    their counts.  Case is ignored; anything but letters separates words."""
    parts = []
    text = text or ""
    for start in range(0, len(text), CHUNK):
        codes = np.frombuffer(text[start : start + CHUNK].lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        codes = np.where(letters[codes], codes, 1).astype(np.int64)
        codes = np.concatenate(([1], codes, [1]))
        codes = codes[np.concatenate(([True], (codes[1:] != 1) | (codes[:-1] != 1)))]
        pairs = codes[:-1] << 21 | codes[1:]
        triples = (pairs[:-1] << 21 | codes[2:])[codes[1:-1] != 1]
        parts.append(np.unique(np.concatenate((codes[codes != 1], pairs, triples)), return_counts=True))
    if len(parts) == 1:
        return parts[0]
    return _merge(parts) if parts else (np.empty(0, np.int64), np.empty(0, np.int64))


def learn_profiles(samples: DataFrame, size: int = PROFILE_SIZE) -> LanguageProfiles:
    """Profiles of all languages in ``samples`` (``text``, ``lang``), counted
    over every row; rows without a text or language are ignored.  Only the
    profiles themselves reach the driver."""

    def count(batches):
        letters, open_parts = letter_table(), {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                parts = open_parts.setdefault(lang, [])
                parts.append(count_grams(text, letters))
                if len(parts) == 200:
                    parts[:] = [_merge(parts)]
        for lang, parts in open_parts.items():
            keys, counts = _merge(parts)
            yield pd.DataFrame({"lang": lang, "gram": keys, "n": counts})

    counted = samples.select("lang", "text").filter("lang IS NOT NULL AND text IS NOT NULL").mapInPandas(count, "lang string, gram long, n long")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    rows = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("place", place).filter(F.col("place") <= size).select("lang", "gram", "place").collect()
    languages, grams = sorted({r.lang for r in rows}), np.array(sorted({r.gram for r in rows}), dtype=np.int64)
    ranks = np.full((len(languages), len(grams)), size, dtype=np.int64)
    for r in rows:
        ranks[languages.index(r.lang), np.searchsorted(grams, r.gram)] = r.place - 1
    return LanguageProfiles(languages, grams, ranks)


def similarities(grams: np.ndarray, counts: np.ndarray, profiles: LanguageProfiles) -> np.ndarray:
    """1 minus the mean out-of-place distance to each language, as a share of
    the largest possible one."""
    size = PROFILE_SIZE
    top = grams[np.argsort(-counts, kind="stable")[:size]]
    found = np.minimum(np.searchsorted(profiles.grams, top), len(profiles.grams) - 1)
    known = profiles.grams[found] == top
    ranks = profiles.ranks[:, found]
    away = np.where(known & (ranks < size), np.abs(ranks - np.arange(len(top))), size)
    return 1 - away.mean(axis=1) / size


def language_of(text: Column, profiles: LanguageProfiles) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1).  Texts that are null or have
    no letter get ``und`` and 0; of equally close languages, the first by name
    is taken."""

    @F.pandas_udf("lang string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        letters = letter_table()
        for texts in batches:
            found = []
            for text in texts:
                grams, counts = count_grams(text, letters)
                if not len(grams) or not profiles.languages:
                    found.append((UNKNOWN, 0.0))
                    continue
                near = similarities(grams, counts, profiles)
                best = int(np.argmax(near))
                found.append((profiles.languages[best], float(near[best])))
            yield pd.DataFrame(found, columns=["lang", "score"])

    return identify(text)


def profiles_from_folder(spark: SparkSession, folder: str) -> LanguageProfiles:
    """Profiles learned from the folder's documents, without those held out
    for evaluation (id remainder 2 of 4)."""
    return learn_profiles(read_table(spark, folder, "documents").filter(id_remainder(F.col("doc_id"), 4) != 2))


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, from its text alone.

    Returns ``doc_id``, ``held_out`` (not used for learning), ``lang_pred`` and
    ``score``.  Repeated rows each get a row; see ``language_of`` for null
    texts and ties.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = documents.select("doc_id", language_of(F.col("text"), profiles_from_folder(spark, folder)).alias("found"))
    return found.select("doc_id", (id_remainder(F.col("doc_id"), 4) == 2).alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")


def keep_known_languages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents written in one of the learned languages, unchanged."""
    found = language_of(F.col("text"), profiles_from_folder(spark, folder))
    return documents.filter(found["score"] >= ACCEPT_FROM)
