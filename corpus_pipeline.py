"""From raw documents to packed training sequences.

Every stage is a function of ``(spark, docs, folder)``: ``docs`` are the rows
that the stage before it kept, ``folder`` holds the tables that classifiers
learn from, and the tokenizer is found in the folder ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlab.llm import language, lines, packing, quality, simhash
from barlab.llm.common import read_table, stored, tokenizer_file


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop what the quality classifier rejects."""
    return quality.keep_good(spark, docs, folder)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts in none of the learned languages."""
    return language.keep_known_languages(spark, docs, folder)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that nearly repeat an earlier one, and recount characters."""
    rest = lines.without_repeated_lines(docs)
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return rest.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return simhash.keep_one_per_group(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 2,048 tokens."""
    return packing.pack_table(docs, tokenizer_file(packing.TOKENIZER_FILE))


STAGES = [
    ("quality", keep_good_documents),
    ("language", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the folder's documents.  Each stage's result is
    stored in the shared checkpoint folder before the next one reads it."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
