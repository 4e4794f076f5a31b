"""Helpers shared by the training-data operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlab.functions.shipping import ship_with_tasks
from barlab.session import free_shuffles, shared_path, stored

__all__ = ["free_shuffles", "id_remainder", "read_table", "shared_path", "stored", "tokenizer_file"]

ship_with_tasks(__name__)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_remainder(doc_id: Column, modulus: int) -> Column:
    """crc32 of the id written as text, modulo ``modulus``: a stable way to
    hold documents out of training."""
    return F.crc32(doc_id.cast("string")) % modulus


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A file of the tokenizer folder, by default that in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
