"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is written as
Parquet and read again as the next stage's input. All but the last return the columns of
``documents``; the last returns the packed pieces. ``data_dir`` also holds the tables
``labels`` and ``benchmark``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pedalwork.llm.decontamination import without_items
from pedalwork.llm.near_duplicates import one_of_each
from pedalwork.llm.packing import pack_documents
from pedalwork.llm.pseudonyms import pseudonymize
from pedalwork.llm.quality import keep_good, train, training_sample
from pedalwork.session import new_work_dir, read_table

PSEUDONYM_KEY = "replace this key by your own"


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that the quality classifier rejects."""
    return keep_good(docs, train(*training_sample(docs, read_table(spark, data_dir, "labels"))))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that contain a benchmark item."""
    return without_items(docs, read_table(spark, data_dir, "benchmark"))


def replace_private_values(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal numbers, addresses and secrets by pseudonyms."""
    return pseudonymize(docs, PSEUDONYM_KEY).drop("n_replaced")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents that are left into sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pseudonyms", replace_private_values),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``; each result is kept in the shared folder."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
