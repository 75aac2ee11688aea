"""Find benchmark items inside documents by size-partitioned MinHash containment search.

Items are partitioned by the size of their shingle set. An item's sketch holds its least
shingle hashes, and each partition's sketches are just long enough that a document holding
the wanted share of an item's shingles must hold one of its sketch: a miss is impossible.
Only documents that hold a sketch value are looked at again, with the items' full sets.
Everything runs in DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalwork.session import read_table, shared_dir

SHINGLE_WORDS = 5
CONTAINED = 75  # percent of an item's shingles
BROADCAST_ROWS = 1_000_000  # of two longs each

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def shingle_hashes(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """Hashes of a text's word shingles, in order; a text of fewer words is one shingle.

    Words are separated by blanks, tabs and line breaks; A-Z count as a-z. NULL and texts
    without words have none.
    """
    words = F.array_remove(F.split(F.translate(text, _UPPER, _LOWER), "[ \\t\\n\\x0B\\f\\r]+"), "")

    def hashes(own: Column) -> Column:
        last = F.greatest(F.size(own) - size, F.lit(0)) + 1
        return F.when(F.size(own) > 0, F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(own, i, size))))

    # As a lambda's argument the words are split once, not once per shingle.
    return F.transform(F.array(words), hashes)[0]


def _bounded(rows: DataFrame) -> DataFrame:
    """Broadcast a table that was counted and found small; leave a larger one to a shuffled join."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def contained_items(docs: DataFrame, items: DataFrame, percent: int = CONTAINED) -> DataFrame:
    """Pairs of documents and the items that they contain.

    Returns ``doc_id, text_hash, item_id, n_shared, n_item, containment`` for each document
    that holds at least ``percent`` percent of an item's distinct five-word shingles. An item
    of fewer than five words is found only in a document of just these words. NULL and empty
    texts contain and are nothing. Repeated documents (same id and text) give one row per
    item, repeated items one row per id. Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    members = (
        items.filter("item_id is not null")
        .select("item_id", F.explode(F.array_distinct(shingle_hashes(F.col("text")))).alias("hash"))
        .distinct()
    )
    each = Window.partitionBy("item_id")
    ranked = members.select(
        "item_id", "hash", F.count(F.lit(1)).over(each).alias("n_item"), F.row_number().over(each.orderBy("hash")).alias("place")
    ).checkpoint()  # items are short, so this is small
    # The partition of an item: its size rounded up to a power of two.
    bound = F.pow(F.lit(2), F.ceil(F.log2("n_item")))
    sketches = ranked.filter(F.col("place") <= F.floor(bound * (100 - percent) / 100) + 1).select("hash").distinct()

    text_hash = F.xxhash64("text").alias("text_hash")
    found = (
        docs.select(text_hash, F.explode(shingle_hashes(F.col("text"))).alias("hash"))
        .join(_bounded(sketches), "hash", "left_semi")
        .select("text_hash").distinct().checkpoint()
    )
    candidates = docs.select("doc_id", "text", text_hash).join(_bounded(found), "text_hash", "left_semi")
    return (
        candidates.select("doc_id", "text_hash", F.explode(F.array_distinct(shingle_hashes(F.col("text")))).alias("hash"))
        .join(_bounded(ranked.select("hash", "item_id", "n_item")), "hash")
        .groupBy("doc_id", "text_hash", "item_id", "n_item")
        .agg(F.count_distinct("hash").alias("n_shared"))
        .filter(F.col("n_shared") * 100 >= F.col("n_item") * percent)
        .select("doc_id", "text_hash", "item_id", "n_shared", "n_item", (F.col("n_shared") / F.col("n_item")).alias("containment"))
    )


def without_items(docs: DataFrame, items: DataFrame, percent: int = CONTAINED) -> DataFrame:
    """The rows of ``docs`` that contain none of ``items``, all columns unchanged."""
    found = contained_items(docs, items, percent).select("text_hash").distinct().checkpoint()
    found = found.withColumnRenamed("text_hash", "contaminated_text_hash")
    return docs.join(_bounded(found), F.xxhash64(docs["text"]) == F.col("contaminated_text_hash"), "left_anti")


def run_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items inside all documents."""
    found = contained_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.drop("text_hash")
