"""Group spelling variants of frequent words by an index of variable-length grams.

A word is cut into one gram per place. A gram starts with two letters and grows, up to
``LONGEST_GRAM`` letters, while it is frequent among the words, so that common beginnings get
longer and more telling grams. The dictionary holds the frequent grams alone: those in more than
one of ``GRAM_SHARE`` words, which are few however many words there are.

An edit at one place affects only the grams that were read across it. Two words that are one edit
apart therefore share every gram that the edit leaves, counted from the start before the edit and
from the end behind it. For each place of a word, the lists of its rarest unaffected grams are
merged at once: the words on all of these lists share one key. Words with a common key are
compared exactly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwork.session import new_work_dir, read_table, stored

LETTERS = r"[A-Za-zÀ-ÿ]"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LONGEST_GRAM = 4
GRAM_SHARE = 500
MERGED_LISTS = 4


def corpus_words(docs: DataFrame, min_length: int = 7, lost_letter_every: int | None = None) -> DataFrame:
    """``word, n``: the words of all texts with at least ``min_length`` letters and how often they occur.

    Only A-Z are lower-cased. A NULL text has no words. With ``lost_letter_every``, about one in so
    many words of each document loses a letter (chosen by the checksum of document and word), which
    gives known misspellings to measure with.
    """
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{min_length},}}"), F.lit(0))
    words = docs.select("doc_id", F.explode(runs).alias("run"))
    words = words.select("doc_id", F.translate("run", CAPITALS, CAPITALS.lower()).alias("word"))
    if lost_letter_every:
        checksum = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.col("word")))
        words = words.withColumn("checksum", checksum)
        place = (F.col("checksum") % F.length("word")).cast("int")
        cut = F.concat(F.substring("word", F.lit(1), place), F.substring("word", place + 2, F.length("word")))
        words = words.select(F.when(F.col("checksum") % lost_letter_every == 0, cut).otherwise(F.col("word")).alias("word"))
    return words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """Grams shorter than ``LONGEST_GRAM`` that more than one of ``GRAM_SHARE`` words hold, with their counts.

    Each length has at most ``GRAM_SHARE`` times the mean word length of them.
    """
    places = F.explode(F.sequence(F.lit(1), F.length("word") - 1)).alias("place")
    grams = words.select("word", places).select(
        F.explode(F.array(*(F.substring("word", F.col("place"), F.lit(size)) for size in range(2, LONGEST_GRAM)))).alias("gram")
    )
    least = words.count() / GRAM_SHARE
    return {row.gram: row.n for row in grams.groupBy("gram").agg(F.count("*").alias("n")).where(F.col("n") > least).collect()}


def decompose(word: str, frequent: dict[str, int]) -> list[tuple[int, int, str]]:
    """One gram per place: where it starts, the last place that was read to choose it, and the gram."""
    grams = []
    for start in range(len(word) - 1):
        end = start + 2
        while word[start:end] in frequent and end - start < LONGEST_GRAM and end <= len(word):
            end += 1
        # A gram that would have grown on has read the end of the word, which is place len(word).
        grams.append((start, end - 1, word[start:end]))
    return grams


def merged_lists(word: str, frequent: dict[str, int]) -> tuple[set[str], set[str]]:
    """Keys of the merged gram lists that ``word`` is on after one edit.

    The first set is for a letter replaced or deleted, the second for a letter inserted. A word's
    keys of an edit equal those of the changed word for the edit that leads back.
    """
    size = len(word)
    grams = sorted(decompose(word, frequent), key=lambda g: (frequent.get(g[2], 0), zlib.crc32(g[2].encode()), g[0]))
    changed, inserted = set(), set()
    for place in range(size + 1):
        for keys, behind in ((changed, place + 1), (inserted, place)):
            if behind > size:
                continue
            kept = []
            for start, last_read, gram in grams:
                if last_read < place:
                    kept.append(f"{gram}<{start}")
                elif start >= behind:
                    kept.append(f"{gram}>{size - start}")
                if len(kept) == MERGED_LISTS:
                    break
            keys.add(" ".join(kept))
    return changed, inserted


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, other, other_n``: all ordered pairs of distinct words exactly one edit apart.

    An edit inserts, deletes or replaces one code point. ``words`` needs ``word`` (each once, at
    least ``LONGEST_GRAM + 2`` letters, so that every edit leaves a gram) and ``n``, and is read twice.
    """
    frequent = frequent_grams(words)

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist(), strict=True):
                changed, inserted = merged_lists(word, frequent)
                rows += [(key, word, n, False) for key in changed]
                rows += [(key, word, n, True) for key in inserted]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows, strict=True)], ["key", "word", "n", "inserted"])

    lists = words.select("word", "n").mapInArrow(postings, "key string, word string, n long, inserted boolean")
    lists = lists.withColumn("key", F.xxhash64("key"))
    one = lists.where(~F.col("inserted")).select("key", "word", "n")
    two = lists.select("key", F.col("word").alias("other"), F.col("n").alias("other_n"), "inserted")
    pairs = one.join(two, "key").where(
        F.when(F.col("inserted"), F.length("word") == F.length("other") + 1).otherwise(
            (F.length("word") == F.length("other")) & (F.col("word") < F.col("other"))
        )
        & (F.levenshtein("word", "other", 1) == 1)
    )
    there = F.struct("word", "n", "other", "other_n")
    back = F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    return pairs.select(F.inline(F.array(there, back))).distinct()


def _last_forms(links: DataFrame, folder: str) -> DataFrame:
    """``word, root``: follow ``word, form`` to the last form.

    Each round doubles the steps taken. A form occurs ten times as often as its word, so the
    longest way grows with the logarithm of the counts and a few rounds suffice.
    """
    ways = stored(links.select("word", F.col("form").alias("root")), f"{folder}/ways-0")
    number = 0
    while True:
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = ways.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        number += 1
        longer = stored(longer, f"{folder}/ways-{number}")
        if longer.where("moved").isEmpty():
            return longer.select("word", "root")
        ways = longer.select("word", "root")


def spelling_groups(words: DataFrame, times: int = 10) -> DataFrame:
    """Per row of ``words`` (``word, n``): its more frequent spelling and the root of its group.

    Returns ``word, form, root, n, n_near, form_n``. ``form`` is the word one edit away that occurs
    most (of equals the first in code-point order) if it occurs at least ``times`` as often, else
    NULL; ``root`` is the end of the way from form to form, the word itself where there is none;
    ``n_near`` counts the words one edit away. Other columns of ``words`` are ignored.
    """
    if times < 2:
        raise ValueError("a form must occur more often than its word")
    folder = new_work_dir(words.sparkSession, "spelling")
    words = stored(words.select("word", "n"), f"{folder}/words")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"), F.first("n").alias("n"))
    is_form = -F.col("best.less") >= times * F.col("n")
    near = near.select(
        "word",
        "n_near",
        F.when(is_form, F.col("best.other")).alias("form"),
        F.when(is_form, -F.col("best.less")).alias("form_n"),
    )
    near = stored(near, f"{folder}/near")
    roots = _last_forms(near.where(F.col("form").isNotNull()), folder)
    return (
        words.join(near, "word", "left")
        .join(roots, "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
    )


def run_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling groups of all repeated words of seven letters or more, with planted misspellings among them."""
    words = corpus_words(read_table(spark, data_dir, "documents"), 7, lost_letter_every=31)
    return spelling_groups(words.where(F.col("n") >= 2))
