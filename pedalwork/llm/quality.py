"""Document quality scores from supervised subword embeddings.

A word's vector is the mean of the learned vectors of its hashed features: the word itself,
its character n-grams and, for a word that repeats the one before, a repeat mark. A
document's vector is the mean over its words, followed by a softmax over the two labels.
Training is plain stochastic gradient descent in numpy on a bounded sample of labelled
documents; scoring runs on every whole text in Arrow tasks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import islice
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwork.session import read_table

SAMPLE = 2500  # labelled documents that training reads at most
BUCKETS = 1 << 18
MASK = BUCKETS - 1
GRAM = 4
DIMENSIONS = 8
EPOCHS = 4
RATE = 2.0
THRESHOLD = 0.7
REMEMBERED_WORDS = 300_000
REPEAT = BUCKETS  # the feature of a word that repeats the one before
EMPTY = BUCKETS + 1  # the only feature of a text without words


def word_features(word: str) -> list[int]:
    """Feature numbers of a word: the whole word and its n-grams of ``GRAM`` bytes, ends marked."""
    data = f"<{word}>".encode()
    found = [crc32(data[i : i + GRAM]) & MASK for i in range(len(data) - GRAM + 1)]
    found.append(crc32(data, 1) & MASK)
    return found


def document_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The features of a text and their weights, which sum to 1."""
    words = (text or "").split()
    if not words:
        return np.array([EMPTY]), np.ones(1, np.float32)
    repeats = sum(map(eq, words, islice(words, 1, None)))
    weights: Counter[int] = Counter({REPEAT: float(repeats)})
    for word, n in Counter(words).items():
        found = word_features(word)
        for feature in found:
            weights[feature] += n / len(found)
    values = np.fromiter(weights.values(), np.float32)
    return np.fromiter(weights.keys(), np.int64), values / values.sum()


def train(texts: list[str | None], labels: list[int], seed: int = 1) -> np.ndarray:
    """Fit the embeddings and return each feature's contribution to the log-odds of label 1.

    The last entry is the bias. Scores are linear in the averaged vectors, so these
    contributions are all that scoring needs.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (BUCKETS + 2, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    output, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    examples = [document_features(text) for text in texts]
    targets = np.eye(2, dtype=np.float32)[np.asarray(labels, int)]
    total, done = EPOCHS * len(examples), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(examples)):
            features, weights = examples[i]
            hidden = weights @ vectors[features]
            logits = output @ hidden + bias
            odds = np.exp(logits - logits.max())
            step = (targets[i] - odds / odds.sum()) * (RATE * (1 - done / total))
            # Features are scaled by their weights' norm, so long texts teach as much as short ones.
            vectors[features] += np.outer(weights / np.sqrt(weights @ weights), step @ output)
            output += np.outer(step, hidden)
            bias += step * 0.05
            done += 1
    return np.append(vectors @ (output[1] - output[0]), bias[1] - bias[0]).astype(np.float32)


def _is_held_out() -> F.Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE) -> tuple[list[str | None], list[int]]:
    """Texts and quality labels of at most ``limit`` labelled documents, chosen by hash.

    Held-out documents (CRC-32 of the id as text, modulo 4, is 2) are never taken.
    """
    chosen = (
        labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~_is_held_out())
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").collect()  # about ``limit`` texts
    rows.sort(key=lambda row: (row.doc_id, row.text or ""))
    return [row.text for row in rows], [row.quality for row in rows]


class Scorer:
    """Log-odds of texts from the features' contributions, remembering frequent words."""

    def __init__(self, contributions: np.ndarray):
        self._parts = contributions.tolist()
        self._words: dict[str, float] = {}

    def score(self, text: str | None) -> float:
        words = (text or "").split()
        if not words:
            return self._parts[EMPTY] + self._parts[-1]
        known, parts = self._words, self._parts
        for word in [word for word in set(words) if word not in known]:
            found = word_features(word)
            known[word] = sum(map(parts.__getitem__, found)) / len(found)
        repeats = sum(map(eq, words, islice(words, 1, None)))
        total = sum(map(known.__getitem__, words)) + repeats * parts[REPEAT]
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        return total / (len(words) + repeats) + parts[-1]


def score_quality(docs: DataFrame, contributions: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """All columns of ``docs`` that are named here, plus scores: ``doc_id, held_out, score, predicted``.

    ``score`` runs from 0 to 1 and is higher where label 1 is likelier; ``predicted`` is 1
    from ``threshold`` on. Only the text counts. NULL and empty texts get the score learned
    for texts without words; repeated rows give repeated results; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(contributions)  # one fixed-size vector

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = None
        for batch in batches:
            scorer = scorer or Scorer(shared.value)
            odds = np.array([scorer.score(text.as_py()) for text in batch.column("text")])
            score = pa.array(1 / (1 + np.exp(-np.clip(odds, -50, 50))), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), score], names=["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(scores, "doc_id long, score double")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, contributions: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text scores at least ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(contributions)
    odds = float(np.log(threshold / (1 - threshold)))
    at = docs.columns.index("text")

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = None
        for batch in batches:
            scorer = scorer or Scorer(shared.value)
            yield batch.filter(pa.array([scorer.score(text.as_py()) >= odds for text in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(good, docs.schema)


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labelled ones that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    texts, labels = training_sample(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, train(texts, labels))
