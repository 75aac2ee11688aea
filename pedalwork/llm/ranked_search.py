"""Ranked lexical search of short queries in all documents by bit-sliced Bloom signatures.

The index holds blocks of documents of similar size. Each document sets a few bits for every
distinct term, and further bits for terms that it holds at least 2, 4, 8, ... times. A block is
stored by slices: one bitmap over its documents per bit. The bitmaps of a term, combined, show
all documents that hold it and a few that don't, so the weighted sum over a query's terms is
never below a document's score.

A search first scores the documents with the highest bounds exactly. Their worst score that still
makes the list is a bar; every document whose bound reaches the bar is scored exactly, so nothing
is lost. Terms are told apart by 64-bit hashes.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalwork.llm.shingles import mix
from pedalwork.session import new_work_dir, read_table, stored

TOP = 50
BLOCK_DOCS = 1024
BLOCK_BYTES = 16 << 20
HASHES = 2
SLICES_PER_BIT = 6  # of the largest document of a block
MOST_SLICES = 1 << 16  # larger documents get looser bounds
LEVELS = 7  # a term counts as held at least 1, 2, 4, ... times
ITEMS_AT_ONCE = 1000
BROADCAST_ROWS = 1_000_000

_VALUE = np.zeros(256, np.uint64)  # of a byte in a term's hash; 0 between terms, A-Z count as a-z
for _first, _last in (("0", "9"), ("a", "z"), ("\x80", "\xff")):
    _VALUE[ord(_first) : ord(_last) + 1] = np.arange(ord(_first), ord(_last) + 1) + 1
_VALUE[ord("A") : ord("Z") + 1] = _VALUE[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_SLICE_BYTES = 1 << 20


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of all texts in order, and how many each text has.

    Terms are runs of ASCII letters, digits and all characters beyond ASCII; NULL has none.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[ends[0] : ends[-1]] if buffer is not None and len(texts) else np.zeros(0, np.uint8)
    firsts = ends[:-1] - ends[0]
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    begin = 0
    while begin < len(data):
        end = min(begin + _SLICE_BYTES, len(data))
        while end < len(data) and _VALUE[data[end]]:  # never cut a term
            end += 1
        values = _VALUE[data[begin:end]]
        inside = values > 0
        heads = inside.copy()
        heads[1:] &= ~inside[:-1]
        own = firsts[np.searchsorted(firsts, begin) : np.searchsorted(firsts, end)] - begin
        heads[own] = inside[own]
        at = np.flatnonzero(heads)
        if len(at):
            place = np.arange(at[0], len(values)) - np.repeat(at, np.diff(at, append=len(values)))
            powers = np.full(place.max() + 1, _BASE, np.uint64)
            hashes.append(mix(np.add.reduceat(values[at[0] :] * np.multiply.accumulate(powers)[place], at - at[0])))
            starts.append(at + begin)
        begin = end
    found = np.searchsorted(np.concatenate(starts), np.append(firsts, len(data)))
    return np.concatenate(hashes), np.diff(found)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches into parts of about ``BLOCK_BYTES`` of text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy().astype(np.int64))
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + BLOCK_BYTES, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def _bits(terms: np.ndarray, level: int, slices: int) -> np.ndarray:
    """The slices of ``terms`` at ``level``: one row per hash function."""
    salts = np.arange(1, HASHES + 1, dtype=np.uint64)[:, None] + np.uint64(level * HASHES)
    return (mix(terms[None, :] ^ mix(salts)) % np.uint64(slices)).astype(np.int64)


def build_index(docs: DataFrame) -> DataFrame:
    """Blocks of bit-sliced signatures: ``texts array<long>, lengths array<long>, n_slices, slices``.

    ``texts`` holds the hashes of the whole texts, ``lengths`` their numbers of terms. Texts
    without terms are left out.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            hashes, lengths = term_hashes(part.column("text"))
            doc = np.repeat(np.arange(len(lengths)), lengths)
            order = np.lexsort((hashes, doc))
            doc, hashes = doc[order], hashes[order]
            new = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1]))[: len(doc)])
            level = np.minimum(np.log2(np.diff(new, append=len(doc))).astype(np.int64), LEVELS - 1)
            doc, hashes = doc[new], hashes[new]
            bits = np.bincount(doc, (level + 1) * HASHES, len(lengths))
            by_size = np.argsort(bits, kind="stable")
            by_size = by_size[lengths[by_size] > 0]
            texts = part.column("text_hash").to_numpy()
            for first in range(0, len(by_size), BLOCK_DOCS):
                members = by_size[first : first + BLOCK_DOCS]
                column = np.full(len(lengths), -1)
                column[members] = np.arange(len(members))
                wanted = int(bits[members].max()) * SLICES_PER_BIT
                slices = min(1 << (wanted - 1).bit_length(), MOST_SLICES)
                signature = np.zeros((slices, len(members)), bool)
                own = column[doc] >= 0
                for step in range(LEVELS):
                    held = own & (level >= step)
                    signature[_bits(hashes[held], step, slices), column[doc[held]]] = True
                row = {
                    "texts": texts[members].tolist(),
                    "lengths": lengths[members].tolist(),
                    "n_slices": slices,
                    "slices": np.packbits(signature, axis=1).tobytes(),
                }
                yield pa.RecordBatch.from_pylist([row])

    return docs.select("text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        blocks, "texts array<long>, lengths array<long>, n_slices long, slices binary"
    )


@dataclass
class Queries:
    """Some items with the weights of their terms in a corpus of ``n_docs`` documents."""

    items: list
    terms: np.ndarray  # sorted hashes of all items' terms
    of_item: list[np.ndarray]  # each item's places in ``terms``
    weights: np.ndarray
    n_docs: int
    n_terms: int

    def spread(self, lengths: np.ndarray) -> np.ndarray:
        """How strongly documents of these lengths damp repeated terms."""
        return 50 + (50 * lengths * self.n_docs) // self.n_terms


def _gain(times, spread):
    """What a term that occurs ``times`` times adds to a score per unit of weight."""
    return (1_000_000_000 * times) // (1000 * times + 20 * spread)


def _weigh(docs: DataFrame, items: list[tuple]) -> Queries:
    """Count over all documents what the weights of the items' terms need."""
    hashes, lengths = term_hashes(pa.array([text for _, text in items], pa.string()))
    own = np.split(hashes, np.cumsum(lengths)[:-1])
    terms = np.unique(hashes)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(terms) + 2, np.int64)  # documents by term, then all documents and all terms
        for part in _parts(batches):
            hashes, lengths = term_hashes(part.column("text"))
            found[-2:] += (np.count_nonzero(lengths), len(hashes))
            if len(terms):
                at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
                doc = np.repeat(np.arange(len(lengths)), lengths)
                known = terms[at] == hashes
                held = np.unique(doc[known] * len(terms) + at[known])
                found[:-2] += np.bincount(held % len(terms), minlength=len(terms))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), pa.array(found)], ["place", "n"])

    totals = docs.select("text").mapInArrow(counts, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    found = dict(map(tuple, totals.collect()))  # one row per term of the items
    n_docs, n_terms = found.get(len(terms), 0), found.get(len(terms) + 1, 0)
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * found.get(i, 0) + 1))) for i in range(len(terms))]
    places = [np.searchsorted(terms, np.unique(one)) for one in own]
    return Queries([item for item, _ in items], terms, places, np.array(weights, np.float64), n_docs, n_terms)


def _block_bounds(row: dict, queries: Queries) -> np.ndarray:
    """Upper bounds of all items' scores (rows) for the documents of one block (columns)."""
    lengths = np.array(row["lengths"])
    slices = np.frombuffer(row["slices"], np.uint8).reshape(row["n_slices"], -1)
    spread = queries.spread(lengths)
    bounds = np.zeros((len(queries.items), len(lengths)))
    held, before = np.full((len(queries.terms), slices.shape[1]), 255, np.uint8), 0
    for level in range(LEVELS):
        held &= np.bitwise_and.reduce(slices[_bits(queries.terms, level, len(slices))], axis=0)
        some = held.any(axis=1)
        most = _gain(2 ** (level + 1) - 1, spread) if level < LEVELS - 1 else np.full(len(lengths), 1_000_000)
        present = np.unpackbits(held, axis=1, count=len(lengths))
        for number, places in enumerate(queries.of_item):
            places = places[some[places]]
            if len(places):
                bounds[number] += queries.weights[places] @ present[places] * (most - before)
        before = most
    return bounds


def _highest_bounds(index: DataFrame, queries: Queries, top: int) -> DataFrame:
    """``item, text_hash``: the ``top`` documents of each item with the highest bounds."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = np.zeros((len(queries.items), 0), np.int64)
        bounds = np.zeros(texts.shape)
        for row in itertools.chain.from_iterable(batch.to_pylist() for batch in batches):
            new = _block_bounds(row, queries)
            bounds = np.hstack([bounds, new])
            texts = np.hstack([texts, np.broadcast_to(np.array(row["texts"]), new.shape)])
            if bounds.shape[1] > top:
                kept = np.argpartition(-bounds, top - 1, axis=1)[:, :top]
                bounds, texts = np.take_along_axis(bounds, kept, 1), np.take_along_axis(texts, kept, 1)
        item, column = np.nonzero(bounds)
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(texts[item, column]), pa.array(bounds[item, column])], ["item", "text_hash", "bound"])

    highest = Window.partitionBy("item").orderBy(F.desc("bound"), "text_hash")
    found = index.mapInArrow(best, "item long, text_hash long, bound double")
    return found.withColumn("place", F.row_number().over(highest)).where(F.col("place") <= top).select("item", "text_hash")


def _reaching(index: DataFrame, queries: Queries, bars: np.ndarray) -> DataFrame:
    """``item, text_hash``: all documents whose bound reaches their item's bar."""

    def reaching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in itertools.chain.from_iterable(batch.to_pylist() for batch in batches):
            item, column = np.nonzero(_block_bounds(row, queries) >= bars[:, None])
            yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(np.array(row["texts"])[column])], ["item", "text_hash"])

    return index.mapInArrow(reaching, "item long, text_hash long")


def _scores(docs: DataFrame, wanted: DataFrame, queries: Queries) -> DataFrame:
    """Exact scores ``item, doc_id, score`` of the ``wanted`` pairs of item and text."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            hashes, lengths = term_hashes(part.column("text"))
            at = np.minimum(np.searchsorted(queries.terms, hashes), len(queries.terms) - 1)
            at[queries.terms[at] != hashes] = len(queries.terms)
            rows, items, scores = [], [], []
            ends = np.cumsum(lengths)
            for row, own in enumerate(part.column("items").to_pylist()):
                times = np.bincount(at[ends[row] - lengths[row] : ends[row]], minlength=len(queries.terms) + 1)
                worth = queries.weights.astype(np.int64) * _gain(times[:-1], queries.spread(lengths[row]))
                rows += [row] * len(own)
                items += own
                scores += [int(worth[queries.of_item[item]].sum()) for item in own]
            found = [pa.array(items, pa.int64()), part.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(scores, pa.int64())]
            yield pa.RecordBatch.from_arrays(found, ["item", "doc_id", "score"])

    wanted = wanted.groupBy("text_hash").agg(F.collect_set("item").alias("items"))
    wanted = stored(wanted, new_work_dir(docs.sparkSession, "search-wanted"))
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).join(wanted, "text_hash")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "text", "items").mapInArrow(scored, f"item long, doc_id {id_type}, score long").where("score > 0")


def search(docs: DataFrame, items: DataFrame, top: int = TOP, index: DataFrame | None = None) -> DataFrame:
    """The ``top`` documents of each item with the highest scores above 0.

    Returns ``item_id, rank, doc_id, score``; equal scores rank by ``doc_id``. A term's weight falls
    with the number of documents that hold it; further occurrences add less and less, the more so
    in long documents. Each row of ``docs`` is a document of its own, also a repeated one; NULL and
    empty texts are found by nothing. Rows of ``items`` with the same id are one item, those without
    an id or text find nothing. ``index`` is what ``build_index`` returned for the same documents.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "search")
    if index is None:
        index = stored(build_index(docs), f"{folder}/index")
    texts = F.array_join(F.array_sort(F.collect_list("text")), " ").alias("text")
    asked = items.where("item_id IS NOT NULL").groupBy("item_id").agg(texts).toLocalIterator()
    ranking = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    item_type, id_type = (table.schema[name].dataType.simpleString() for table, name in ((items, "item_id"), (docs, "doc_id")))
    found = spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id {id_type}, score long")
    for number in itertools.count():
        block = [tuple(row) for row in itertools.islice(asked, ITEMS_AT_ONCE)]
        if not block:
            break
        queries = _weigh(docs, block)
        if not queries.n_terms or not len(queries.terms):
            continue
        first = _scores(docs, _highest_bounds(index, queries, top), queries)
        bars = np.ones(len(block))
        for row in first.withColumn("place", F.row_number().over(ranking)).where(F.col("place") == top).collect():  # one row per item
            bars[row["item"]] = row["score"]
        ranked = _scores(docs, _reaching(index, queries, bars), queries)
        ranked = ranked.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= top)
        names = F.broadcast(spark.createDataFrame(list(enumerate(queries.items)), f"item long, item_id {item_type}"))
        ranked = ranked.join(names, "item").select("item_id", "rank", "doc_id", "score")
        found = found.union(stored(ranked, f"{folder}/found-{number}"))
    return found


def run_ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that best match each benchmark item."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
