"""Near-duplicate documents by an LSH forest over MinHash signatures, confirmed on full sets.

1. Every document's set of five-word shingles gets a MinHash signature. Documents with equal
   sets form a class and are represented once, so copies never meet pairwise.
2. The signatures are sorted in several orders (the trees of the forest). Neighbours in an
   order that share a prefix are candidates; where many documents share it, the prefix
   grows, region by region. Sorting spreads even one huge family over many tasks.
3. Candidates whose signatures agree well enough form families. Within each family the full
   shingle sets decide which documents are linked; large families are compared block by
   block in separate tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwork.llm.components import component_labels
from pedalwork.llm.shingles import shingle_sets
from pedalwork.session import read_table, shared_dir

SIMILARITY = 75  # percent
HASHES = 128
TREES = 10
DEPTHS = range(2, 7)  # hashes that candidates share at least, and in the densest regions
REGION = 4096  # documents from which on a region takes a longer prefix
AGREEMENT = 0.6  # of signatures, from which on a pair belongs to one family
BLOCK_SHINGLES = 4_000_000
BROADCAST_ROWS = 2_000_000

_rng = np.random.default_rng(20)
_FACTORS = _rng.integers(1, 1 << 32, HASHES, np.uint64).astype(np.uint32)[:, None] | np.uint32(1)
_TERMS = _rng.integers(0, 1 << 32, HASHES, np.uint64).astype(np.uint32)[:, None]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each of ``HASHES`` hash functions."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(values), 2048):
        np.minimum(least, (values[i : i + 2048] * _FACTORS + _TERMS).min(axis=1), out=least)
    return least


def _text_key() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def set_profiles(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id, text_key, n_shingles, class_id`` (a hash of the whole set) and ``signature``."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, classes, signatures = [], [], []
            for own in shingle_sets(batch.column("text")):
                sizes.append(len(own))
                digest = hashlib.blake2b(own.tobytes(), digest_size=8).digest()
                classes.append(int.from_bytes(digest, "little", signed=True) if len(own) else None)
                signatures.append(signature(own).astype(">u4").tobytes() if len(own) else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_key"),
                    pa.array(sizes, pa.int64()),
                    pa.array(classes, pa.int64()),
                    pa.array(signatures, pa.binary()),
                ],
                names=["doc_id", "text_key", "n_shingles", "class_id", "signature"],
            )

    return docs.select("doc_id", "text", _text_key().alias("text_key")).mapInArrow(
        profile, "doc_id long, text_key long, n_shingles long, class_id long, signature binary"
    )


def _roots(parent: np.ndarray) -> np.ndarray:
    while True:
        above = parent[parent]
        if np.array_equal(above, parent):
            return parent
        parent = above


def _regions(prefix: np.ndarray) -> np.ndarray:
    """For rows sorted by prefix (column 0: the tree), the row after the end of each row's region."""
    n = len(prefix)
    changed = np.zeros(n, bool)
    changed[0] = True
    for k in range(DEPTHS[0]):
        changed[1:] |= prefix[1:, k] != prefix[:-1, k]
    end = np.zeros(n, np.int64)
    open_ = np.ones(n, bool)
    for depth in DEPTHS:
        changed[1:] |= prefix[1:, depth] != prefix[:-1, depth]
        first = np.flatnonzero(changed)
        last = np.append(first[1:], n)
        size = np.repeat(last - first, last - first)
        settled = open_ & ((size <= REGION) | (depth == DEPTHS[-1]))
        end[settled] = np.repeat(last, last - first)[settled]
        open_ &= ~settled
    return end


def related(prefix: np.ndarray, signatures: np.ndarray) -> np.ndarray:
    """The first related row of each row, comparing neighbours in sorted order within their regions."""
    n = len(prefix)
    end, parent = _regions(prefix), np.arange(n)
    rows = np.arange(n)
    for step in range(1, REGION + 1):
        rows = rows[rows + step < end[rows]]
        if not len(rows):
            break
        apart = rows[parent[rows] != parent[rows + step]]
        near = np.zeros(len(apart), bool)
        for i in range(0, len(apart), 20_000):
            own = apart[i : i + 20_000]
            near[i : i + 20_000] = (signatures[own] == signatures[own + step]).mean(axis=1) >= AGREEMENT
        if near.any():
            for a in apart[near].tolist():
                b = a + step
                while parent[a] != a:
                    a = parent[a]
                while parent[b] != b:
                    b = parent[b]
                parent[max(a, b)] = min(a, b)
            parent = _roots(parent)
    return parent


def family_links(profiles: DataFrame) -> DataFrame:
    """Candidate links ``(a, b)`` between classes, as stars within the regions of each order."""
    width = 4 * HASHES // TREES // 4 * 4
    classes = profiles.filter("class_id is not null").groupBy("class_id").agg(F.first("signature").alias("signature"))
    orders = F.explode(
        F.array(*(F.struct(F.lit(t).alias("tree"), F.substring("signature", t * width + 1, 4 * DEPTHS[-1]).alias("prefix")) for t in range(TREES)))
    )
    # The last byte of every hash is enough to compare signatures.
    short = F.expr("unhex(regexp_replace(hex(signature), '.{6}(..)', '$1'))")
    rows = classes.select("class_id", short.alias("bytes"), orders.alias("o")).select("o.tree", "o.prefix", "class_id", "bytes")
    ordered = rows.repartitionByRange("tree", "prefix", "class_id").sortWithinPartitions("tree", "prefix", "class_id")

    def stars(held: list[pa.RecordBatch], whole: bool) -> tuple[pa.RecordBatch, list[pa.RecordBatch]]:
        """Links of the regions that are complete, and the rows of the one that may go on."""
        table = pa.Table.from_batches(held).combine_chunks()
        n = table.num_rows
        prefix = np.frombuffer(b"".join(table["prefix"].to_pylist()), ">u4").reshape(n, -1)
        prefix = np.column_stack([table["tree"].to_numpy(), prefix.astype(np.int64)])
        keep = n
        if not whole:
            same = (prefix[:, : DEPTHS[0] + 1] == prefix[-1, : DEPTHS[0] + 1]).all(axis=1)
            keep = int(np.argmax(same))
            if n - keep > 4 * REGION:  # go on with an overlap
                keep = n
        ids = table["class_id"].to_numpy()
        signatures = np.frombuffer(b"".join(table["bytes"].to_pylist()), np.uint8).reshape(n, -1)
        rest = table.slice(keep if keep < n else n - REGION if not whole else n).to_batches()
        first = related(prefix[:keep], signatures[:keep]) if keep else np.zeros(0, np.int64)
        found = np.flatnonzero(first != np.arange(keep))
        return pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(ids[first[found]])], names=["a", "b"]), rest

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= 2 * REGION:
                links, held = stars(held, False)
                yield links
        if sum(map(len, held)):
            yield stars(held, True)[0]

    return ordered.mapInArrow(neighbours, "a long, b long")


def linked_sets(sets: list[np.ndarray], percent: int = SIMILARITY) -> np.ndarray:
    """The first member of each set's component; sets are linked from ``percent`` similarity on.

    Each set is compared once with all sets not reached yet, by its members' marks.
    """
    sizes = np.array([len(s) for s in sets])
    root = np.full(len(sets), -1)
    _, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.append(0, np.cumsum(sizes))
    marks = np.zeros(int(numbers.max()) + 1, np.int64)
    left = np.arange(len(sets))  # sets not reached yet; their members stand one after another
    members, begins = numbers, starts[:-1]
    for first in range(len(sets)):
        if root[first] >= 0:
            continue
        root[first] = first
        frontier = [first]
        while frontier:
            waiting = root[left] < 0
            if not waiting.any():
                return root
            if waiting.mean() < 0.7:
                left = left[waiting]
                members = np.concatenate([numbers[starts[i] : starts[i + 1]] for i in left])
                begins = np.append(0, np.cumsum(sizes[left]))[:-1]
                waiting = np.ones(len(left), bool)
            one = frontier.pop()
            own = numbers[starts[one] : starts[one + 1]]
            marks[own] = 1
            shared = np.add.reduceat(marks[members], begins)
            marks[own] = 0
            reached = left[waiting & (100 * shared >= percent * (sizes[one] + sizes[left] - shared))]
            root[reached] = first
            frontier += reached.tolist()
    return root


def confirmed_links(docs: DataFrame, profiles: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` between classes of a family whose full shingle sets are similar enough."""
    one = F.struct("doc_id", "n_shingles")
    members = (
        profiles.join(families.withColumnRenamed("node", "class_id"), "class_id")
        .groupBy("class_id", "component")
        .agg(F.min(one).alias("one"))
        .select("class_id", "component", "one.*")
        .checkpoint()
    )
    blocks = members.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / F.lit(BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    wanted = members.select("doc_id").distinct()
    if members.count() <= BROADCAST_ROWS:
        wanted, members = F.broadcast(wanted), F.broadcast(members.join(blocks, "component").drop("doc_id", "n_shingles"))
    else:
        members = members.join(blocks, "component").drop("doc_id", "n_shingles")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for s in shingle_sets(batch.column("text")) if len(s)]
            keys = [int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                names=["class_id", "members"],
            )

    texts = docs.select("doc_id", "text").join(wanted.withColumnRenamed("doc_id", "wanted_id"), F.col("doc_id").eqNullSafe(F.col("wanted_id")), "left_semi")
    sets = texts.mapInArrow(full_sets, "class_id long, members binary").join(members, "class_id")
    own = F.pmod(F.xxhash64("class_id"), F.col("blocks").cast("long")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least(other, F.col("own")).alias("low"), F.greatest(other, F.col("own")).alias("high")),
    )
    dealt = sets.withColumn("own", own).withColumn("pair", F.explode(pairs))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("class_id").sort_values("class_id", ignore_index=True)
        ids = rows["class_id"].to_numpy()
        first = linked_sets([np.frombuffer(m, np.uint64) for m in rows["members"]], percent)
        found = first != np.arange(len(ids))
        return pd.DataFrame({"a": ids[found], "b": ids[first[found]]})

    return dealt.groupBy("component", "pair").applyInPandas(link, "a long, b long")


def _components(docs: DataFrame, percent: int) -> DataFrame:
    """Per row: ``doc_id, text_key, n_shingles, component``; no component for texts without words."""
    shared_dir(docs.sparkSession)
    profiles = set_profiles(docs).checkpoint()
    families = component_labels(family_links(profiles))
    labels = component_labels(confirmed_links(docs, profiles, families, percent))
    return profiles.join(labels.withColumnRenamed("node", "class_id"), "class_id", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("component", "class_id").alias("component")
    )


def near_duplicates(docs: DataFrame, percent: int = SIMILARITY) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked if their sets of five-word shingles have at least ``percent``
    percent of their union in common; a component is what links reach. ``component_id`` is
    its smallest ``doc_id``, and ``kept`` marks the row that bears it. A text of fewer than
    five words is one shingle; a NULL text or one without words is linked with nothing.
    Repeated rows are copies of each other and give repeated results. A component without
    any ``doc_id`` has a NULL ``component_id``, and its rows are kept. Other columns are
    ignored; an empty table gives an empty result.
    """
    rows = _components(docs, percent)
    least = rows.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("least_id"))
    component_id = F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("least_id"))
    return rows.join(least, "component", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def one_of_each(docs: DataFrame, percent: int = SIMILARITY) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, with one row of each component.

    The row with the smallest id stays; rows without an id come last, and equal ids are told
    apart by their texts. All rows without words stay.
    """
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key")
    rows = _components(docs, percent).filter("component is not null")
    best = rows.groupBy("component").agg(F.min(place).alias("best"))
    counts = (
        rows.join(best, "component")
        .groupBy(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key"), place.eqNullSafe(F.col("best")).alias("stays"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .checkpoint()
    )

    def among(found: DataFrame, how: str, rows: DataFrame) -> DataFrame:
        found = found.select("found_id", "found_key")
        found = F.broadcast(found) if found.count() <= BROADCAST_ROWS else found
        same = rows["doc_id"].eqNullSafe(found["found_id"]) & (F.xxhash64(F.coalesce(rows["text"], F.lit(""))) == found["found_key"])
        return rows.join(found, same, how)

    left = among(counts.filter("not stays"), "left_anti", docs)
    repeated = counts.filter("stays and n_rows > 1")
    if repeated.isEmpty():
        return left
    key = "near_duplicate_text_key"
    once = among(repeated, "left_semi", left).withColumn(key, _text_key()).dropDuplicates(["doc_id", key]).drop(key)
    return among(repeated, "left_anti", left).union(once)


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
