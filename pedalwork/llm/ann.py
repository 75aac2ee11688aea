"""Approximate nearest neighbours by multiprobe p-stable hashing.

Every vector falls into one bucket per table: random projections, shifted and cut into
steps. A query visits its own bucket and then those reached by moving some projections over
their nearer step edges, in the order in which they are most likely to hold a neighbour.
Candidates of all tables meet the query in Arrow tasks that compute exact distances; only
each task's nearest rows travel on.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalwork.session import read_table, shared_dir

NEIGHBOURS = 10
TABLES = 6
PROJECTIONS = 6
PROBES = 36
STEP = 2.0  # of a projection, in standard deviations of the projected vectors
BLOCK_ROWS = 4096  # of a bucket that one task compares
SAMPLE = 2000


def probe_order(offsets: np.ndarray, probes: int) -> list[tuple[tuple[int, int], ...]]:
    """The likeliest perturbations of a bucket, best first, starting with none.

    ``offsets`` are the query's places within its steps, from 0 to 1. Moving projection i
    down costs the squared distance to the lower edge, moving it up that to the upper one; a
    set of moves costs the sum, and each projection moves once at most. Sets are enumerated
    from a heap by shifting or extending the last move of the cheapest set so far.
    """
    moves = sorted([(x * x, i, -1) for i, x in enumerate(offsets)] + [((1 - x) ** 2, i, 1) for i, x in enumerate(offsets)])
    found: list[tuple[tuple[int, int], ...]] = [()]
    heap = [(moves[0][0], (0,))]
    while heap and len(found) < probes:
        cost, chosen = heapq.heappop(heap)
        touched = [moves[k][1] for k in chosen]
        if len(set(touched)) == len(touched):
            found.append(tuple((moves[k][1], moves[k][2]) for k in chosen))
        last = chosen[-1]
        if last + 1 < len(moves):
            heapq.heappush(heap, (cost - moves[last][0] + moves[last + 1][0], (*chosen[:-1], last + 1)))
            heapq.heappush(heap, (cost + moves[last + 1][0], (*chosen, last + 1)))
    return found


class Tables:
    """Random projections for vectors of one dimension, scaled by a sample of them."""

    def __init__(self, sample: np.ndarray, tables: int = TABLES, projections: int = PROJECTIONS, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.shape = tables, projections
        lines = rng.standard_normal((sample.shape[1], tables * projections))
        projected = sample @ lines
        spread = projected.std(axis=0)
        spread[spread == 0] = 1.0
        self.lines = lines / (spread * STEP)
        self.shifts = rng.uniform(0, 1, tables * projections) - (projected.mean(axis=0) / (spread * STEP))

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Projections in units of steps: (vector, table, projection)."""
        return (vectors @ self.lines + self.shifts).reshape(len(vectors), *self.shape)


def _keys(cells: np.ndarray) -> np.ndarray:
    """One long per row of integer cells."""
    factors = np.array([pow(1000003, k + 1, 1 << 63) for k in range(cells.shape[-1])], np.int64)
    return (cells.astype(np.int64) * factors).sum(axis=-1)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, tables: int = TABLES, probes: int = PROBES
) -> DataFrame:
    """The ``k`` nearest rows found for each query: ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id`` and ``embedding``. ``score`` is the Euclidean distance in
    double precision; ties go to the smaller ``vec_id``; a query never finds rows with its
    own id. Vectors that are NULL, zero, of another length than most, or hold NULL or
    non-finite numbers take no part. Equal vectors are searched once and stand for the
    ``k + 1`` smallest ids among them, which are all that can be in an answer. A query that
    meets fewer than ``k`` rows in its buckets is compared with all rows instead, so only
    small tables give fewer than ``k``. Extra columns are ignored; repeated rows count once.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    value = F.col("embedding").cast("array<double>")
    usable = (
        F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(value, lambda x: x != 0)
        & F.col("vec_id").isNotNull()
    )
    clean = vectors.filter(usable).select("vec_id", value.alias("embedding"))
    top = clean.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if top is None:
        return spark.createDataFrame([], schema)
    size = top.n
    clean = clean.filter(F.size("embedding") == size)
    asked = (
        queries.filter(usable).select(F.col("vec_id").alias("query_id"), value.alias("embedding"))
        .filter(F.size("embedding") == size).dropDuplicates(["query_id"])
    )
    # Copies shrink within each task first; then only k + 1 ids of each vector remain.
    smallest = F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))), 1, k + 1)
    salted = clean.groupBy("embedding", F.pmod(F.xxhash64("vec_id"), F.lit(64)).alias("salt")).agg(
        F.slice(F.array_sort(F.collect_set("vec_id")), 1, k + 1).alias("ids")
    )
    distinct = salted.groupBy("embedding").agg(smallest.alias("ids")).checkpoint()
    sample = distinct.orderBy(F.xxhash64("embedding")).limit(SAMPLE).select("embedding").collect()
    hashing = Tables(np.array([row.embedding for row in sample]), tables)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _keys(np.floor(hashing.places(_matrix(batch.column("embedding"), size))))
            for table in range(tables):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(batch), table, np.int32)), pa.array(keys[:, table]), batch.column("ids"), batch.column("embedding")],
                    names=["tab", "bucket", "ids", "embedding"],
                )

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = hashing.places(_matrix(batch.column("embedding"), size))
            cells = np.floor(places)
            rows = []
            for i in range(len(batch)):
                for table in range(tables):
                    moved = np.repeat(cells[i, table][None], probes, axis=0)
                    found = probe_order(places[i, table] - cells[i, table], probes)
                    for row, moves in zip(moved, found, strict=False):
                        for projection, way in moves:
                            row[projection] += way
                    rows += [(i, table, key) for key in set(_keys(moved[: len(found)]).tolist())]
            at, table, key = map(np.array, zip(*rows, strict=True)) if rows else [np.zeros(0, int)] * 3
            yield pa.RecordBatch.from_arrays(
                [pa.array(table.astype(np.int32)), pa.array(key.astype(np.int64)), batch.column("query_id").take(pa.array(at)), batch.column("embedding").take(pa.array(at))],
                names=["tab", "bucket", "query_id", "embedding"],
            )

    def nearest(rows: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        out = []
        points = dict(list(rows.groupby("cell")))
        for cell, asked_here in asking.groupby("cell"):
            if cell not in points:
                continue
            ids = points[cell]["ids"].tolist()
            data = np.stack(points[cell]["embedding"].to_numpy())
            lengths = (data**2).sum(axis=1)
            for query, vector in zip(asked_here["query_id"], asked_here["embedding"], strict=True):
                # Every point stands for at least one id, so k + 1 points hold the answer; near ties stay.
                rough = lengths - 2 * (data @ vector)
                edge = np.partition(rough, k)[k] if len(rough) > k + 1 else np.inf
                near = np.flatnonzero(rough <= edge + 1e-9 * (1 + abs(edge)))
                exact = np.sqrt(((data[near] - vector) ** 2).sum(axis=1)).tolist()
                out += [(query, i, d) for n, d in zip(near.tolist(), exact, strict=True) for i in ids[n] if i != query]
        found = pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).drop_duplicates()
        return found.sort_values(["score", "vec_id"]).groupby("query_id").head(k)

    def compare(index_rows: DataFrame, query_rows: DataFrame, parts: int) -> DataFrame:
        """Neighbours among rows of equal ``cell``; cells are dealt into ``parts`` tasks' groups."""
        part = F.pmod(F.xxhash64("cell"), F.lit(parts)).alias("part")
        left, right = index_rows.groupBy(part), query_rows.groupBy(part)
        return left.cogroup(right).applyInPandas(nearest, "query_id long, vec_id long, score double").distinct()

    indexed = distinct.mapInArrow(index, "tab int, bucket long, ids array<long>, embedding array<double>")
    visits = asked.mapInArrow(visit, "tab int, bucket long, query_id long, embedding array<double>")
    rows = distinct.count()
    # Buckets are split into blocks by their size, so that no task gets a whole large one.
    blocks = (
        distinct.select("embedding").withColumn("ids", F.array(F.lit(0).cast("long")))
        .mapInArrow(index, indexed.schema).groupBy("tab", "bucket")
        .agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    )
    block = F.pmod(F.xxhash64("embedding"), F.col("blocks").cast("long")).cast("int")
    found = compare(
        indexed.join(blocks, ["tab", "bucket"]).select(F.xxhash64("tab", "bucket", block).alias("cell"), "ids", "embedding"),
        visits.join(blocks, ["tab", "bucket"])
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(F.xxhash64("tab", "bucket", "block").alias("cell"), "query_id", "embedding"),
        max(1, -(-rows * tables // (2 * BLOCK_ROWS))),
    ).checkpoint()

    enough = found.groupBy("query_id").agg(F.countDistinct("vec_id").alias("n")).filter(F.col("n") >= k)
    lonely = asked.join(enough, "query_id", "left_anti").checkpoint()
    if not lonely.isEmpty():
        # The stated queries that are left meet all rows, block by block.
        parts = max(1, -(-rows // BLOCK_ROWS))
        cell = F.pmod(F.xxhash64("embedding"), F.lit(parts)).alias("cell")
        everywhere = lonely.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).cast("long").alias("cell"), "query_id", "embedding")
        found = found.union(compare(distinct.select(cell, "ids", "embedding"), everywhere, parts)).distinct()
    ranked = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def run_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest embeddings of every one whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 100 == 0))
