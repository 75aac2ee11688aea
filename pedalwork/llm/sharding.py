"""Deal documents into a fixed number of shards of near-equal bytes, equal texts together.

Documents with equal texts form a group. Groups large enough to matter and parcels of many
small groups are packed by best-fit decreasing; their number has a fixed bound whatever the
size of the corpus, so the packing itself is a small step between distributed ones.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalwork.session import read_table, shared_dir

SHARDS = 16
PARCELS = 4096  # of small groups
HEAVY_PARTS = 256  # a group is packed by itself from 1/256 of a shard on: at most 256 x shards groups
SPLIT_PARTS = 64  # a group larger than a shard is split into so many parts
SLOT_ROWS = 100_000  # rows numbered by one task


class _Node:
    __slots__ = ("gap", "bin", "rank", "left", "right")

    def __init__(self, gap: int, bin_: int):
        self.gap, self.bin, self.left, self.right = gap, bin_, None, None
        self.rank = hashlib.blake2b(f"{gap},{bin_}".encode(), digest_size=8).digest()


class GapTree:
    """Remaining capacities of open bins in a balanced search tree (a treap with hashed ranks)."""

    def __init__(self):
        self._root: _Node | None = None

    @classmethod
    def _split(cls, node, key):
        """Nodes below ``key`` and the others."""
        if node is None:
            return None, None
        if (node.gap, node.bin) < key:
            node.right, above = cls._split(node.right, key)
            return node, above
        below, node.left = cls._split(node.left, key)
        return below, node

    @classmethod
    def _merge(cls, low, high):
        if low is None or high is None:
            return low or high
        if low.rank > high.rank:
            low.right = cls._merge(low.right, high)
            return low
        high.left = cls._merge(low, high.left)
        return high

    def add(self, gap: int, bin_: int) -> None:
        below, above = self._split(self._root, (gap, bin_))
        self._root = self._merge(self._merge(below, _Node(gap, bin_)), above)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the ``(gap, bin)`` with the least gap of at least ``size``."""
        below, above = self._split(self._root, (size, -1))
        node = above
        while node is not None and node.left is not None:
            node = node.left
        if node is None:
            self._root = below
            return None
        _, rest = self._split(above, (node.gap, node.bin + 1))
        self._root = self._merge(below, rest)
        return node.gap, node.bin


def best_fit_decreasing(sizes: list[int], capacity: int) -> tuple[list[int], int]:
    """The bin of each item, and the number of bins opened; no item may exceed ``capacity``."""
    bins, tree, opened = [0] * len(sizes), GapTree(), 0
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        if sizes[i] > capacity:
            raise ValueError(f"an item of {sizes[i]} exceeds the capacity {capacity}")
        gap, bin_ = tree.take_tightest(sizes[i]) or (capacity, opened)
        opened = max(opened, bin_ + 1)
        bins[i] = bin_
        tree.add(gap - sizes[i], bin_)
    return bins, opened


def fill_shards(sizes: list[int], shards: int) -> list[int]:
    """Best-fit decreasing with the least capacity found at which ``shards`` bins suffice."""
    total = sum(sizes)
    low = max([-(-total // shards), *sizes]) - 1
    high = low + max(sizes, default=0) + 1  # always enough: every closed bin is filled past low
    best, _ = best_fit_decreasing(sizes, high)
    while high - low > max(1, total // shards // 100_000):
        middle = (low + high) // 2
        bins, opened = best_fit_decreasing(sizes, middle)
        if opened <= shards:
            best, high = bins, middle
        else:
            low = middle
    return best


def shard_by_bytes(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Assign every row to one of ``shards`` shards with near-equal sums of sizes.

    A row's size is its text's UTF-8 bytes plus 1; a NULL text counts as an empty one.
    Equal texts share a shard, unless together they exceed a shard's fair share: such a
    group is split into parts. ``slot`` numbers a shard's rows from 0 without gaps. Returns
    ``doc_id, size, text_crc32, law, shard, slot, grown_shard``; other columns are ignored,
    repeated rows get slots of their own, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    ).checkpoint()  # small next to the texts, which are read only once
    group = ["text_hash", "text_crc32", "size"]
    groups = rows.groupBy(*group).agg((F.count(F.lit(1)) * F.col("size")).alias("bytes"))
    count, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    share = -(-total // shards)
    heavy = groups.filter(F.col("bytes") > share / HEAVY_PARTS).select(
        *group, F.when(F.col("bytes") > share, F.lit(SPLIT_PARTS)).otherwise(F.lit(1)).alias("parts")
    )
    # At most HEAVY_PARTS x shards groups are that large, so this broadcast has a fixed bound.
    units = rows.join(F.broadcast(heavy), group, "left").withColumn(
        "unit",
        F.when(F.col("parts").isNull(), F.struct(F.lit(0).alias("kind"), F.pmod("text_hash", F.lit(PARCELS)).alias("a"), F.lit(0).cast("long").alias("b"), F.lit(0).cast("long").alias("part")))
        .otherwise(F.struct(F.lit(1).alias("kind"), F.col("text_hash").alias("a"), F.col("text_crc32").alias("b"), F.pmod(F.xxhash64("doc_id"), F.col("parts").cast("long")).alias("part"))),
    )
    sums = units.groupBy("unit").agg(F.sum("size").alias("bytes")).orderBy("unit").collect()
    shard_of = fill_shards([row.bytes for row in sums], shards) if sums else []
    chosen = spark.createDataFrame(
        [(*row.unit, shard) for row, shard in zip(sums, shard_of, strict=True)],
        "kind int, a long, b long, part long, shard int",
    ).select(F.struct("kind", "a", "b", "part").alias("unit"), "shard")
    blocks = max(1, -(-count // (shards * SLOT_ROWS)))
    placed = units.join(F.broadcast(chosen), "unit").withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(blocks))
    )
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_slot")
    )
    within = Window.partitionBy("shard", "block").orderBy("doc_id", "text_hash")
    return (
        placed.withColumn("place", F.row_number().over(within))
        .join(starts, ["shard", "block"])
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.lit("bytes").alias("law"),
            "shard",
            (F.col("first_slot") + F.col("place") - 1).alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )


def run_document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes."""
    return shard_by_bytes(read_table(spark, data_dir, "documents"))
