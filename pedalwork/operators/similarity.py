"""Pairs of similar sets without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def similar_sets(df: DataFrame, name: str, elements: str, least: float) -> DataFrame:
    """``first, second, similarity``: all pairs of rows whose sets share enough elements.

    ``name`` identifies a row, ``elements`` is its array of distinct values. The similarity of two
    sets is the number of elements in both divided by the number in either; pairs from ``least``
    (above 0) on are returned once, ``first`` being the smaller name.

    Two such sets must share one of their rarest elements: with the elements of each set in order of
    rarity, a few at its beginning suffice. Only sets that meet in one of those are compared, and of
    them only those whose sizes and places still allow enough common elements.
    """
    rows = df.select(F.col(name).alias("name"), F.explode(elements).alias("element"))
    rarity = rows.groupBy("element").agg(F.count(F.lit(1)).alias("n"))
    ordered = (
        rows.join(rarity, "element")
        .groupBy("name")
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("n", "element"))), lambda e: e["element"]).alias("elements"))
        .withColumn("size", F.size("elements"))
    )
    # The small allowance keeps products like 0.6 * 15 from being rounded up.
    telling = F.col("size") - F.ceil(least * F.col("size") - 1e-9).cast("int") + 1
    heads = ordered.select("name", "size", F.posexplode(F.slice("elements", F.lit(1), telling)).alias("place", "element"))
    one, two = (
        heads.select("element", F.col("name").alias(side), F.col("size").alias(f"{side}_size"), F.col("place").alias(f"{side}_place"))
        for side in ("first", "second")
    )
    # Counted for the first element in which they meet: what lies before it is in one set only.
    still_possible = F.least(F.col("first_size") - F.col("first_place"), F.col("second_size") - F.col("second_place"))
    wanted = F.lit(least / (1 + least)) * (F.col("first_size") + F.col("second_size")) - 1e-9
    met = (
        one.join(two, "element")
        .where((F.col("first") < F.col("second")) & (F.least("first_size", "second_size") >= wanted) & (still_possible >= wanted))
        .select("first", "second")
        .distinct()
    )
    sets = {side: ordered.select(F.col("name").alias(side), F.col("elements").alias(f"{side}_set")) for side in ("first", "second")}
    shared = F.size(F.array_intersect("first_set", "second_set"))
    either = F.size("first_set") + F.size("second_set") - shared
    return (
        met.join(sets["first"], "first")
        .join(sets["second"], "second")
        .select("first", "second", (shared / either).alias("similarity"))
        .where(F.col("similarity") >= least)
    )
