"""Laying out a table's files along two columns at once."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCURACY = 10_000


def _rank(value: Column, bounds: list) -> Column:
    """How many of the bounds lie below the value; 0 for NULL."""
    return F.coalesce(F.size(F.filter(F.lit(bounds), lambda bound: bound < value)), F.lit(0)) if bounds else F.lit(0)


def along_both(rows: DataFrame, first: Column, second: Column, n_files: int) -> DataFrame:
    """``rows`` in ``n_files`` partitions, each a small range of ``first`` and of ``second``.

    Both values, given as whole numbers, are ranked by their quantiles, and the ranks' bits are
    interleaved (Z-order): a filter on either column alone leaves about the square root of
    ``n_files`` files to read. Partitions have about equal numbers of rows, even where one value
    holds a third of them. ``rows`` is read three times, so store it first.
    """
    bits = max(1, -(-(4 * n_files - 1).bit_length() // 2))
    steps = [i / 2**bits for i in range(1, 2**bits)]
    # The driver gets these quantiles only.
    found = rows.agg(*(F.percentile_approx(value, steps, ACCURACY) for value in (first, second))).first()
    ranks = [_rank(value, sorted(set(bounds or []))) for value, bounds in zip((first, second), found, strict=True)]
    place = reduce(
        add,
        (F.shiftleft(F.getbit(rank, F.lit(i)).cast("long"), 2 * i + 1 - at) for at, rank in enumerate(ranks) for i in range(bits)),
    )
    # Within a place the rows go by value, and equal ones by their hash, so that any range can be split.
    order = [place, first, second, F.xxhash64(*rows.columns)]
    return rows.repartitionByRange(n_files, *order).sortWithinPartitions(first, second)
