"""Ordered-sequence operators that stay parallel when one key holds most of the rows.

A window partitioned only by a key (a bike, a station) sends all of that key's rows to
one task. These operators partition by the key *and* a coarse bucket of the ordering
column (for example the month of a timestamp), compute inside each bucket with ordinary
window functions, and stitch bucket boundaries with a tiny per-bucket summary: the last
row of a bucket, or its total, carried to the next bucket of the same key. The summary
has one row per (key, bucket), so its own window is small whatever the skew.

The bucket must be monotone in the first ordering column, and ordering columns sort
ascending with NULLs first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "__bucket"
_FIRST = "__first"
_CARRY = "__carry"
_LOCAL = "__local"


def _ordering(order: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in order]


def previous_in_order(
    df: DataFrame, keys: list[str], order: list[str], values: list[str], bucket: Column
) -> DataFrame:
    """Add ``prev_<v>``: the value of ``v`` in the previous row of the same key.

    Rows are ordered by ``order`` within each key; the first row of a key gets NULL.
    """
    d = df.withColumn(_BUCKET, bucket)
    w = Window.partitionBy(*keys, _BUCKET).orderBy(*_ordering(order))
    d = d.withColumn(_FIRST, F.row_number().over(w) == 1)
    for v in values:
        d = d.withColumn(f"prev_{v}", F.lag(v).over(w))
    # Struct comparison is field by field with NULLs lowest, matching the row order.
    last = d.groupBy(*keys, _BUCKET).agg(
        F.max_by(F.struct(*values), F.struct(*order)).alias("__last")
    )
    carry = last.select(
        *keys, _BUCKET, F.lag("__last").over(Window.partitionBy(*keys).orderBy(_BUCKET)).alias(_CARRY)
    )
    d = d.join(carry, [*keys, _BUCKET], "left")
    for v in values:
        d = d.withColumn(
            f"prev_{v}", F.when(F.col(_FIRST), F.col(f"{_CARRY}.{v}")).otherwise(F.col(f"prev_{v}"))
        )
    return d.drop(_BUCKET, _FIRST, _CARRY)


def running_aggregate(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: str,
    bucket: Column,
    name: str,
    how: str = "sum",
    include_current: bool = True,
) -> DataFrame:
    """Add ``name``: the running sum (or max) of ``value`` over earlier rows of the key.

    With ``include_current`` the current row counts; otherwise only rows before it. A
    running sum with no rows is 0; a running max with no rows is NULL.
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    d = df.withColumn(_BUCKET, bucket)
    end = Window.currentRow if include_current else -1
    w = Window.partitionBy(*keys, _BUCKET).orderBy(*_ordering(order)).rowsBetween(Window.unboundedPreceding, end)
    d = d.withColumn(_LOCAL, agg(value).over(w))
    totals = d.groupBy(*keys, _BUCKET).agg(agg(value).alias("__total"))
    before = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, _BUCKET, agg("__total").over(before).alias(_CARRY))
    d = d.join(carry, [*keys, _BUCKET], "left")
    if how == "sum":
        combined = F.coalesce(F.col(_LOCAL), F.lit(0)) + F.coalesce(F.col(_CARRY), F.lit(0))
    else:
        combined = F.greatest(F.col(_LOCAL), F.col(_CARRY))
    return d.withColumn(name, combined).drop(_BUCKET, _LOCAL, _CARRY)


def as_of_join(
    df: DataFrame, history: DataFrame, keys: list[str], at: str, since: str, bucket: Callable[[str], Column]
) -> DataFrame:
    """Add to each row of ``df`` the values of ``history`` that held for its keys at time ``at``.

    ``history`` has the columns ``keys``, ``since`` and the values; each row says what began to
    hold at that time, where NULL means no change. Every row of ``df`` stays once; its values are
    NULL before the first change or where a key or the time is NULL. Rows and changes are sorted
    together, so the work doesn't grow with the number of changes that a row could meet.
    ``bucket`` makes the bucket of a time column. The changes of one key and time must not differ.
    """
    values = [c for c in history.columns if c not in (*keys, since)]
    time, row, spread = "__time", "__row", "__spread"
    known = F.col(at).isNotNull()
    for key in keys:
        known = known & F.col(key).isNotNull()
    others = [c for c in df.columns if c not in (*keys, at)]
    rows = df.select(
        *keys,
        F.col(at).alias(time),
        F.struct(F.lit(True).alias(row), *others).alias(row),
        # Rows without key or time find nothing; they stay apart by where they come from, so that they
        # burden no one task. A hash of all columns would make planning very slow.
        F.when(known, 0).otherwise(F.spark_partition_id()).alias(spread),
    )
    changes = history.withColumnRenamed(since, time).dropna(subset=[*keys, time]).withColumn(spread, F.lit(0))
    events = rows.unionByName(changes, allowMissingColumns=True).withColumn(_BUCKET, bucket(time))
    so_far = (
        Window.partitionBy(*keys, _BUCKET, spread)
        .orderBy(time, F.col(row).isNotNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    found = events.select(*keys, time, _BUCKET, spread, row, *(F.last(v, ignorenulls=True).over(so_far).alias(v) for v in values))
    # What a bucket begins with: one row per key and bucket that has rows or changes.
    changed = [F.max_by(v, F.when(F.col(v).isNotNull(), F.col(time))).alias(v) for v in values]
    ends = events.where(F.col(spread) == 0).groupBy(*keys, _BUCKET, spread).agg(*changed)
    earlier = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    begins = ends.select(*keys, _BUCKET, spread, *(F.last(v, ignorenulls=True).over(earlier).alias(f"__{v}") for v in values))
    own = [F.col(c) if c in keys else F.col(time).alias(c) if c == at else F.col(f"{row}.`{c}`") for c in df.columns]
    # Joined by the very columns of the window, the rows stay where they are.
    return (
        found.where(F.col(row).isNotNull())
        .join(begins, [*keys, _BUCKET, spread], "left")
        .select(*own, *(F.coalesce(v, f"__{v}").alias(v) for v in values))
    )
