"""Grouped statistics, previews and mergeable partial aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _q(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def summarize(
    df: DataFrame,
    keys: list[str],
    measures: list[str],
    names: dict[str, str] | None = None,
) -> DataFrame:
    """Keys, then ``min_``, ``avg_`` and ``max_`` of each measure, in that order.

    NULL keys form their own groups, NULL measures are skipped, an all-NULL measure gives
    NULL. Nothing is deduplicated, trimmed or rounded. Spark plans this as a partial
    aggregate before the shuffle and a final one after it, so a hot key never sends more
    than one row per task across the network. ``names`` renames a measure in the output
    column names.
    """
    names = names or {}
    aggs = []
    for m in measures:
        label = names.get(m, m)
        aggs += [
            F.min(_q(m)).alias(f"min_{label}"),
            F.avg(_q(m)).alias(f"avg_{label}"),
            F.max(_q(m)).alias(f"max_{label}"),
        ]
    return df.groupBy(*[_q(k) for k in keys]).agg(*aggs)


def preview(df: DataFrame, n: int = 10, order_by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """The first ``n`` rows, with a 1-based ``position``.

    With ``order_by`` the order is repeatable (ascending, NULLs first) and Spark plans a
    top-k (``TakeOrderedAndProject``) instead of a full sort; without it any ``n`` rows.
    """
    if not order_by:
        limited = df.limit(n)
        return limited.select(F.lit(None).cast("int").alias("position"), "*")
    ordering = [_q(c).asc_nulls_first() for c in order_by]
    top = df.orderBy(*ordering).limit(n)
    # The window sees at most n rows, so a single partition is bounded here.
    w = Window.orderBy(*ordering)
    return top.select(F.row_number().over(w).cast("int").alias("position"), *[_q(c) for c in df.columns])


def partial_stats(df: DataFrame, keys: list[str], measures: dict[str, str]) -> DataFrame:
    """Mergeable statistics per key: count, then per measure n_, sum_, min_, max_.

    ``measures`` maps an output label to a column. Two partials merge by adding counts and
    sums and taking min/max, so statistics over all history can be maintained from the
    partials of each new delivery; averages are ``sum / n``.
    """
    aggs = [F.count(F.lit(1)).alias("n_trips")]
    for label, col in measures.items():
        c = _q(col)
        aggs += [
            F.count(c).alias(f"n_{label}"),
            F.sum(c).alias(f"sum_{label}"),
            F.min(c).alias(f"min_{label}"),
            F.max(c).alias(f"max_{label}"),
        ]
    return df.groupBy(*[_q(k) for k in keys]).agg(*aggs)
