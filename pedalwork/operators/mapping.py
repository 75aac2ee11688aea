"""Declarative field mappings: select, rename and type columns from a list of rules."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalwork.functions.text import canonical_type, convert_text, fails_type


@dataclass(frozen=True)
class FieldRule:
    """One mapping rule: source name and type, target name and type."""

    source_name: str
    source_type: str
    target_name: str
    target_type: str


def load_mapping(mappings: DataFrame, mapping_name: str) -> list[FieldRule]:
    """Rules of one named mapping from a mapping table, in ordinal order.

    The mapping table is small configuration (one row per field); repeated rows for the
    same ordinal are copies and count once.
    """
    rows = (
        mappings.filter(F.col("mapping_name") == mapping_name)
        .select("ordinal", "source_name", "source_type", "target_name", "target_type")
        .dropDuplicates(["ordinal"])
        .orderBy("ordinal")
        .collect()
    )
    if not rows:
        raise ValueError(f"mapping {mapping_name!r} has no rules")
    return [FieldRule(r.source_name, r.source_type, r.target_name, r.target_type) for r in rows]


def source_column(df: DataFrame, source_name: str) -> str | None:
    """The input column a source name denotes: the exact name, else blanks as underscores."""
    if source_name in df.columns:
        return source_name
    underscored = source_name.replace(" ", "_")
    if underscored in df.columns:
        return underscored
    return None


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _typed(df: DataFrame, name: str | None, rule: FieldRule) -> Column:
    target = canonical_type(rule.target_type)
    if name is None:
        return F.lit(None).cast(target)
    c = _quoted(name)
    if not isinstance(df.schema[name].dataType, T.StringType):
        c = c.try_cast("string")
    as_source = convert_text(c, rule.source_type)
    source = canonical_type(rule.source_type)
    if source == target:
        return as_source
    if source == "string" or target == "string":
        return convert_text(as_source.cast("string"), target)
    return as_source.try_cast(target)


def mapped_columns(df: DataFrame, rules: list[FieldRule]) -> list[Column]:
    """The typed, renamed target columns of a mapping, as expressions over ``df``."""
    targets = [r.target_name for r in rules]
    dupes = sorted({t for t in targets if targets.count(t) > 1})
    if dupes:
        raise ValueError(f"duplicate target names in mapping: {dupes}")
    return [_typed(df, source_column(df, r.source_name), r).alias(r.target_name) for r in rules]


def apply_mapping(df: DataFrame, rules: list[FieldRule]) -> DataFrame:
    """Select exactly the mapped target columns, in rule order, converted to their types.

    Values are converted to the source type, then to the target type; values that do not
    convert become NULL. A mapped source column missing from the input becomes a NULL
    column of the target type. Duplicate target names are an error.
    """
    return df.select(*mapped_columns(df, rules))


def _fails(name: str, rule: FieldRule, converted: str | None = None) -> Column:
    """True when the value of column ``name`` does not convert to the types of its rule.
    Column ``converted``, if given, holds the rule's target value."""
    kinds = {canonical_type(rule.source_type), canonical_type(rule.target_type)} - {"string"}
    if converted is not None and len(kinds) == 1:
        return _quoted(name).isNotNull() & F.col(converted).isNull()
    return fails_type(_quoted(name), rule.source_type) | fails_type(_quoted(name), rule.target_type)


def _marks(fields: list[tuple[FieldRule, str]], checks: list[str]) -> dict[str, Column]:
    """The marks of ``mark_failures``, from one column of checks per rule and input column."""
    if not fields:
        return {
            "failed_column": F.lit(None).cast("string"),
            "failed_value": F.lit(None).cast("string"),
            "n_failed": F.lit(0),
        }
    flags = F.array(*[F.col(c) for c in checks])
    first = F.array_position(flags, True)
    names = F.array(*[F.lit(r.source_name) for r, _ in fields])
    values = F.array(*[_quoted(name).cast("string") for _, name in fields])
    return {
        "failed_column": F.when(first > 0, F.element_at(names, first.cast("int"))),
        "failed_value": F.when(first > 0, F.element_at(values, first.cast("int"))),
        "n_failed": F.size(F.filter(flags, lambda x: x)).cast("int"),
    }


def mark_failures(df: DataFrame, rules: list[FieldRule]) -> DataFrame:
    """``df`` plus ``failed_column``, ``failed_value`` and ``n_failed`` per row.

    A value fails when it is non-NULL and does not convert to its rule's target type.
    ``failed_column`` is the source name of the first failing rule, in rule order, and
    ``failed_value`` its original text. Each rule's check is computed once, as its own
    column, and the three results are read from the array of checks.
    """
    present = [(r, source_column(df, r.source_name)) for r in rules]
    present = [(r, name) for r, name in present if name is not None]
    checks = {f"__fails_{i}": _fails(name, r) for i, (r, name) in enumerate(present)}
    return df.withColumns(checks).withColumns(_marks(present, list(checks))).drop(*checks)


def map_or_set_aside(df: DataFrame, rules: list[FieldRule], keep=(), aside: str = "set_aside") -> DataFrame:
    """Columns ``keep``, the mapped target columns and ``aside``: NULL where every value of the
    row fits its rule, else the whole input row with the marks of ``mark_failures``.

    Each value is converted once, for its target column and for its check.
    """
    converted = {f"__converted_{i}": c for i, c in enumerate(mapped_columns(df, rules))}
    fields = [(r, source_column(df, r.source_name), c) for r, c in zip(rules, converted)]
    fields = [(r, name, c) for r, name, c in fields if name is not None]
    checks = {f"__fails_{i}": _fails(name, r, c) for i, (r, name, c) in enumerate(fields)}
    marks = _marks([(r, name) for r, name, _ in fields], list(checks))
    row = F.struct(*[_quoted(c) for c in df.columns], *[c.alias(name) for name, c in marks.items()])
    failed = reduce(or_, [F.col(c) for c in checks], F.lit(False))
    return df.withColumns(converted).withColumns(checks).select(
        *keep,
        *[F.col(c).alias(r.target_name) for c, r in zip(converted, rules)],
        F.when(failed, row).alias(aside),
    )
