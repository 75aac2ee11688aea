"""Typing of exported text values.

Raw exports hold every value as text. These expressions decide what a text value is and
convert it without ever raising, so they behave the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text patterns of the three value kinds, applied after removing surrounding blanks.
# The pattern is checked before casting: a cast that fails is far more expensive than a
# pattern that does not match, and the patterns keep words such as NaN out of doubles.
LONG_TEXT = r"^[+-]?[0-9]+$"
DOUBLE_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Spellings of the user types, and the label of everything else.
USER_TYPES = ("Subscriber", "Customer")
UNKNOWN_USER_TYPE = "Unknown"

BIGINT_NAMES = ("bigint", "long", "int64")
DOUBLE_NAMES = ("double", "float64")
STRING_NAMES = ("string",)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical_type(name: str) -> str:
    """Normalise a declared type name: ``long`` is ``bigint``."""
    n = name.strip().lower()
    if n in BIGINT_NAMES:
        return "bigint"
    if n in DOUBLE_NAMES:
        return "double"
    if n in STRING_NAMES:
        return "string"
    raise ValueError(f"unsupported field type {name!r}")


def is_long_text(c) -> Column:
    """True when the trimmed text is an optional sign and digits that fit in 64 bits."""
    t = F.trim(_col(c))
    return t.rlike(LONG_TEXT) & t.try_cast("bigint").isNotNull()


def is_number_text(c) -> Column:
    """True when the trimmed text is integer, decimal or scientific notation."""
    return F.trim(_col(c)).rlike(DOUBLE_TEXT)


def text_to_bigint(c) -> Column:
    """bigint of trimmed integer text; NULL for anything else ('612.0', 'NULL', overflow)."""
    t = F.trim(_col(c))
    return F.when(t.rlike(LONG_TEXT), t.try_cast("bigint"))


def text_to_double(c) -> Column:
    """double of trimmed decimal or scientific text; NULL for words such as 'NaN' or 'N/A'."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DOUBLE_TEXT), t.try_cast("double"))


def text_kind(c) -> Column:
    """'long', 'double' or 'string' for a non-NULL text value; NULL for NULL."""
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(is_long_text(c), F.lit("long"))
        .when(is_number_text(c), F.lit("double"))
        .otherwise(F.lit("string"))
    )


def convert_text(c, target_type: str) -> Column:
    """Convert text to a declared type (bigint, double or string) without raising."""
    t = canonical_type(target_type)
    c = _col(c)
    if t == "bigint":
        return text_to_bigint(c)
    if t == "double":
        return text_to_double(c)
    return c.cast("string")


def fails_type(c, target_type: str) -> Column:
    """True when a non-NULL text value does not convert to the declared type."""
    t = canonical_type(target_type)
    c = _col(c)
    if t == "string":
        return F.lit(False)
    return c.isNotNull() & convert_text(c, t).isNull()


def normalize_user_type(c) -> Column:
    """Trimmed, case-insensitive user type in its canonical spelling, else 'Unknown'."""
    k = F.lower(F.trim(_col(c)))
    out = F.lit(UNKNOWN_USER_TYPE)
    for name in reversed(USER_TYPES):
        out = F.when(k == name.lower(), F.lit(name)).otherwise(out)
    return out
