"""Replace personal numbers, dates and secrets by keyed pseudonyms of the same format.

A value is read as a number within its format's range and permuted there by a Feistel
network with a secret key. The same value gets the same pseudonym in every document, card
numbers keep a valid check digit, dates stay dates, and punctuation stays in place.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import date
from functools import lru_cache
from hashlib import blake2b
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalwork.session import read_table

ROUNDS = 8
DIGITS = "0123456789"
HEX = DIGITS + "abcdef"
LOWER = "abcdefghijklmnopqrstuvwxyz"
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()

#: Where private values may stand. Each alternative begins at a place that few texts have.
PRIVATE = re.compile(
    r"""
    (?P<email>(?<![\w.%+-])[A-Za-z0-9][\w.%+-]{0,63}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})
  | (?P<secret>(?i:password|passwd|secret|token|api_key)[ ]?[=:][ ]?["']?[A-Za-z0-9]{8,})
  | (?P<access>\bAKIA[0-9A-Z]{16}\b)
  | (?P<ip>(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\w))
  | (?P<isodate>(?<![\w-])\d{4}-\d{2}-\d{2}(?![\w-]))
  | (?P<daydate>(?<![\w/.])\d{1,2}(?P<mark>[/.])\d{1,2}(?P=mark)\d{4}(?![\w/]))
  | (?P<ssn>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))
  | (?P<phone>(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w))
  | (?P<intl>(?<![\w+])\+\d{1,3}(?:[ .-]?\(?\d{2,4}\)?){2,5}(?!\w))
  | (?P<card>(?:(?<![\w-])|(?<=\d-))\d(?:[ -]?\d){12,18}(?!\w|-(?!\d)))
    """,
    re.VERBOSE | re.ASCII,
)
HINT = re.compile("[0-9@]|(?i:password|passwd|secret|token|api_key)", re.ASCII)


def permute(value: int, size: int, key: bytes, tweak: str) -> int:
    """A keyed permutation of the numbers below ``size``; ``tweak`` names the format."""
    side = isqrt(size - 1) + 1 if size > 1 else 1
    while True:
        left, right = divmod(value, side)
        for round_ in range(ROUNDS):
            mark = blake2b(f"{tweak},{size},{round_},{right}".encode(), key=key, digest_size=16).digest()
            left, right = right, (left + int.from_bytes(mark, "little")) % side
        value = left * side + right
        if value < size:  # else go on along the cycle until it returns to the range
            return value


def permute_text(text: str, key: bytes, tweak: str, alphabets: tuple[str, ...]) -> str:
    """Permute the characters found in one of the alphabets, each within its alphabet."""
    places = [(i, a) for i, c in enumerate(text) for a in alphabets if c in a]
    value, size = 0, 1
    for i, alphabet in places:
        value, size = value * len(alphabet) + alphabet.index(text[i]), size * len(alphabet)
    if size == 1:
        return text
    shape = "".join(str(len(a)) for _, a in places[:1])
    moved, out = permute(value, size, key, tweak + shape), list(text)
    for i, alphabet in reversed(places):
        moved, at = divmod(moved, len(alphabet))
        out[i] = alphabet[at]
    return "".join(out)


def check_digit(digits: str) -> str:
    """The digit that makes ``digits`` followed by it pass the Luhn check."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _refill(shape: str, digits: str) -> str:
    rest = iter(digits)
    return "".join(next(rest) if c in DIGITS else c for c in shape)


def card_number(run: str) -> str | None:
    """The longest card number that ``run`` begins with and that ends at a separator.

    Other digits, such as a security code or an expiry date, may follow a card number.
    """
    for end in (len(run), *(i for i in range(len(run) - 1, 12, -1) if run[i] in " -")):
        digits = re.sub("[ -]", "", run[:end])
        if len(digits) >= 13 and check_digit(digits[:-1]) == digits[-1]:
            return run[:end]
    return None


def _card(text: str, key: bytes) -> str:
    digits = re.sub("[ -]", "", text)
    body = digits[0] + permute_text(digits[1:-1], key, "card", (DIGITS,))
    return _refill(text, body + check_digit(body))


def _ip(text: str, key: bytes) -> str:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return text
    moved = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "ip")
    return ".".join(map(str, moved.to_bytes(4, "big")))


def _day(year: int, month: int, day: int, key: bytes) -> date | None:
    try:
        number = date(year, month, day).toordinal() - FIRST_DAY
    except ValueError:
        return None
    size = LAST_DAY - FIRST_DAY + 1
    return date.fromordinal(FIRST_DAY + permute(number, size, key, "date")) if 0 <= number < size else None


def _iso_date(text: str, key: bytes) -> str:
    moved = _day(*map(int, text.split("-")), key)
    return moved.isoformat() if moved else text


def _day_date(text: str, key: bytes) -> str:
    mark = "/" if "/" in text else "."
    first, second, year = map(int, text.split(mark))
    month_first = mark == "/" and first <= 12
    moved = _day(year, *((first, second) if month_first else (second, first)), key)
    if moved is None:
        return text
    pair = (moved.month, moved.day) if month_first else (moved.day, moved.month)
    return f"{pair[0]:02d}{mark}{pair[1]:02d}{mark}{moved.year}"


def _phone(text: str, key: bytes) -> str:
    digits = re.sub(r"\D", "", text)
    return _refill(text, digits[:-10] + permute_text(digits[-10:], key, "phone", (DIGITS,)))


def _email(text: str, key: bytes) -> str:
    local, _, domain = text.partition("@")
    return f"{permute_text(local.lower(), key, 'email', (LOWER, DIGITS))}@{domain}"


def _secret(text: str, key: bytes) -> str:
    value = re.search("[A-Za-z0-9]+$", text)[0]
    small = value.lower()
    if set(small) <= set(HEX) and value in (small, value.upper()):
        moved = permute_text(small, key, "secret", (HEX,))
        moved = moved.upper() if value.isupper() else moved
    else:
        moved = permute_text(value, key, "secret", (LOWER.upper(), LOWER, DIGITS))
    return text[: -len(value)] + moved


FORMATS: dict[str, Callable[[str, bytes], str]] = {
    "email": _email,
    "secret": _secret,
    "access": lambda text, key: text[:4] + permute_text(text[4:], key, "access", (DIGITS + LOWER.upper(),)),
    "ip": _ip,
    "isodate": _iso_date,
    "daydate": _day_date,
    "ssn": lambda text, key: permute_text(text, key, "ssn", (DIGITS,)),
    "phone": _phone,
    "intl": lambda text, key: "+" + permute_text(text[1:], key, "intl", (DIGITS,)),
    "card": _card,
}


def pseudonymizer(key: bytes) -> Callable[[str | None], tuple[str | None, int]]:
    """A function from a text to the text with pseudonyms and the number of values replaced."""
    known = lru_cache(100_000)(lambda kind, value: FORMATS[kind](value, key))

    def replace(text: str | None) -> tuple[str | None, int]:
        if not text or not HINT.search(text):
            return text, 0
        parts, n, copied, at = [], 0, 0, 0
        while match := PRIVATE.search(text, at):
            start, value = match.start(), match[0]
            if match.lastgroup == "card" and not (value := card_number(value)):
                at = start + len(re.split("[ -]", match[0], maxsplit=1)[0])  # a value may begin at the next digits
                continue
            new = known(match.lastgroup, value)
            n += new != value
            at = start + len(value)
            parts += text[copied:start], new
            copied = at
        return "".join([*parts, text[copied:]]), n

    return replace


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """All columns of ``docs`` with pseudonyms in ``text``, and ``n_replaced``.

    Replaced are e-mail addresses (their local part), phone numbers, card numbers with a
    valid check digit, IPv4 addresses, social security numbers, dates from 1900 to 2099,
    access keys and values of passwords and tokens. Numbers that fail their format's check
    stay. ``n_chars``, if present, is set to the new length. NULL and empty texts stay as they
    are; repeated rows stay repeated.
    """
    secret = blake2b(key.encode(), digest_size=32).digest()
    at = docs.columns.index("text")
    counter = "n_replaced"

    def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replace = pseudonymizer(secret)
        for batch in batches:
            found = [replace(text.as_py()) for text in batch.column(at)]
            columns = batch.columns
            columns[at] = pa.array([text for text, _ in found], batch.schema.field(at).type)
            counts = pa.array([n for _, n in found], pa.int64())
            yield pa.RecordBatch.from_arrays([*columns, counts], names=[*batch.schema.names, counter])

    schema = T.StructType([*docs.drop(counter).schema.fields, T.StructField(counter, T.LongType())])
    out = docs.drop(counter).mapInArrow(replaced, schema)
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out


def run_pseudonyms(spark: SparkSession, data_dir: str, key: str = "replace this key by your own") -> DataFrame:
    """All documents with pseudonyms in place of private values."""
    return pseudonymize(read_table(spark, data_dir, "documents"), key)
