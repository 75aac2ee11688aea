"""Column expressions used across the jobs; all are native Spark expressions."""

from pedalwork.functions.geo import EARTH_RADIUS_KM, coordinates_present, great_circle_km
from pedalwork.functions.text import (
    canonical_type,
    convert_text,
    fails_type,
    is_long_text,
    is_number_text,
    normalize_user_type,
    text_kind,
    text_to_bigint,
    text_to_double,
)
from pedalwork.functions.time import (
    WALL_CLOCK_FORMATS,
    date_prefix_year,
    month_start,
    parse_wall_clock,
    utc_date,
    wall_clock_year,
    year_with_us_fallback,
)

__all__ = [
    "EARTH_RADIUS_KM",
    "WALL_CLOCK_FORMATS",
    "canonical_type",
    "convert_text",
    "coordinates_present",
    "date_prefix_year",
    "fails_type",
    "great_circle_km",
    "is_long_text",
    "is_number_text",
    "month_start",
    "normalize_user_type",
    "parse_wall_clock",
    "text_kind",
    "text_to_bigint",
    "text_to_double",
    "utc_date",
    "wall_clock_year",
    "year_with_us_fallback",
]
