"""Independent DuckDB statements of what the jobs compute, used to check them.

Each helper returns a SQL expression text over column names. The statements built from
them restate the job semantics in plain SQL over the same Parquet tables (registered as
views named like the tables), with no Spark involved.
"""

from __future__ import annotations


def trimmed(col: str) -> str:
    return f"trim({col})"


def bigint_of_text(col: str) -> str:
    """bigint of trimmed integer text, else NULL."""
    t = trimmed(col)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN try_cast({t} AS BIGINT) END)"


def double_of_text(col: str) -> str:
    """double of trimmed decimal or scientific text, else NULL."""
    t = trimmed(col)
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"(CASE WHEN regexp_full_match({t}, '{pattern}') THEN try_cast({t} AS DOUBLE) END)"


def haversine_km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Haversine km, radius 6371.0, h clamped; NULL on NULL or NaN coordinates."""
    h = (
        f"(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2}))"
        f" * pow(sin(radians({lon2} - {lon1}) / 2), 2))"
    )
    nulls = " OR ".join(f"{c} IS NULL OR isnan({c})" for c in (lat1, lon1, lat2, lon2))
    return (
        f"(CASE WHEN {nulls} THEN NULL "
        f"ELSE 2 * 6371.0 * asin(sqrt(CASE WHEN {h} > 1 THEN 1.0 WHEN {h} < 0 THEN 0.0 ELSE {h} END)) END)"
    )


def date_prefix_year(col: str) -> str:
    """Year of a leading yyyy[-M[-d]] date followed by nothing, a blank or 'T'."""
    t = trimmed(col)
    head = r"^([0-9]{4})(-([0-9]{1,2})(-([0-9]{1,2}))?)?"
    y = f"CAST(regexp_extract({t}, '{head}', 1) AS INTEGER)"
    m = f"CAST(coalesce(nullif(regexp_extract({t}, '{head}', 3), ''), '1') AS INTEGER)"
    d = f"CAST(coalesce(nullif(regexp_extract({t}, '{head}', 5), ''), '1') AS INTEGER)"
    full = r"[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2})?)?([ T].*)?"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{full}', 's') "
        f"THEN CAST(year(try(make_date({y}, {m}, {d}))) AS INTEGER) END)"
    )


def wall_clock(col: str) -> str:
    """TIMESTAMP of trimmed text by the first matching export format, else NULL."""
    t = trimmed(col)
    iso = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
    us = r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{iso}') THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_full_match({t}, '{iso}' || '[.][0-9]{{1,9}}') THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S.%n') "
        f"WHEN regexp_full_match({t}, '{us}' || ':[0-9]{{2}}') THEN try_strptime({t}, '%m/%d/%Y %H:%M:%S') "
        f"WHEN regexp_full_match({t}, '{us}') THEN try_strptime({t}, '%m/%d/%Y %H:%M') END)"
    )


def wall_clock_year(col: str) -> str:
    return f"CAST(year({wall_clock(col)}) AS INTEGER)"


def user_type(col: str) -> str:
    """'Subscriber' or 'Customer' matched trimmed and case-insensitively, else 'Unknown'."""
    k = f"lower(trim({col}))"
    return (
        f"(CASE WHEN {k} = 'subscriber' THEN 'Subscriber' "
        f"WHEN {k} = 'customer' THEN 'Customer' ELSE 'Unknown' END)"
    )


def curated_trip_distance() -> str:
    return haversine_km(
        "start_station_latitude", "start_station_longitude",
        "end_station_latitude", "end_station_longitude",
    )


# Raw trip columns typed as the trips mapping types them (names of the landing table).
def typed_raw_trips(source: str = "trip_landing", extra: str = "") -> str:
    cols = [
        (bigint_of_text("tripduration"), "tripduration"),
        ("starttime", "starttime"),
        ("stoptime", "stoptime"),
        (bigint_of_text("start_station_id"), "start_station_id"),
        ("start_station_name", "start_station_name"),
        (double_of_text("start_station_latitude"), "start_station_latitude"),
        (double_of_text("start_station_longitude"), "start_station_longitude"),
        (bigint_of_text("end_station_id"), "end_station_id"),
        ("end_station_name", "end_station_name"),
        (double_of_text("end_station_latitude"), "end_station_latitude"),
        (double_of_text("end_station_longitude"), "end_station_longitude"),
        (bigint_of_text("bikeid"), "bikeid"),
        ("usertype", "usertype"),
        (bigint_of_text("birth_year"), "birth_year"),
        (bigint_of_text("gender"), "gender"),
    ]
    select = ", ".join(f"{e} AS {n}" for e, n in cols)
    return f"(SELECT {extra}{select} FROM {source})"


def station_year_stats_over(source: str) -> str:
    """The station/year statistics over a curated-shaped relation."""
    return f"""
SELECT start_station_name,
       {date_prefix_year('starttime')} AS measurement_year,
       min(tripduration) AS min_trip_duration,
       avg(tripduration) AS avg_trip_duration,
       max(tripduration) AS max_trip_duration,
       min({curated_trip_distance()}) AS min_trip_distance,
       avg({curated_trip_distance()}) AS avg_trip_distance,
       max({curated_trip_distance()}) AS max_trip_distance
FROM {source}
GROUP BY 1, 2
"""
