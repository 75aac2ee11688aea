"""Station geography against brute force: all-pairs SQL and a fixed-point check."""

from __future__ import annotations

import pytest

from pedalwork.plans import geo_reports as geo
from tests.oracle import assert_matches, duckdb_result


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nearest_stations_match_all_pairs(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert_matches(geo.run_nearest_stations(spark, path), geo.NEAREST_STATIONS_SQL, path)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_coordinate_drift_matches_all_pairs(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert_matches(geo.run_station_coordinate_drift(spark, path), geo.STATION_COORDINATE_DRIFT_SQL, path)


def test_nearest_neighbours_far_outliers(spark):
    from pedalwork.operators.geometry import nearest_neighbours

    # A dense cluster plus points far away, so some answers need wider searches.
    pts = [(i, 40.70 + 0.001 * (i % 7), -73.99 + 0.001 * (i // 7)) for i in range(40)]
    pts += [(100, 0.5, -73.99), (101, 40.7, 10.0), (102, -33.9, 151.2)]
    df = spark.createDataFrame(pts, "id long, lat double, lon double")
    got = {(r.id, r.neighbor_rank): (r.neighbor_id, r.distance_km) for r in nearest_neighbours(df, 3).collect()}
    import math

    def hav(a, b):
        p1, p2 = math.radians(a[1]), math.radians(b[1])
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
        return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, max(0.0, h))))

    for a in pts:
        ranked = sorted(((hav(a, b), b[0]) for b in pts if b[0] != a[0]))[:3]
        for i, (d, bid) in enumerate(ranked, 1):
            assert got[(a[0], i)][0] == bid
            assert got[(a[0], i)][1] == pytest.approx(d, rel=1e-9)


def test_clusters_are_a_fixed_point(spark, mid_dir):
    rows = geo.run_station_clusters(spark, mid_dir).collect()
    clusters = {}
    for r in rows:
        clusters.setdefault(r.cluster, []).append(r)
    _, n = duckdb_result("SELECT count(DISTINCT start_station_id) FROM trip_curated WHERE start_station_id IS NOT NULL", mid_dir)
    assert len(clusters) == min(8, len(rows))
    centroids = {}
    for c, members in clusters.items():
        lat = sum(m.station_lat for m in members) / len(members)
        lon = sum(m.station_lon for m in members) / len(members)
        assert members[0].centroid_lat == pytest.approx(lat, abs=1e-9)
        assert members[0].centroid_lon == pytest.approx(lon, abs=1e-9)
        centroids[c] = (lat, lon)
    for r in rows:
        own = (r.station_lat - centroids[r.cluster][0]) ** 2 + (r.station_lon - centroids[r.cluster][1]) ** 2
        best = min((r.station_lat - a) ** 2 + (r.station_lon - b) ** 2 for a, b in centroids.values())
        assert own <= best + 1e-12


@pytest.mark.parametrize("block", [7, 8192])
def test_position_spread_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr("pedalwork.operators.geometry.SPREAD_BLOCK", block)
    import math
    import random

    from pedalwork.operators.geometry import position_spread

    rnd = random.Random(5)
    # Made-up positions: a noisy cloud, a moved station, a single position, wide outliers.
    rows = [(1, 40.7 + rnd.gauss(0, 0.001), -73.99 + rnd.gauss(0, 0.001)) for _ in range(300)]
    rows += [(2, 40.70, -73.99), (2, 40.75, -73.95), (3, 40.7, -74.0)]
    rows += [(4, 40.7, -73.9), (4, 0.5, -73.9), (4, 40.7, 10.0), (4, -40.0, 106.0)]
    df = spark.createDataFrame(rows, "station_id long, lat double, lon double")
    got = {r.station_id: (r.n_positions, r.max_spread_km) for r in position_spread(df, "station_id").collect()}

    def hav(a, b):
        p1, p2 = math.radians(a[0]), math.radians(b[0])
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
        return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, max(0.0, h))))

    for sid in (1, 2, 3, 4):
        pts = sorted({(r[1], r[2]) for r in rows if r[0] == sid})
        want = max((hav(a, b) for a in pts for b in pts), default=0.0)
        assert got[sid][0] == len(pts)
        assert got[sid][1] == pytest.approx(want, rel=1e-9, abs=1e-9)


def test_clusters_of_few_stations(spark):
    from pedalwork.operators.geometry import kmeans_fixed_point

    def clusters(points, k=4):
        rows = kmeans_fixed_point(spark.createDataFrame(points, "id long, lat double, lon double"), k).collect()
        assert len(rows) == len(points)
        assert all((r.lat, r.lon) == (r.centroid_lat, r.centroid_lon) for r in rows)
        return sorted({r.cluster for r in rows})

    assert clusters([]) == []
    assert clusters([(1, 1.0, 1.0), (2, 2.0, 2.0)]) == [0, 1]
    # Six stations at two positions still give four clusters.
    assert clusters([(i, float(i % 2), 0.0) for i in range(6)]) == [0, 1, 2, 3]
