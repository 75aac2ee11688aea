"""Station network operators against brute-force computations on the same edges."""

from __future__ import annotations

import heapq
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pedalwork.operators.graph import modularity_communities, shortest_paths
from pedalwork.plans import network
from pedalwork.session import new_work_dir, stored
from tests.oracle import duckdb_result

EDGES_SQL = """
SELECT start_station_id, end_station_id, count(*) FROM trip_curated
WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY 1, 2
"""


def _edges(path):
    return duckdb_result(EDGES_SQL, path)[1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pagerank_solves_the_equations(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    got = {r.station_id: r for r in network.run_station_pagerank(spark, path).collect()}
    edges = _edges(path)
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for u, v, c in edges:
        w[idx[u], idx[v]] += c
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = (r[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(axis=0)
        r = (1 - 0.85) / n + 0.85 * (flow + r[out == 0].sum() / n)
    assert set(got) == set(nodes)
    for v in nodes:
        assert got[v].rank == pytest.approx(r[idx[v]], rel=1e-4)
        assert got[v].out_trips == out[idx[v]]
        assert got[v].in_trips == w[:, idx[v]].sum()
    assert sum(g.rank for g in got.values()) == pytest.approx(1.0, abs=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_components_match_union_find(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    got = {r.station_id: (r.component_id, r.component_size) for r in network.run_station_components(spark, path).collect()}
    _, ids = duckdb_result(
        "SELECT start_station_id FROM trip_curated UNION SELECT end_station_id FROM trip_curated", path
    )
    parent = {i: i for (i,) in ids if i is not None}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v, _ in _edges(path):
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    want = {x: (min(g), len(g)) for g in groups.values() for x in g}
    assert got == want


def test_communities_cover_every_station(spark, mid_dir):
    got = network.run_station_communities(spark, mid_dir).collect()
    ids = {r.station_id for r in got}
    sizes = {}
    for r in got:
        sizes[r.community_id] = sizes.get(r.community_id, 0) + 1
    assert all(sizes[r.community_id] == r.community_size for r in got)
    assert ids == {u for u, _, _ in _edges(mid_dir)} | {v for _, v, _ in _edges(mid_dir)}


def test_planted_communities_are_found_whole(spark):
    import random

    rng = random.Random(3)  # four made-up groups of ten stations with uneven traffic
    busy = [rng.choice([1, 2, 8]) for _ in range(40)]
    edges = [
        (a, b, rng.randint(20, 40) * busy[a] * busy[b] if a // 10 == b // 10 else rng.randint(1, 5) * busy[a] * busy[b])
        for a in range(40) for b in range(40)
    ]
    found = modularity_communities(spark.createDataFrame(edges, "src long, dst long, weight long")).collect()
    assert {r.node: r.community for r in found} == {n: n // 10 * 10 for n in range(40)}
    assert {r.community_size for r in found} == {10}
    assert modularity_communities(spark.createDataFrame([], "src long, dst long, weight long")).count() == 0


def test_communities_beat_a_single_one(spark, mid_dir):
    label = {r.station_id: r.community_id for r in network.run_station_communities(spark, mid_dir).collect()}
    edges = [(u, v, w) for u, v, w in _edges(mid_dir) if u != v]
    total, inside, size = sum(w for _, _, w in edges), 0, {}
    for u, v, w in edges:
        inside += w * (label[u] == label[v])
        for node in (u, v):
            size[label[node]] = size.get(label[node], 0) + w
    assert len(size) > 1
    assert inside / total - sum((s / (2 * total)) ** 2 for s in size.values()) > 0.01


def test_size_estimates_of_stored_rounds_stay_small(spark):
    folder = new_work_dir(spark, "rounds")
    rows = stored(spark.range(20).withColumn("n", F.lit(1)), f"{folder}/0")
    for number in range(1, 31):
        rows = stored(rows.join(rows.withColumnRenamed("n", "m"), "id").select("id", F.col("m").alias("n")), f"{folder}/{number}")
    assert rows.count() == 20
    assert int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) < 1 << 20


def _cheapest(edges):
    """(source, target) -> (cost, edges) by Dijkstra's algorithm from every node."""
    found = {}
    for source in {u for u, _, _ in edges}:
        best, heap = {source: (0, 0)}, [(0, 0, source)]
        while heap:
            cost, steps, node = heapq.heappop(heap)
            for u, v, more in edges:
                if u == node and (cost + more, steps + 1) < best.get(v, (float("inf"), 0)):
                    best[v] = (cost + more, steps + 1)
                    heapq.heappush(heap, (*best[v], v))
        found |= {(source, node): way for node, way in best.items() if node != source}
    return found


def test_shortest_paths_match_dijkstra(spark):
    rng = random.Random(2)
    costs = {(rng.randrange(25), rng.randrange(25)): rng.randint(1, 9) for _ in range(70)}
    costs |= {(100 + i, 101 + i): 1 for i in range(12)}  # a chain that takes as many rounds
    edges = [(u, v, cost) for (u, v), cost in costs.items()]
    found = shortest_paths(spark.createDataFrame(edges, "src long, dst long, cost long")).collect()
    assert {(r.src, r.dst): (r.cost, r.n_edges) for r in found} == _cheapest([e for e in edges if e[0] != e[1]])
    assert len(found) == len({(r.src, r.dst) for r in found})


def test_travel_times_use_the_lower_median(spark):
    rows = [(1, 2, 10), (1, 2, 30), (1, 2, 20), (1, 2, 90_000), (1, 2, 21), (2, 3, 5), (1, 3, 25), (1, 3, -4), (None, 3, 1), (3, 3, 1)]
    trips = spark.createDataFrame(rows, "start_station_id long, end_station_id long, tripduration long")
    assert {tuple(r) for r in network.station_travel_times(trips).collect()} == {(1, 2, 20, 1), (2, 3, 5, 1), (1, 3, 25, 1)}
    assert network.station_travel_times(trips.limit(0)).count() == 0
