"""Geometry over station positions: nearest neighbours, k-means and spread.

Positions are one row per station (or per distinct station position), so these operate
on tables whose size follows the number of stations, not the number of trips.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalwork.functions.geo import EARTH_RADIUS_KM, great_circle_km
from pedalwork.session import shared_dir


def most_frequent_position(obs: DataFrame, key: str, lat: str, lon: str) -> DataFrame:
    """Each key's most frequent (lat, lon) pair, ties to the smaller latitude, then
    longitude. Observations with a NULL or NaN coordinate, or both coordinates 0.0, are
    ignored."""
    ok = (
        F.col(key).isNotNull()
        & F.col(lat).isNotNull() & ~F.isnan(lat)
        & F.col(lon).isNotNull() & ~F.isnan(lon)
        & ~((F.col(lat) == 0.0) & (F.col(lon) == 0.0))
    )
    counts = obs.filter(ok).groupBy(key, lat, lon).agg(F.count(F.lit(1)).alias("n"))
    best = F.max_by(F.struct(F.col(lat).alias("lat"), F.col(lon).alias("lon")),
                    F.struct("n", (-F.col(lat)).alias("a"), (-F.col(lon)).alias("b")))
    return counts.groupBy(key).agg(best.alias("p")).select(key, "p.lat", "p.lon")


# ---------------------------------------------------------------------------------------
# Nearest neighbours on a grid


def _block_bound_km(lat: Column, lon: Column, cx: Column, cy: Column, g: float) -> Column:
    """A lower bound on the great-circle distance from (lat, lon) to any point outside
    the 3 x 3 block of ``g``-degree cells centred on its cell (cx, cy).

    Leaving the block means crossing a parallel (at least R times the latitude gap away)
    or a meridian (at least R asin(cos(lat) sin(dlon)) away, dlon capped at 90 degrees).
    """
    lat_lo, lat_hi = (cx - 1) * g, (cx + 2) * g
    lon_lo, lon_hi = (cy - 1) * g, (cy + 2) * g
    to_parallel = F.least(F.radians(lat - lat_lo), F.radians(lat_hi - lat)) * EARTH_RADIUS_KM
    dl = F.least(F.radians(lon - lon_lo), F.radians(lon_hi - lon), F.lit(math.pi / 2))
    to_meridian = F.asin(F.least(F.lit(1.0), F.cos(F.radians(lat)) * F.sin(dl))) * EARTH_RADIUS_KM
    return F.least(to_parallel, to_meridian)


def nearest_neighbours(points: DataFrame, k: int = 3, cell_deg: float | None = None) -> DataFrame:
    """Exact ``k`` nearest other points by great-circle distance, ties to the smaller id.

    ``points`` has ``(id, lat, lon)``. The first grid is sized from the spread of the
    bulk of the points (5th to 95th percentile), so a typical block holds a few times
    ``k`` points; far-off outliers do not widen it. Each round buckets the points and lets
    every unresolved point look at the 3 x 3 cells around its own. A point's answer is
    proven once its k-th candidate is no farther than anything outside that block could
    be; unresolved points go to the next round with cells twice as large, until one cell
    spans all points. Every round forms only pairs of nearby points (nine cells per
    point), so no all-pairs comparison is ever built.
    Returns ``(id, neighbor_rank, neighbor_id, distance_km)``.
    """
    pts = points.select("id", "lat", "lon").checkpoint()
    extent = pts.agg(
        F.min("lat"), F.max("lat"), F.min("lon"), F.max("lon"), F.count(F.lit(1)),
        F.percentile_approx("lat", [0.05, 0.95]), F.percentile_approx("lon", [0.05, 0.95]),
    ).first()
    if extent[4] == 0:
        return points.sparkSession.createDataFrame(
            [], "id long, neighbor_rank int, neighbor_id long, distance_km double"
        )
    span = max(extent[1] - extent[0], extent[3] - extent[2])
    want = min(k, extent[4] - 1)
    pending = pts
    found = []
    bulk = max(extent[5][1] - extent[5][0], extent[6][1] - extent[6][0]) if extent[5] else 0.0
    g = cell_deg or max(1e-4, bulk * math.sqrt(2.0 * max(k, 1) / (9.0 * extent[4])))
    offsets = F.array(F.lit(-1), F.lit(0), F.lit(1))
    while True:
        covers_all = g >= span
        cell_x = F.floor(F.col("lat") / g).cast("long")
        cell_y = F.floor(F.col("lon") / g).cast("long")
        probes = (
            pending.select(
                F.col("id").alias("a_id"), F.col("lat").alias("a_lat"), F.col("lon").alias("a_lon"),
                cell_x.alias("a_cx"), cell_y.alias("a_cy"), F.explode(offsets).alias("dx"),
            )
            .select("*", F.explode(offsets).alias("dy"))
            .select("*", (F.col("a_cx") + F.col("dx")).alias("px"), (F.col("a_cy") + F.col("dy")).alias("py"))
            .drop("dx", "dy")
        )
        targets = pts.select(
            F.col("id").alias("b_id"), F.col("lat").alias("b_lat"), F.col("lon").alias("b_lon"),
            cell_x.alias("px"), cell_y.alias("py"),
        )
        cand = probes.join(targets, ["px", "py"]).filter(F.col("a_id") != F.col("b_id"))
        cand = cand.withColumn("d", great_circle_km("a_lat", "a_lon", "b_lat", "b_lon"))
        w = Window.partitionBy("a_id").orderBy("d", "b_id")
        top = cand.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= want).checkpoint()
        bound = _block_bound_km(F.col("a_lat"), F.col("a_lon"), F.col("a_cx"), F.col("a_cy"), g)
        proven = (
            top.groupBy("a_id")
            .agg(F.count(F.lit(1)).alias("m"), F.max("d").alias("kth"), F.first(bound).alias("bound"))
            .filter(F.lit(covers_all) | ((F.col("m") >= want) & (F.col("kth") <= F.col("bound"))))
            .select("a_id")
        )
        found.append(top.join(proven, "a_id", "left_semi"))
        pending = pending.join(proven.withColumnRenamed("a_id", "id"), "id", "left_anti").checkpoint()
        if covers_all or pending.isEmpty():
            break
        g *= 2
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out.select(
        F.col("a_id").alias("id"), F.col("rank").cast("int").alias("neighbor_rank"),
        F.col("b_id").alias("neighbor_id"), F.col("d").alias("distance_km"),
    )


# ---------------------------------------------------------------------------------------
# k-means to a fixed point


def _assign(points: DataFrame, centroids: list[tuple[float, float]]) -> Column:
    options = [
        F.struct(
            ((F.col("lat") - F.lit(c[0])) ** 2 + (F.col("lon") - F.lit(c[1])) ** 2).alias("d"),
            F.lit(j).alias("j"),
        )
        for j, c in enumerate(centroids)
    ]
    return F.least(*options)["j"] if len(options) > 1 else F.lit(0)


def kmeans_fixed_point(points: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 100) -> DataFrame:
    """Lloyd's k-means on ``(id, lat, lon)`` run until assignments stop changing.

    Seeds come from Spark ML's k-means|| on the points; refinement then alternates
    nearest-centroid assignment (squared distance in degrees, ties to the lower cluster
    number) and centroid means until nothing moves, so every cluster is non-empty and
    every point sits in a cluster whose centroid is nearest. The k centroids are the only
    values held on the driver. With fewer points than ``k``, each is a cluster of its own.
    Returns ``(id, cluster, centroid_lat, centroid_lon, lat, lon)``.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    pts = points.select("id", "lat", "lon").checkpoint()
    if pts.select("lat", "lon").distinct().limit(k + 1).count() <= k:
        return _cluster_per_position(pts, k)
    vec = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(pts)
    model = KMeans(k=k, seed=seed, maxIter=50, featuresCol="features").fit(vec)
    centroids = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
    assigned = pts.withColumn("cluster", _assign(pts, centroids)).checkpoint()
    for _ in range(max_iter):
        means = assigned.groupBy("cluster").agg(F.avg("lat").alias("clat"), F.avg("lon").alias("clon")).collect()
        by_cluster = {r.cluster: (r.clat, r.clon) for r in means}
        if len(by_cluster) < len(centroids):
            # Re-seed an empty cluster with the point farthest from its own centroid.
            far = (
                assigned.withColumn("cd", _distance_to(assigned, by_cluster))
                .orderBy(F.col("cd").desc(), "id")
                .select("lat", "lon")
                .first()
            )
            for j in range(len(centroids)):
                if j not in by_cluster:
                    by_cluster[j] = (far.lat, far.lon)
                    break
        new_centroids = [by_cluster[j] for j in range(len(centroids))]
        reassigned = assigned.withColumn("previous", F.col("cluster")).withColumn(
            "cluster", _assign(assigned, new_centroids)
        ).checkpoint()
        moved = not reassigned.filter(F.col("cluster") != F.col("previous")).isEmpty()
        centroids = new_centroids
        assigned = reassigned.drop("previous")
        if not moved and len(by_cluster) == len(means):
            break
    else:
        raise RuntimeError(f"clusters did not settle within {max_iter} rounds")
    table = points.sparkSession.createDataFrame(
        [(j, c[0], c[1]) for j, c in enumerate(centroids)], "cluster int, centroid_lat double, centroid_lon double"
    )
    return assigned.join(F.broadcast(table), "cluster").select(
        "id", F.col("cluster").cast("int"), "centroid_lat", "centroid_lon", "lat", "lon"
    )


def _cluster_per_position(points: DataFrame, k: int) -> DataFrame:
    """At most ``k`` clusters over at most ``k`` distinct positions: one for each position,
    and further ones for single points that share a position, while there are any."""
    copy = F.row_number().over(Window.partitionBy("lat", "lon").orderBy("id"))
    ranked = points.withColumn("copy", copy)
    seeds = ranked.orderBy("copy", "lat", "lon").limit(k)  # every position's first point is among them
    numbered = seeds.withColumn("cluster", F.row_number().over(Window.orderBy("copy", "lat", "lon")) - 1)
    numbered = numbered.select(
        F.col("lat").alias("centroid_lat"), F.col("lon").alias("centroid_lon"), F.col("copy").alias("seed"), "cluster"
    ).checkpoint()
    own = ranked.join(
        F.broadcast(numbered),
        (F.col("lat") == F.col("centroid_lat")) & (F.col("lon") == F.col("centroid_lon"))
        & ((F.col("copy") == F.col("seed")) | (F.col("seed") == 1)),
    )
    # A point that is a seed itself stays in its own cluster, which has the larger number.
    best = F.max(F.struct("seed", "cluster", "centroid_lat", "centroid_lon")).alias("best")
    return own.groupBy("id", "lat", "lon").agg(best).select(
        "id", "best.cluster", "best.centroid_lat", "best.centroid_lon", "lat", "lon"
    )


def _distance_to(df: DataFrame, centroids: dict) -> Column:
    expr = F.lit(None).cast("double")
    for j, (a, b) in centroids.items():
        expr = F.when(F.col("cluster") == j, (F.col("lat") - a) ** 2 + (F.col("lon") - b) ** 2).otherwise(expr)
    return expr


# ---------------------------------------------------------------------------------------
# Spread of a point set


SPREAD_BLOCK = 8192  # positions of one key that a task compares with another such block


def _max_pairwise_km(lat: np.ndarray, lon: np.ndarray, block: int = 2048) -> float:
    phi = np.radians(lat)
    lam = np.radians(lon)
    best = 0.0
    for s in range(0, len(phi), block):
        p1, l1 = phi[s:s + block, None], lam[s:s + block, None]
        h = np.sin((phi[None, :] - p1) / 2) ** 2 + np.cos(p1) * np.cos(phi[None, :]) * np.sin((lam[None, :] - l1) / 2) ** 2
        h = np.clip(h, 0.0, 1.0)
        best = max(best, float(np.nanmax(2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(h)))) if h.size else 0.0)
    return best


def _struct_km(p: Column, q: Column) -> Column:
    return great_circle_km(p["lat"], p["lon"], q["lat"], q["lon"])


def position_spread(positions: DataFrame, key: str) -> DataFrame:
    """Per key: the number of distinct positions and the largest great-circle distance
    between two of them (0.0 with one position).

    Exact, without comparing every pair of a key's positions:

    1. The extreme positions in eight compass directions give a lower bound ``L`` on the
       largest distance (at most 28 pairs per key).
    2. The farthest any position can be from ``p`` is reached at a corner of the key's
       latitude/longitude box (distance from ``p`` has no maximum inside a region that
       does not reach ``p``'s antipodal meridian), so positions whose farthest corner is
       within ``L`` cannot be in a longer pair and are dropped.
    3. Only the remaining positions are compared, in blocks of about ``SPREAD_BLOCK``: each
       pair of a key's blocks is a group of its own, so a key with many of them is spread
       over many tasks.
    """
    shared_dir(positions.sparkSession)
    distinct = positions.select(key, "lat", "lon").distinct()
    counts = distinct.groupBy(key).agg(F.count(F.lit(1)).alias("n_positions"))
    pts = distinct.filter(~F.isnan("lat") & ~F.isnan("lon"))
    point = F.struct(F.col("lat").alias("lat"), F.col("lon").alias("lon"))
    directions = [
        F.col("lat"), -F.col("lat"), F.col("lon"), -F.col("lon"),
        F.col("lat") + F.col("lon"), -(F.col("lat") + F.col("lon")),
        F.col("lat") - F.col("lon"), F.col("lon") - F.col("lat"),
    ]
    boxes = pts.groupBy(key).agg(
        F.min("lat").alias("lat_lo"), F.max("lat").alias("lat_hi"),
        F.min("lon").alias("lon_lo"), F.max("lon").alias("lon_hi"),
        F.array(*[F.max_by(point, d) for d in directions]).alias("ext"),
    )
    lower = F.array_max(
        F.flatten(F.transform("ext", lambda p: F.transform("ext", lambda q: F.coalesce(_struct_km(p, q), F.lit(0.0)))))
    )
    boxes = boxes.withColumn("lower", lower).drop("ext")
    corners = [("lat_lo", "lon_lo"), ("lat_lo", "lon_hi"), ("lat_hi", "lon_lo"), ("lat_hi", "lon_hi")]
    reach = F.greatest(*[great_circle_km(F.col("lat"), F.col("lon"), F.col(a), F.col(b)) for a, b in corners])
    anti = F.when(F.col("lon") <= 0, F.col("lon") + 180.0).otherwise(F.col("lon") - 180.0)
    crosses_antipode = (F.col("lon_lo") <= anti) & (anti <= F.col("lon_hi"))
    upper = F.when(crosses_antipode, F.lit(math.pi * EARTH_RADIUS_KM)).otherwise(reach)
    candidates = pts.join(boxes, key).filter(upper > F.col("lower")).select(key, "lat", "lon").checkpoint()
    blocks = candidates.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / SPREAD_BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("lat", "lon"), F.col("blocks"))
    block_pairs = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
        lambda other: F.struct(F.least(other, own).alias("low"), F.greatest(other, own).alias("high")),
    )
    dealt = candidates.join(blocks, key).select(key, "lat", "lon", F.explode(block_pairs).alias("pair"))

    def spread(pdf: pd.DataFrame) -> pd.DataFrame:
        d = _max_pairwise_km(pdf["lat"].to_numpy(float), pdf["lon"].to_numpy(float))
        return pd.DataFrame({key: [pdf[key].iloc[0]], "pair_max": [d]})

    found = dealt.groupBy(key, "pair").applyInPandas(spread, f"{key} long, pair_max double")
    pairs = found.groupBy(key).agg(F.max("pair_max").alias("pair_max"))
    return (
        counts.join(boxes.select(key, "lower"), key, "left")
        .join(pairs, key, "left")
        .select(
            key,
            "n_positions",
            F.greatest(F.coalesce("lower", F.lit(0.0)), F.coalesce("pair_max", F.lit(0.0))).alias("max_spread_km"),
        )
    )
