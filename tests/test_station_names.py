"""Similar station names and similar sets against comparisons of all pairs."""

import itertools
import random

import pytest

from pedalwork.operators.similarity import similar_sets
from pedalwork.plans import station_names
from tests.oracle import assert_matches


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_similar_names_match_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert_matches(station_names.run_similar_station_names(spark, path), station_names.SIMILAR_STATION_NAMES_SQL, path)


@pytest.mark.parametrize("least", [0.3, 0.6, 1.0])
def test_similar_sets_match_all_pairs(spark, least):
    rng = random.Random(1)
    sets = {i: {rng.randrange(12) for _ in range(rng.randint(1, 15))} for i in range(80)}
    df = spark.createDataFrame([(i, list(s)) for i, s in sets.items()], "id long, members array<long>")
    found = {(r.first, r.second): r.similarity for r in similar_sets(df, "id", "members", least).collect()}
    every = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in itertools.combinations(sets, 2)}
    assert found == {pair: value for pair, value in every.items() if value >= least}
