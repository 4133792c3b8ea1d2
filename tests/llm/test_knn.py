import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from canvass.llm import knn


def brute_force(rows, is_query, k, scale=256):
    whole = {}
    for i, (vec_id, v) in enumerate(rows):
        if vec_id is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            whole[i] = (vec_id, [math.floor(scale * x) for x in v])
    out = []
    for i, (q_id, q) in whole.items():
        if is_query(q_id):
            scores = [(-sum(a * b for a, b in zip(q, x)), c) for j, (c, x) in whole.items() if j != i]
            out += [(q_id, r + 1, c, -s) for r, (s, c) in enumerate(sorted(scores)[:k])]
    return sorted(out)


@pytest.mark.parametrize("block_rows", [8192, 20])
def test_nearest_equals_comparing_with_all(spark, monkeypatch, block_rows):
    monkeypatch.setattr(knn, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(knn, "QUERY_ROWS", block_rows)
    rng = random.Random(1)
    rows = [(i, [rng.gauss(m, 0.1) for m in rng.choice([(0, 1, 0), (1, 0, 0), (-1, 0, 2)])]) for i in range(300)]
    rows += [(300 + i, [0.5, 0.5, 0.5]) for i in range(150)]
    rows += [(0, [0.1, 0.2, 0.3]), (0, [0.1, 0.2, 0.3]), (None, [1.0, 1.0, 1.0]), (600, None), (610, [1.0, None, 1.0])]
    rows += [(620, [float("nan"), 0.0, 0.0]), (630, [float("inf"), 0.0, 0.0]), (640, [0.25]), (650, []), (660, [1e9, -3e8, 2e7])]
    df = spark.createDataFrame([(a, b, "x", 1) for a, b in rows], "vec_id long, embedding array<double>, cell string, row int")
    found = knn.nearest(df.repartition(4), F.col("vec_id") % 10 == 0, k=5, pivots=8)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, lambda i: i % 10 == 0, 5)


def test_queries_skip_cells_that_cannot_hold_their_best():
    # Four tight clusters in different directions, five pivots in each.
    rng = np.random.default_rng(3)
    corners = np.repeat(np.eye(4) * 1000, 5, axis=0)
    centre = corners + rng.normal(0, 5, corners.shape)
    queries = np.eye(4) * 1000
    visits = knn.worth_visiting(queries, centre, np.full(20, 30.0), np.zeros((4, 20), bool), 5)
    assert (visits == (np.repeat(np.arange(4), 5) == np.arange(4)[:, None])).all()


def test_groups_of_queries_are_of_limited_size():
    centre = np.array([[0.0], [10.0], [1.0], [11.0], [2.0]])
    first, spread = knn.query_parts(centre, np.array([3, 4, 3, 25, 5]), 10)
    # From 0 by way of 1, 2 and 10 to 11, whose 25 queries need three groups.
    assert spread.tolist() == [1, 1, 1, 3, 1]
    assert first.tolist() == [0, 1, 0, 2, 1]


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert knn.nearest(spark.createDataFrame([], schema), F.lit(True)).count() == 0
    two = spark.createDataFrame([(0, [1.0]), (1, [0.5])], schema)
    assert sorted(map(tuple, knn.nearest(two, F.lit(True)).collect())) == [(0, 1, 1, 32768), (1, 1, 0, 32768)]
    assert knn.nearest(two.limit(1), F.lit(True)).count() == 0
