import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake.llm import vector_search
from sensorlake.llm.vector_search import nearest_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, row string, score string"


def _brute_force(rows, k):
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v, *_ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for at, (query, vector) in enumerate(whole):
        if query is None or query % 5:
            continue
        scores = [(-sum(x * y for x, y in zip(vector, other)), i is None, i or 0) for j, (i, other) in enumerate(whole) if j != at]
        found += [(query, rank, None if none else i, -score) for rank, (score, none, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=repr)


def test_shards_share_the_least_score(monkeypatch):
    """Trees of many small balls, in shards that start from what earlier ones found."""
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 4)
    monkeypatch.setattr(vector_search, "QUERIES_AT_ONCE", 7)
    draw = np.random.default_rng(3)
    vectors = np.round(4 * draw.normal(size=(400, 3)))
    rows, ids = np.arange(400), draw.permutation(400)
    search = vector_search.Search(vectors[:50], rows[:50], np.full(50, -np.inf), 5)
    for shard in np.split(rows, [10, 150, 151]):
        search.shard(vectors[shard], shard, ids[shard])
    want = []
    for query in range(50):
        scores = sorted((-int(vectors[query] @ vectors[row]), ids[row], row) for row in rows if row != query)[:5]
        want += [(query, row, i, -score) for score, i, row in scores]
    assert sorted(map(tuple, search.found.T.tolist())) == sorted(want)


@pytest.mark.parametrize("copies", [1, 40])
def test_equals_brute_force(spark, monkeypatch, copies):
    """Ties, copies, clusters, short, empty and unusable vectors, over several blocks of queries."""
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 50)
    draw = random.Random(4)
    near = lambda at: [round(8 * (draw.gauss(0, 0.05) + x)) / 8 for x in at]
    centres = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    vectors = [near(draw.choice(centres)) for _ in range(300)]
    vectors += [vectors[0]] * copies + [None, [], [1.0], [None] * 6, [float("nan")] * 6, [float("inf"), *[0.0] * 5], [0.0] * 6]
    rows = [(i, v, None, "x", None) for i, v in enumerate(vectors)] + [(None, vectors[3], None, None, None), (10, vectors[4], 1, None, None)]
    got = nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, k=7)
    assert sorted(map(tuple, got.collect()), key=repr) == _brute_force(rows, 7)


def test_few_rows_give_all_and_none_give_none(spark):
    build = lambda rows: spark.createDataFrame([(*r, None, None, None) for r in rows], SCHEMA)
    query = F.col("vec_id") % 5 == 0
    assert sorted(map(tuple, nearest_vectors(build([(0, [1.0, 0.5]), (3, [2.0, -1.0])]), query).collect())) == [(0, 1, 3, 1024 * 2048 - 512 * 1024)]
    assert nearest_vectors(build([(0, [1.0])]), query).count() == 0
    assert nearest_vectors(build([]), query).count() == 0


def test_scores_that_doubles_cannot_hold_are_refused(spark):
    with pytest.raises(ValueError, match="too long"):
        nearest_vectors(spark.createDataFrame([(0, [1e30], None, None, None)], SCHEMA), F.col("vec_id") % 5 == 0)
