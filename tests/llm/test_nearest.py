import numpy as np
from pyspark.sql import functions as F

from registro.llm import nearest
from registro.llm.nearest import nearest_neighbours

SCHEMA = "vec_id long, embedding array<double>, rank string, score string"


def brute_force(rows, neighbours):
    """The nearest others of every tenth row, by comparing all pairs of sound vectors."""
    sound = {i: np.array(v) for i, v, *_ in rows if i is not None and v and len(v) == 16 and None not in v and np.isfinite(v).all() and any(v)}
    found = {}
    for i in sound:
        if i % 10 == 0:
            others = sorted((-float((sound[i] * v).sum()), j) for j, v in sound.items() if j != i)
            found[i] = [(j, -score) for score, j in others[:neighbours]]
    return found


def made_up_vectors(n):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((12, 16)) * 3
    # Of different lengths, so that the largest product isn't the smallest angle.
    vectors = [((centres[i % 12] + rng.standard_normal(16)) * (1 + i % 3)).tolist() for i in range(n)]
    vectors += [vectors[0]] * 30
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] * 16, [None] * 16, [1.0, 2.0]]
    return [(i, v, "clash", None) for i, v in enumerate(vectors + odd)] + [(None, vectors[3], "clash", None)]


def test_finds_nearly_all_neighbours(spark, monkeypatch):
    # So small that cells and regions are many, and large cells are cut.
    monkeypatch.setattr(nearest, "REGION_VALUES", 16 * 100)
    monkeypatch.setattr(nearest, "REGION_QUERIES", 20)
    rows = made_up_vectors(1500)
    want = brute_force(rows, 20)
    found = {}
    for row in nearest_neighbours(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.rank, row.vec_id, row.score))
    assert set(found) == set(want)
    met = 0
    for query, near in found.items():
        assert [rank for rank, *_ in near] == list(range(1, 21))
        assert [(-score, i) for _, i, score in near] == sorted((-score, i) for _, i, score in near)
        met += len({i for _, i, _ in near} & {i for i, _ in want[query]})
    assert met >= 0.9 * 20 * len(want)
    # The copies of vector 0: those with the smallest ids are its nearest.
    assert [i for _, i, _ in found[0]][:20] == [i for i, _ in want[0]]


def test_few_and_no_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [-1.0, 0.0]), (3, None), (10, [2.0, 0.0])]
    few = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") == 0)
    assert sorted(map(tuple, few.collect())) == [(0, 1, 10, 2.0), (0, 2, 1, 0.5), (0, 3, 2, -1.0)]
    assert nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
    assert nearest_neighbours(spark.createDataFrame([(1, [1.0])], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
