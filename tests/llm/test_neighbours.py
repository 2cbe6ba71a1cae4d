import numpy as np
from pyspark.sql import functions as F

from reelcat.llm.neighbours import nearest

SCHEMA = "vec_id long, embedding array<float>, number long, bucket string"


def test_neighbours_against_every_product(spark):
    rng = np.random.default_rng(11)
    vectors = rng.standard_normal((3000, 16)).astype(np.float32) * rng.uniform(0.5, 2, (3000, 1)).astype(np.float32)
    vectors[::3] = vectors[0]  # one vector holds a third of the rows
    rows = [(i, v.tolist(), 1, "b") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0] * 3]
    rows += [(3000 + 20 * i, v, 1, "b") for i, v in enumerate(odd)]
    found = {}
    for r in nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert sorted(found) == list(range(0, 3000, 20))
    wide, hits = vectors.astype(np.float64), 0
    for query, got in found.items():
        score = np.einsum("nc,c->n", wide, wide[query])
        order = [i for i in np.lexsort((np.arange(3000), -np.round(score, 9))).tolist() if i != query][:20]
        got.sort()
        assert [g[0] for g in got] == list(range(1, 21))
        assert all(abs(s - score[i]) < 1e-9 for _, i, s in got) and query not in [g[1] for g in got]
        assert all((-a[2], a[1]) <= (-b[2], b[1]) for a, b in zip(got, got[1:]))
        hits += len({g[1] for g in got} & set(order))
    assert hits >= 0.95 * 20 * len(found)


def test_few_rows_and_none(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest(few, F.col("vec_id") == 0).orderBy("rank").collect()] == [(0, 1, 1, 1.0), (0, 2, 2, 1.0)]
    assert nearest(few.limit(0), F.col("vec_id") == 0).collect() == []


def test_ties_at_the_last_place_go_to_the_smaller_id(spark):
    # Different vectors with one and the same product with the query.
    rows = [(i, [1.0, *(float(i >> b & 1) for b in range(10))]) for i in range(1, 600)] + [(0, [1.0] + [0.0] * 10)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(i, 1.0) for i in range(1, 21)]


def test_queries_far_from_everything_find_their_neighbours(spark):
    rng = np.random.default_rng(8)
    centre = rng.standard_normal(24)
    dense = centre + 0.05 * rng.standard_normal((7600, 24))
    lone = rng.standard_normal((400, 24)) * np.linalg.norm(centre) / 5
    vectors = np.concatenate([dense, lone])
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = {}
    for r in nearest(table, (F.col("vec_id") >= 7600) & (F.col("vec_id") % 10 == 0)).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    wide, recall = vectors.astype(np.float64), []
    for query in range(7600, 8000, 10):
        score = wide @ wide[query]
        score[query] = -np.inf
        recall.append(len(found[query] & set(np.argsort(-score)[:20].tolist())) / 20)
    assert np.mean(sorted(recall)[:4]) >= 0.7 and np.mean(recall) >= 0.9
