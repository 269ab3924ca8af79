"""Vector search against all exact inner products."""

import numpy as np
import pytest

from littoral.llm import vector_search as vs

SCHEMA = "vec_id long, embedding array<float>, query_id int"


def exact(vectors, queries, k):
    """Rows (query, rank, id, score) of the k largest inner products, computed one by one."""
    rows = {}
    for q, a in queries.items():
        near = sorted((-float(np.dot(a, b)), i) for i, b in vectors.items() if i != q)[:k]
        rows |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(near, 1)}
    return rows


def found_rows(table):
    assert table.columns == ["query_id", "rank", "vec_id", "score"]
    rows = table.collect()
    out = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("unit", [True, False])
def test_finds_nearest_over_several_segments(spark, monkeypatch, unit):
    monkeypatch.setattr(vs, "SEGMENT_VECTORS", 1_000)
    monkeypatch.setattr(vs, "GROUP_QUERIES", 60)
    random = np.random.default_rng(3)
    points = random.standard_normal((3_000, 32)).astype(np.float32)
    if unit:
        points /= np.linalg.norm(points, axis=1, keepdims=True)
    points[500:540] = points[7]  # copies tie exactly
    vectors = {i: p.astype(float) for i, p in enumerate(points)}
    table = spark.createDataFrame([(i, p.tolist(), 0) for i, p in enumerate(points)], SCHEMA)
    queries = {i: v for i, v in vectors.items() if i % 20 == 0}
    found = found_rows(vs.nearest_vectors(table, table.filter("vec_id % 20 = 0")))
    expected = exact(vectors, queries, vs.TOP)
    assert found.keys() == expected.keys()
    near = {(q, i) for (q, _), (i, _) in found.items()}
    assert len(near & {(q, i) for (q, _), (i, _) in expected.items()}) >= 0.95 * len(near)
    for (q, _), (i, score) in found.items():
        assert score == pytest.approx(float(vectors[q] @ vectors[i]), abs=1e-12)
    # Query 500 is one of 41 equal vectors: the smallest ids of the others come first.
    assert [found[500, rank][0] for rank in range(1, 21)] == [7, *range(501, 520)]


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (1, [2.0, 1.0], 1), (2, [-1.0, 0.0], 1), (3, None, 1), (4, [0.0, 0.0], 1),
            (5, [nan, 1.0], 1), (6, [inf, 1.0], 1), (7, [None, 1.0], 1), (8, [], 1), (None, [1.0, 1.0], 1),
            (20, [1.0, 2.0, 3.0], 1)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = found_rows(vs.nearest_vectors(table, table.filter("vec_id % 20 = 0")))
    assert found == {(0, 1): (1, 2.0), (0, 2): (2, -1.0)}
    assert vs.nearest_vectors(table.limit(0), table).count() == vs.nearest_vectors(table, table.limit(0)).count() == 0
