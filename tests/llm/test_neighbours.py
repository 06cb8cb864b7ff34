import math

import numpy as np
import pytest

from graphloom.llm import jobs, neighbours


def plain_search(rows, asked, k):
    """Exact neighbours by comparing everything, as {(query, rank): (id, score)}."""
    out = {}
    for q in asked:
        scored = sorted((-math.fsum(a * b for a, b in zip(rows[q], v, strict=True)), i) for i, v in rows.items() if i != q)
        out |= {(q, r): (i, -s) for r, (s, i) in enumerate(scored[:k], 1)}
    return out


def usable(rows):
    return {i: v for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}


def test_small_and_odd_tables_are_exact(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 9.0]), (4, [-1.0, 0.5]), (5, None), (6, [0.0, 0.0]),
            (7, [float("nan"), 1.0]), (8, [None, 1.0]), (9, [float("inf"), 1.0]), (10, []), (3, [0.0, 9.0])]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, rank string")
    want = plain_search(usable(rows), usable(rows), 3)
    got = neighbours.nearest(df, df, k=3, slice_rows=2).collect()
    assert {(r.query_id, r["rank"]): r.vec_id for r in got} == {k: i for k, (i, _) in want.items()}
    assert neighbours.nearest(df.limit(0), df, k=3).count() == 0
    assert neighbours.nearest(df.where("vec_id = 0"), df.where("vec_id = 0"), k=3).count() == 0


@pytest.mark.parametrize("scale", [1e-7, 1.0, 1e6])
def test_scale_changes_nothing(spark, scale):
    """One bucket holds everything, so the result is exact; copies tie and differ only by id."""
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 16)).round(3)
    vectors[200:] = vectors[:100]
    rows = {i: (v * scale).tolist() for i, v in enumerate(vectors)}
    df = spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<double>")
    got = neighbours.nearest(df, df.where("vec_id % 10 = 0"), k=5, tables=neighbours.Tables(tables=1, directions=1, width=1e9)).collect()
    exact = {i: np.array(v) for i, v in rows.items()}
    for q in range(0, 300, 10):
        order = sorted((-float(np.einsum("i,i->", exact[q], v)), i) for i, v in exact.items() if i != q)[:5]
        assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] == [i for _, i in order]


def test_recall_and_scores_on_the_corpus(spark, data_root):
    for folder in ("sf0.01", "odd"):
        table = jobs.table(spark, f"{data_root}/{folder}", "embeddings").collect()
        rows = usable((r.vec_id, r.embedding) for r in table)
        asked = [i for i in rows if i % 20 == 0]
        want = plain_search(rows, asked, 20)
        got = jobs.nearest_vectors(spark, f"{data_root}/{folder}").collect()
        assert len(got) == len(want)
        pairs = {(r.query_id, r.vec_id) for r in got}
        assert np.mean([(q, i) in pairs for (q, _), (i, _) in want.items()]) >= 0.9
        for r in got:
            assert math.isclose(r.score, float(np.dot(rows[r.query_id], rows[r.vec_id])), abs_tol=1e-12)
