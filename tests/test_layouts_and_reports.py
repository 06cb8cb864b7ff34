"""Changed inputs, hub handling, ties, and the reports built on the graph operators."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from graphloom.operators import tables
from graphloom.operators.graph import Graph
from graphloom.operators.messages import  loop_partitions
from graphloom.plans import socialgraph
from graphloom.sources.tables import read_table
from tests.sqlcheck import compare


def test_changed_columns_fail_and_extra_ones_are_ignored(spark, smallest, scratch):
    rows = read_table(spark, smallest, "subscribers")
    rows.withColumn("extra", F.lit(1)).write.parquet(f"{scratch}/a/subscribers.parquet")
    assert read_table(spark, f"{scratch}/a", "subscribers").columns == rows.columns
    rows.withColumnRenamed("call_count", "calls").write.parquet(f"{scratch}/b/subscribers.parquet")
    with pytest.raises(ValueError, match="call_count .missing"):
        read_table(spark, f"{scratch}/b", "subscribers")
    rows.withColumn("id", F.col("id").cast("string")).write.parquet(f"{scratch}/c/subscribers.parquet")
    with pytest.raises(ValueError, match="id .string, not bigint"):
        read_table(spark, f"{scratch}/c", "subscribers")


def test_loop_partitions_follow_the_rows(spark):
    assert loop_partitions(spark, 10) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert loop_partitions(spark, 1_001, per_partition=10) == 101


def test_ties_carry_on_beyond_the_last_place(spark):
    values = [9.0, 5.0, 5.0 - 4e-9, 5.0 - 8e-9, 3.0, 1.0, 1.0, 1.0]
    df = spark.createDataFrame([(100 - i, v) for i, v in enumerate(values)], "id long, score double")
    places = lambda k: [r["id"] for r in sorted(tables.top_k_tied(df, k, "score", "id", 1e-9).collect())]
    assert places(3) == [100, 97, 98]
    assert places(6) == [100, 97, 98, 99, 96, 93]
    assert places(20) == [100, 97, 98, 99, 96, 93, 94, 95]


def test_long_ties_are_followed_and_short_ones_need_no_full_ranking(spark, monkeypatch):
    rows = [(200 - i, 5.0 - i * 1e-10) for i in range(150)]
    df = spark.createDataFrame(rows, "id long, score double")
    assert tables.top_k_tied(df, 1, "score", "id", 1e-9).first()["id"] == 51
    monkeypatch.setattr(tables, "rank_rows", None)
    assert tables.top_k_tied(df, 1, "score", "id", 1e-12).first()["id"] == 200


def test_bad_vertex_ids_are_refused(spark):
    edges = spark.createDataFrame([(1, 2)], "src long, dst long")
    for ids in ([(1,), (1,)], [(1,), (None,)]):
        with pytest.raises(ValueError, match="null or appears"):
            Graph(spark.createDataFrame(ids, "id long"), edges).validate()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quarantine_holds_the_rejected_links(spark, data_root, folder, scratch):
    root = f"{data_root}/{folder}"
    socialgraph.build_social_graph(spark, root, f"{scratch}/quarantine")
    ok, message = compare(spark.read.parquet(f"{scratch}/quarantine"), socialgraph.DANGLING_EDGES_SQL, root)
    assert ok, message


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_community_report_obeys_its_laws(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    g = socialgraph.social_graph(spark, root)
    labels = {r["id"]: r["label"] for r in socialgraph.label_propagation(spark, root).collect()}
    edges = [(r["src"], r["dst"]) for r in g.edges.collect()]
    members, inner, outer, linked = Counter(labels.values()), Counter(), Counter(), Counter(d for _, d in edges)
    for s, d in edges:
        if labels[s] == labels[d]:
            inner[labels[s]] += 1
        else:
            outer.update((labels[s], labels[d]))
    leaders = {}
    for v in sorted(labels, key=lambda v: (-linked[v], v)):
        leaders.setdefault(labels[v], v)
    m = len(edges)
    for r in socialgraph.community_report(spark, root).collect():
        a, b = inner[r["label"]], outer[r["label"]]
        assert (r["members"], r["inner"], r["outer"], r["leader"]) == (members.pop(r["label"]), a, b, leaders[r["label"]])
        assert r["modularity"] == pytest.approx(a / m - ((2 * a + b) / (2 * m)) ** 2)
    assert not members


def test_search_on_the_smallest_tables_finds_real_paths(spark, smallest):
    g = socialgraph.social_graph(spark, smallest)
    people = {r["id"]: r for r in g.vertices.collect()}
    out = defaultdict(list)
    for r in g.edges.collect():
        out[r["src"]].append(r["dst"])
    paths = [(v,) for v, r in people.items() if r["name"] == socialgraph.SEARCH_FROM_NAME]
    seen = {p[0] for p in paths}
    young = lambda v: people[v]["age"] is not None and people[v]["age"] < 32
    while paths and not any(young(p[-1]) for p in paths):
        paths = [(*p, v) for p in paths for v in out[p[-1]] if v not in seen]
        seen.update(p[-1] for p in paths)
    want = sorted(p for p in paths if young(p[-1]))
    assert want and len(want[0]) > 1
    assert sorted(tuple(r["path"]) for r in socialgraph.bfs_paths(spark, smallest).collect()) == want


FRAUD_COUNTS_SQL = """
WITH c AS (SELECT DISTINCT * FROM calls), p AS (SELECT DISTINCT src, dst FROM c WHERE src <> dst)
SELECT id, (SELECT count(*) FROM c WHERE src = id) AS calls_out, (SELECT count(*) FROM c WHERE dst = id) AS calls_in,
  (SELECT coalesce(sum(relationship), 0)::BIGINT FROM c WHERE src = id) AS seconds_out,
  (SELECT coalesce(sum(relationship), 0)::BIGINT FROM c WHERE dst = id) AS seconds_in,
  (SELECT count(*) FROM p WHERE src = id) AS callees, (SELECT count(*) FROM p WHERE dst = id) AS callers,
  (SELECT count(*) FROM p JOIN p q ON p.src = q.dst AND p.dst = q.src WHERE p.src = id) AS returned,
  (SELECT count(*) FROM c WHERE src = id AND dst IS NOT NULL AND dst NOT IN (SELECT id FROM subscribers)) AS outside_calls,
  (SELECT count(DISTINCT started_at::DATE) FROM c WHERE src = id) AS active_days,
  coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM c WHERE src = id GROUP BY date_trunc('hour', started_at))), 0) AS peak_hour_calls
FROM subscribers
"""
