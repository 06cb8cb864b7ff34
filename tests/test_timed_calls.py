"""Overlapping intervals and relays forward in time against plain-Python versions."""

import random

import pytest

from graphloom.operators.overlaps import overlaps
from graphloom.operators.relays import earliest_arrivals


def plain_overlaps(rows):
    result = {}
    for owner in {r[0] for r in rows}:
        own = [(s, e) for o, _, s, e in rows if o == owner and s < e]
        met = [(max(a[0], b[0]), i) for i, a in enumerate(own) for j, b in enumerate(own) if i != j and a[0] < b[1] and b[0] < a[1]]
        if met:
            most = max(sum(s <= at < e for s, e in own) for at, _ in own)
            result[owner] = (len({i for _, i in met}), most, min(met)[0])
    return result


@pytest.mark.parametrize("bucket", [7, 10_000])
def test_overlaps_do_not_depend_on_the_buckets(spark, bucket):
    rnd = random.Random(8)
    rows = [(rnd.randrange(25), i, s := rnd.randrange(-50, 400), s + rnd.choice([0, 1, 3, 10, 90])) for i in range(220)]
    rows += [(90, 1, 0, 10), (90, 2, 10, 20), (91, 1, 5, 6), (91, 2, 5, 6), (92, 1, 0, 100), (92, 2, 99, 100), (None, 1, 0, 5)]
    got = overlaps(spark.createDataFrame(rows, "owner long, key long, start long, end long"), bucket).collect()
    assert {r.owner: tuple(r)[1:] for r in got} == plain_overlaps(rows)
    assert 90 not in {r.owner for r in got}


def plain_arrivals(edges, source):
    """One pass over the calls in order of time; calls at one moment cannot build on each other."""
    got = {source: (-1, None)}
    for at in sorted({t for *_, t in edges}):
        told = [(v, u) for u, v, t in edges if t == at and u != v and u in got and got[u][0] < at]
        for v, u in sorted(told):
            if v not in got:
                got[v] = (at, u)
    return {(source, v, at, via) for v, (at, via) in got.items() if v != source}


def test_relays(spark):
    rnd = random.Random(9)
    edges = [(rnd.randrange(30), rnd.randrange(30), rnd.randrange(40)) for _ in range(110)]
    # A longer way that arrives earlier than the direct call, and a call that comes too early.
    edges += [(50, 51, 9), (50, 52, 1), (52, 53, 2), (53, 51, 3), (51, 54, 5), (54, 55, 5), (55, 50, 9), (50, 51, 9)]
    sources = spark.createDataFrame([(i,) for i in (0, 1, 50, 999, 50)], "id long")
    got = earliest_arrivals(spark.createDataFrame(edges, "src long, dst long, at long"), sources, chunk=5).collect()
    assert {tuple(r) for r in got} == set().union(*(plain_arrivals(edges, s) for s in (0, 1, 50, 999)))
    assert len(got) == len({(r.source, r.id) for r in got})


def test_overlaps_are_sorted_in_as_many_parts_as_asked(spark):
    rows = spark.range(600).selectExpr("id % 40 AS owner", "id AS key", "id AS start", "id + 50 AS end")
    found = overlaps(rows, 30, partitions=9)
    plan = found._jdf.queryExecution().toString()
    assert plan.count("hashpartitioning(owner") and ", 9), REPARTITION_BY_NUM" in plan
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, overlaps(rows, 30).collect()))
