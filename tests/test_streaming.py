"""Streaming jobs: deduplication across batches and restarts from the checkpoint."""

import os
import shutil

import pytest
from graphloom.operators.graph import Graph, endpoints_known
from graphloom.sources.tables import SCHEMAS, read_table
from graphloom.streaming import calls as call_streams


def land(df, folder, wave):
    df.repartition(2).write.mode("overwrite").parquet(f"{folder}/wave{wave}")


def test_call_ingest_drops_redeliveries_across_restarts(spark, scratch, smallest):
    calls = read_table(spark, smallest, "calls")
    local = spark.createDataFrame(calls.collect(), SCHEMAS["calls"])
    first, second = local.where("call_id % 2 = 0"), local
    for wave, part in enumerate([first, second]):
        land(part, f"{scratch}/in", wave)
        q = call_streams.ingest_calls(spark, f"{scratch}/in/wave*", f"{scratch}/edges", f"{scratch}/ck", max_files_per_trigger=1)
        q.awaitTermination()
    out = spark.read.parquet(f"{scratch}/edges")
    assert out.count() == local.select("call_id").distinct().count()
    assert out.select("call_id").distinct().count() == out.count()


@pytest.mark.parametrize("snapshot_every", [1, 2, 100])
def test_degree_counts_equal_batch_result(spark, scratch, smallest, snapshot_every):
    calls = spark.createDataFrame(read_table(spark, smallest, "calls").collect(), SCHEMAS["calls"])
    subscribers = read_table(spark, smallest, "subscribers")
    for wave, part in enumerate([calls.where("call_id % 3 = 0"), calls.where("call_id % 3 <> 0"), calls.limit(500)]):
        land(part, f"{scratch}/in", wave)
        q = call_streams.track_degree_counts(
            spark, f"{scratch}/in/wave*", subscribers, f"{scratch}/up", f"{scratch}/ck", max_files_per_trigger=1, snapshot_every=snapshot_every
        )
        q.awaitTermination()
    got = {r["id"]: (r["inDegree"], r["outDegree"]) for r in call_streams.current_degree_counts(spark, f"{scratch}/up").collect()}
    g = Graph(subscribers, endpoints_known(subscribers, calls).dropDuplicates(["call_id"]))
    want = {r["id"]: (r["inDegree"], r["outDegree"]) for r in g.degree_table(include_isolated=False).collect()}
    assert got == want
    # Without what the newest snapshot covers, the counts are the same.
    newest = max(int(n.split("=")[1]) for n in os.listdir(f"{scratch}/up/snapshots") if "=" in n)
    assert newest > 0 or snapshot_every == 100
    for n in range(newest):
        shutil.rmtree(f"{scratch}/up/changes/batch={n}")
        shutil.rmtree(f"{scratch}/up/snapshots/batch={n}", ignore_errors=True)
    assert {r["id"]: (r["inDegree"], r["outDegree"]) for r in call_streams.current_degree_counts(spark, f"{scratch}/up").collect()} == want
