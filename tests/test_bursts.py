"""Bursts of calls against a plain version that looks at every cluster, in one go and as a stream."""

import os
import random
from datetime import datetime, timedelta, timezone

from graphloom.operators.bursts import bursts, in_periods
from graphloom.sources.tables import SCHEMAS
from graphloom.streaming import calls as call_streams


def plain_bursts(events, least, span):
    """Join every two clusters that share an event, until none are left to join."""
    result = set()
    for owner in {e[0] for e in events}:
        own = sorted({(at, key) for o, key, at in events if o == owner})
        groups = [{e for e in own if first[0] <= e[0] <= first[0] + span} for first in own]
        groups = [g for g in groups if len(g) >= least]
        while groups:
            group = groups.pop()
            while near := [g for g in groups if g & group]:
                groups = [g for g in groups if not g & group]
                group = group.union(*near)
            result.add((owner, min(group)[0], max(group)[0], len(group)))
    return result


def made_up_events():
    rnd = random.Random(4)
    events = [(rnd.randrange(12), i, rnd.randrange(-300, 900)) for i in range(500)]
    events += [(50, 1000 + i, 7 * i) for i in range(60)]  # one long burst over many periods
    events += [(51, 2000 + i, at) for i, at in enumerate([0, 0, 0, 30, 30, 30, 30, 60, 61, 91, 92])]
    return events + [(52, 3000 + i, 5) for i in range(3)] + events[:40]


def test_bursts(spark):
    events = made_up_events()
    df = spark.createDataFrame([*events, (None, 1, 5), (50, None, 3), (50, 1, None)], "id long, key long, at long")
    for least, span in ((3, 30), (5, 30), (4, 7), (2, 10)):
        got = [tuple(r) for r in bursts(df, least, span).collect()]
        assert len(got) == len(set(got)) and set(got) == plain_bursts(events, least, span)


def test_few_events_are_copied(spark):
    events = spark.range(1000).selectExpr("id % 7 AS id", "id AS key", "id * 11 AS at")
    assert in_periods(events, 30).count() < 1.5 * 1000


def test_stream_corrects_its_alerts_over_restarts(spark, scratch):
    zero = datetime(2024, 3, 1, tzinfo=timezone.utc)
    events = made_up_events()
    fields = SCHEMAS["calls"].fieldNames()
    rows = []
    for owner, key, at in events:
        row = dict.fromkeys(fields) | {"call_id": key, "src": owner, "started_at": zero + timedelta(minutes=at), "received_at": zero}
        rows.append(tuple(row[f] for f in fields))
    subscribers = spark.createDataFrame([(i,) for i in range(1, 60)], "id long")
    seen = []
    for wave in range(3):
        arrived = [r for r, e in zip(rows, events, strict=True) if e[1] % 3 == wave]
        spark.createDataFrame(arrived, SCHEMAS["calls"]).coalesce(1).write.parquet(f"{scratch}/in/wave{wave}")
        q = call_streams.watch_bursts(spark, f"{scratch}/in/wave*", subscribers, f"{scratch}/alerts", f"{scratch}/ck", snapshot_every=2)
        q.awaitTermination()
        seen += [e for e in events if e[1] % 3 == wave and e[0]]
        got = call_streams.current_bursts(spark, f"{scratch}/alerts").selectExpr("id", "unix_seconds(started_at)", "unix_seconds(ended_at)", "calls")
        start = int(zero.timestamp())
        assert sorted((r[0], (r[1] - start) // 60, (r[2] - start) // 60, r[3]) for r in got.collect()) == sorted(plain_bursts(seen, 5, 30))
    # Calls lie in files: state in memory would grow with every caller and period ever seen.
    assert not os.path.exists(f"{scratch}/ck/state")
