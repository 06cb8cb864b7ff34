import os
import random
from collections import defaultdict

from graphloom.operators.changes import StoredCopy, changed_keys

SCHEMA = "k string, a string, b long"


def sets(rows):
    by_key = defaultdict(set)
    for row in rows:
        by_key[row[0]].add(row)
    return by_key


def plain_changes(before, after):
    old, new = sets(before), sets(after)
    kind = {(False, True): "added", (True, False): "removed", (True, True): "changed"}
    return {(k, kind[k in old, k in new], len(old.get(k, ())), len(new.get(k, ()))) for k in old.keys() | new.keys() if old.get(k) != new.get(k)}


def deliveries():
    rnd = random.Random(4)
    rows = [(rnd.choice([None, "", "x", "X", "x ", *map(str, range(25))]), rnd.choice([None, "", "null", '"']), rnd.choice([None, 0, 1])) for _ in range(90)]
    return rows[:60] + rows[:9], rows[25:]


def test_changed_keys_both_ways(spark):
    before, after = deliveries()
    frames = [spark.createDataFrame(rows, SCHEMA) for rows in (before, after)]
    assert {tuple(r) for r in changed_keys(*frames, "k").collect()} == plain_changes(before, after)
    assert {tuple(r) for r in changed_keys(*frames[::-1], "k").collect()} == plain_changes(after, before)


def test_copy_follows_and_leaves_other_slots_alone(spark, scratch):
    before, after = deliveries()
    copy = StoredCopy(f"{scratch}/copy", "k", slots=40)
    copy.create(spark.createDataFrame(before, SCHEMA))

    def files():
        found = defaultdict(set)
        for folder, _, names in os.walk(copy.path):
            found[os.path.basename(folder)] |= {n for n in names if n.endswith(".parquet")}
        return {slot: names for slot, names in found.items() if slot.startswith("_slot=")}

    old = files()
    only = [*before, ("7", "new", 5)]
    assert {tuple(r) for r in copy.follow(spark.createDataFrame(only, SCHEMA)).collect()} == plain_changes(before, only)
    new = files()
    assert len([slot for slot in new if new[slot] != old.get(slot)]) == 1
    for rows in (after, after, []):  # also a delivery without changes, and one that removes everything
        copy.follow(spark.createDataFrame(rows, SCHEMA))
        assert sorted(map(tuple, copy.rows(spark).collect()), key=repr) == sorted(set(rows), key=repr)
