import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from graphloom.llm import jobs, resampling


def plain_words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_features(text, longest):
    words = plain_words(text)
    runs = [" ".join(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]
    return [zlib.crc32(r.encode()) % 10_000 for r in runs]


def plain(docs, target, percent, seed, longest=1):
    """``doc_id, n_features, weight, score, rank`` by sorting everything."""
    s, t = (Counter(b for text in texts for b in plain_features(text, longest)) for texts in ([x for _, x in docs], target))
    size_s, size_t = s.total(), t.total()
    rows = []
    for doc_id, text in docs:
        found = plain_features(text, longest)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (size_s + 10_000) / ((s[b] + 1) * (size_t + 10_000)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, len(found), weight, score, len(plain_words(text)) >= 20))
    able = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    drawn = [(*r[:4], i + 1) for i, r in enumerate(able[: percent * len(able) // 100])]
    left = Counter(r[:4] for r in rows) - Counter(r[:4] for r in drawn)
    return sorted([*drawn, *((*r, None) for r in left.elements())], key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_corpus_tables(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    docs = [tuple(r) for r in jobs.table(spark, root, "documents").select("doc_id", "text").collect()]
    target = [r.text for r in jobs.table(spark, root, "benchmark").collect()]
    got = jobs.resample_documents(spark, root)
    assert dict(got.dtypes) == {"doc_id": "bigint", "n_features": "bigint", "weight": "bigint", "score": "bigint", "rank": "bigint"}
    assert sorted(map(tuple, got.collect()), key=repr) == plain(docs, target, 10, 2024)


def test_ties_nulls_repeats_and_long_texts(spark, monkeypatch):
    monkeypatch.setattr(resampling, "PIECE", 64)
    words = [f"w{i % 7} ÄB{i} ab-C" for i in range(40)]
    rows = [(i % 60, " ".join(words[i % 5 : i % 5 + 20])) for i in range(300)]
    rows += [(None, " ".join(words)), (None, " ".join(words)), (61, None), (62, ""), (63, "short"), (64, "x" * 500 + " y" * 30)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, rank int").repartition(5)
    target = spark.createDataFrame([(words[3],), (None,)], "text string")
    for longest, percent in ((1, 33), (3, 100), (2, 0)):
        got = resampling.resample(docs, target, percent, seed=5, longest=longest).collect()
        assert sorted(map(tuple, got), key=repr) == plain(rows, [words[3], None], percent, 5, longest)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b"), (2, "c " * 30)], "doc_id long, text string")
    assert resampling.resample(none, some, 50, seed=1).collect() == []
    assert [r.rank for r in resampling.resample(some, none, 100, seed=1).orderBy("doc_id").collect()] == [None, 1]


@pytest.mark.parametrize("error", [0.001, 0.2])
def test_cutoff_equals_a_full_sort(spark, error):
    """Most scores are equal, so the bracket has to hold a large tie."""
    rows = [(i, 0 if i % 3 else i % 11) for i in range(3000)]
    scored = spark.createDataFrame(rows, "doc_id long, score long")
    order = sorted(rows, key=lambda r: (-r[1], r[0]))
    for n in (1, 500, 1500, 3000):
        assert resampling.cutoff(scored, n, len(rows), error) == order[n - 1][::-1]


def test_a_draw_resembles_its_target(spark):
    docs = spark.range(2000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 10 == 0, F.repeat(F.lit("sea ship harbour "), 10)).otherwise(F.repeat(F.lit("tax law court "), 10)).alias("text")
    )
    target = spark.createDataFrame([("the ship left the harbour for the sea",)] * 100, "text string")
    drawn = resampling.resample(docs, target, percent=10, seed=3).where("rank is not null")
    assert drawn.where("doc_id % 10 = 0").count() > 150
