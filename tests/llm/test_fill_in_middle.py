import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from graphloom.llm import fill_in_middle as fim
from graphloom.llm import jobs


def plain(doc_id, text, seed=7):
    """Lines, form, lengths and output by splitting the text with a regular expression."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def digest(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


@pytest.mark.parametrize("share", [0.0001, 0.02, 0.5, 0.97, 1.0])
def test_boundaries_of_any_density(share):
    """Sparse, dense and contiguous line breaks use different containers."""
    rng = np.random.default_rng(3)
    data = np.where(rng.random(5 * fim.SPAN + 123) < share, 10, 97).astype(np.uint8)
    data[fim.SPAN : 2 * fim.SPAN] = 97
    ends = fim.LineEnds(data)
    want = [0, *(np.flatnonzero(data == 10) + 1).tolist()]
    want += [len(data)] if want[-1] != len(data) else []
    assert len(ends) == len(want) - 1
    for k in {0, 1, len(ends) - 1, len(ends), *rng.integers(0, len(ends) + 1, 300).tolist()}:
        assert ends.cut_after(k) == want[k]


def test_every_container_is_used():
    rng = np.random.default_rng(1)
    kinds = [fim.container(np.flatnonzero(rng.random(fim.SPAN) < share)) for share in (0.001, 0.5, 0.9999)]
    assert [type(k) for k in kinds] == [fim.Positions, fim.Bitmap, fim.Runs]


def test_odd_texts(spark):
    rng = random.Random(4)
    texts = [None, "", "\n", "\n\n", "a", "é\n漢字", "a<P>b\n", "<S", "<S>", "<\n<M\n>", "x\r\ny\x85z w\n\n", "long\n" * 200_000 + "endé"]
    texts += ["".join(rng.choice("<PSM>\n é") for _ in range(rng.randint(1, 40))) for _ in range(400)]
    rows = [(i if i % 50 else None, t, "kept", "n") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, other string").unionAll(
        spark.createDataFrame(rows[:3], "doc_id long, text string, form string, other string")
    )
    made = fim.fill_in_middle(docs, seed=7).withColumn("back", fim.restored(F.col("output"), F.col("form")))
    got = made.collect()
    assert len(got) == len(rows) + 3
    for r in got:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain(r.doc_id, r.text)
        assert r.back == (r.text or "") and r.other == "n"
    assert fim.fill_in_middle(docs.limit(0), seed=7).count() == 0


def test_shares_of_forms(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a\nb\nc").alias("text"))
    counts = dict(fim.fill_in_middle(docs, seed=1, shares=fim.Shares(50, 25)).groupBy("form").count().collect())
    assert abs(counts["plain"] - 2000) < 200 and abs(counts["spm"] - 500) < 120


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_corpus_tables(spark, data_root, folder):
    texts = jobs.table(spark, f"{data_root}/{folder}", "documents").select("doc_id", "text").collect()
    want = []
    for doc_id, text in texts:
        *numbers, output = plain(doc_id, text)
        want.append((doc_id, *numbers, digest(output), digest(text)))
    assert sorted(map(tuple, jobs.move_middles(spark, f"{data_root}/{folder}").collect()), key=repr) == sorted(want, key=repr)
