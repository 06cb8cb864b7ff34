import hashlib
import random
from collections import Counter

import numpy as np

from graphloom.llm import jobs, repeats


def plain_repeats(texts, length):
    """Count every string of the length, then mark what repeated ones cover."""
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if counts[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone, strict=True) if not g)))
    return out


def test_merged_transforms_group_equal_strings():
    rng = np.random.default_rng(2)
    blocks = rng.integers(0, 3, (500, 4)).astype(np.uint64)
    parts = [repeats.Transform.build(blocks[i : i + 100], np.arange(i, i + 100)) for i in range(0, 500, 100)]
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.merge(part)
    assert [tuple(blocks[i]) for i in merged.names] == sorted(map(tuple, blocks))
    counts = Counter(map(tuple, blocks))
    assert sorted(merged.repeated()) == [i for i in range(500) if counts[tuple(blocks[i])] > 1]


def test_copies_edits_and_odd_rows(spark, monkeypatch):
    rng = random.Random(9)
    text = lambda n: "".join(rng.choice("abcdé fgh") for _ in range(n))
    base = [text(rng.randint(60, 400)) for _ in range(6)]
    texts = [None, "", "short", "a" * 300, "ab" * 90, text(49), base[0], base[0]]
    for _ in range(80):
        whole = text(rng.randint(0, 80)) + rng.choice(base) + text(rng.randint(0, 80)) + rng.choice(["", *base])
        for _ in range(rng.randint(0, 4)):
            at = rng.randrange(len(whole))
            whole = whole[:at] + rng.choice(["", "X", "yz"]) + whole[at + 1 :]
        texts.append(whole)
    monkeypatch.setattr(repeats, "TOGETHER", 5)
    docs = spark.createDataFrame([(i if i else None, t, "k") for i, t in enumerate(texts)] + [(9, texts[9], "k")], "doc_id long, text string, key string")
    for length in (50, 83):
        got = sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.drop_repeats(docs, length).collect())
        ids = [str(i or None) for i in range(len(texts))] + ["9"]
        assert got == sorted((i, *w) for i, w in zip(ids, plain_repeats([*texts, texts[9]], length), strict=True))
    assert repeats.drop_repeats(docs.limit(0)).count() == 0


def test_corpus_tables(spark, data_root):
    for folder in ("sf0.001", "odd"):
        docs = jobs.table(spark, f"{data_root}/{folder}", "documents").collect()
        want = [(r.doc_id, *w[:3], hashlib.sha256(w[3]).hexdigest()) for r, w in zip(docs, plain_repeats([r.text for r in docs], 400), strict=True)]
        got = jobs.remove_repeats(spark, f"{data_root}/{folder}").collect()
        assert sorted(map(tuple, got)) == sorted(want)
