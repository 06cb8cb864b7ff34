import random
from collections import Counter

import xxhash

from graphloom.llm import jobs, simhash


def plain_print(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    bits = Counter(b for s in shingles for b in range(64) if xxhash.xxh64(s, seed=42).intdigest() >> b & 1)
    return sum(1 << b for b, n in bits.items() if 2 * n > len(shingles))


def plain_groups(prints: list[int], ids: list[int]) -> list[int]:
    """Smallest id reachable over links of two bits, by comparing all pairs."""
    parent = list(range(len(ids)))

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                parent[root(i)] = root(j)
    least = {}
    for i, name in enumerate(ids):
        least[root(i)] = min(least.get(root(i), name), name)
    return [least[root(i)] for i in range(len(ids))]


def test_anchors_reach_every_close_pair(spark):
    rng = random.Random(2)
    prints = {0, -1, 1, 2**63 - 1, -(2**63)}
    for _ in range(60):
        one = rng.getrandbits(64)
        for _ in range(8):
            prints.add((one ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 3)))) % 2**64 - 2**63)
    rows = spark.createDataFrame([(p,) for p in prints], "fp long")
    for most in (0, 1, 2, 3):
        got = {(r.src, r.dst) for r in simhash.links(rows, most).collect()}
        assert got == {(a, b) for a in prints for b in prints if a < b and ((a ^ b) % 2**64).bit_count() <= most}


def test_groups_of_odd_rows(spark):
    words = "one two three four five six seven eight nine ten".split() * 9
    texts = [None, "", " \n", "One  TWO", "one two", "one two three", " ".join(words), " ".join(words[:-1]), "é à", "x " * 30_000]
    rows = [(i, t, "c") for i, t in enumerate(texts)] + [(6, texts[6], "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = sorted((r.doc_id, r.fp % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect())
    prints = [plain_print(t) for _, t, _ in rows]
    groups = plain_groups(prints, [i for i, *_ in rows])
    assert got == sorted((i, p, g) for (i, *_), p, g in zip(rows, prints, groups, strict=True))
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(groups))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_corpus_tables(spark, data_root):
    for folder in ("sf0.001", "odd"):
        docs = jobs.table(spark, f"{data_root}/{folder}", "documents").collect()
        prints = [plain_print(r.text) for r in docs]
        groups = plain_groups(prints, [r.doc_id for r in docs])
        got = jobs.group_near_duplicates(spark, f"{data_root}/{folder}").collect()
        assert sorted(map(tuple, got)) == sorted((r.doc_id, f"{p:016x}", g) for r, p, g in zip(docs, prints, groups, strict=True))
