import itertools
import math
import random

from graphloom.llm import decontamination as dec
from graphloom.llm import jobs


def tokens(text):
    return [w.strip(dec.EDGES.decode()) for w in (text or "").lower().split()]


def plain_leaks(docs, items, overlap):
    """Compare every stretch of every pair, word by word."""
    found = set()
    for d, doc in docs:
        for i, item in items:
            a, b = tokens(doc), tokens(item)
            n = min(len(b), overlap.words)
            if not b:
                continue
            need = math.ceil(overlap.agree * n) if n >= overlap.shortest else n
            for shift in range(-len(b), len(a)):
                same = [0 <= shift + k < len(a) and a[shift + k] == b[k] for k in range(len(b))]
                if max(sum(same[k : k + n]) for k in range(len(b) - n + 1)) >= need:
                    found.add((d, i))
    return found


def test_planted_passages_with_replaced_words(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    items = [(i, " ".join(word() for _ in range(size))) for i, size in enumerate([9, 15, 40, 40, 5])] + [(7, None), (8, ""), (2, None)]
    docs = [(0, None), (1, ""), (2, "short one")]
    for d in range(10, 70):
        passage = items[d % 5][1].upper().split()
        for _ in range(d % 7):
            passage[rng.randrange(len(passage))] = word()
        docs.append((d, " ".join([word() for _ in range(d % 30)] + passage + [word() + "," for _ in range(d % 11)])))
    docs.append(docs[-1])
    overlap = dec.Overlap()
    frame = spark.createDataFrame([(*r, "x") for r in docs], "doc_id long, text string, item_id string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = dec.leaks(frame, bench, overlap).collect()
    want = plain_leaks(docs, items, overlap)
    assert len(got) == len(want) > 20 and {(r.doc_id, r.item_id) for r in got} == want
    kept = dec.drop_leaks(frame, bench)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, _ in docs} - {d for d, _ in want}
    assert dec.leaks(frame, bench.limit(0)).count() == dec.leaks(frame.limit(0), bench).count() == 0


def test_short_items_with_any_words_replaced(spark):
    items = [(size, " ".join(f"w{size}x{k}" for k in range(size))) for size in range(1, 15)]
    docs = []
    for size, text in items:
        for at in itertools.combinations(range(size), min(size, 2)):
            for places in (at[:1], at, ()):
                words = ["new" if k in places else w for k, w in enumerate(text.split())]
                docs.append((len(docs), " ".join(["before", *words, "after"])))
        docs += [(len(docs), text), (len(docs) + 1, text.partition(" ")[2]), (len(docs) + 2, text.rpartition(" ")[0])]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    got = {(r.doc_id, r.item_id) for r in dec.leaks(frame, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert got == plain_leaks(docs, items, dec.Overlap())


def test_corpus_tables(spark, data_root):
    for folder in ("sf0.01", "odd"):
        docs = {r.doc_id: r.text for r in jobs.table(spark, f"{data_root}/{folder}", "documents").collect()}
        bench = {r.item_id: r.text for r in jobs.table(spark, f"{data_root}/{folder}", "benchmark").collect()}
        got = {(r.doc_id, r.item_id) for r in jobs.find_leaks(spark, f"{data_root}/{folder}").collect()}
        exact = {(d, i) for d, text in docs.items() for i, item in bench.items() if text and item and item in text}
        assert exact and exact <= got
