import math
import random
import zlib
from collections import Counter

import numpy as np

from graphloom.llm import jobs
from graphloom.llm import language_model as lm


def small_net(dtype=np.float64):
    weights = lm.Recurrence.start(5, 4, np.array([0.1, 0.2, 0.3, 0.2, 0.2])).astype(dtype)
    weights += np.random.default_rng(3).normal(0, 0.2, len(weights))
    return lm.Recurrence(5, 4, weights)


def test_gradient_is_the_slope_of_the_loss():
    net = small_net()
    windows = np.array([[4, 0, 1, 2, 3, 1], [4, 2, 2, 0, -1, -1], [1, 3, -1, -1, -1, -1]])
    _, slopes = net.gradient(windows)
    for place in range(0, len(net.weights), 7):
        sides = []
        for shift in (1e-5, -1e-5):
            net.weights[place] += shift
            sides.append(net.gradient(windows)[0])
            net.weights[place] -= shift
        assert math.isclose((sides[0] - sides[1]) / 2e-5, slopes[place], rel_tol=1e-4, abs_tol=1e-8)


def test_scores_sum_to_one_and_do_not_depend_on_the_batch():
    net = small_net()
    texts = [np.array([a, b, c]) for a in range(5) for b in range(5) for c in range(5)]
    scores = lm.class_scores(net, texts, 4)
    assert math.isclose(np.exp(scores).sum(), 1, rel_tol=1e-5)
    mixed = [texts[7], np.array([1]), np.arange(5).repeat(30), np.array([2, 2])]
    alone = [lm.class_scores(net, [t], 4)[0] for t in mixed]
    assert np.allclose(lm.class_scores(net, mixed, 4), alone) and math.isclose(alone[0], scores[7], rel_tol=1e-6)


def test_windows_cover_a_text_whole():
    for size in (2, 64, 65, 66, 129, 1000):
        text = np.arange(size)
        rows = lm.text_windows(text, 64)
        pairs = [(a, b) for row in rows for a, b in zip(row, row[1:], strict=False) if b >= 0]
        assert pairs == list(zip(text, text[1:], strict=False))


def test_long_texts_are_learned_from_whole(spark):
    docs = spark.createDataFrame([(i, "tick tock " * 20_000) for i in range(8)], "doc_id long, text string")
    row = lm.score_texts(docs, lm.fit(docs)).first()
    assert row.score > 0.75 * row.base_score  # a few windows of each text teach next to nothing of the pattern


def test_unusual_words_join_the_topic_of_their_texts(spark):
    rng = random.Random(2)
    rows = []
    for i in range(20_000):  # invented words of two subjects; each of the unusual ones is in two texts
        subject = "ab"[i % 2]
        rows.append((i, " ".join([f"{subject}{rng.randrange(10)}" for _ in range(8)] + [f"{subject}-{i // 4}"])))
    model = lm.fit(spark.createDataFrame(rows, "doc_id long, text string"), lm.Settings(topics=2, bands=1, rounds=1))
    found = Counter((word[:1], model.classes[i]) for word, i in model.frequent.items() if i)
    assert len(found) == 2 and len({topic for _, topic in found}) == 2


def test_counts_and_scores_of_the_corpus(spark, data_root):
    for folder in ("sf0.001", "odd"):
        docs = [(r.doc_id, r.text) for r in jobs.table(spark, f"{data_root}/{folder}", "documents").collect()]
        held = {d: zlib.crc32(str(d).encode()) % 10 == 0 for d, _ in docs}
        counts = Counter(w for d, t in docs if not held[d] for w in [*lm.words_of(t), lm.END])
        n, v = sum(counts.values()), len(counts)
        got = jobs.score_language(spark, f"{data_root}/{folder}").collect()
        assert len(got) == len(docs)
        want = {}
        for d, text in docs:
            words = [*lm.words_of(text), lm.END]
            want[d] = (held[d], len(words), sum(w in counts for w in words), n, sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words))
        for row in got:
            assert tuple(row)[1:5] == want[row.doc_id][:4] and math.isclose(row.base_score, want[row.doc_id][4], rel_tol=1e-9)
        new = [r for r in got if r.held_out]
        assert sum(r.score for r in new) > sum(r.base_score for r in new)


def test_odd_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None, 0.5), (2, "", None), (2, "", None), (None, "a b a", 1.0)], "doc_id long, text string, score double")
    model = lm.fit(docs, lm.Settings(frequent=1, rounds=1))
    got = lm.score_texts(docs, model).collect()
    assert sorted(r.n_tokens for r in got) == [1, 1, 1, 4] and all(r.n_known == r.n_tokens and r.score < 0 for r in got)
    assert lm.score_texts(docs.limit(0), model).count() == 0
    unseen = lm.score_texts(docs, lm.fit(docs.limit(0))).collect()
    assert all(r.n_known == 0 and math.isfinite(r.score) and r.base_score == 0 for r in unseen)
