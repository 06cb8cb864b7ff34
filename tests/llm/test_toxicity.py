import random

from graphloom.llm import jobs, toxicity


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_automaton_finds_what_edit_distance_finds():
    rng = random.Random(3)
    terms = ["blaggard", "scoundrel", "blaggart", "rogue", "knav*"]
    automaton = toxicity.LexiconAutomaton(dict.fromkeys(terms, 1.0))
    words = set(terms) | {"knaves", "knavery", "kna", "rogues", "roge"}
    for _ in range(4000):
        word = list(rng.choice(terms[:3]))
        for _ in range(rng.randint(1, 2)):
            at = rng.randrange(1, len(word))
            word[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "a", "gg"])
        words.add("".join(word))
    for word in words:
        near = any(distance(word, t) <= 1 and word[:1] == t[0] for t in terms[:3])
        exact = word in terms[:4] or word.startswith("knav")
        assert automaton.weight(word) == (1.0 if exact else toxicity.MISSPELLED if near else 0.0), word


def test_quotation_counts_less_than_abuse():
    measure = toxicity.Model({"blaggard": 1.0}).strength()
    assert measure("you are a blaggard indeed") == 1.0
    assert measure('the word "blaggard" is old') == toxicity.QUOTED
    assert measure("he called him blaggard once") == toxicity.QUOTED
    assert measure("") == 0.0


def made_up_rows(n: int):
    """Invented texts; every fourth is marked as toxic by an invented insult."""
    rng = random.Random(1)
    for i in range(n):
        words = ["".join(rng.choice("abdeilmnorst") for _ in range(rng.randint(2, 7))) for _ in range(30)]
        if i % 4 == 0:
            words[rng.randrange(30)] = rng.choice(["blaggard", "scoundrel", "Blaggard,"])
        yield i, " ".join(words), int(i % 4 == 0)


def test_held_out_rows_and_odd_rows(spark):
    rows = list(made_up_rows(300))
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(900, None, "x"), (901, "", None), (901, "", None)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 3] + [(900, None), (None, 1), (901, 0)], "doc_id long, toxic int")
    scored = toxicity.score_texts(docs, toxicity.fit(docs, labels)).collect()
    assert len(scored) == 303
    truth = {i: y for i, _, y in rows}
    for row in scored:
        assert 0 <= row.score <= 1 and (row.score >= 0.5) == bool(truth.get(row.doc_id, 0))


def test_learned_terms_are_found_misspelled(spark):
    rows = list(made_up_rows(300))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    measure = toxicity.fit(docs, spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")).strength()
    for word in ("blaggard", "scoundrel", "scoundrels"):
        assert measure(word) == 1.0, word
    for word in ("blggard", "bl4ggard", "scundrel", "sc0undrel"):
        assert measure(word) == toxicity.MISSPELLED, word
    for word in ("scout", "scour", "blagging"):  # harmless words with the same beginning
        assert measure(word) == 0.0, word


def test_no_labels_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a blaggard")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score < 0.5 for r in toxicity.score_texts(docs, toxicity.fit(docs, labels)).collect()] == [True]
    assert toxicity.score_texts(docs.limit(0), toxicity.Model()).count() == 0


def test_corpus_tables(spark, data_root):
    for folder in ("sf0.001", "odd"):
        got = jobs.score_toxicity(spark, f"{data_root}/{folder}").collect()
        assert len(got) == jobs.table(spark, f"{data_root}/{folder}", "documents").count()
        assert all(r.predicted == (r.score >= 0.5) for r in got)
