import random

from graphloom.llm import jobs, line_dedup


def plain_repeats(docs, similarity=0.8):
    """Compare each line with all earlier ones."""
    places = {(d, n): line for d, text in docs if d is not None for n, line in enumerate((text or "").split("\n")) if line.strip(" ")}
    seen, gone = [], set()
    for place in sorted(places):
        words = set(places[place].split(" "))
        for other in seen:
            if min(len(words), len(other)) >= similarity * max(len(words), len(other)) - 1e-9:
                shared = len(words & other)
                if shared >= similarity * (len(words) + len(other) - shared) - 1e-9:
                    gone.add(place)
                    break
        seen.append(words)
    return gone


def test_variants_copies_and_odd_rows(spark):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(400)]
    base = [[rng.choice(vocabulary[: 20 if i % 3 else 400]) for _ in range(rng.randint(1, 25))] for i in range(25)]
    docs = [(100, None), (101, ""), (102, "\n \n"), (None, "w1 w2"), (103, "é " * 20_000)]
    for d in range(60):
        lines = []
        for _ in range(rng.randint(1, 5)):
            line = list(rng.choice(base))
            for _ in range(rng.choice([0, 0, 1, 2, 5])):
                line[rng.randrange(len(line))] = rng.choice(vocabulary)
            lines.append(" ".join(line))
        docs.append((d, "\n".join(lines)))
    docs.append(docs[-1])
    frame = spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, line_no string")
    want = plain_repeats(docs)
    got = line_dedup.repeated_lines(frame).collect()
    assert len(got) == len(want) > 50 and {(r.doc_id, r.line_no) for r in got} == want

    kept = line_dedup.drop_repeated_lines(frame)
    assert kept.columns == frame.columns
    expected = [(str(d), t and "\n".join(x for n, x in enumerate(t.split("\n")) if (d, n) not in want)) for d, t in docs]
    assert sorted(((str(r.doc_id), r.text) for r in kept.collect()), key=str) == sorted(expected, key=str)
    assert line_dedup.drop_repeated_lines(frame.limit(0)).count() == 0


def test_many_variants_of_one_line_are_not_all_paired(spark, monkeypatch):
    rng = random.Random(3)
    base = [f"w{i}" for i in range(50)]
    docs = []
    for d in range(1500):
        line = list(base)
        for at in rng.sample(range(50), rng.choice([1, 2, 3, 4, 5, 6, 7])):
            line[at] = f"v{rng.randrange(5000)}"
        docs.append((d, " ".join(line)))
    compared = []

    def counted(df, keep=line_dedup.stored):
        kept = keep(df)
        if kept.columns == ["key", "other"]:
            compared.append(kept.count())
        return kept

    monkeypatch.setattr(line_dedup, "stored", counted)
    got = line_dedup.repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.line_no) for r in got} == plain_repeats(docs)
    assert 0 < sum(compared) < 20 * len(docs), compared


def test_corpus_tables(spark, data_root):
    for folder in ("sf0.001", "odd"):
        docs = [(r.doc_id, r.text) for r in jobs.table(spark, f"{data_root}/{folder}", "documents").collect()]
        got = {(r.doc_id, r.line_no) for r in jobs.find_repeated_lines(spark, f"{data_root}/{folder}").collect()}
        assert got == plain_repeats(docs)
