"""Toxicity scores from a learned lexicon that also catches misspelled terms.

``fit`` reads labelled texts and keeps the words and word stems that mark toxic
ones. The lexicon becomes a trie, and a Levenshtein automaton that allows one
edit is intersected with it: the states of the product are worked out when a
word first reaches them and then kept, so most words are dismissed after a few
letters. Every hit is weighed by the words around it, because a term inside
quotation marks, or one that somebody reports, is rarely abuse.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stems have so many letters at least, and so many at most.
STEM = (4, 7)
#: Terms of fewer letters must be spelled right.
EDITS_FROM = 6
#: What a hit counts when it is quoted or reported, and when it is misspelled.
QUOTED, MISSPELLED = 0.25, 0.5
#: Words on either side that decide whether a hit is a quotation.
WINDOW = 8
OPENING, CLOSING = tuple("\"“„«‹‘'"), tuple("\"”“»›’'")
REPORTING = {
    "said", "says", "called", "quote", "quoted", "wrote", "word",
    "sagte", "nannte", "zitat", "wort",
    "dit", "appelé", "citation", "mot",
    "dijo", "llamó", "cita", "palabra",
}
#: Digits stay in a word, where they often stand for letters.
WORD = re.compile(r"[^\W_]+")
REMEMBERED = 200_000


class LexiconAutomaton:
    """Trie of terms crossed with an automaton for at most one edit.

    A state is a set of (trie node, edits so far). Terms that end in ``*`` are
    stems: what follows them does not matter.
    """

    def __init__(self, terms: dict[str, float]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, tuple[float, bool]] = {}
        self.tolerant: set[int] = set()
        self.misspelled: set[int] = set()  # where terms end that may hold an edit
        for term, weight in terms.items():
            node, letters = 0, term.rstrip("*")
            path = [0]
            for letter in letters:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
                path.append(node)
            before, stem = self.ends.get(node, (0, False))
            self.ends[node] = (max(weight, before), stem or term.endswith("*"))
            if len(letters) >= EDITS_FROM and not term.endswith("*"):
                self.tolerant.update(path)
                self.misspelled.add(node)
        self.alphabet = {letter for node in self.children for letter in node}
        self.next: dict[tuple[frozenset, str], frozenset] = {}
        self.start = self._with_skips({(0, 0)})

    def _with_skips(self, state: set[tuple[int, int]]) -> frozenset:
        """The state and what it reaches by leaving out a letter of a term."""
        skipped = {(child, 1) for node, edits in state if not edits for child in self.children[node].values() if child in self.tolerant}
        return frozenset(state | skipped)

    def _step(self, state: frozenset, letter: str) -> frozenset:
        out = set()
        for node, edits in state:
            if (child := self.children[node].get(letter)) is not None and (not edits or child in self.tolerant):
                out.add((child, edits))
            if not edits and node and node in self.tolerant:  # the first letter is never wrong
                out.add((node, 1))
                out.update((child, 1) for child in self.children[node].values() if child in self.tolerant)
        return self._with_skips(out)

    def weight(self, word: str) -> float:
        """The weight of the best term that the word spells, misspells or begins with; or 0."""
        state, best = self.start, 0.0
        for letter in word:
            key = (state, letter if letter in self.alphabet else "")
            after = self.next.get(key)
            if after is None:
                after = self.next[key] = self._step(*key)
            if not after:
                return best
            state = after
            for node, edits in state:
                if not edits and node in self.ends and self.ends[node][1]:
                    best = max(best, self.ends[node][0])
        for node, edits in state:
            if node in self.ends and (not edits or node in self.misspelled):
                best = max(best, self.ends[node][0] * (MISSPELLED if edits else 1))
        return best


@dataclass
class Model:
    """A lexicon with weights, and the line that turns a text's strength into a score."""

    terms: dict[str, float] = field(default_factory=dict)
    offset: float = -4.0
    slope: float = 4.0

    def strength(self) -> Callable[[str], float]:
        """How strongly a text is toxic: the weights of its hits in their context."""
        automaton = LexiconAutomaton(self.terms)

        class Chunks(dict):
            def __missing__(self, chunk: str) -> float:
                found = max((automaton.weight(w) for w in WORD.findall(chunk.lower())), default=0.0)
                if len(chunk) < 64:
                    if len(self) >= REMEMBERED:
                        self.clear()
                    self[chunk] = found
                return found

        chunks = Chunks()

        def measure(text: str) -> float:
            words = text.split()
            hits = [i for i, w in enumerate(map(chunks.__getitem__, words)) if w]
            return sum(chunks[words[i]] * (QUOTED if quoted(words, i) else 1) for i in hits)

        return measure


def quoted(words: list[str], at: int) -> bool:
    """Whether the word stands in quotation marks or next to a word of reporting."""
    before, after = words[max(0, at - WINDOW) : at + 1], words[at : at + WINDOW + 1]
    opened = next((w for w in reversed(before) if w.startswith(OPENING) or w is not words[at] and w.endswith(CLOSING)), "")
    closed = next((w for w in after if w.endswith(CLOSING) or w.rstrip(".,;:!?").endswith(CLOSING)), "")
    if opened.startswith(OPENING) and closed:
        return True
    return any(w.lower().strip(".,;:!?") in REPORTING for w in before[-4:])


def _candidates(text: str) -> set[str]:
    words = set(WORD.findall(text.lower()))
    low, high = STEM
    return {w for w in words if len(w) >= low} | {w[:n] + "*" for w in words for n in range(low, min(high, len(w)) + 1)}


def _copy_keys(texts: pa.Array) -> pa.Array:
    """Three minimum hashes of a text's word pairs; near copies share most of them."""
    out = []
    for text in texts:
        words = (text.as_py() or "").split()
        pairs = [zlib.crc32(" ".join(p).encode()) for p in zip(words, words[1:] or words, strict=False)]
        out.append([min((h * m % 4294967291 for h in pairs), default=0) for m in (1, 48271, 69621)])
    return pa.array(out, pa.list_(pa.int64()))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of either label that hold each candidate, counted per batch."""
    for batch in batches:
        counts = {0: Counter(), 1: Counter()}
        for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
            counts[toxic.as_py()].update(_candidates(text.as_py() or ""))
        terms = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_pydict({
            "term": pa.array(terms, pa.string()),
            "toxic": pa.array([counts[1][t] for t in terms], pa.int64()),
            "clean": pa.array([counts[0][t] for t in terms], pa.int64()),
        })


def fit(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, most_terms: int = 2_000) -> Model:
    """Learn a lexicon from ``labels`` (doc_id, toxic) of ``docs`` (doc_id, text).

    At most about ``most_rows`` labelled rows are read, chosen by a hash of
    their id, and the ``most_terms`` strongest terms are kept. Rows without a
    label are ignored; of several labels for one id the highest holds. Without
    rows of both kinds the lexicon is empty, and every text scores low.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = most_rows / max(1, known.count())
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic").dropDuplicates()
    # Copies of one toxic text would make terms of all its words, so one stays.
    distinct = sample.withColumn("keys", F.arrow_udf(_copy_keys, "array<long>")("text"))
    for i in range(3):
        distinct = distinct.withColumn("key", F.col("keys")[i]).dropDuplicates(["toxic", "key"])
    distinct = distinct.select("text", "toxic").persist(StorageLevel.DISK_ONLY)
    sizes = dict(distinct.groupBy("toxic").count().collect())
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_clean:
        return Model()
    counted = distinct.mapInArrow(_count_terms, "term string, toxic long, clean long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    odds = F.log(((F.col("toxic") + 0.1) / (n_toxic + 0.2)) / ((F.col("clean") + 0.1) / (n_clean + 0.2)))
    least = max(4, n_toxic * 0.01)
    rows = (
        counted.withColumn("odds", odds)
        .where((F.col("toxic") >= least) & (F.col("odds") > 3))
        .orderBy(F.desc(F.col("odds") * F.col("toxic")), F.length("term"), "term")
        .limit(most_terms)
        .collect()
    )
    distinct.unpersist()
    model = Model(dict.fromkeys(_needed({r["term"]: r["toxic"] for r in rows}, least), 1.0))
    if not model.terms:
        return Model()

    measured = sample.select(text_strength(F.col("text"), model).alias("x"), "toxic").toPandas()
    x, y = np.log1p(measured["x"].to_numpy(float)), measured["toxic"].to_numpy(float)
    model.offset, model.slope = _line(x, y)
    return model


def _needed(found: dict[str, int], least: float) -> list[str]:
    """All full words, and the stems that say more than others; ``found`` has toxic texts by term.

    A stem gives way to one that is a letter longer unless it finds ``least``
    more toxic texts: cut shorter, it would only take in harmless words. Full
    words stay beside their stems, since only they are found misspelled.
    """
    longer: dict[str, int] = {}
    for term, n in found.items():
        if term.endswith("*"):
            longer[term[:-2]] = max(n, longer.get(term[:-2], 0))
    stems = {t[:-1] for t, n in found.items() if t.endswith("*") and (t[:-1] not in longer or n >= longer[t[:-1]] + least)}
    covered = {s for s in stems if any(s[:n] in stems for n in range(STEM[0], len(s)))}
    return [t for t in found if not t.endswith("*") or t[:-1] in stems - covered]


def _line(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Offset and slope of a logistic line, by Newton steps with a weak prior."""
    design, line = np.stack([np.ones_like(x), x], 1), np.array([-2.0, 2.0])
    prior = np.array([0.01, 0.05])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ line, -30, 30)))
        slope = design.T @ (y - p) - prior * line
        bend = (design * (p * (1 - p))[:, None]).T @ design + np.diag(prior)
        line = line + np.clip(np.linalg.solve(bend, slope), -2, 2)
    return float(line[0]), float(max(line[1], 0.1))


def text_strength(text: Column, model: Model) -> Column:
    @F.arrow_udf("double")
    def strengths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        measure = model.strength()
        for texts in batches:
            yield pa.array((measure(t.as_py() or "") for t in texts), pa.float64())

    return strengths(text)


def score_texts(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, from 0 to 1: the chance that the text is toxic.

    Null and empty texts get the score of a text without hits. Every row
    stays; a column named ``score`` is replaced.
    """
    line = model.offset + model.slope * F.log1p(text_strength(F.col(text), model))
    return docs.withColumn("score", 1 / (1 + F.exp(-line)))
