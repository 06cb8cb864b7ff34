"""Secrets in texts: regular expressions run only where an index lets them match.

From each rule's pattern a Boolean query over trigrams is derived: every match
must hold one of the pattern's literal strings, so it must hold all trigrams of
one of them. Each batch of texts gets an inverted index of the trigrams that
any query asks for. Postings are intersected and united as the query says, and
the pattern verifies the texts that are left. A rule whose pattern has no
mandatory trigram scans every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and how long ``group`` of a match must be."""

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0
    any_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


ASSIGNMENT = Rule(
    "assign",
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    min_length=12, group=2, any_case=True,
)
ACCESS_KEY = Rule("access", r"AKIA[A-Z0-9]+", min_length=18)
HEX_RUN = Rule("hex", r"[0-9a-f]{16,}")
PRIVATE_KEY = Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----")
SIGNED_TOKEN = Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}")
RULES = (ASSIGNMENT, ACCESS_KEY, HEX_RUN, PRIVATE_KEY, SIGNED_TOKEN)

#: Alternatives of literal strings that a sub-pattern may be expanded into.
MOST_ALTERNATIVES = 64


def _spellings(parsed) -> tuple[list[str], list[list[str]]]:
    """What a parsed pattern says about its literals.

    First, all strings it can match, if these are few, else nothing; then a
    list of requirements, each a set of strings of which a match holds one.
    """
    exact, needs, whole = [""], [], True

    def close() -> None:
        nonlocal exact
        if exact and all(exact):
            needs.append(exact)
        exact = [""]

    for operation, value in parsed:
        name = str(operation)
        options: list[str] = []
        inner: list[list[str]] = []
        if name == "LITERAL":
            options = [chr(value)]
        elif name == "SUBPATTERN":
            options, inner = _spellings(value[-1])
        elif name == "BRANCH":
            parts = [_spellings(branch) for branch in value[1]]
            if all(spelled for spelled, _ in parts):
                options = [s for spelled, _ in parts for s in spelled]
        elif name == "MAX_REPEAT" and value[1] == 1:
            options, _ = _spellings(value[2])
            options = options and [*options, ""][: None if value[0] == 0 else -1]
        if options and len(exact) * len(options) <= MOST_ALTERNATIVES:
            exact = [a + b for a in exact for b in options]
        else:
            close()
            whole = False  # what stands here has no few spellings, such as a character class
            needs.extend(inner)
            if options:
                exact = options
    if whole:
        return exact, []
    close()
    return [], needs


def _trigrams(string: str) -> set[bytes]:
    """Trigrams of the string's UTF-8 bytes with A-Z in lower case, the only letters that rules match in either case."""
    data = string.encode().lower()
    return {data[i : i + 3] for i in range(len(data) - 2)}


def trigram_query(rule: Rule) -> list[list[set[bytes]]]:
    """Trigrams that a text must hold to match: all of one inner set, in every list.

    An empty query allows any text.
    """
    exact, needs = _spellings(parser.parse(rule.pattern))
    clauses = []
    for strings in [exact] if exact else needs:
        grams = [_trigrams(s) for s in strings]
        if all(grams):
            clauses.append(grams)
    return clauses


class TrigramIndex:
    """Postings of chosen trigrams over a batch of texts, all in lower case."""

    def __init__(self, grams: set[bytes]):
        self.ids = {g: i for i, g in enumerate(sorted(grams), 1)}
        self.number = np.zeros(1 << 24, np.uint16)
        for gram, i in self.ids.items():
            a, b, c = gram
            self.number[a << 16 | b << 8 | c] = i

    def postings(self, data: np.ndarray, starts: np.ndarray) -> dict[bytes, np.ndarray]:
        """For each trigram, which of the texts that begin at ``starts`` hold it."""
        folded = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.int32)
        found = self.number[folded[:-2] << 16 | folded[1:-1] << 8 | folded[2:]] if len(data) > 2 else np.zeros(0, np.uint16)
        places = np.flatnonzero(found)
        texts = np.searchsorted(starts, places, "right") - 1
        found = found[places]
        return {g: np.unique(texts[found == i]) for g, i in self.ids.items()}


class Scanner:
    """Finds the spans of all rules in batches of texts."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = [(rule, rule.compiled(), trigram_query(rule)) for rule in rules]
        self.index = TrigramIndex({g for *_, query in self.rules for clause in query for grams in clause for g in grams})

    def candidates(self, query: list[list[set[bytes]]], postings: dict[bytes, np.ndarray], n: int) -> np.ndarray:
        texts = np.arange(n)
        for clause in query:
            either = [reduce(np.intersect1d, [postings[g] for g in grams]) for grams in clause]
            texts = np.intersect1d(texts, reduce(np.union1d, either))
        return texts

    def scan(self, texts: list[str]) -> list[list[tuple[int, int, int]]]:
        """Per text (start, rule number, end) in code points, in order."""
        coded = [t.encode() for t in texts]
        starts = np.cumsum([0] + [len(c) + 1 for c in coded])[:-1]
        postings = self.index.postings(np.frombuffer(b"\0".join(coded), np.uint8), starts)
        spans: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for number, (rule, pattern, query) in enumerate(self.rules):
            for i in self.candidates(query, postings, len(texts)):
                for match in pattern.finditer(texts[i]):
                    if match.end(rule.group) - match.start(rule.group) >= rule.min_length:
                        spans[i].append((match.start(), number, match.end()))
        return [sorted(s) for s in spans]


def secret_spans(text: Column, rules: tuple[Rule, ...] = RULES, block: int = 4 << 20) -> Column:
    """Spans of secrets: an array of (kind, start, end) in order of start, then rule.

    Positions count code points, the end is exclusive. Matches of one rule do
    not overlap. Null and empty texts have none.
    """

    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(rules)
        for batch in batches:
            out, held, size = [], [], 0
            for text in batch:
                held.append(text.as_py() or "")
                size += len(held[-1])
                if size >= block:
                    out += scanner.scan(held)
                    held, size = [], 0
            out += scanner.scan(held)
            named = [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in row] for row in out]
            yield pa.array(named, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    spans.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(spans, "array<struct<kind:string,start:int,end:int>>")(text)


def scan_texts(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``, the spans found in ``text``; every row stays."""
    return docs.withColumn("secrets", secret_spans(F.col(text), rules))
