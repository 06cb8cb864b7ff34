"""Draws the documents of a corpus that look most like a target text collection.

Words are hashed into a fixed number of buckets. Comparing how often each bucket
occurs in the corpus and in the target gives an array of gains, one number per
bucket, and a document's weight is the mean gain of its words. Random noise that
depends on the document's key alone is added to the weights, so that taking the
highest scores is the same as drawing without replacement, with chances that
follow the weights.

The score at which the draw ends is found without sorting the corpus. A quantile
sketch brackets it, exact counts outside the bracket prove that it lies inside
(or widen the bracket until it does), and only the scores inside are sorted.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.llm.bpe import Remembered
from graphloom.operators.tables import rank_rows
from graphloom.session import reliable

#: Words are runs of ASCII letters and digits and of everything beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
GAP = re.compile(rb"[^0-9A-Za-z\x80-\xff]")
#: Texts are split into words in pieces of about this many bytes.
PIECE = 1 << 20


def words_of(text: bytes) -> Iterator[list[bytes]]:
    """The lower-cased words of a text in UTF-8, a piece at a time."""
    start = 0
    while start < len(text):
        gap = GAP.search(text, start + PIECE)
        end = gap.end() if gap else len(text)
        yield WORD.findall(text[start:end].lower())
        start = end


class Features:
    """Buckets of all runs of 1 to ``longest`` consecutive words."""

    def __init__(self, buckets: int, longest: int):
        self.buckets, self.longest = buckets, longest
        self.words = Remembered(self.bucket, 200_000)

    def bucket(self, feature: bytes) -> int:
        return zlib.crc32(feature) % self.buckets

    def of(self, text: bytes) -> Iterator[tuple[int, np.ndarray]]:
        """For each piece of the text the number of its words and the buckets of the features that end in it."""
        before: list[bytes] = []
        for words in words_of(text):
            found = list(map(self.words.__getitem__, words))
            if self.longest > 1:
                joined = before + words
                for size in range(2, self.longest + 1):
                    first = max(0, len(before) - size + 1)
                    found += [self.bucket(b" ".join(joined[i : i + size])) for i in range(first, len(joined) - size + 1)]
                before = joined[1 - self.longest :]
            yield len(words), np.array(found, np.int64)


def count_features(texts: DataFrame, buckets: int, longest: int = 1, text: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, totals = Features(buckets, longest), np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch.column(0).cast(pa.binary()):
                for _, found in features.of(value.as_py() or b""):
                    np.add.at(totals, found, 1)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": totals[used]})

    counted = texts.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(buckets, np.int64)
    for row in counted.collect():  # one row per bucket
        totals[row["bucket"]] = row["n"]
    return totals


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the log of how much more often each bucket occurs in the target, floored."""
    size = len(corpus)
    more = (target + 1.0) * (corpus.sum() + size) / ((corpus + 1.0) * (target.sum() + size))
    return np.floor(1000 * np.log(more)).astype(np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, longest: int = 1, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_words, n_features, weight`` of every row; the weight is the floored mean gain, 0 without features."""
    kind = docs.schema[key].dataType.simpleString()

    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features(len(gain), longest)
        for batch in batches:
            rows = np.zeros((3, len(batch)), np.int64)
            for i, value in enumerate(batch.column(1).cast(pa.binary())):
                for words, found in features.of(value.as_py() or b""):
                    rows[:, i] += words, len(found), gain[found].sum()
            rows[2] //= np.maximum(rows[1], 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows)], [key, "n_words", "n_features", "weight"])

    return docs.select(key, text).mapInArrow(weights, f"`{key}` {kind}, n_words long, n_features long, weight long")


def noise(key: Column, seed: int) -> Column:
    """Thousand times a standard Gumbel number, floored, that depends on the key and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-1000 * F.log(-F.log(even))).cast("long")


def cutoff(scored: DataFrame, n: int, of: int, error: float = 0.001, key: str = "doc_id") -> tuple[int, object]:
    """Score and key of the ``n``-th of ``of`` rows by descending score and ascending key; 0 < n <= of."""
    share, margin = 1 - n / of, 2 * error
    while True:
        low, high = scored.approxQuantile("score", [max(0.0, share - margin), min(1.0, share + margin)], error)
        if margin >= 1:
            low, high = -np.inf, np.inf
        above, below = scored.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score") < low)).first()
        if above < n <= of - below:
            break
        margin *= 4
    ranked = rank_rows(scored.where(F.col("score").between(low, high)).select("score", key), [F.desc("score"), F.asc(key)])
    return tuple(ranked.where(F.col("rank") == n - above).select("score", key).first())


def resample(
    docs: DataFrame, target: DataFrame, percent: int, seed: int, least_words: int = 20, buckets: int = 10_000, longest: int = 1, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, the likelier the more they resemble ``target``.

    Returns ``key, n_features, weight, score, rank`` for every row of ``docs``;
    ``rank`` counts the drawn rows from 1 by descending score, ties by ascending
    key, and is null for all others. Null and empty texts have no features and
    weight 0. Rows with equal keys and texts tie and have ranks of their own;
    null keys count as empty text and come first in ties. An empty corpus gives
    an empty result, an empty target prefers rare words.
    """
    gain = gains(count_features(docs, buckets, longest, text), count_features(target, buckets, longest, text))
    scored = reliable(weigh(docs, gain, longest, key, text).withColumn("score", F.col("weight") + noise(F.col(key), seed)))
    able = scored.where(F.col("n_words") >= least_words)
    of = able.count()
    n = percent * of // 100
    columns = [key, "n_features", "weight", "score"]
    if n == 0:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    score, last = cutoff(able, n, of, key=key)
    kind = docs.schema[key].dataType
    place = F.struct(-F.col("score"), F.col(key))
    drawn = (F.col("n_words") >= least_words) & (place <= F.struct(F.lit(-score).cast("long"), F.lit(last).cast(kind)))
    ranked = rank_rows(scored.where(drawn).select(columns), [F.desc("score"), F.asc(key)])
    # Only copies of the last row can follow it; they are not drawn.
    rank = F.when(F.col("rank") <= n, F.col("rank"))
    return ranked.select(*columns, rank.alias("rank")).unionByName(scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))
