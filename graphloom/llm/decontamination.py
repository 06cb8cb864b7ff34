"""Documents that repeat passages of a benchmark, also with words replaced.

Fixed masks slide over the words of both sides. A mask hashes only some of the
positions in its window, so a replaced word in an ignored position does not
disturb it. Equal hashes are hits. Around each hit the two texts are laid side
by side, and the pair counts if a stretch of enough words there is mostly equal.

The hashes of the benchmark also set bits of a table of fixed size, whatever
the benchmark's size. It goes to all tasks, and document hashes without a bit
never leave them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Positions that count, by mask: six words within 8, 10 and 12.
MASKS = ("11101101", "1101001101", "110010100011")
#: With these, texts of 8 to 12 words are also met wherever a fifth of their words is replaced.
SHORT_MASKS = ("1111011", "110101011", "10011111", "11110011")
EDGES = b".,;:!?\"'()[]"
#: The bit table has 2 ** TABLE_BITS bits, 2 MB.
TABLE_BITS = 24


@dataclass(frozen=True)
class Overlap:
    """How long a shared stretch must be in words, and which share of them must agree.

    Of a benchmark text shorter than ``words`` the same share of all its words
    must agree; one shorter than ``shortest`` must be found word for word.
    """

    words: int = 13
    agree: float = 0.8
    shortest: int = 8

    @property
    def reach(self) -> int:
        """Words that are looked at from the start of a hit, either way."""
        return self.words + max(map(len, MASKS))

    def masks(self, size: int) -> set[str]:
        """The masks that find a benchmark text of ``size`` words."""
        if size < self.shortest:
            return {"1" * size} - {""}
        return {*MASKS, *(SHORT_MASKS if size < self.words else ())}


def word_hashes(text: str) -> np.ndarray:
    """Hashes of the words between ASCII white space, without case or outer punctuation; never 0."""
    digest = xxhash.xxh64_intdigest
    return np.array([digest(w.strip(EDGES)) | 1 for w in text.lower().encode().split()], np.uint64)


def seeds(words: np.ndarray, masks: set[str]) -> Iterator[np.ndarray]:
    """For each mask, the hash at every position where its window fits."""
    for mask in sorted(masks):
        n = len(words) - len(mask) + 1
        if n > 0:
            total = np.full(n, int("1" + mask, 2), np.uint64)
            for place in (i for i, used in enumerate(mask) if used == "1"):
                total = (total ^ words[place : place + n]) * np.uint64(0x9E3779B97F4A7C15)
                total ^= total >> np.uint64(29)
            yield total


def _surroundings(words: np.ndarray, places: np.ndarray, reach: int) -> np.ndarray:
    """Low halves of the word hashes within ``reach`` of each place; 0 beyond the text."""
    padded = np.zeros(len(words) + 2 * reach, np.uint32)
    padded[reach : reach + len(words)] = words.astype(np.uint32)
    return padded[places[:, None] + np.arange(2 * reach)]


def _seed_rows(overlap: Overlap, table: np.ndarray | None = None, masks: set[str] | None = None):
    """Rows (id, text) to one row per seed; with ``table``, only where it has the seed's bit.

    Without ``masks``, each text gets those for its size.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found, around, size = [], [], [], []
            held = 0
            for name, text in zip(batch["id"].to_pylist(), batch["text"], strict=True):
                words = word_hashes(text.as_py() or "")
                for hashes in seeds(words, overlap.masks(len(words)) if masks is None else masks):
                    places = np.arange(len(hashes))
                    if table is not None:
                        bit = hashes >> np.uint64(64 - TABLE_BITS)
                        places = np.flatnonzero(table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
                    if len(places):
                        ids += [name] * len(places)
                        found.append(hashes[places].view(np.int64))
                        around += [w.tobytes() for w in _surroundings(words, places, overlap.reach)]
                        size += [len(words)] * len(places)
                        held += len(places)
                if held > 20_000:
                    yield _batch(ids, found, around, size)
                    ids, found, around, size, held = [], [], [], [], 0
            yield _batch(ids, found, around, size)

    return rows


def _batch(ids: list, found: list, around: list, size: list) -> pa.RecordBatch:
    seed = np.concatenate(found) if found else np.zeros(0, np.int64)
    columns = [pa.array(ids, pa.int64()), pa.array(seed), pa.array(around, pa.binary()), pa.array(size, pa.int32())]
    return pa.RecordBatch.from_arrays(columns, ["id", "seed", "around", "size"])


def _agreeing(overlap: Overlap):
    """Hits to (doc_id, item_id, words that agree in the best stretch), where that is enough."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [np.frombuffer(b"".join(batch[c].to_pylist()), np.uint32).reshape(batch.num_rows, 2 * overlap.reach) for c in ("around", "item_around")]
            equal = np.cumsum(np.pad((sides[0] == sides[1]) & (sides[0] != 0), ((0, 0), (1, 0))), axis=1)
            length = np.minimum(batch["item_size"].to_numpy(), overlap.words)
            best = np.zeros(batch.num_rows, np.int64)
            for n in np.unique(length):
                rows = length == n
                best[rows] = (equal[rows, n:] - equal[rows, :-n]).max(axis=1)
            enough = pa.array(best >= np.where(length < overlap.shortest, length, np.ceil(overlap.agree * length)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["item_id"], pa.array(best)], ["doc_id", "item_id", "agreeing"]).filter(enough)

    return check


def _bit_table(items: DataFrame) -> np.ndarray:
    """The bits of all seeds; at most 2 ** (TABLE_BITS - 5) numbers reach the driver."""
    bits = items.select(F.shiftrightunsigned("seed", 64 - TABLE_BITS).alias("bit")).distinct()
    cells = bits.groupBy(F.shiftright("bit", 5).cast("int").alias("cell")).agg(
        F.sum(F.pow(F.lit(2), F.col("bit") % 32).cast("long")).alias("bits")
    )
    table = np.zeros(1 << (TABLE_BITS - 5), np.uint32)
    for batch in cells.toArrow().to_batches():
        table[batch["cell"].to_numpy()] = batch["bits"].to_numpy().astype(np.uint32)
    return table.astype("<u4").view(np.uint8)


def leaks(docs: DataFrame, benchmark: DataFrame, overlap: Overlap | None = None) -> DataFrame:
    """``doc_id, item_id, agreeing``: documents that hold a passage of a benchmark text.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``. ``agreeing`` counts the equal words in the best stretch. A pair
    appears once, however often its rows or passages repeat. Null and empty
    texts never match; null ids are reported as null.
    """
    overlap = overlap or Overlap()
    schema = "id long, seed long, around binary, size int"
    texts = benchmark.select(F.col("item_id").cast("long").alias("id"), "text").distinct()
    items = texts.mapInArrow(_seed_rows(overlap), schema).dropDuplicates(["id", "seed", "around"])
    table = _bit_table(items)
    # Texts of one size share their masks, and so do all from ``words`` on.
    sizes = items.select(F.least("size", F.lit(overlap.words)).alias("size")).distinct().collect()
    masks = set().union(*(overlap.masks(r["size"]) for r in sizes))
    hits = docs.select(F.col("doc_id").cast("long").alias("id"), "text").mapInArrow(_seed_rows(overlap, table, masks), schema)
    items = items.select(F.col("id").alias("item_id"), "seed", F.col("around").alias("item_around"), F.col("size").alias("item_size"))
    met = hits.withColumnRenamed("id", "doc_id").join(items, "seed")
    agreed = met.mapInArrow(_agreeing(overlap), "doc_id long, item_id long, agreeing long")
    return agreed.groupBy("doc_id", "item_id").agg(F.max("agreeing").alias("agreeing"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, overlap: Overlap | None = None) -> DataFrame:
    """``docs`` without the documents that hold benchmark passages.

    Rows with a null ``doc_id`` cannot be told apart and stay.
    """
    return docs.join(leaks(docs, benchmark, overlap).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
