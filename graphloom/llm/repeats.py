"""Removal of long byte strings that occur more than once in a corpus.

Whether a string repeats is read off merged Burrows-Wheeler transforms. They
are built over wide symbols: a string of ``length`` bytes is four blocks, so four
refinements of an interleave order the strings of two shards, and neighbours
that no refinement has parted are equal.

To let equal strings meet, every string is filed under an anchor, the stretch
of ``ANCHOR`` bytes with the smallest hash inside it, which equal strings share.
Consecutive strings with one anchor form a context. Where all contexts of an
anchor are equal, or a context has an exact twin, nothing need be sorted. Only
the contexts left, those around edits and at the ends of shared passages, are
fetched and go through the transforms. Strings at different distances from
their anchor never match, so a frequent anchor is dealt out by distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.session import reliable

ANCHOR = 32
BLOCKS = 4
#: Text that is searched for anchors at a time, and strings in a shard.
PIECE, SHARD = 1 << 22, 200_000
#: Contexts of one anchor that a task takes whole.
TOGETHER = 2000
ODD, SHIFT = np.uint64(0x9E3779B97F4A7C15), np.uint64(29)


def stretch_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of every stretch of ``width`` bytes, put together from halves."""
    power = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    n, at, size, out = len(data) - width + 1, 0, 1, None
    while True:
        if width & size:
            part = power[at : at + n]
            out = part if out is None else (out ^ (out >> SHIFT)) * ODD + part
            at += size
        if at == width:
            out = (out ^ (out >> SHIFT)) * ODD
            return out ^ (out >> np.uint64(32))
        power = (power[:-size] ^ (power[:-size] >> SHIFT)) * ODD + power[size:]
        size *= 2


def contexts(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, anchor position, and first and last start of the strings filed under it."""
    hashes = stretch_hashes(data, ANCHOR)
    # The position in the low bits makes the leftmost of equal minima win.
    low = np.uint64(PIECE * 2 - 1)
    least, size, width = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), 1, length - ANCHOR + 1
    while size * 2 <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if rest := width - size:
        least = np.minimum(least[:-rest], least[rest:])
    anchors = (least & low).astype(np.int64)
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    last = np.append(first[1:], len(anchors)) - 1
    return hashes[anchors[first]], anchors[first], first, last


@dataclass
class Transform:
    """A shard's transform: per refinement, the blocks before the ordered suffixes.

    ``names`` are the strings in their final order, and ``alike`` numbers the
    groups of equal strings in it.
    """

    blocks: list[np.ndarray]
    names: np.ndarray
    alike: np.ndarray

    @staticmethod
    def build(blocks: np.ndarray, names: np.ndarray) -> Transform:
        """From the blocks of each string, as (string, block)."""
        order, before, alike = np.arange(len(names)), [], np.zeros(len(names), np.int64)
        for column in reversed(range(blocks.shape[1])):
            before.append(blocks[order, column])
            order, alike = _refined(before[-1], order, alike)
        return Transform(before, names[order], alike)

    def merge(self, other: Transform) -> Transform:
        """Both shards in one order, without sorting suffixes anew: which shard each
        place belongs to is refined block by block."""
        theirs = np.repeat([False, True], [len(self.names), len(other.names)])
        alike, before = np.zeros(len(theirs), np.int64), []
        for mine, their in zip(self.blocks, other.blocks, strict=True):
            both = np.empty(len(theirs), np.uint64)
            both[~theirs], both[theirs] = mine, their
            before.append(both)
            theirs, alike = _refined(both, theirs, alike)
        names = np.empty(len(theirs), np.int64)
        names[~theirs], names[theirs] = self.names, other.names
        return Transform(before, names, alike)

    def repeated(self) -> np.ndarray:
        """Names of the strings that have an equal."""
        return self.names[np.bincount(self.alike)[self.alike] > 1] if len(self.names) else self.names


def _refined(before: np.ndarray, carried: np.ndarray, alike: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One step to longer suffixes: a stable order by the block before, and new groups."""
    order = np.argsort(before, kind="stable")
    blocks, alike = before[order], alike[order]
    parted = (blocks[1:] != blocks[:-1]) | (alike[1:] != alike[:-1])
    return carried[order], np.concatenate([[0], np.cumsum(parted)]) if len(order) else alike


def _find_contexts(length: int):
    """Rows (key, text) to one row per context. ``place`` is
    where the anchor stands in it."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "anchor", "content", "first", "last", "place"]
        for batch in batches:
            out: list[tuple] = []
            for key, text in zip(batch["key"].to_pylist(), batch["text"], strict=True):
                whole = (text.as_py() or "").encode()
                for start in range(0, max(0, len(whole) - length + 1), PIECE):
                    part = whole[start : start + PIECE + length - 1]
                    anchor, at, first, last = contexts(np.frombuffer(part, np.uint8), length)
                    content = [
                        xxhash.xxh3_64_intdigest(part[a : b + length], p - a)
                        for a, b, p in zip(first.tolist(), last.tolist(), at.tolist(), strict=True)
                    ]
                    out.append((np.full(len(at), key), anchor.view(np.int64), np.array(content, np.uint64).view(np.int64), first + start, last + start, at - first))
            columns = [np.concatenate(c) for c in zip(*out, strict=True)] or [np.zeros(0, np.int64)] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return find


def _compare(length: int):
    """Contexts with their bytes, in order of (anchor, slice), to spans of repeated strings."""
    width = -(-length // BLOCKS)
    places = [min(i * width, length - width) for i in range(BLOCKS)]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: list[Transform] = []
        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        held: list[tuple[int, int]] = []  # key and first start, by context
        size = 0

        def close_shard() -> None:
            nonlocal size
            if waiting:
                shard = Transform.build(*(np.concatenate(x) for x in zip(*waiting, strict=True)))
                while merged and len(merged[-1].names) <= 2 * len(shard.names):
                    shard = merged.pop().merge(shard)
                merged.append(shard)
                waiting.clear()
                size = 0

        def finish() -> pa.RecordBatch:
            close_shard()
            while len(merged) > 1:
                merged.append(merged.pop().merge(merged.pop()))
            names = np.sort(merged.pop().repeated()) if merged else np.zeros(0, np.int64)
            first = np.flatnonzero(np.diff(names, prepend=-2) != 1)
            last = np.append(first[1:], len(names)) - 1 if len(first) else first
            context, start, end = names[first] >> 16, names[first] & 0xFFFF, names[last] & 0xFFFF
            keys, begun = (np.array(held, np.int64).reshape(-1, 2)[context]).T
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(begun + start), pa.array(begun + end + length)], ["key", "start", "end"])

        group = None
        for batch in batches:
            columns = [batch[c].to_pylist() for c in ("anchor", "slice", "slices", "key", "first", "place", "bytes")]
            for anchor, part, parts, key, first, place, text in zip(*columns, strict=True):
                if group != (anchor, part):
                    if sum(len(m.names) for m in merged) + size >= SHARD:
                        yield finish()
                    group = (anchor, part)
                hashes = stretch_hashes(np.frombuffer(text, np.uint8), width)
                starts = np.arange(len(text) - length + 1)
                # Dealt out by distance from the anchor, which equal strings share.
                starts = starts[(place - starts) % parts == part]
                waiting.append((np.stack([hashes[starts + p] for p in places], 1), starts + (len(held) << 16)))
                held.append((key, first))
                size += len(starts)
                if size >= SHARD:
                    close_shard()
        yield finish()

    return compare


def repeated_spans(texts: DataFrame, length: int = 400) -> DataFrame:
    """``key, start, end``: bytes covered by strings of ``length`` bytes that occur again.

    ``texts`` has ``key`` (long) and ``text``; rows with one key must have one
    text. Spans may overlap and repeat. Strings never reach across texts.
    """
    if not ANCHOR < length < 1 << 15:
        raise ValueError(f"length must be over {ANCHOR} and under {1 << 15}")
    found = reliable(texts.mapInArrow(_find_contexts(length), "key long, anchor long, content long, first long, last long, place long"))
    anchors = found.groupBy("anchor").agg(F.count("*").alias("n"), F.min("content").alias("low"), F.max("content").alias("high"))
    anchors = reliable(anchors.where(F.col("n") > 1).select("anchor", (F.col("low") == F.col("high")).alias("uniform")))
    shared = reliable(found.join(anchors, "anchor"))
    whole = F.col("first").alias("start"), (F.col("last") + length).alias("end")
    uniform = shared.where("uniform").select("key", *whole)

    one = F.min(F.struct("key", "first", "last", "place")).alias("one")
    kinds = reliable(shared.where("not uniform").groupBy("anchor", "content").agg(F.count("*").alias("n"), one))
    twins = shared.where("not uniform").join(kinds.where("n > 1").select("anchor", "content"), ["anchor", "content"]).select("key", *whole)

    # Contexts without a twin are compared with one of each other kind.
    open_anchors = kinds.groupBy("anchor").agg(F.min("n").alias("least"), F.ceil(F.count("*") / TOGETHER).cast("int").alias("slices"))
    asked = kinds.join(open_anchors.where("least = 1"), "anchor").select("anchor", "slices", "one.*")
    data = texts.select("key", F.col("text").cast("binary").alias("data")).dropDuplicates(["key"])
    size = (F.col("last") - F.col("first") + length).cast("int")
    cut = asked.join(data, "key").select("anchor", "slices", "key", "first", "place", F.substring("data", (F.col("first") + 1).cast("int"), size).alias("bytes"))
    placed = cut.withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    ordered = placed.repartition("anchor", "slice").sortWithinPartitions("anchor", "slice")
    compared = ordered.mapInArrow(_compare(length), "key long, start long, end long")
    return uniform.unionByName(twins).unionByName(compared)


def drop_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs``.

    Each byte of a text in UTF-8 goes if a string of ``length`` bytes that covers it
    also starts anywhere else, in the same or in another row. ``kept`` holds
    the bytes that stay, which may end within a character. Null texts are empty.
    """
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("doc_id", "text"))
    spans = repeated_spans(keyed.select("key", "text"), length)
    lists = reliable(spans.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans")))

    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts, spans, strict=True):
            data, kept, at, runs = text.as_py().encode(), [], 0, 0
            end = -1
            for span in sorted((s["start"], s["end"]) for s in found.as_py() or ()):
                if span[0] > end:
                    kept.append(data[at : span[0]])
                    runs += 1
                end = at = max(end, span[1])
            kept = b"".join([*kept, data[at:]])
            out.append({"n_bytes": len(data), "n_removed": len(data) - len(kept), "n_spans": runs, "kept": kept})
        return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    cut.__annotations__ = {"texts": pa.Array, "spans": pa.Array, "return": pa.Array}
    result = F.arrow_udf(cut, "struct<n_bytes:long,n_removed:long,n_spans:long,kept:binary>")
    return keyed.join(lists, "key", "left").select("doc_id", result("text", "spans").alias("r")).select("doc_id", "r.*")
