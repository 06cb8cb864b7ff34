"""Token ids as ORC files, in document order.

A row holds one document with all its ids. ORC keeps integer columns in
run-length encoded stripes, so the files need no packing of their own, and it
stores the least and greatest document id of every stripe and row group. With
the Bloom filters on document ids, a reader that wants a few documents skips
nearly everything else, while a reader that wants all takes the stripes of one
file in parallel.

A small table beside the files has one row per file: the range of its documents
and how many ids come before it. Together with a document's place in its file
this gives its place in the whole stream of ids, so the ids are written once.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from graphloom.llm.bpe import LATIN_WORDS, codec, encode_pieces, is_plain, read_spec, runs

class BatchEncoder:
    """Packed ids of texts; all words that a batch brings anew are encoded in one go."""

    def __init__(self, spec: str, most_words: int = 400_000):
        self.spec, self.most_words = spec, most_words
        self.library = Tokenizer.from_str(spec)
        self.library.no_truncation()
        self.library.no_padding()
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.ids: dict[str, bytes] = {}

    def learn(self, words: list[str]) -> None:
        coded = self.library.encode(" ".join(words), add_special_tokens=False)
        ends = np.cumsum(np.bincount(np.array(coded.word_ids, np.int64), minlength=len(words))) * 4
        if len(ends) != len(words):
            raise ValueError("the tokenizer splits words that it found itself")
        packed = np.array(coded.ids, "<u4").tobytes()
        self.ids.update(zip(words, map(packed.__getitem__, map(slice, [0, *ends[:-1].tolist()], ends.tolist())), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        plain = is_plain(" ".join(texts), self.special)
        split = [LATIN_WORDS.findall(t.lower()) if plain or is_plain(t, self.special) else None for t in texts]
        used = set(chain.from_iterable(filter(None, split)))
        if new := list(used - self.ids.keys()):
            self.learn(new)
        known = self.ids.__getitem__
        coded = [codec(self.spec).encode(t) if w is None else b"".join(map(known, w)) for t, w in zip(texts, split, strict=True)]
        if len(self.ids) > self.most_words:
            self.ids = {w: self.ids[w] for w in used}
        return coded


@lru_cache(maxsize=1)
def batch_encoder(spec: str) -> BatchEncoder:
    """One encoder per worker, so that later tasks know the words of earlier ones."""
    return BatchEncoder(spec)


def _encode(spec: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Ids of the sorted documents of one file, and how many ids of that file come before each."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, place = batch_encoder(spec), 0
        for batch in (whole.slice(first, last - first) for whole in batches for first, last in runs(whole["text"])):
            ids, bounds = encode_pieces(batch["text"], encoder.encode, encoder.special)
            ids = np.insert(ids, bounds[1:], end_id).astype(np.int32)
            bounds += np.arange(len(bounds))
            columns = {
                "doc_id": batch["doc_id"],
                "place": pa.array(place + bounds[:-1]),
                "n_tokens": pa.array(np.diff(bounds)),
                "ids": pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids)),
            }
            yield pa.RecordBatch.from_pydict(columns)
            place += int(bounds[-1])

    return encode


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int, stripe_bytes: int = 64 << 20, group_rows: int = 10_000) -> None:
    """Encode ``docs`` (doc_id, text) into ORC files under ``folder``, which must not exist yet.

    Documents lie in ascending order of ``doc_id``, across files too; null ids
    come first, and rows with one id follow a hash of their text. Every row is
    written, also repeated ones. ``end_id`` closes each document, so that null
    and empty texts have one id. Other columns of ``docs`` are left out.
    """
    order = ["doc_id", F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    kind = docs.schema["doc_id"].dataType.simpleString()
    coded = ordered.mapInArrow(_encode(read_spec(tokenizer), end_id), f"doc_id {kind}, place long, n_tokens long, ids array<int>")
    (
        coded.select(F.spark_partition_id().alias("file"), "*")
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.bloom.filter.fpp", 0.01)
        .option("orc.row.index.stride", group_rows)
        .option("orc.stripe.size", stripe_bytes)
        .orc(f"{folder}/documents")
    )
    spark = docs.sparkSession
    files = spark.read.orc(f"{folder}/documents").groupBy("file").agg(
        F.min("doc_id").alias("first_doc"),
        F.max("doc_id").alias("last_doc"),
        F.count("*").alias("n_docs"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    # One row per file, so a window over all of them is small.
    before = F.sum("n_tokens").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    files.withColumn("start", F.coalesce(before, F.lit(0))).write.orc(f"{folder}/files")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document that :func:`write_tokens` wrote.

    ``start`` is the number of ids of all documents before it. A filter on
    ``doc_id`` reaches the files and skips the row groups that cannot match.
    """
    files = spark.read.orc(f"{folder}/files").select("file", "start")
    found = spark.read.orc(f"{folder}/documents").join(F.broadcast(files), "file")
    return found.select("doc_id", (F.col("start") + F.col("place")).alias("start"), "n_tokens", "ids")


def ids_crc32(ids: Column) -> Column:
    """CRC-32 of each list of ids, taken as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("long")
    def checksum(lists: pa.Array) -> pa.Array:
        values = memoryview(np.ascontiguousarray(lists.values.to_numpy(), "<i4")).cast("B")
        bounds = (lists.offsets.to_numpy().astype(np.int64) * 4).tolist()
        return pa.array((zlib.crc32(values[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)), pa.int64())

    return checksum(ids)
