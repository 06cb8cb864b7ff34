import random
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from graphloom.llm import bpe, jobs, token_files


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(jobs.tokenizer_file())


def plain_ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids + [2]


def test_batches_encode_like_the_library(library):
    rng = random.Random(6)
    letters = "aaeeiioouutthhnnssrrlld'.,-!0123 \néüßñç\x1c\x85\xa0漢"
    texts = ["", "it's <|endoftext|> x", "a" * 3000, "漢字 x", "don't 'll's 12½", "\0 a\0b", "x\x1cy"]
    texts += ["".join(rng.choice(letters[:-1] if i % 9 else letters) for _ in range(rng.randint(1, 60))) for i in range(4000)]
    encoder = token_files.BatchEncoder(bpe.read_spec(jobs.tokenizer_file()), most_words=500)
    for first in range(0, len(texts), 100):
        part = texts[first : first + 100]
        for text, ids in zip(part, encoder.encode(part), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_files_hold_every_document_in_order(spark, data_root, library, folder):
    root = f"{data_root}/{folder}"
    docs = jobs.table(spark, root, "documents").select("doc_id", "text").collect()
    got = sorted(jobs.store_tokens(spark, root).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted(d.doc_id for d in docs)
    want = sorted((d.doc_id, zlib.crc32(np.array(plain_ids(library, d.text), "<u4").tobytes())) for d in docs)
    assert sorted((r.doc_id, r.ids_crc32) for r in got) == want
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()


def test_nulls_repeats_long_texts_and_other_columns(spark, scratch, library):
    rows = [(5, "a b", 1), (None, "x", 2), (5, "a b", 3), (2, None, 4), (-7, "word " * 300_000, 5), (3, "", 6), (5, "c", 7)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids int").repartition(3)
    token_files.write_tokens(docs, f"{scratch}/tokens", jobs.tokenizer_file(), end_id=2)
    got = token_files.read_tokens(spark, f"{scratch}/tokens").orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, -7, 2, 3, 5, 5, 5]
    ids = [i for r in got for i in r.ids]
    assert all(ids[r.start : r.start + r.n_tokens] == r.ids for r in got)
    assert sorted(map(tuple, (r.ids for r in got))) == sorted(tuple(plain_ids(library, t)) for _, t, _ in rows)


def test_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_tokens(docs, f"{scratch}/tokens", jobs.tokenizer_file(), end_id=2)
    assert token_files.read_tokens(spark, f"{scratch}/tokens").collect() == []


def test_a_file_has_many_stripes_and_filters_skip_rows(spark, scratch):
    """Even ids only, so that an odd id lies inside every range and only the Bloom filter can rule it out."""
    docs = spark.range(0, 400_000, 2).select(F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    token_files.write_tokens(docs.coalesce(1), f"{scratch}/tokens", jobs.tokenizer_file(), end_id=2, stripe_bytes=1 << 20, group_rows=1000)
    files = spark.read.orc(f"{scratch}/tokens/documents")
    reader = spark._jvm.org.apache.orc.OrcFile
    conf = spark._jsc.hadoopConfiguration()
    stripes = [reader.createReader(spark._jvm.org.apache.hadoop.fs.Path(f), reader.readerOptions(conf)).getStripes().size() for f in files.inputFiles()]
    assert sum(stripes) > len(stripes)

    def rows_read(where: str) -> int:
        plan = files.where(where).select("doc_id")._jdf.queryExecution().executedPlan()
        plan.executeCollect()
        return plan.collectLeaves().head().metrics().apply("numOutputRows").value()

    assert rows_read("doc_id >= 0") == 200_000
    assert 0 < rows_read("doc_id = 123456") <= 5_000
    assert rows_read("doc_id = 123457") <= 5_000  # at most one false positive among 200 groups is likely


def test_pieces_that_come_again_are_encoded_once():
    calls = []

    def encode(pieces):
        calls.append(pieces)
        return [np.array([ord(c) for c in p], "<u4").tobytes() for p in pieces]

    ids, bounds = bpe.encode_pieces(pa.array(["ab c ab", None, "c\n\tab "]), encode, [])
    assert ["".join(map(chr, ids[a:b])) for a, b in pairwise(bounds)] == ["abcab", "", "cab"]
    assert sorted(p for c in calls for p in c if p) == ["ab", "c"]
    ids, bounds = bpe.encode_pieces(pa.array(["ab c", None]), encode, ["b c"])
    assert ["".join(map(chr, ids[a:b])) for a, b in pairwise(bounds)] == ["ab c", ""]
