import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from graphloom.llm import bpe, jobs


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(jobs.tokenizer_file())


@pytest.fixture(scope="module")
def tool():
    return bpe.Codec(bpe.read_spec(jobs.tokenizer_file()))


ODD = [
    "", " ", "Hello WORLD's it'll  we're 12½ …", "a<|endoftext|>B <|startoftext|>", "<|endoftext", "x\x1cy\x1d \x85z",
    "Ünïcödé é é ΑΣ ΌΣΟΣ İstanbul ǅ 漢字かな 한국어 👩‍👩‍👧 ́start", "a" * 5000, "ab" * 3000 + "'s", "\0\0 a\0b", "�​­", "!!!???###$$$&&&",
]


def test_same_ids_and_text_as_the_tokenizers_library(library, tool):
    rng = random.Random(5)
    letters = "aaeeiioouutthhnnssrrlld'.,-!0123 \néüßñç漢Ώ"
    texts = ODD + ["".join(rng.choice(letters) for _ in range(rng.randint(1, 60))) for _ in range(20_000)]
    for text in texts:
        want = library.encode(text, add_special_tokens=False).ids
        ids = tool.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == want, text
        assert tool.decode(ids, block=7) == library.decode(want, skip_special_tokens=False), text


def test_every_vocabulary_entry_as_a_word(library, tool):
    words = [t.removesuffix("</w>") for t in library.get_vocab() if t.isascii()]
    for word, want in zip(words, library.encode_batch(words, add_special_tokens=False), strict=True):
        assert np.frombuffer(tool.encode(word), "<u4").tolist() == want.ids, word


def test_nulls_repeats_and_clashing_columns(spark, library):
    rows = [(1, None, "x"), (2, "", "x"), (3, "Two words", None), (3, "Two words", None), (None, "z", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    got = bpe.decode_texts(bpe.encode_texts(docs, jobs.tokenizer_file()), jobs.tokenizer_file()).collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.decoded) for r in got) == [
        ("1", 0, ""), ("2", 0, ""), ("3", 2, "two</w> words</w>"), ("3", 2, "two</w> words</w>"), ("None", 1, "z</w>")
    ]
    assert bpe.encode_texts(docs.limit(0), jobs.tokenizer_file()).count() == 0


def test_corpus_tables(spark, data_root, library):
    for folder in ("sf0.001", "odd"):
        texts = {r.doc_id: r.text for r in jobs.table(spark, f"{data_root}/{folder}", "documents").collect()}
        got = jobs.encode_documents(spark, f"{data_root}/{folder}").collect()
        assert len(got) >= len(texts)
        for row in got:
            assert row.n_tokens == len(library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids)


def test_a_batch_encodes_each_different_piece_once(tool, monkeypatch):
    """Also where the texts hold other scripts, special tokens, every kind of white space, nulls or nothing."""
    texts = [*ODD, None, " a\tb \n a\xa0b\x85c　d ", "The same words, the same words. " * 200, "The same words,", ""]
    want = [tool.encode(t or "") for t in texts]
    assert tool.encode_all(pa.array(texts)).to_pylist() == want
    assert tool.encode_all(pa.array(texts)[3:9]).to_pylist() == want[3:9]
    seen = []
    monkeypatch.setattr(tool, "encode_many", lambda pieces: seen.extend(pieces) or [tool.encode(p) for p in pieces])
    assert tool.encode_all(pa.array(texts)).to_pylist() == want
    assert len(seen) == len(set(seen))
