import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from graphloom.llm import jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_keep_columns_and_take_effect(spark, data_root, folder, scratch):
    root = f"{data_root}/{folder}"
    docs = jobs.table(spark, root, "documents")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    toxic = {r.doc_id for r in jobs.table(spark, root, "labels").where("toxic = 1").collect()}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, root).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        assert docs.columns == columns
        kept = {r.doc_id for r in docs.select("doc_id").collect()}
        assert kept <= ids and (kept == ids) == (name == "line dedup") and len(kept) > 0.4 * len(ids), name
        ids = kept
    assert len(ids & toxic) <= 0.5 * len(toxic)
    texts = {r.doc_id: r.text for r in docs.collect()}
    library = Tokenizer.from_file(jobs.tokenizer_file())
    for row in corpus_pipeline.encode(spark, docs, root).collect():
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids


def test_whole_run(spark, data_root):
    result = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert result.columns == ["doc_id", "lang", "source", "token_ids", "n_tokens"] and result.count() > 50
