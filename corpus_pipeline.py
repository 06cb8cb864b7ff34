"""A training corpus from raw documents: cleaned, deduplicated and encoded.

The stages run in order, each over everything that the one before it kept. They
can also be run one by one, for instance to inspect what each takes away.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm import bpe, decontamination, jobs, line_dedup, simhash, toxicity
from graphloom.session import checkpoint_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic, by a lexicon learned from the labels."""
    model = toxicity.fit(docs, jobs.table(spark, sf_dir, "labels"))
    return toxicity.score_texts(docs, model).where(F.col("score") < 0.5).select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that nearly repeat an earlier line."""
    kept = line_dedup.drop_repeated_lines(docs, similarity=0.8)
    return kept.withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints lie within two bits."""
    return simhash.drop_near_duplicates(docs, max_bits=2, words=3).select(docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.drop_leaks(docs, jobs.table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as packed token ids, ready to be cut into training sequences."""
    coded = bpe.encode_texts(docs.select("doc_id", "lang", "source", "text"), jobs.tokenizer_file())
    return coded.drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole pipeline over ``documents``.

    What each stage keeps is written to the session's checkpoint folder and read
    back, so a lost executor costs no more than the stage it worked on.
    """
    docs = jobs.table(spark, sf_dir, "documents")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    for number, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, sf_dir)
        if number < len(STAGES) - 1:
            docs.write.parquet(f"{folder}/{number}")
            docs = spark.read.parquet(f"{folder}/{number}")
    return docs
