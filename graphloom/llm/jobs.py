"""Jobs over the corpus tables, one per operator.

Every job takes the session and the folder that holds the tables and returns
its whole result. The digests in some results (SHA-256 of ids or of text) let
two runs be compared without moving the texts.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm import bpe, decontamination, fill_in_middle, language_model, line_dedup, neighbours, page_text, repeats, resampling, secret_scan, simhash, token_files, toxicity
from graphloom.session import checkpoint_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    coded = bpe.decode_texts(bpe.encode_texts(docs, tokenizer_file()), tokenizer_file())
    return coded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def fold(folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out of learning."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, table(spark, folder, "labels").where(fold(5) != 0))
    return toxicity.score_texts(docs, model).select(
        "doc_id",
        (fold(5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the basic kinds, and all spans."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    basic = (secret_scan.ASSIGNMENT, secret_scan.ACCESS_KEY, secret_scan.HEX_RUN)
    kinds = [rule.kind for rule in basic]

    def joined(spans: Column) -> Column:
        named = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
        return F.array_join(named, ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = secret_scan.scan_texts(docs)
    return found.select(
        "doc_id",
        *map(count, kinds),
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"].isin(kinds))), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash of every document, and the group of near duplicates it belongs to."""
    groups = simhash.near_duplicates(table(spark, folder, "documents"), max_bits=2, words=3)
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def find_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items concerned."""
    return decontamination.leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def extract_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, and its length in characters."""
    texts = page_text.extract_pages(table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def find_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the documents that nearly repeat an earlier line."""
    return line_dedup.repeated_lines(table(spark, folder, "documents"), similarity=0.8)


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document; a tenth of them is held out of learning."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = language_model.fit(docs.where(F.coalesce(fold(10) != 0, F.lit(True))))
    scored = language_model.score_texts(docs, model)
    return scored.select("doc_id", (fold(10) == 0).alias("held_out"), *scored.columns[1:])


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the 400-byte strings that occur more than once."""
    kept = repeats.drop_repeats(table(spark, folder, "documents"), length=400)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def store_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents, written to files in document order and read back."""
    files = f"{checkpoint_dir(spark)}/tokens-{uuid.uuid4()}"
    token_files.write_tokens(table(spark, folder, "documents"), files, tokenizer_file(), end_id=2)
    tokens = token_files.read_tokens(spark, files)
    return tokens.select("doc_id", "start", "n_tokens", token_files.ids_crc32(F.col("ids")).alias("ids_crc32"))


def resample_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by their likeness to the benchmark."""
    docs, target = table(spark, folder, "documents"), table(spark, folder, "benchmark")
    return resampling.resample(docs, target, percent=10, seed=2024)


def move_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, and restored."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    made = fill_in_middle.fill_in_middle(docs, seed=7)
    back = fill_in_middle.restored(F.col("output"), F.col("form"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.encode("output", "UTF-8"), 256).alias("output_sha256"),
        F.sha2(F.encode(back, "UTF-8"), 256).alias("restored_sha256"),
    )
