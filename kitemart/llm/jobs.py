"""Entry points: each reads tables under a folder and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kitemart.llm.bpe import decode_documents, encode_documents
from kitemart.llm.decontamination import contaminated_documents
from kitemart.llm.jaccard_join import near_duplicate_components
from kitemart.llm.line_dedup import drop_repeated_lines
from kitemart.llm.main_text import main_text
from kitemart.llm.source_mix import mix_sources
from kitemart.llm.span_dedup import drop_repeated_spans
from kitemart.llm.tables import corpus_table
from kitemart.llm.token_files import read_token_files, token_checksums, write_token_files
from kitemart.llm.toxicity import score_toxicity
from kitemart.llm.vector_search import quantised, top_k_by_inner_product
from kitemart.session import fresh_location


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """A fifth of the documents, chosen by a checksum of the id, never used for learning."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def nearest_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """The five best partners of every fiftieth embedding."""
    vectors = quantised(corpus_table(spark, root, "embeddings"))
    return top_k_by_inner_product(vectors, vectors.where("id % 50 = 0"), k=5)


def contaminated_documents_job(spark: SparkSession, root: str) -> DataFrame:
    return contaminated_documents(corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"))


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    labels = corpus_table(spark, root, "labels").where(~held_out())
    scores = score_toxicity(corpus_table(spark, root, "documents"), labels)
    return scores.withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_spans_job(spark: SparkSession, root: str) -> DataFrame:
    return drop_repeated_spans(corpus_table(spark, root, "documents")).select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return drop_repeated_lines(corpus_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Documents linked by 90 % equal sets of three-word shingles."""
    return near_duplicate_components(corpus_table(spark, root, "documents"), words=3, percent=90).withColumnRenamed("id", "doc_id")


def main_text_job(spark: SparkSession, root: str) -> DataFrame:
    return main_text(corpus_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def token_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token files and describe each document as read back from them."""
    path = fresh_location(spark, "token-files")
    write_token_files(corpus_table(spark, root, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_checksums(read_token_files(spark, path)).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.col("crc32").alias("ids_crc32"))


def byte_pair_encoding_job(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text."""
    vocabulary = tokenizer_file("byte_bpe_50k.json")
    tokens = decode_documents(encode_documents(corpus_table(spark, root, "documents"), vocabulary), vocabulary)
    return tokens.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
                         F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def source_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 5, 2 and 1 in turn, and the shards they go to."""
    docs = corpus_table(spark, root, "documents")
    names = [r["source"] for r in docs.select("source").distinct().orderBy(F.asc_nulls_last("source")).collect()]
    mix = mix_sources(docs, {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)})
    return mix.groupBy(F.col("id").alias("doc_id"), "size", "source_size", "target").agg(
        F.sum("taken").alias("taken"), F.array_sort(F.collect_set("shard")).alias("shards"))
