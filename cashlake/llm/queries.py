"""Jobs of ``(spark, tables_dir)`` that apply the operators to the stored tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cashlake.llm import (bpe, exact_dedup, hamming_search, html_text, license_scan, near_duplicates, packing, secret_scan,
                          target_sampling, token_counts, toxicity)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to byte-level ids and decoded again, as digests."""
    return bpe.encode_and_decode(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings, by the signs of their entries, of every hundredth one."""
    codes = hamming_search.binary_codes(table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    return hamming_search.nearest_codes(codes, codes.where(F.col("id") % 100 == 0))


def mark_document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of several documents with the same text stays."""
    return exact_dedup.mark_copies(table(spark, tables_dir, "documents"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2,048 tokens."""
    return packing.pack_documents(table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under a unigram vocabulary."""
    pieces = token_counts.stored_pieces(tokenizer_file("piece_bpe_32k.model"))
    return token_counts.count_tokens(table(spark, tables_dir, "documents"), pieces)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document's label is set aside to measure with."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> toxicity.ToxicityModel:
    """Fitted to ``docs`` with the labels that aren't set aside."""
    labels = table(spark, tables_dir, "labels").where(~held_out())
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    return toxicity.fit_toxicity(docs, labels.where("toxic = 1"), prior)


def score_document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document."""
    docs = table(spark, tables_dir, "documents")
    scores = toxicity.score_toxicity(docs, toxicity_model(spark, docs, tables_dir))
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def extract_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored web page."""
    return html_text.extract_text(table(spark, tables_dir, "pages"))


def group_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The groups of near copies among all documents."""
    return near_duplicates.group_similar(table(spark, tables_dir, "documents"))


def find_document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every string in the documents that could be a secret, and whether it is."""
    forest = secret_scan.fit_forest(secret_scan.example_findings(spark))
    return secret_scan.scan_secrets(table(spark, tables_dir, "documents"), forest)


def find_document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License names and notices in every document."""
    return license_scan.find_licenses(table(spark, tables_dir, "documents"))


def draw_benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by how much they look like the benchmark's texts."""
    return target_sampling.draw_like(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
