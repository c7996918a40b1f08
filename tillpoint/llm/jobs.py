"""Jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillpoint.llm import alignment, bpe, language, packing, quality, secrets, sharding, simhash, urls, vectors


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_file() -> str:
    """The sentencepiece model in the same folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty shards of equal row counts that keep equal texts together."""
    return sharding.balanced_shards(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, with a third held out of the training."""
    return language.predictions(_table(spark, data_dir, "documents"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of nearly equal embeddings."""
    return vectors.near_vectors(_table(spark, data_dir, "embeddings"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them."""
    docs = _table(spark, data_dir, "documents")
    return bpe.encoded_digests(docs, tokenizer_file(), carry=["doc_id"])


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and quality verdict of every document."""
    return quality.verdicts(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences."""
    return packing.packed_documents(_table(spark, data_dir, "documents"), tokenizer_file())


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document by kind and place."""
    return secrets.span_report(_table(spark, data_dir, "documents"))


def page_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address may be used."""
    return urls.page_verdicts(_table(spark, data_dir, "pages"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers cover every document, and how usual its links are."""
    return alignment.token_alignment(_table(spark, data_dir, "documents"), tokenizer_file(), piece_file())
