"""Corpus jobs over one data folder: functions of ``(spark, folder)`` that read
``documents``, ``pages``, ``labels`` or ``embeddings`` and return a DataFrame. Vocabulary files
are looked up in ``tokenizers``, by default the folder in ``TOKENIZER_DIR``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchwire.llm import (
    byte_pairs, exact_duplicates, near_duplicates, packing, page_language, page_text, passages, quality_model, quality_rules, secret_scan,
    token_alignment, token_counts, whitening,
)
from pitchwire.sources.tables import table_path

VOCABULARY, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def vocabulary(tokenizers: str | None = None) -> str:
    return byte_pairs.read_vocabulary(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which of several equal documents stays, for every document."""
    return exact_duplicates.exact_duplicates(_table(spark, folder, "documents"))


def coding_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and hashes of every document's ids and decoded text."""
    return byte_pairs.coding_digests(_table(spark, folder, "documents"), vocabulary(tokenizers))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every page, learnt from the documents' languages."""
    return page_language.page_languages(_table(spark, folder, "pages"), _table(spark, folder, "documents"))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules.quality_report(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return packing.pack(_table(spark, folder, "documents"), vocabulary(tokenizers))


def pieces(tokenizers: str | None = None) -> bytes:
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], PIECES), "rb") as file:
        return file.read()


def token_totals(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Words and unigram tokens of every document."""
    return token_counts.token_counts(_table(spark, folder, "documents"), pieces(tokenizers))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learned quality of every document. A third of the documents, by a hash of
    their id, is held out of training so that the scores can be judged on it."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    network = quality_model.fitted(docs, labels.filter(~held_out))
    score = F.col("score")
    return quality_model.quality_scores(docs, network).select("doc_id", held_out.alias("held_out"), "score", (score >= 0.5).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of every document that an earlier one already has."""
    return passages.repeated_passages(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_text.page_texts(_table(spark, folder, "pages"))


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the byte-pair tokens of every document correspond to its SentencePiece tokens."""
    return token_alignment.token_alignment(_table(spark, folder, "documents"), vocabulary(tokenizers), pieces(tokenizers))


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and random strings in every document."""
    return secret_scan.secret_report(_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the first principal components, scaled to unit variance."""
    return whitening.whitened(_table(spark, folder, "embeddings"))
