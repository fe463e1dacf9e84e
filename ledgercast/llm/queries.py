"""Predefined corpus queries over a directory with ``documents``, ``labels`` and ``benchmark``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr, sha2

from ledgercast.llm.decontamination import contamination
from ledgercast.llm.language_model import score_documents
from ledgercast.llm.licenses import scan_licenses
from ledgercast.llm.near_duplicates import duplicate_classes
from ledgercast.llm.packing import PackingConfig, pack_documents
from ledgercast.llm.quality import quality_scores
from ledgercast.llm.repeated_lines import dedup_lines_with_counts
from ledgercast.llm.repeated_passages import repeated_passages
from ledgercast.llm.toxicity import score_toxicity, train_toxicity
from ledgercast.sources.tables import read_table


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return duplicate_classes(_read_documents(spark, data_dir))


def line_dedup_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and a digest of the remaining text."""
    return dedup_lines_with_counts(_read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained with one of seven folds held out."""
    return score_documents(_read_documents(spark, data_dir), held_out=_in_fold(2, of=7))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with one of five label folds held out."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    model = train_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scores = score_toxicity(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main text statistics, filter decision and quality probability."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    scores = quality_scores(_read_documents(spark, data_dir))
    return scores.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def repeated_passage_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passages of at least 50 words that each document shares with another."""
    return repeated_passages(_read_documents(spark, data_dir))


def packed_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token checksum."""
    return pack_documents(_read_documents(spark, data_dir), standard_packing()).select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def contamination_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap and a digest of the matching item ids."""
    report = contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return report.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document names or quotes."""
    return scan_licenses(_read_documents(spark, data_dir))


def standard_packing(tokenizer_dir: str | None = None) -> PackingConfig:
    """Return the 4,096-token word-BPE config; ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return PackingConfig(os.path.join(directory, "word_bpe_49k.json"), end_id=2)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _in_fold(fold: int, of: int) -> Column:
    return expr(f"crc32(string(doc_id)) % {of} = {fold}")
