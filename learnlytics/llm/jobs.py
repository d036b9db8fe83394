"""The operators over whole tables: functions of ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .cleaning import line_cleaning
from .decontamination import benchmark_overlap
from .languages import fit_languages, language
from .licences import find_licences
from .line_quality import fit_line_model, text_quality
from .mixing import mix_sources
from .near_duplicates import duplicate_classes
from .passages import repeated_passages
from .resampling import importance_resample
from .scoring import fit_window_model, pseudo_likelihood
from .token_alignment import TokenizerFile, align_tokens
from .urls import filter_urls


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _held_out() -> Column:
    """A fixed third of all documents, which no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def run_line_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents survive line-first cleaning, with the counts behind the basic limits."""
    docs = _table(spark, tables_dir, "documents")
    return (docs.select("doc_id", line_cleaning(F.col("text")).alias("c"))
            .select("doc_id", "c.n_words", "c.word_chars", "c.n_symbols", "c.n_dup_lines", "c.n_repeat_words",
                    "c.base_failed", "c.kept"))


def run_benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and a digest of which items."""
    found = benchmark_overlap(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def run_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near-identical documents of every document, and its number of links."""
    return duplicate_classes(_table(spark, tables_dir, "documents"))


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paragraphs that repeat across documents, and which of them deduplication removes."""
    return repeated_passages(_table(spark, tables_dir, "documents"))


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    return mix_sources(_table(spark, tables_dir, "documents"))


def run_pseudo_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a model of all documents, in all and per word."""
    docs = _table(spark, tables_dir, "documents")
    scored = pseudo_likelihood(docs, fit_window_model(docs))
    return scored.withColumn("mean_log_prob", F.when(F.col("n_words") > 0, F.col("log_prob") / F.col("n_words")))


def run_url_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or by the template of its path."""
    return filter_urls(_table(spark, tables_dir, "pages"))


def run_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and licence texts in every document."""
    return find_licences(_table(spark, tables_dir, "documents"))


def run_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them; ``held_out`` marks the others."""
    docs = _table(spark, tables_dir, "documents")
    model = fit_languages(docs.where(~_held_out()))
    return (docs.select("doc_id", _held_out().alias("held_out"), language(F.col("text"), model).alias("l"))
            .select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score", "l.ambiguous"))


def run_token_alignment(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary correspond in every document.

    ``tokenizers`` is the folder with both files; by default the environment
    variable ``TOKENIZER_DIR`` names it.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    first, second = (TokenizerFile.read(os.path.join(folder, name))
                     for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokens(_table(spark, tables_dir, "documents"), first, second)


def run_line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document by its lines, learned from labels of two thirds of them."""
    docs, labels = (_table(spark, tables_dir, name) for name in ("documents", "labels"))
    score = text_quality(F.col("text"), fit_line_model(docs, labels.where(~_held_out())))
    return (docs.select("doc_id", _held_out().alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def run_importance_resampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's wording; others have no rank."""
    drawn = importance_resample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
