"""From raw documents to a training mix: the stages of the corpus pipeline.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; ``run``
writes it as Parquet and gives it to the next one as ``docs``. All stages but
the last return the columns of ``docs``, further ones included. Rows are
matched by ``doc_id``; documents without one are never taken for copies and
never count as contaminated. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.llm.cleaning import line_cleaning
from learnlytics.llm.decontamination import benchmark_overlap
from learnlytics.llm.mixing import mix_sources
from learnlytics.llm.near_duplicates import duplicate_classes
from learnlytics.llm.passages import remove_passages, repeated_passages
from learnlytics.llm.scratch import saved
from learnlytics.sources.tables import broadcast_bounded, table_path


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, if there is such a column, as long as the text is now."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def _without(docs: DataFrame, ids: DataFrame, purpose: str) -> DataFrame:
    """``docs`` but for those with an id in the first column of ``ids``."""
    gone = broadcast_bounded(saved(ids.toDF("gone_id").where("gone_id is not null").distinct(), purpose))
    return docs.join(gone, docs["doc_id"] == gone["gone_id"], "left_anti")


def clean_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that fail the quality rules, and documents that fail or lose too much."""
    judged = docs.select(F.struct("*").alias("doc"), line_cleaning(F.col("text")).alias("cleaning"))
    columns = [F.col("cleaning.text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns]
    return _measured(judged.where("cleaning.kept").select(*columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the lowest id of each class of near-identical ones."""
    return _without(docs, duplicate_classes(docs).where("doc_id <> class_id").select("doc_id"), "duplicates")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove paragraphs that another document keeps; documents without any word left go."""
    return _measured(remove_passages(docs, repeated_passages(docs)))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat too much of the benchmark."""
    found = benchmark_overlap(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))
    return _without(docs, found.where("contaminated").select("doc_id"), "contaminated")


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the mix takes words from, with ``taken``: how many, repeats counted."""
    taken = mix_sources(docs).where("taken > 0").groupBy("doc_id").agg(F.sum("taken").alias("taken"))
    chosen = taken.withColumnRenamed("doc_id", "taken_id").alias("t")
    return (docs.alias("d").join(chosen, F.col("d.doc_id").eqNullSafe(F.col("t.taken_id")))
            .select(*[F.col(f"d.`{c}`") for c in docs.columns if c != "taken"], F.col("t.taken")))


STAGES = [
    ("quality rules", clean_lines),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("decontamination", drop_contaminated),
    ("source mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents in ``tables_dir``."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
