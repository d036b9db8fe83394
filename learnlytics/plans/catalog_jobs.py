"""Catalog jobs: loading, counting and ingesting the learning tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.audit import audit_learning_tables
from ..operators.repair import repair_learning_tables
from ..schemas import CK, TABLE_NAMES
from ..session import new_scratch_path
from ..sources.ingest import ingest_learning_tables
from ..sources.tables import catalog_row_counts, load_catalog, read_table


def run_catalog_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_row_counts(load_catalog(spark, tables_dir, TABLE_NAMES))


def run_ingest_learning_tables(spark: SparkSession, tables_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Ingest the seven tables into ``out_dir`` (a new shared folder by default)."""
    return ingest_learning_tables(spark, tables_dir, out_dir or new_scratch_path(spark, "ingest"))


def run_audit_learning_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated rows, repeated keys and rows without a partner, per table."""
    return audit_learning_tables(load_catalog(spark, tables_dir, TABLE_NAMES))


def run_repair_learning_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write clean tables to ``out_dir`` (a new shared folder by default) and report what was taken out."""
    catalog = load_catalog(spark, tables_dir, TABLE_NAMES)
    return repair_learning_tables(spark, catalog, out_dir or new_scratch_path(spark, "repaired"))


def run_approx_course_resource_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sites per course by HyperLogLog++ (1% standard error)."""
    vle = read_table(spark, tables_dir, "student_vle")
    return vle.groupBy(*CK).agg(F.approx_count_distinct("id_site", rsd=0.01)
                                .alias("approx_num_resources"))


CATALOG_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*)::BIGINT AS row_count FROM {n}" for n in TABLE_NAMES)
