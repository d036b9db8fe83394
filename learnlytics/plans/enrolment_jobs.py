"""Enrolment-level jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import activity as A
from ..operators import assessment as S
from ..operators import enrolment as E
from ..sources.tables import load_catalog, read_table

MODEL_TABLES = ["student_info", "student_vle", "student_assessment", "assessments",
                "student_registration"]


def load_enrolment_features(spark: SparkSession, tables_dir: str,
                            cutoff: int = A.DEFAULT_CUTOFF) -> DataFrame:
    return E.enrolment_features(load_catalog(spark, tables_dir, MODEL_TABLES), cutoff)


def run_activity_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.activity_cutoff(read_table(spark, tables_dir, "student_vle"))


def run_activity_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.activity_aggregates(read_table(spark, tables_dir, "student_vle"))


def run_recency_and_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.recency_and_span(read_table(spark, tables_dir, "student_vle"))


def run_engagement_intensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.engagement_intensity(read_table(spark, tables_dir, "student_vle"))


def run_assessments_due(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.assessments_due(read_table(spark, tables_dir, "assessments"))


def _submissions(spark: SparkSession, tables_dir: str):
    return (read_table(spark, tables_dir, "student_assessment"),
            read_table(spark, tables_dir, "assessments"))


def run_join_due_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.join_due_submissions(*_submissions(spark, tables_dir))


def run_days_early(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.days_early(S.join_due_submissions(*_submissions(spark, tables_dir)))


def run_assessment_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.assessment_aggregates(*_submissions(spark, tables_dir))


def run_late_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.late_submissions(*_submissions(spark, tables_dir))


def run_join_late_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.join_late_counts(*_submissions(spark, tables_dir))


def run_join_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.join_activity(read_table(spark, tables_dir, "student_info"),
                           read_table(spark, tables_dir, "student_vle"))


def run_join_assessment_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.join_assessment_features(read_table(spark, tables_dir, "student_info"),
                                      *_submissions(spark, tables_dir))


def run_join_registration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.join_registration(read_table(spark, tables_dir, "student_info"),
                               read_table(spark, tables_dir, "student_registration"))


def run_fill_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog = load_catalog(spark, tables_dir, MODEL_TABLES)
    return E.fill_missing(E.unfilled_enrolment_rows(catalog))


def run_enrolment_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_enrolment_features(spark, tables_dir)


def run_nonfinite_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog = load_catalog(spark, tables_dir, MODEL_TABLES)
    return E.nonfinite_audit(E.unfilled_enrolment_rows(catalog))


def run_project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.project_columns(spark, load_enrolment_features(spark, tables_dir))


def run_dropout_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.dropout_label(load_enrolment_features(spark, tables_dir))


def run_age_band_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.age_band_values(read_table(spark, tables_dir, "student_info"))


def run_enrolment_features_by_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enrolment feature table at days 14, 28 and 56 in one pass."""
    return E.enrolment_features_by_cutoff(load_catalog(spark, tables_dir, MODEL_TABLES))
