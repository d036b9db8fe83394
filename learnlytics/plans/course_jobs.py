"""Course-level jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.columns import course_description
from ..operators import course as C
from ..operators.retention import course_retention_curve
from ..sources.tables import load_catalog, read_table
from .common import reusable

COURSE_TABLES = ["courses", "student_info", "student_vle", "student_assessment", "assessments",
                 "student_registration"]


def load_course_features(spark: SparkSession, tables_dir: str, reuse: bool = False) -> DataFrame:
    """The course feature table; with ``reuse`` it is checkpointed for several reads.

    The table has one row per course presentation, so the checkpoint is small.
    """
    features = C.course_features(load_catalog(spark, tables_dir, COURSE_TABLES))
    return reusable(spark, features) if reuse else features


def run_course_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.course_demographics(read_table(spark, tables_dir, "student_info"))


def run_course_avg_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.course_avg_clicks(read_table(spark, tables_dir, "student_vle"))


def run_course_resource_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.course_resource_count(read_table(spark, tables_dir, "student_vle"))


def run_course_assessment_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.course_assessment_stats(read_table(spark, tables_dir, "assessments"),
                                     read_table(spark, tables_dir, "student_assessment"))


def run_course_dropout_timing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.course_dropout_timing(read_table(spark, tables_dir, "student_info"),
                                   read_table(spark, tables_dir, "student_registration"))


def run_join_course_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.join_course_scores(read_table(spark, tables_dir, "student_assessment"),
                                read_table(spark, tables_dir, "assessments"))


def run_withdrawn_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.withdrawn_filter(read_table(spark, tables_dir, "student_info"))


def run_semi_join_withdrawn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.semi_join_withdrawn(read_table(spark, tables_dir, "student_info"),
                                 read_table(spark, tables_dir, "student_registration"))


def run_join_course_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat = load_catalog(spark, tables_dir, COURSE_TABLES)
    info, vle = cat["student_info"], cat["student_vle"]
    return C.join_course_aggregates(
        cat["courses"], C.course_demographics(info), C.course_clicks(vle),
        C.course_assessment_stats(cat["assessments"], cat["student_assessment"]),
        C.course_dropout_timing(info, cat["student_registration"]))


def run_course_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_course_features(spark, tables_dir)


def run_course_features_basic(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = [n for n in COURSE_TABLES if n != "student_registration"]
    return C.course_features_basic(load_catalog(spark, tables_dir, names))


def run_course_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    module, presentation = C.first_course(read_table(spark, tables_dir, "courses"))
    return C.course_filter(read_table(spark, tables_dir, "student_vle"), module, presentation)


def run_high_dropout_courses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.high_dropout_courses(load_course_features(spark, tables_dir))


def run_preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.preview_rows(load_course_features(spark, tables_dir))


def run_course_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.course_ids(read_table(spark, tables_dir, "courses"))


def run_dense_ordinals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.dense_ordinals(load_course_features(spark, tables_dir, reuse=True))


def run_course_info_lookup(spark: SparkSession, tables_dir: str,
                           wanted_id: str | None = None) -> DataFrame:
    """Look up one course by id; by default the course that sorts first."""
    features = load_course_features(spark, tables_dir, reuse=True)
    if wanted_id is None:
        module, presentation = C.first_course(features)
        wanted_id = f"{module}-{presentation}"
    return C.course_info_lookup(features, wanted_id)


def run_describe_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.describe_features(load_course_features(spark, tables_dir))


def run_course_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = load_course_features(spark, tables_dir)
    return f.select("code_module", "code_presentation", course_description().alias("description"))


def run_course_activity_type_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.course_activity_type_clicks(read_table(spark, tables_dir, "student_vle"),
                                         read_table(spark, tables_dir, "vle"))


def run_course_engagement_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.course_engagement_by_week(read_table(spark, tables_dir, "student_vle"))


def run_course_difficulty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How hard each course is, and how well it keeps its students."""
    return C.course_difficulty(load_course_features(spark, tables_dir),
                               read_table(spark, tables_dir, "assessments"),
                               read_table(spark, tables_dir, "student_assessment"))


def run_course_retention_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each course loses its students, week by week."""
    return course_retention_curve(*[read_table(spark, tables_dir, name)
                                    for name in ("courses", "student_info", "student_registration")])
