"""Recommending further courses to every student, and judging the recommendations by later enrolments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import recommend as R
from ..operators.course import course_difficulty
from ..operators.embed import hybrid_embedding
from ..operators.store import build_store
from ..session import new_scratch_path
from ..sources.roundtrip import CSV_OPTIONS
from ..sources.tables import load_catalog
from .common import reusable
from .course_jobs import COURSE_TABLES, load_course_features
from .model_jobs import score_enrolment_risk


def _store_and_difficulty(spark: SparkSession, tables_dir: str, tables: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    features = load_course_features(spark, tables_dir, reuse=True)
    return (reusable(spark, build_store(hybrid_embedding(features), features)),
            course_difficulty(features, tables["assessments"], tables["student_assessment"]))


def recommend_courses(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Ten further courses for every student, also written as headered CSV files to ``out_dir``.

    The withdrawal risk comes from the saved model; a missing model is an error.
    """
    risk = score_enrolment_risk(spark, tables_dir, model_dir)
    tables = load_catalog(spark, tables_dir, COURSE_TABLES)
    store, difficulty = _store_and_difficulty(spark, tables_dir, tables)
    profiles = R.student_profiles(tables["student_info"], tables["student_vle"], risk, store)
    found = reusable(spark, R.recommend_courses(profiles, store, difficulty))
    found.write.mode("overwrite").options(**CSV_OPTIONS).csv(out_dir or new_scratch_path(spark, "recommendations"))
    return found


def evaluate_recommendations(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                             out_dir: str | None = None) -> DataFrame:
    """How well recommendations foresee the courses that students took up in the latest presentation.

    Profiles, enrolments and risk see nothing of that presentation. Beside the
    recommender stands a plain list of the largest courses. The metrics are
    also written as JSON to ``out_dir``.
    """
    risk = score_enrolment_risk(spark, tables_dir, model_dir)
    tables = load_catalog(spark, tables_dir, COURSE_TABLES)
    store, difficulty = _store_and_difficulty(spark, tables_dir, tables)
    latest, taken_up = R.later_courses(tables["student_info"], tables["student_vle"])
    earlier = F.col("code_presentation") < F.lit(latest)
    relevant = reusable(spark, taken_up)
    profiles = R.student_profiles(tables["student_info"].where(earlier), tables["student_vle"].where(earlier),
                                  risk.where(earlier), store)
    profiles = reusable(spark, profiles.join(relevant, "id_student", "left_semi"))
    lists = {"recommender": profiles, "popularity": profiles.withColumn("clicked", F.lit(None).cast(profiles.schema["clicked"].dataType))}
    parts = [R.ranking_metrics(R.recommend_courses(rows, store, difficulty), relevant, profiles.select("id_student", "risk_tier"))
             .select(F.lit(method).alias("method"), "*") for method, rows in lists.items()]
    metrics = reusable(spark, parts[0].union(parts[1]))
    metrics.coalesce(1).write.mode("overwrite").json(out_dir or new_scratch_path(spark, "recommendation-metrics"))
    return metrics
