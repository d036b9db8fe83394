"""Click-log activity per enrolment as of a cutoff day.

The click log is the largest table and one enrolment (a shared account) can
hold a large share of it. The aggregate has one distinct count, so Spark first
combines rows map-side on (enrolment, day), shuffles on that pair, and only
then merges per enrolment: a hot enrolment never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import safe_ratio
from ..schemas import EK

DEFAULT_CUTOFF = 28


def activity_cutoff(student_vle: DataFrame, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """Log rows on or before the cutoff day (no lower bound; a null day is excluded)."""
    return student_vle.where(F.col("date") <= F.lit(cutoff))


def activity_aggregates(student_vle: DataFrame, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """Per enrolment with a counted row: click total, mean and deviation per row, day range."""
    counted = activity_cutoff(student_vle, cutoff).where(
        F.col("code_module").isNotNull() & F.col("code_presentation").isNotNull()
        & F.col("id_student").isNotNull())
    return counted.groupBy(*EK).agg(
        F.coalesce(F.sum("sum_click"), F.lit(0)).cast("long").alias("total_clicks"),
        F.avg("sum_click").alias("avg_clicks_per_day"),
        F.stddev_samp("sum_click").alias("std_clicks"),
        F.min("date").alias("first_access"),
        F.max("date").alias("last_access"),
        F.count_distinct("date").alias("days_active"))


def with_recency_and_span(activity: DataFrame, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """Add days from the last active day to the cutoff, and the first-to-last span."""
    return activity.withColumns({
        "days_since_last_access": (F.lit(cutoff) - F.col("last_access")).cast("int"),
        "engagement_span": (F.col("last_access") - F.col("first_access")).cast("int")})


def with_engagement_intensity(activity: DataFrame) -> DataFrame:
    """Add clicks per active day (0 without active days): the true daily mean."""
    return activity.withColumn("engagement_intensity",
                               safe_ratio("total_clicks", "days_active"))


def activity_features(student_vle: DataFrame, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """The nine activity columns of the enrolment feature table, per enrolment."""
    return with_engagement_intensity(
        with_recency_and_span(activity_aggregates(student_vle, cutoff), cutoff))


def recency_and_span(student_vle: DataFrame, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    return with_recency_and_span(activity_aggregates(student_vle, cutoff), cutoff).select(
        *EK, "days_since_last_access", "engagement_span")


def engagement_intensity(student_vle: DataFrame, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    return with_engagement_intensity(activity_aggregates(student_vle, cutoff)).select(
        *EK, "engagement_intensity")


def activity_aggregates_sql(cutoff: int = DEFAULT_CUTOFF) -> str:
    """Reference SQL (DuckDB) for :func:`activity_aggregates`."""
    return f"""
SELECT code_module, code_presentation, id_student,
       coalesce(sum(sum_click), 0)::BIGINT AS total_clicks,
       avg(sum_click)::DOUBLE AS avg_clicks_per_day,
       stddev_samp(sum_click)::DOUBLE AS std_clicks,
       min(date)::INTEGER AS first_access, max(date)::INTEGER AS last_access,
       count(DISTINCT date)::BIGINT AS days_active
FROM student_vle
WHERE date <= {cutoff} AND code_module IS NOT NULL AND code_presentation IS NOT NULL
  AND id_student IS NOT NULL
GROUP BY code_module, code_presentation, id_student
"""


def activity_features_sql(cutoff: int = DEFAULT_CUTOFF) -> str:
    """Reference SQL (DuckDB) for :func:`activity_features`."""
    return f"""
SELECT *, ({cutoff} - last_access)::INTEGER AS days_since_last_access,
       (last_access - first_access)::INTEGER AS engagement_span,
       CASE WHEN days_active > 0 THEN total_clicks / days_active ELSE 0.0 END::DOUBLE
         AS engagement_intensity
FROM ({activity_aggregates_sql(cutoff)}) a
"""


ACTIVITY_CUTOFF_SQL = f"SELECT * FROM student_vle WHERE date <= {DEFAULT_CUTOFF}"
ACTIVITY_AGGREGATES_SQL = activity_aggregates_sql()
ACTIVITY_FEATURES_SQL = activity_features_sql()
RECENCY_AND_SPAN_SQL = f"""
SELECT code_module, code_presentation, id_student, days_since_last_access, engagement_span
FROM ({ACTIVITY_FEATURES_SQL}) f
"""
ENGAGEMENT_INTENSITY_SQL = f"""
SELECT code_module, code_presentation, id_student, engagement_intensity
FROM ({ACTIVITY_FEATURES_SQL}) f
"""
