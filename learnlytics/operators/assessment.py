"""Assessment results per enrolment as of a cutoff day.

The cutoff applies to the due day: work handed in after the cutoff to an
assessment due by it still counts. The assessment table is a catalog (it does
not grow with enrolments), so it is broadcast into the submission scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import CK, EK
from ..sources.tables import broadcast_bounded
from .activity import DEFAULT_CUTOFF


def assessments_due(assessments: DataFrame, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """Assessments due on or before the cutoff day; one without a due day is excluded."""
    return assessments.where(F.col("date") <= F.lit(cutoff))


def join_due_submissions(student_assessment: DataFrame, assessments: DataFrame,
                         cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """Submissions to assessments due by the cutoff, with the course and the due day."""
    due = broadcast_bounded(assessments_due(assessments, cutoff)
                            .select("id_assessment", *CK, "date"))
    return student_assessment.join(due, "id_assessment").select(
        "id_assessment", "id_student", "date_submitted", "is_banked", "score", *CK, "date")


def days_early(due_submissions: DataFrame) -> DataFrame:
    """Due day minus submission day for each due submission; negative means late."""
    return due_submissions.select(
        "id_assessment", "id_student", *CK, "date", "date_submitted",
        (F.col("date") - F.col("date_submitted")).cast("int").alias("days_early"))


def score_aggregate_columns() -> list:
    """Score mean, deviation, range and count, and the last submission day."""
    return [F.avg("score").alias("avg_score"),
            F.stddev_samp("score").alias("std_score"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
            F.count("score").alias("num_assessments_submitted"),
            F.max("date_submitted").alias("last_submission_day")]


def late_count_column():
    """Submissions handed in after their due day."""
    return F.count_if(F.col("date_submitted") > F.col("date")).alias("num_late_submissions")


def assessment_aggregates(student_assessment: DataFrame, assessments: DataFrame,
                          cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """Per enrolment with a due submission: score mean, deviation, range, count, last day."""
    return (join_due_submissions(student_assessment, assessments, cutoff)
            .groupBy(*EK).agg(*score_aggregate_columns()))


def late_submissions(student_assessment: DataFrame, assessments: DataFrame,
                     cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """Per enrolment with a due submission: how many were handed in after the due day."""
    return (join_due_submissions(student_assessment, assessments, cutoff)
            .groupBy(*EK).agg(late_count_column()))


def join_late_counts(student_assessment: DataFrame, assessments: DataFrame,
                     cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """Score measures and the late count per enrolment, computed in one aggregate."""
    return (join_due_submissions(student_assessment, assessments, cutoff)
            .groupBy(*EK).agg(*score_aggregate_columns(), late_count_column()))


def _due_sql(cutoff: int) -> str:
    return f"""
SELECT sa.id_assessment, sa.id_student, sa.date_submitted, sa.is_banked, sa.score,
       a.code_module, a.code_presentation, a.date
FROM student_assessment sa JOIN assessments a USING (id_assessment)
WHERE a.date <= {cutoff}
"""


def join_late_counts_sql(cutoff: int = DEFAULT_CUTOFF) -> str:
    """Reference SQL (DuckDB) for :func:`join_late_counts`."""
    return f"""
SELECT code_module, code_presentation, id_student,
       avg(score)::DOUBLE AS avg_score, stddev_samp(score)::DOUBLE AS std_score,
       min(score)::DOUBLE AS min_score, max(score)::DOUBLE AS max_score,
       count(score)::BIGINT AS num_assessments_submitted,
       max(date_submitted)::INTEGER AS last_submission_day,
       count(*) FILTER (WHERE date_submitted > date)::BIGINT AS num_late_submissions
FROM ({_due_sql(cutoff)}) d
GROUP BY code_module, code_presentation, id_student
"""


ASSESSMENTS_DUE_SQL = f"SELECT * FROM assessments WHERE date <= {DEFAULT_CUTOFF}"
JOIN_DUE_SUBMISSIONS_SQL = _due_sql(DEFAULT_CUTOFF)
DAYS_EARLY_SQL = f"""
SELECT id_assessment, id_student, code_module, code_presentation, date, date_submitted,
       (date - date_submitted)::INTEGER AS days_early
FROM ({JOIN_DUE_SUBMISSIONS_SQL}) d
"""
JOIN_LATE_COUNTS_SQL = join_late_counts_sql()
ASSESSMENT_AGGREGATES_SQL = f"""
SELECT code_module, code_presentation, id_student, avg_score, std_score, min_score, max_score,
       num_assessments_submitted, last_submission_day
FROM ({JOIN_LATE_COUNTS_SQL}) j
"""
LATE_SUBMISSIONS_SQL = f"""
SELECT code_module, code_presentation, id_student, num_late_submissions
FROM ({JOIN_LATE_COUNTS_SQL}) j
"""
