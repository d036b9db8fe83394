"""The enrolment feature table: one row per enrolment as of a cutoff day.

Both the click log and the submissions are reduced to one row per enrolment
before any join, so every join is between enrolment-grain tables on the same
key and no hot enrolment can skew it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import age_band_value, safe_ratio
from ..functions.columns import dropout_label as label_expr
from ..schemas import (ACTIVITY_COLUMNS, ASSESSMENT_COLUMNS, CK, EK, ENROLMENT_FEATURE_COLUMNS,
                       NON_FEATURE_COLUMNS, NUMERIC_FEATURES, REGISTRATION_COLUMNS,
                       STUDENT_INFO_COLUMNS)
from .activity import DEFAULT_CUTOFF, activity_features, activity_features_sql
from ..sources.tables import broadcast_bounded
from .assessment import (join_late_counts, join_late_counts_sql, late_count_column,
                         score_aggregate_columns)

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)


def join_activity(student_info: DataFrame, student_vle: DataFrame,
                  cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """Every enrolment row with its activity columns, null where it has no counted activity."""
    return student_info.select(*EK).join(activity_features(student_vle, cutoff), EK, "left")


def join_assessment_features(student_info: DataFrame, student_assessment: DataFrame,
                             assessments: DataFrame, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """Every enrolment row with its assessment columns, null where nothing due was submitted."""
    return student_info.select(*EK).join(
        join_late_counts(student_assessment, assessments, cutoff), EK, "left")


def join_registration(student_info: DataFrame, student_registration: DataFrame) -> DataFrame:
    """Every enrolment row paired with each of its registration rows (or with nulls)."""
    return student_info.select(*EK).join(
        student_registration.select(*EK, *REGISTRATION_COLUMNS), EK, "left")


def unfilled_enrolment_rows(catalog: dict[str, DataFrame],
                            cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """student_info with activity, assessment and registration columns, before filling."""
    info = catalog["student_info"].select(*STUDENT_INFO_COLUMNS)
    activity = activity_features(catalog["student_vle"], cutoff)
    scores = join_late_counts(catalog["student_assessment"], catalog["assessments"], cutoff)
    registration = catalog["student_registration"].select(*EK, *REGISTRATION_COLUMNS)
    return (info.join(activity, EK, "left")
            .join(scores, EK, "left")
            .join(registration, EK, "left")
            .select(*ENROLMENT_FEATURE_COLUMNS))


def _is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, _NUMERIC)


def fill_missing(df: DataFrame) -> DataFrame:
    """Set every null or NaN numeric value to 0; text columns keep their nulls."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            c = F.coalesce(F.nanvl(c, F.lit(None).cast(f.dataType)), F.lit(0).cast(f.dataType))
        elif _is_numeric(f.dataType):
            c = F.coalesce(c, F.lit(0).cast(f.dataType))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def replace_infinite_columns(df: DataFrame) -> DataFrame:
    """Set positive and negative infinity to 0 in floating columns."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            c = F.when(F.abs(c) == F.lit(float("inf")), F.lit(0).cast(f.dataType)).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def enrolment_features(catalog: dict[str, DataFrame], cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """The 30-column enrolment feature table at ``cutoff``, every number finite."""
    return replace_infinite_columns(fill_missing(unfilled_enrolment_rows(catalog, cutoff)))


def nonfinite_audit(unfilled: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per numeric feature: rows that are null or NaN, and rows that are infinite."""
    columns = columns or NUMERIC_FEATURES
    aggs = []
    for name in columns:
        dtype = unfilled.schema[name].dataType
        c = F.col(name)
        if isinstance(dtype, (T.FloatType, T.DoubleType)):
            missing = c.isNull() | F.isnan(c)
            infinite = F.abs(c) == F.lit(float("inf"))
        else:
            missing, infinite = c.isNull(), F.lit(False)
        aggs += [F.count_if(missing).alias(f"{name}__m"),
                 F.count_if(F.coalesce(infinite, F.lit(False))).alias(f"{name}__i")]
    rows = F.array(*[F.struct(F.lit(n).alias("column_name"),
                              F.col(f"{n}__m").cast("long").alias("missing_count"),
                              F.col(f"{n}__i").cast("long").alias("infinite_count"))
                     for n in columns])
    return unfilled.agg(*aggs).select(F.inline(rows))


def project_columns(spark: SparkSession, features: DataFrame) -> DataFrame:
    """The column list of a feature table: position, name, kind and whether it is a model input."""
    rows = [(i, f.name, "string" if isinstance(f.dataType, T.StringType) else "numeric",
             f.name not in NON_FEATURE_COLUMNS)
            for i, f in enumerate(features.schema.fields)]
    schema = "position int, column_name string, kind string, is_feature boolean"
    return spark.createDataFrame(rows, schema)


def dropout_label(features: DataFrame) -> DataFrame:
    """Each enrolment with label 1 when its final result is exactly 'Withdrawn'."""
    return features.select(*EK, "final_result", label_expr().alias("label"))


def age_band_values(student_info: DataFrame) -> DataFrame:
    """Each enrolment with its age band and the representative age of that band."""
    return student_info.select(*EK, "age_band", age_band_value().alias("age_value"))


# ---- reference SQL (DuckDB) ------------------------------------------------------------

def unfilled_enrolment_sql(cutoff: int = DEFAULT_CUTOFF) -> str:
    act = ", ".join(f"a.{c}" for c in ACTIVITY_COLUMNS)
    ass = ", ".join(f"s.{c}" for c in ASSESSMENT_COLUMNS)
    info = ", ".join(f"i.{c}" for c in STUDENT_INFO_COLUMNS)
    return f"""
SELECT {info}, {act}, {ass}, r.date_registration, r.date_unregistration
FROM student_info i
LEFT JOIN ({activity_features_sql(cutoff)}) a USING (code_module, code_presentation, id_student)
LEFT JOIN ({join_late_counts_sql(cutoff)}) s USING (code_module, code_presentation, id_student)
LEFT JOIN (SELECT code_module, code_presentation, id_student, date_registration,
                  date_unregistration FROM student_registration) r
  USING (code_module, code_presentation, id_student)
"""


def enrolment_features_sql(cutoff: int = DEFAULT_CUTOFF) -> str:
    typed = {"total_clicks": "BIGINT", "days_active": "BIGINT",
             "num_assessments_submitted": "BIGINT", "num_late_submissions": "BIGINT",
             "avg_clicks_per_day": "DOUBLE", "std_clicks": "DOUBLE",
             "engagement_intensity": "DOUBLE", "avg_score": "DOUBLE", "std_score": "DOUBLE",
             "min_score": "DOUBLE", "max_score": "DOUBLE"}
    cols = []
    for c in ENROLMENT_FEATURE_COLUMNS:
        if c in STUDENT_INFO_COLUMNS and c not in ("num_of_prev_attempts", "studied_credits"):
            cols.append(c)
        else:
            t = typed.get(c, "INTEGER")
            zero = "0.0" if t == "DOUBLE" else "0"
            cols.append(f"coalesce({c}, {zero})::{t} AS {c}")
    return f"SELECT {', '.join(cols)} FROM ({unfilled_enrolment_sql(cutoff)}) u"


ENROLMENT_FEATURES_SQL = enrolment_features_sql()
FILL_MISSING_SQL = ENROLMENT_FEATURES_SQL

JOIN_ACTIVITY_SQL = f"""
SELECT i.code_module, i.code_presentation, i.id_student, {', '.join('a.' + c for c in ACTIVITY_COLUMNS)}
FROM student_info i
LEFT JOIN ({activity_features_sql()}) a USING (code_module, code_presentation, id_student)
"""

JOIN_ASSESSMENT_FEATURES_SQL = f"""
SELECT i.code_module, i.code_presentation, i.id_student, {', '.join('s.' + c for c in ASSESSMENT_COLUMNS)}
FROM student_info i
LEFT JOIN ({join_late_counts_sql()}) s USING (code_module, code_presentation, id_student)
"""

JOIN_REGISTRATION_SQL = """
SELECT i.code_module, i.code_presentation, i.id_student, r.date_registration,
       r.date_unregistration
FROM student_info i
LEFT JOIN student_registration r USING (code_module, code_presentation, id_student)
"""

DROPOUT_LABEL_SQL = f"""
SELECT code_module, code_presentation, id_student, final_result,
       CASE WHEN final_result = 'Withdrawn' THEN 1 ELSE 0 END::INTEGER AS label
FROM ({ENROLMENT_FEATURES_SQL}) f
"""

AGE_BAND_VALUE_SQL = """
SELECT code_module, code_presentation, id_student, age_band,
       CASE age_band WHEN '0-35' THEN 25 WHEN '35-55' THEN 45 WHEN '55<=' THEN 60
            ELSE 35 END::INTEGER AS age_value
FROM student_info
"""


def _audit_sql() -> str:
    floating = {"avg_clicks_per_day", "std_clicks", "engagement_intensity", "avg_score",
                "std_score", "min_score", "max_score"}
    parts = []
    for i, c in enumerate(NUMERIC_FEATURES):
        if c in floating:
            m = f"count(*) FILTER (WHERE {c} IS NULL OR isnan({c}))"
            n = f"count(*) FILTER (WHERE isinf({c}))"
        else:
            m, n = f"count(*) FILTER (WHERE {c} IS NULL)", "0"
        parts.append(f"SELECT {i} AS o, '{c}' AS column_name, ({m})::BIGINT AS missing_count, "
                     f"({n})::BIGINT AS infinite_count FROM u")
    body = "\nUNION ALL\n".join(parts)
    return (f"WITH u AS ({unfilled_enrolment_sql()})\n"
            f"SELECT column_name, missing_count, infinite_count FROM ({body}) x ORDER BY o")


NONFINITE_AUDIT_SQL = _audit_sql()


DEFAULT_CUTOFFS = (14, 28, 56)


def _cutoffs_from(day: str, cutoffs):
    cuts = F.array(*[F.lit(int(c)) for c in sorted(set(cutoffs))])
    return F.explode(F.filter(cuts, lambda c: c >= F.col(day)))


def enrolment_features_by_cutoff(catalog: dict[str, DataFrame],
                                 cutoffs=DEFAULT_CUTOFFS) -> DataFrame:
    """The enrolment feature table at several cutoff days, from one pass over each table.

    Each click-log row and each due submission is counted for every cutoff on
    or after its day, so one scan and one aggregate per table serve all
    cutoffs. One row per cutoff and enrolment row, with ``cutoff`` in front;
    the slice of each cutoff equals :func:`enrolment_features` at that day.
    """
    key = [*EK, "cutoff"]
    vle = catalog["student_vle"].where(
        F.col("code_module").isNotNull() & F.col("code_presentation").isNotNull()
        & F.col("id_student").isNotNull() & (F.col("date") <= max(cutoffs)))
    activity = (vle.select(*EK, "date", "sum_click",
                           _cutoffs_from("date", cutoffs).alias("cutoff"))
                .groupBy(*key).agg(
                    F.coalesce(F.sum("sum_click"), F.lit(0)).cast("long").alias("total_clicks"),
                    F.avg("sum_click").alias("avg_clicks_per_day"),
                    F.stddev_samp("sum_click").alias("std_clicks"),
                    F.min("date").alias("first_access"), F.max("date").alias("last_access"),
                    F.count_distinct("date").alias("days_active"))
                .withColumns({
                    "days_since_last_access":
                        (F.col("cutoff") - F.col("last_access")).cast("int"),
                    "engagement_span":
                        (F.col("last_access") - F.col("first_access")).cast("int"),
                    "engagement_intensity": safe_ratio("total_clicks", "days_active")}))
    due = broadcast_bounded(catalog["assessments"].where(F.col("date") <= max(cutoffs))
                            .select("id_assessment", *CK, "date"))
    scores = (catalog["student_assessment"].join(due, "id_assessment")
              .select(*EK, "date", "date_submitted", "score",
                      _cutoffs_from("date", cutoffs).alias("cutoff"))
              .groupBy(*key).agg(*score_aggregate_columns(), late_count_column()))
    info = catalog["student_info"].select(*STUDENT_INFO_COLUMNS).withColumn(
        "cutoff", F.explode(F.array(*[F.lit(int(c)) for c in sorted(set(cutoffs))])))
    registration = catalog["student_registration"].select(*EK, *REGISTRATION_COLUMNS)
    joined = (info.join(activity, key, "left").join(scores, key, "left")
              .join(registration, EK, "left")
              .select(F.col("cutoff").cast("int").alias("cutoff"), *ENROLMENT_FEATURE_COLUMNS))
    return replace_infinite_columns(fill_missing(joined))


def enrolment_features_by_cutoff_sql(cutoffs=DEFAULT_CUTOFFS) -> str:
    """Reference SQL (DuckDB): the single-cutoff table once per cutoff."""
    return "\nUNION ALL\n".join(
        f"SELECT {int(c)} AS cutoff, * FROM ({enrolment_features_sql(int(c))}) f{i}"
        for i, c in enumerate(sorted(set(cutoffs))))


ENROLMENT_FEATURES_BY_CUTOFF_SQL = enrolment_features_by_cutoff_sql()
