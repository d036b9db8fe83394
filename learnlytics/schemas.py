"""Declared schemas and column groups of the seven learning tables."""

from __future__ import annotations

from pyspark.sql import types as T

CK = ["code_module", "code_presentation"]
EK = CK + ["id_student"]

_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "courses": _struct(("code_module", _S), ("code_presentation", _S),
                       ("module_presentation_length", _I)),
    "vle": _struct(("id_site", _L), ("code_module", _S), ("code_presentation", _S),
                   ("activity_type", _S), ("week_from", _I), ("week_to", _I)),
    "assessments": _struct(("code_module", _S), ("code_presentation", _S),
                           ("id_assessment", _L), ("assessment_type", _S),
                           ("date", _I), ("weight", _D)),
    "student_info": _struct(("code_module", _S), ("code_presentation", _S), ("id_student", _L),
                            ("gender", _S), ("region", _S), ("highest_education", _S),
                            ("imd_band", _S), ("age_band", _S), ("num_of_prev_attempts", _I),
                            ("studied_credits", _I), ("disability", _S), ("final_result", _S)),
    "student_registration": _struct(("code_module", _S), ("code_presentation", _S),
                                    ("id_student", _L), ("date_registration", _I),
                                    ("date_unregistration", _I)),
    "student_assessment": _struct(("id_assessment", _L), ("id_student", _L),
                                  ("date_submitted", _I), ("is_banked", _I), ("score", _D)),
    "student_vle": _struct(("code_module", _S), ("code_presentation", _S), ("id_student", _L),
                           ("id_site", _L), ("date", _I), ("sum_click", _I),
                           ("logged_at", T.TimestampType())),
}

TABLE_NAMES = list(SCHEMAS)

# Columns that must be present for a row to be usable, per table.
KEY_COLUMNS: dict[str, list[str]] = {
    "courses": CK,
    "vle": ["id_site"],
    "assessments": ["id_assessment"],
    "student_info": EK,
    "student_registration": EK,
    "student_vle": EK,
    "student_assessment": ["id_assessment", "id_student"],
}

STUDENT_INFO_COLUMNS = [f.name for f in SCHEMAS["student_info"].fields]

ACTIVITY_COLUMNS = ["total_clicks", "avg_clicks_per_day", "std_clicks", "first_access",
                    "last_access", "days_active", "days_since_last_access", "engagement_span",
                    "engagement_intensity"]
ASSESSMENT_COLUMNS = ["avg_score", "std_score", "min_score", "max_score",
                      "num_assessments_submitted", "last_submission_day", "num_late_submissions"]
REGISTRATION_COLUMNS = ["date_registration", "date_unregistration"]

ENROLMENT_FEATURE_COLUMNS = (STUDENT_INFO_COLUMNS + ACTIVITY_COLUMNS + ASSESSMENT_COLUMNS
                             + REGISTRATION_COLUMNS)

# Columns of the enrolment feature table that are not model inputs.
NON_FEATURE_COLUMNS = ["code_module", "code_presentation", "id_student", "final_result",
                       "date_unregistration", "last_submission_day"]

STRING_FEATURES = ["gender", "region", "highest_education", "imd_band", "age_band", "disability"]

# Model inputs, in vector order.
MODEL_FEATURES = [c for c in ENROLMENT_FEATURE_COLUMNS if c not in NON_FEATURE_COLUMNS]
NUMERIC_FEATURES = [c for c in MODEL_FEATURES if c not in STRING_FEATURES]

COURSE_MEASURES = ["duration_days", "num_students", "dropout_rate", "pct_female", "avg_age",
                   "avg_clicks", "num_resources", "num_assessments", "avg_score",
                   "avg_dropout_day"]
COURSE_FEATURE_COLUMNS = CK + COURSE_MEASURES

# The ten course measures in the order they take inside a course vector.
VECTOR_MEASURES = ["num_students", "dropout_rate", "avg_score", "avg_clicks", "duration_days",
                   "num_assessments", "num_resources", "pct_female", "avg_age",
                   "avg_dropout_day"]

TEXT_DIM = 384
VECTOR_DIM = TEXT_DIM + len(VECTOR_MEASURES)

WITHDRAWN = "Withdrawn"
