"""Scalar column expressions used by the feature jobs.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import WITHDRAWN

# Representative age of each age band; any other band, or none, counts as 35.
AGE_BAND_VALUES = {"0-35": 25, "35-55": 45, "55<=": 60}
DEFAULT_AGE = 35


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_band_value(age_band: str | Column = "age_band") -> Column:
    """25, 45 or 60 for the exact bands '0-35', '35-55' and '55<='; 35 otherwise."""
    band = _col(age_band)
    expr = F.when(band == F.lit("0-35"), F.lit(AGE_BAND_VALUES["0-35"]))
    for name in ("35-55", "55<="):
        expr = expr.when(band == F.lit(name), F.lit(AGE_BAND_VALUES[name]))
    return expr.otherwise(F.lit(DEFAULT_AGE)).cast("int")


def is_withdrawn(final_result: str | Column = "final_result") -> Column:
    """True exactly when the final result is 'Withdrawn' (null is False)."""
    return _col(final_result).eqNullSafe(F.lit(WITHDRAWN))


def dropout_label(final_result: str | Column = "final_result") -> Column:
    """1 for a withdrawal, 0 for any other result."""
    return is_withdrawn(final_result).cast("int")


def is_female(gender: str | Column = "gender") -> Column:
    """True exactly when gender is 'F'; 'f', padded values and null are not."""
    return _col(gender).eqNullSafe(F.lit("F"))


def course_id(module: str | Column = "code_module",
              presentation: str | Column = "code_presentation") -> Column:
    """Module and presentation joined by a hyphen, untrimmed."""
    return F.concat(_col(module), F.lit("-"), _col(presentation))


def course_description(module: str | Column = "code_module",
                       presentation: str | Column = "code_presentation",
                       num_students: str | Column = "num_students",
                       duration_days: str | Column = "duration_days") -> Column:
    """The one-sentence description of a course that its text vector encodes."""
    return F.format_string(
        "Course %s offered in semester %s. Enrolled %d students. Duration %d days.",
        _col(module), _col(presentation),
        _col(num_students).cast("long"), _col(duration_days).cast("long"))


def safe_ratio(numerator: str | Column, denominator: str | Column,
               default: float = 0.0) -> Column:
    """numerator / denominator as a double, or ``default`` when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(_col(numerator).cast("double"),
                                   _col(denominator).cast("double")),
                      F.lit(default))


def finite_or_zero(c: str | Column) -> Column:
    """The value, or 0 where it is null, NaN or infinite."""
    v = _col(c).cast("double")
    bad = v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(float("inf")))
    return F.when(bad, F.lit(0.0)).otherwise(v)


def md5_uniform(*parts: str | Column) -> Column:
    """A portable seeded draw in [0, 1): the first 8 hex digits of md5 over the parts, / 2^32."""
    text = F.concat_ws("|", *[_col(p).cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def md5_long(*parts: str | Column) -> Column:
    """A seeded 60-bit non-negative integer from md5 over the parts, for ordering rows."""
    text = F.concat_ws("|", *[_col(p).cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")
