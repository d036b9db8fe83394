"""Column expressions (scalar and array) shared by the operators."""

from .columns import (AGE_BAND_VALUES, age_band_value, course_description, course_id,
                      dropout_label, finite_or_zero, is_female, is_withdrawn, md5_long,
                      md5_uniform, safe_ratio)

__all__ = ["AGE_BAND_VALUES", "age_band_value", "course_description", "course_id",
           "dropout_label", "finite_or_zero", "is_female", "is_withdrawn", "md5_long",
           "md5_uniform", "safe_ratio"]
