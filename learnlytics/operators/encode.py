"""Category codes and the model feature matrix.

A text feature's code is its 0-based rank among the sorted distinct values of
its column, null first. The dictionary is a small DataFrame (column, value,
code) computed with distributed ranking, saved with the model, and applied by
joins that are broadcast only once their size is checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import dropout_label
from ..schemas import EK, MODEL_FEATURES, STRING_FEATURES
from .enrolment import enrolment_features_sql
from .ordering import rank_rows

BROADCAST_DICTIONARY_ROWS = 2_000_000


def ordinal_encode(features: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (column, distinct value, including null) with the value's code."""
    columns = columns or STRING_FEATURES
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(c).cast("string").alias("value"))
                      for c in columns])
    distinct = features.select(F.inline(pairs)).distinct()
    ranked = rank_rows(distinct, ["value"], ["column_name"], out="code")
    return ranked.select("column_name", "value", F.col("code").cast("int").alias("code"))


def apply_codes(df: DataFrame, codes: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace each text column by its code; a value missing from ``codes`` gets one extra code.

    The extra code is the number of known values of that column, so it sorts
    after every known value.
    """
    columns = columns or STRING_FEATURES
    sizes = {r["column_name"]: r["n"] for r in
             codes.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    out = df
    for c in columns:
        lookup = codes.where(F.col("column_name") == F.lit(c)).select(
            F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_code_{c}"))
        if sizes.get(c, 0) <= BROADCAST_DICTIONARY_ROWS:
            lookup = F.broadcast(lookup)
        out = (out.join(lookup, out[c].cast("string").eqNullSafe(lookup[f"_v_{c}"]), "left")
               .withColumn(c, F.coalesce(F.col(f"_code_{c}"), F.lit(sizes.get(c, 0))).cast("int"))
               .drop(f"_v_{c}", f"_code_{c}"))
    return out


def feature_matrix(features: DataFrame, codes: DataFrame,
                   feature_columns: list[str] | None = None, label: Column | None = None,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Enrolment key, 0/1 label (of withdrawal by default) and the 24 model inputs as one array of doubles.

    ``keep`` names further columns to keep behind them.
    """
    feature_columns = feature_columns or MODEL_FEATURES
    coded = apply_codes(features, codes)
    return coded.select(*EK, (dropout_label() if label is None else label).alias("label"),
                        F.array(*[F.col(c).cast("double") for c in feature_columns])
                        .alias("features"), *keep)


def replace_infinite(matrix: DataFrame, column: str = "features") -> DataFrame:
    """Replace NaN and infinite vector elements by 0."""
    def clean(x):
        return F.when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(0.0)).otherwise(x)
    return matrix.withColumn(column, F.transform(F.col(column), clean))


def ordinal_encode_sql() -> str:
    """Reference SQL (DuckDB) for :func:`ordinal_encode` over the day-28 feature table."""
    union = "\nUNION\n".join(f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM f"
                             for c in STRING_FEATURES)
    return f"""
WITH f AS ({enrolment_features_sql()}), v AS ({union})
SELECT column_name, value,
       (row_number() OVER (PARTITION BY column_name ORDER BY value ASC NULLS FIRST) - 1)::INTEGER
         AS code
FROM v
"""


def feature_matrix_sql() -> str:
    """Reference SQL (DuckDB) for :func:`feature_matrix` with codes from the same table."""
    joins, cols = [], []
    for c in MODEL_FEATURES:
        if c in STRING_FEATURES:
            joins.append(f"LEFT JOIN codes k_{c} ON k_{c}.column_name = '{c}' "
                         f"AND k_{c}.value IS NOT DISTINCT FROM f.{c}")
            cols.append(f"CAST(k_{c}.code AS DOUBLE)")
        else:
            cols.append(f"CAST(f.{c} AS DOUBLE)")
    return f"""
WITH f AS ({enrolment_features_sql()}), codes AS ({ordinal_encode_sql()})
SELECT f.code_module, f.code_presentation, f.id_student,
       CASE WHEN f.final_result = 'Withdrawn' THEN 1 ELSE 0 END::INTEGER AS label,
       [{', '.join(cols)}] AS features
FROM f
{chr(10).join(joins)}
"""


ORDINAL_ENCODE_SQL = ordinal_encode_sql()
FEATURE_MATRIX_SQL = feature_matrix_sql()
REPLACE_INFINITE_SQL = FEATURE_MATRIX_SQL
