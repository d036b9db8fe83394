"""Feature scaling: standard scaling of the model matrix and min-max scaling of course measures.

Statistics are one aggregate pass; applying them is plain column arithmetic
with the fitted numbers as literals, so scoring stays in generated code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import CK, VECTOR_MEASURES


@dataclass(frozen=True)
class StandardScaler:
    """Fitted per-position mean and population deviation."""
    names: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]

    def scaled(self, column: str = "features") -> Column:
        """(x - mean) / std per position, 0 where std is 0."""
        items = []
        for i, (m, s) in enumerate(zip(self.means, self.stds)):
            x = F.col(column)[i]
            items.append(F.lit(0.0) if not s else (x - F.lit(m)) / F.lit(s))
        return F.array(*items)

    def transform(self, df: DataFrame, column: str = "features") -> DataFrame:
        return df.withColumn(column, self.scaled(column))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(n, i, m, s) for i, (n, m, s) in enumerate(zip(self.names, self.means, self.stds))]
        return spark.createDataFrame(rows, "feature string, position int, mean double, std double")


def identity_scaler(names: list[str]) -> StandardScaler:
    """A scaler that leaves the features as they are."""
    return StandardScaler(tuple(names), (0.0,) * len(names), (1.0,) * len(names))


def fit_standard_scaler(matrix: DataFrame, names: list[str],
                        column: str = "features") -> StandardScaler:
    """Mean and population deviation of each position.

    The vectors are exploded by position and aggregated per position: one
    narrow aggregate with a map-side partial per position.
    """
    stats = (matrix.select(F.posexplode(column).alias("pos", "x"))
             .groupBy("pos").agg(F.avg("x").alias("m"), F.stddev_pop("x").alias("s"))
             .collect())
    by_pos = {r["pos"]: r for r in stats}
    means = tuple(float(by_pos[i]["m"] or 0.0) if i in by_pos else 0.0
                  for i in range(len(names)))
    stds = tuple(float(by_pos[i]["s"] or 0.0) if i in by_pos else 0.0
                 for i in range(len(names)))
    return StandardScaler(tuple(names), means, stds)


def minmax_scale(course_features: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Each course with its measures scaled to [0, 1] across courses, in vector order.

    (x - min) / (max - min), 0 where max equals min or x is null. Refitted on
    every call; the minima and maxima are one aggregate row, applied as literals.
    """
    measures = measures or VECTOR_MEASURES
    row = course_features.agg(*[F.min(F.col(m).cast("double")).alias(f"lo_{m}")
                                for m in measures],
                              *[F.max(F.col(m).cast("double")).alias(f"hi_{m}")
                                for m in measures]).first()

    def scaled(m: str) -> Column:
        lo, hi = row[f"lo_{m}"], row[f"hi_{m}"]
        if lo is None or hi is None or hi == lo:
            return F.lit(0.0)
        x = F.col(m).cast("double")
        return F.coalesce((x - F.lit(lo)) / F.lit(hi - lo), F.lit(0.0))

    return course_features.select(*CK, F.array(*[scaled(m) for m in measures]).alias("numeric"))


def minmax_scale_sql(features_sql: str, measures: list[str] | None = None) -> str:
    """Reference SQL (DuckDB) for :func:`minmax_scale` over a course feature query."""
    measures = measures or VECTOR_MEASURES
    bounds = ", ".join(f"min(CAST({m} AS DOUBLE)) AS lo_{m}, max(CAST({m} AS DOUBLE)) AS hi_{m}"
                       for m in measures)
    items = ", ".join(
        f"CASE WHEN b.lo_{m} IS NULL OR b.hi_{m} = b.lo_{m} OR f.{m} IS NULL THEN 0.0 "
        f"ELSE (CAST(f.{m} AS DOUBLE) - b.lo_{m}) / (b.hi_{m} - b.lo_{m}) END"
        for m in measures)
    return f"""
WITH f AS ({features_sql}), b AS (SELECT {bounds} FROM f)
SELECT f.code_module, f.code_presentation, CAST([{items}] AS DOUBLE[]) AS numeric
FROM f CROSS JOIN b
"""
