"""How far the model's features have shifted since earlier presentations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import MODEL_FEATURES, NUMERIC_FEATURES, STRING_FEATURES
from ..session import checkpoint_dir
from ..sources.tables import broadcast_bounded
from .ordering import prefix_sum


def _value_counts(marked: DataFrame, features: list[str], kind: str) -> DataFrame:
    """Rows and sums of each feature value in both groups."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast(kind).alias("raw")) for f in features])
    rows = marked.select("latest", F.explode(pairs).alias("p")).select("latest", "p.*")
    value = F.round("raw", 6) if kind == "double" else F.col("raw")
    number = F.col("raw") if kind == "double" else F.lit(None).cast("double")
    return rows.groupBy("feature", value.alias("value")).agg(
        F.count_if(~F.col("latest")).alias("earlier"), F.count_if("latest").alias("latest"),
        F.sum(F.when(~F.col("latest"), number)).alias("earlier_sum"),
        F.sum(F.when(F.col("latest"), number)).alias("latest_sum"))


def feature_drift(features: DataFrame) -> DataFrame:
    """Distance between the latest presentation of each module and all earlier ones, per model feature.

    ``drift`` lies between 0 (equal distributions) and 1. For a number it is the
    greatest difference between both groups' shares of rows at or below a value
    (the Kolmogorov-Smirnov distance, values rounded to 6 decimals); for a text,
    half the sum of the differences between the shares of each value (the total
    variation distance; null is a value). It is null if a group has no rows.

    Rows are first counted per feature and value. Shares are compared as whole
    numbers, ``count * size of the other group``, so equal distributions give
    exactly 0.
    """
    checkpoint_dir(features.sparkSession)
    newest = broadcast_bounded(features.groupBy("code_module").agg(F.max("code_presentation").alias("newest")))
    marked = (features.join(newest, "code_module", "left")
              .withColumn("latest", F.coalesce(F.col("code_presentation") == F.col("newest"), F.lit(False))))
    size = marked.agg(F.count_if(~F.col("latest")).alias("earlier"), F.count_if("latest").alias("latest")).first()
    lead = F.col("latest") * F.lit(size["earlier"]) - F.col("earlier") * F.lit(size["latest"])
    whole = F.lit(float(size["earlier"]) * size["latest"])

    numbers = _value_counts(marked, NUMERIC_FEATURES, "double").withColumn("lead", lead).checkpoint()
    ahead = prefix_sum(numbers, ["value"], ["feature"], "lead", "before")
    means = [F.try_divide(F.sum(f"{g}_sum"), F.lit(size[g])).alias(f"{g}_mean") for g in ("earlier", "latest")]
    parts = [ahead.groupBy("feature").agg(F.max(F.abs(F.col("before") + F.col("lead"))).alias("apart"), *means),
             _value_counts(marked, STRING_FEATURES, "string").groupBy("feature")
             .agg((F.sum(F.abs(lead)) / 2).alias("apart"), *means)]
    found = reduce(DataFrame.unionByName, [p.withColumn("apart", F.col("apart").cast("double")) for p in parts])
    names = features.sparkSession.createDataFrame([(f,) for f in MODEL_FEATURES], "feature string")
    return (names.join(found, "feature", "left")
            .select("feature", F.try_divide("apart", whole).alias("drift"), "earlier_mean", "latest_mean"))
