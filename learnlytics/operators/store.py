"""The course vector store: unit vectors with dense ordinals, ids and course attributes.

A store is an immutable DataFrame. Saving writes three parts into one folder:
the vectors (Parquet), the course attributes (Snappy Parquet) and the
ordinal-to-id mapping (JSON lines); loading joins them back on the id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import course_id
from ..functions.vectors import unit_vector
from ..schemas import CK, COURSE_MEASURES
from .ordering import rank_rows

STORE_COLUMNS = ["ordinal", "course_id", "vector", *CK, *COURSE_MEASURES]
MAPPING_SCHEMA = "ordinal bigint, course_id string"


class StoreNotBuilt(ValueError):
    pass


def build_store(vectors: DataFrame, course_features: DataFrame) -> DataFrame:
    """Unit float vectors, 0-based ordinals in course_id order, ids and attributes."""
    keyed = vectors.select(course_id().alias("course_id"), *CK, "vector")
    dup = keyed.groupBy("course_id").count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"course id {dup[0][0]!r} appears more than once")
    ranked = rank_rows(keyed, ["course_id"], out="ordinal")
    attrs = course_features.select(*CK, *COURSE_MEASURES)
    return (ranked.join(attrs, CK, "left")
            .select("ordinal", "course_id", unit_vector("vector", "float").alias("vector"),
                    *CK, *COURSE_MEASURES))


class VectorStore:
    """A built (or loaded) store; ``frame`` is None until it is built."""

    def __init__(self, frame: DataFrame | None = None):
        self.frame = frame

    @staticmethod
    def build(vectors: DataFrame, course_features: DataFrame) -> "VectorStore":
        return VectorStore(build_store(vectors, course_features))

    def _require_built(self) -> DataFrame:
        if self.frame is None:
            raise StoreNotBuilt("the store has not been built")
        return self.frame

    def save(self, path: str) -> None:
        frame = self._require_built()
        frame.select("ordinal", "course_id", "vector").write.mode("overwrite") \
            .parquet(f"{path}/vectors")
        (frame.select("course_id", *CK, *COURSE_MEASURES).write.mode("overwrite")
         .option("compression", "snappy").parquet(f"{path}/metadata"))
        frame.select("ordinal", "course_id").write.mode("overwrite").json(f"{path}/id_mapping")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "VectorStore":
        vectors = spark.read.parquet(f"{path}/vectors")
        meta = spark.read.parquet(f"{path}/metadata")
        mapping = spark.read.schema(MAPPING_SCHEMA).json(f"{path}/id_mapping")
        frame = (mapping.join(vectors.drop("ordinal"), "course_id").join(meta, "course_id")
                 .select(*STORE_COLUMNS))
        return VectorStore(frame)
