"""A saved index for exact cosine search that reads only the lists it needs.

Unit vectors are grouped into lists around k-means centres, and each list is a
partition folder. A small table keeps the centre of every list and how far its
vectors lie from it. As on the unit sphere similarity falls with distance, the
triangle inequality tells the best similarity that a list can hold, and a search
skips every list that cannot reach the hits it has.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import md5_uniform
from ..functions.vectors import unit_vector
from .search import searchable, topk_for_vector

_ZERO_LIST = -1
_SAMPLED_PER_LIST = 64


def _nearest_centre(centres: np.ndarray):
    def place(batches):
        for rows in batches:
            if len(rows):
                vectors = np.vstack(rows["vector"]).astype(np.float64)
                square = np.maximum((vectors ** 2).sum(axis=1)[:, None] + (centres ** 2).sum(axis=1)
                                    - 2 * vectors @ centres.T, 0)
                # A zero vector is similar to nothing and has a list of its own.
                found = np.where(vectors.any(axis=1), square.argmin(axis=1), _ZERO_LIST)
                yield rows.assign(list=found.astype(np.int32), apart=np.sqrt(square.min(axis=1)))
    return place


@dataclass
class VectorIndex:
    """``lists`` has ``list, n, radius, centre`` of every list; ``path`` holds the vectors, a folder per list."""

    spark: SparkSession
    path: str
    id_col: str
    lists: list

    @staticmethod
    def build(store: DataFrame, path: str, id_col: str = "vec_id", vector: str = "embedding",
              lists: int | None = None, seed: int = 42) -> VectorIndex:
        """Index all rows of ``store`` with a complete vector and save the index in the new folder ``path``.

        There are about as many lists as the square root of the rows. Their
        centres come from a seeded sample of about 64 rows each, so the sample
        and the table of lists grow with the square root too.
        """
        spark, kind = store.sparkSession, store.schema[id_col].dataType.simpleString()
        unit = searchable(store, vector).select(F.col(id_col).alias("id"), unit_vector(vector).alias("vector"))
        total = unit.count()
        lists = lists or max(1, round(math.sqrt(total)))
        share = min(1.0, _SAMPLED_PER_LIST * lists / max(total, 1))
        sample = unit.where(md5_uniform(F.lit(seed), F.lit("centres"), F.col("id")) < F.lit(share))
        centres = np.zeros((1, 1))
        if total:
            fitted = KMeans(k=lists, seed=seed, maxIter=10, featuresCol="v").fit(sample.select(array_to_vector("vector").alias("v")))
            centres = np.array(fitted.clusterCenters(), np.float64)
        placed = unit.mapInPandas(_nearest_centre(centres), f"id {kind}, vector array<double>, list int, apart double")
        placed.repartition("list").write.partitionBy("list").parquet(f"{path}/vectors")
        sizes = (spark.read.schema("apart double, list int").parquet(f"{path}/vectors").groupBy("list")
                 .agg(F.count(F.lit(1)).alias("n"), F.max("apart").alias("radius")).collect())
        rows = [(r["list"], r["n"], r["radius"], centres[r["list"]].tolist() if r["list"] >= 0 else []) for r in sizes]
        (spark.createDataFrame(rows, "list int, n long, radius double, centre array<double>").coalesce(1)
         .write.parquet(f"{path}/lists"))
        return VectorIndex.load(spark, path, id_col)

    @staticmethod
    def load(spark: SparkSession, path: str, id_col: str = "vec_id") -> VectorIndex:
        return VectorIndex(spark, path, id_col, spark.read.parquet(f"{path}/lists").collect())

    def rows_of(self, lists: list[int]) -> DataFrame:
        """The vectors of some lists; no other folder is read."""
        held = self.spark.read.parquet(f"{self.path}/vectors")
        return held.where(F.col("list").isin(lists)).select(F.col("id").alias(self.id_col), "vector")

    def best_scores(self, query: list[float]) -> dict[int, float]:
        """The highest cosine similarity to ``query`` that each list can hold."""
        q = np.asarray(query, np.float64)
        if not q.any():
            return {r["list"]: 0.0 for r in self.lists}
        q = q / np.linalg.norm(q)
        gap = {r["list"]: max(0.0, float(np.linalg.norm(q - np.array(r["centre"]))) - r["radius"])
               for r in self.lists if r["list"] != _ZERO_LIST}
        best = {name: 1 - min(x, 2.0) ** 2 / 2 for name, x in gap.items()}
        return best | {r["list"]: 0.0 for r in self.lists if r["list"] == _ZERO_LIST}

    def lists_to_read(self, query: list[float], k: int) -> list[int]:
        """All lists that can hold one of the ``k`` nearest vectors, found by searching the most promising ones first."""
        best, sizes = self.best_scores(query), {r["list"]: r["n"] for r in self.lists}
        order = sorted(best, key=lambda x: (-best[x], x))
        first, held = [], 0
        while held < k and len(first) < len(order):
            held += sizes[order[len(first)]]
            first.append(order[len(first)])
        if len(first) == len(order):
            return first
        least = topk_for_vector(self.rows_of(first), query, k, self.id_col, "vector").agg(F.min("score")).first()[0]
        # A list at the very bound can hold a tie with a smaller id.
        return [name for name in order if name in first or best[name] >= least - 1e-9]

    def search(self, query: list[float], k: int = 5) -> DataFrame:
        """The ``k`` rows most similar to ``query``: ``rank, id, score``, as an exact search of all rows gives them."""
        return topk_for_vector(self.rows_of(self.lists_to_read(query, k)), query, k, self.id_col, "vector")
