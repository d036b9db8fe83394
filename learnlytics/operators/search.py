"""Cosine similarity search over stored vectors.

* One query: the query vector (one row, bounded by the vector width) becomes
  a literal; every stored row is scored by a JVM dot product and the best
  ``k`` are kept by a top-k sort (each partition keeps k, then they merge).
* Every row as a query, exact: the block k-NN operator.
* Every row as a query, approximate: an inverted-file search. k-means
  centroids (MLlib) split the vectors into lists; each query scans only the
  lists of its nearest centroids. Large lists are cut into blocks so no group
  outgrows a task.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import md5_uniform
from ..functions.vectors import dot, has_null_element, literal_vector, unit_vector
from ..session import checkpoint_dir
from .knn import DEFAULT_BLOCK_ROWS, block_topk, grouped_topk, narrow_parts


def searchable(df: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector exists and holds no null element."""
    return df.where(F.col(vector).isNotNull() & ~has_null_element(vector))


def topk_for_vector(store: DataFrame, query: list[float], k: int, id_col: str,
                    vector: str) -> DataFrame:
    """The ``k`` rows most similar to ``query``: (rank, id, score), best first, ties by id."""
    norm = math.sqrt(sum(float(x) * float(x) for x in query))
    q = [float(x) / norm if norm > 0 else 0.0 for x in query]
    # Rounding can push a unit vector's self-score just past 1, so scores are clamped.
    raw = dot(unit_vector(vector), literal_vector(q))
    scored = searchable(store, vector).select(
        F.col(id_col), F.least(F.greatest(raw, F.lit(-1.0)), F.lit(1.0)).alias("score"))
    best = scored.orderBy(F.col("score").desc(), F.col(id_col)).limit(k)
    # Numbering the k kept rows is a window over at most k rows.
    rank = F.row_number().over(Window.orderBy(F.col("score").desc(), F.col(id_col)))
    return best.select(rank.cast("int").alias("rank"), id_col, "score")


def vector_of(store: DataFrame, id_col: str, wanted, vector: str) -> list[float]:
    """The stored vector of one id; an unknown id is an error."""
    rows = store.where(F.col(id_col) == F.lit(wanted)).select(vector).limit(2).collect()
    if not rows or rows[0][0] is None:
        raise KeyError(f"unknown {id_col} {wanted!r}")
    if len(rows) > 1:
        raise ValueError(f"{id_col} {wanted!r} is not unique")
    return [float(x) for x in rows[0][0]]


def cosine_topk(store: DataFrame, query_id=None, k: int = 5, id_col: str = "vec_id",
                vector: str = "embedding") -> DataFrame:
    """Top ``k`` stored vectors for the stored query ``query_id`` (default: the smallest id)."""
    if query_id is None:
        first = store.agg(F.min(id_col)).first()[0]
        if first is None:
            raise ValueError("the store is empty")
        query_id = first
    return topk_for_vector(store, vector_of(store, id_col, query_id, vector), k, id_col, vector)


def all_pairs_topk(store: DataFrame, k: int = 5, id_col: str = "vec_id",
                   vector: str = "embedding", block_rows: int | None = None) -> DataFrame:
    """For every stored vector, its exact top ``k`` (itself included)."""
    rows = searchable(store, vector).select(F.col(id_col).alias("id"),
                                            F.col(vector).alias("vector"))
    hits = block_topk(rows, rows, k, metric="cosine", block_rows=block_rows)
    return hits.select(F.col("query_id"), "rank", F.col("cand_id").alias(id_col), "score")


def _nearest_lists(centroids: np.ndarray, probes: int):
    """Per row, the ``probes`` centroids nearest by Euclidean distance, nearest first."""
    c2 = np.einsum("ij,ij->i", centroids, centroids)

    def assign(batches):
        for pdf in narrow_parts(batches, len(centroids)):
            dist = c2[None, :] - 2.0 * (np.vstack(pdf["vector"]) @ centroids.T)
            order = np.argsort(dist, axis=1, kind="stable")[:, :probes].astype(np.int32)
            yield pdf.assign(lists=list(order))[["id", "vector", "lists"]]
    return assign


_LISTS_SCHEMA = T.StructType([T.StructField("id", T.LongType()),
                              T.StructField("vector", T.ArrayType(T.DoubleType())),
                              T.StructField("lists", T.ArrayType(T.IntegerType()))])


def _calibrate_probes(rows: DataFrame, centres: np.ndarray, k: int, metric: str,
                      exclude_self: bool, target: float, sample_rows: int, n: int,
                      seed: int) -> int:
    """Smallest number of probed lists whose recall on a sample of queries reaches ``target``.

    A true neighbour is found exactly when its list is probed, so the recall of
    ``p`` probes is the share of the sample's exact neighbours whose list is
    among the query's ``p`` nearest lists.
    """
    lists = centres.shape[0]
    fraction = min(1.0, sample_rows / max(n, 1))
    sample = rows.where(md5_uniform(F.lit(seed), F.lit("probe-sample"), F.col("id"))
                        < F.lit(fraction))
    exact = block_topk(sample, rows, k, metric=metric, exclude_self=exclude_self)
    home = rows.mapInPandas(_nearest_lists(centres, 1), _LISTS_SCHEMA).select(
        F.col("id").alias("cand_id"), F.col("lists")[0].alias("list"))
    order = (sample.mapInPandas(_nearest_lists(centres, lists), _LISTS_SCHEMA)
             .select(F.col("id").alias("query_id"), F.posexplode("lists")
                     .alias("list_rank", "list")))
    ranks = (exact.join(home, "cand_id").join(order, ["query_id", "list"])
             .select("list_rank").collect())
    if not ranks:
        return lists
    r = np.array([row[0] for row in ranks])
    for p in range(1, lists + 1):
        if float(np.mean(r < p)) >= target:
            return p
    return lists


def ivf_self_topk(rows: DataFrame, k: int, metric: str = "cosine", exclude_self: bool = False,
                  lists: int | None = None, probes: int | None = None,
                  target_recall: float = 0.95, sample_rows: int = 256,
                  block_rows: int = DEFAULT_BLOCK_ROWS, seed: int = 42) -> DataFrame:
    """Approximate top ``k`` of every row among all rows: (query_id, rank, cand_id, score).

    ``rows`` has ``id`` and ``vector``. k-means centroids (trained on a seeded
    sample of about 64 vectors per list) split the rows into lists; each query
    scans only its ``probes`` nearest lists, with exact scores. ``lists``
    defaults to about sqrt(n), so lists stay small as the rows grow. Unless ``probes`` is
    given, it is calibrated on an exact search of about ``sample_rows`` seeded
    queries to reach ``target_recall``. A query whose probed lists hold too
    few rows is searched exactly, so every query gets min(k, candidates) rows.
    """
    rows = rows.select(F.col("id").cast("long").alias("id"),
                       F.col("vector").cast("array<double>").alias("vector"))
    n = rows.count()
    lists = lists or max(1, round(math.sqrt(n)))
    fraction = min(1.0, 64.0 * lists / max(n, 1))
    training = rows if fraction >= 1.0 else rows.where(
        md5_uniform(F.lit(seed), F.lit("centre-sample"), F.col("id")) < F.lit(fraction))
    km = KMeans(k=lists, seed=seed, maxIter=20, featuresCol="_v", predictionCol="list")
    model = km.fit(training.select(array_to_vector("vector").alias("_v")))
    centres = np.array([c for c in model.clusterCenters()], dtype=np.float64)
    lists = centres.shape[0]
    if probes is None:
        probes = _calibrate_probes(rows, centres, k, metric, exclude_self, target_recall,
                                   sample_rows, n, seed)
    probes = max(1, min(lists, probes))
    placed = rows.mapInPandas(_nearest_lists(centres, probes), _LISTS_SCHEMA)
    # Candidates live in their nearest list; big lists are cut into blocks.
    cands = placed.select("id", "vector", F.col("lists")[0].alias("list"))
    # One row per list, about sqrt(n), so these tables are small.
    probing = placed.select("id", "vector", F.explode("lists").alias("list"))
    sizes = {r["list"]: r["n"] for r in cands.groupBy("list").agg(F.count(F.lit(1)).alias("n")).collect()}
    asked = {r["list"]: r["n"] for r in probing.groupBy("list").agg(F.count(F.lit(1)).alias("n")).collect()}
    blocks = F.broadcast(rows.sparkSession.createDataFrame(
        [(int(x), max(1, math.ceil(size / block_rows)), max(1, math.ceil(asked.get(x, 0) / block_rows)))
         for x, size in sizes.items()], "list int, blocks long, query_blocks long"))

    def own(count: str):
        return F.pmod(F.xxhash64("id"), F.col(count))

    def every(count: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    # Both sides are cut, so a group is bounded however many queries probe a list.
    cands = (cands.join(blocks, "list").withColumn("block", own("blocks"))
             .withColumn("query_block", every("query_blocks")).drop("blocks", "query_blocks"))
    queries = (probing.join(blocks, "list").withColumn("query_block", own("query_blocks"))
               .withColumn("block", every("blocks")).drop("blocks", "query_blocks"))
    checkpoint_dir(rows.sparkSession)
    hits = grouped_topk(queries, cands, ["list", "block", "query_block"], k, metric, exclude_self).checkpoint()
    # A query whose probed lists hold fewer than k rows is searched exactly.
    want = min(k, n - 1 if exclude_self else n)
    full = (hits.groupBy("query_id").agg(F.count(F.lit(1)).alias("found"))
            .where(F.col("found") >= F.lit(want)).select(F.col("query_id").alias("id")))
    missing = rows.join(full, "id", "left_anti")
    n_missing = missing.count()
    if n_missing:
        exact = block_topk(missing, rows, k, metric, exclude_self, block_rows,
                           sizes=(n_missing, n))
        hits = hits.join(missing.select(F.col("id").alias("query_id")), "query_id",
                         "left_anti").unionByName(exact)
    return hits


def approx_all_pairs_topk(store: DataFrame, k: int = 5, id_col: str = "vec_id",
                          vector: str = "embedding", **kwargs) -> DataFrame:
    """For every stored vector, ``k`` highly similar ones by an inverted-file search.

    Scores are exact cosines of the returned pairs; only the candidate set is
    approximate (see :func:`ivf_self_topk` for the parameters).
    """
    unit = searchable(store, vector).select(F.col(id_col).alias("id"),
                                            unit_vector(vector).alias("vector"))
    return ivf_self_topk(unit, k, "cosine", **kwargs).select("query_id", "rank", F.col("cand_id").alias(id_col), "score")


def recall_at_k(approx: DataFrame, exact: DataFrame, id_col: str) -> float:
    """Mean share of each query's exact neighbours found by the approximate search."""
    a = approx.select("query_id", F.col(id_col).alias("n"))
    e = exact.select("query_id", F.col(id_col).alias("n"))
    found = e.join(a, ["query_id", "n"], "left_semi").groupBy("query_id").count()
    per_query = (e.groupBy("query_id").agg(F.count(F.lit(1)).alias("total"))
                 .join(found, "query_id", "left")
                 .select((F.coalesce("count", F.lit(0)) / F.col("total")).alias("r")))
    return float(per_query.agg(F.avg("r")).first()[0])



def topk_sql(vectors_sql: str, id_col: str, k: int, query_filter: str = "") -> str:
    """Reference SQL (DuckDB): top ``k`` by cosine of unit vectors, ties by id.

    ``vectors_sql`` yields (``id_col``, v DOUBLE[]); ``query_filter`` limits the queries.
    """
    return f"""
WITH u AS (SELECT {id_col} AS id, v,
                  sqrt(list_sum(list_transform(v, lambda x: x * x))) AS nrm FROM ({vectors_sql}) s),
n AS (SELECT id, CASE WHEN nrm > 0 THEN list_transform(v, lambda x: x / nrm)
                      ELSE list_transform(v, lambda x: 0.0) END AS w FROM u),
q AS (SELECT * FROM n {query_filter}),
p AS (SELECT q.id AS query_id, n.id AS cand, list_inner_product(q.w, n.w) AS score
      FROM q CROSS JOIN n),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, cand) AS rank
      FROM p)
SELECT query_id, CAST(rank AS INTEGER) AS rank, cand AS {id_col}, score FROM r WHERE rank <= {k}
"""


_EMBEDDING_VECTORS = """
SELECT vec_id, CAST(embedding AS DOUBLE[]) AS v FROM embeddings
WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL)) = 0
"""

ALL_PAIRS_VECTOR_TOPK_SQL = topk_sql(_EMBEDDING_VECTORS, "vec_id", 5)
COSINE_TOPK_SQL = (
    "SELECT rank, vec_id, score FROM ("
    + topk_sql(_EMBEDDING_VECTORS, "vec_id", 5,
               "WHERE id = (SELECT min(vec_id) FROM embeddings)") + ") t")
