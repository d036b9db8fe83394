"""Exact k-nearest neighbours by blocks.

Queries and candidates are cut into hash blocks of bounded size. Every pair
of a query block and a candidate block is one group of a co-grouped
``applyInPandas``: NumPy scores the block pair by matrix products, some queries
at a time, and keeps only the best ``k`` candidates per query, so no task ever
emits all pairs. A final window per query merges the per-block lists. The work
is quadratic, as exact search must be, but it is spread over (query blocks x
candidate blocks) tasks and every task's memory is bounded by the block size.
Each row is sent once per block of the other side, so blocks grow with the rows
up to a limit: until then, what is shuffled grows no faster than the rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_ROWS = 2048
_BLOCKS = 16
_MOST_BLOCK_ROWS = 32_768
_MARGIN = 8
_MOST_CELLS = 1 << 20


def narrow_parts(batches: Iterable[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    """Cut frames so that a table with ``width`` numbers for each row of a part takes about 8 MB at most."""
    step = max(1, _MOST_CELLS // max(width, 1))
    for rows in batches:
        for start in range(0, len(rows), step):
            yield rows.iloc[start:start + step]


def _unit_rows(m: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", m, m))
    out = np.zeros_like(m)
    nz = norms > 0
    out[nz] = m[nz] / norms[nz, None]
    return out


def _stack(values: pd.Series, width: int | None = None) -> np.ndarray:
    if len(values) == 0:
        return np.zeros((0, width or 0))
    return np.vstack([np.asarray(v, dtype=np.float64) for v in values])


def _block_kernel(k: int, metric: str, exclude_self: bool):
    def kernel(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query_id": pd.Series([], dtype="int64"),
                              "cand_id": pd.Series([], dtype="int64"),
                              "score": pd.Series([], dtype="float64")})
        if q.empty or c.empty:
            return empty
        qv, cv = _stack(q["vector"]), _stack(c["vector"])
        qid = q["id"].to_numpy(np.int64)
        cid = c["id"].to_numpy(np.int64)
        if metric == "cosine":
            qv, cv = _unit_rows(qv), _unit_rows(cv)
        else:
            square = np.einsum("ij,ij->i", cv, cv)
        keep = min(len(cv), k + _MARGIN)
        step = max(1, _MOST_CELLS // len(cv))
        out_q, out_c, out_s = [], [], []
        for i in range(len(qv)):
            if i % step == 0:
                part = qv[i:i + step]
                score = part @ cv.T
                if metric == "cosine":
                    # Rounding can push a unit vector's self-score just past 1.
                    np.clip(score, -1.0, 1.0, out=score)
                else:
                    # Squared distance by expansion to pick candidates; exact below.
                    score = 2.0 * score - np.einsum("ij,ij->i", part, part)[:, None] - square
                if exclude_self:
                    score[qid[i:i + step, None] == cid] = -np.inf
            row = score[i % step]
            if keep < len(row):
                cut = np.partition(row, len(row) - keep)[len(row) - keep]
                idx = np.nonzero(row >= cut)[0]
            else:
                idx = np.arange(len(row))
            idx = idx[np.isfinite(row[idx])]
            if metric == "cosine":
                s = row[idx]
            else:
                diff = cv[idx] - qv[i]
                s = -np.sqrt(np.einsum("ij,ij->i", diff, diff))
            order = np.lexsort((cid[idx], -s))[:k]
            out_q.append(np.full(len(order), qid[i], dtype=np.int64))
            out_c.append(cid[idx][order])
            out_s.append(s[order])
        if not out_q:
            return empty
        return pd.DataFrame({"query_id": np.concatenate(out_q), "cand_id": np.concatenate(out_c),
                             "score": np.concatenate(out_s)})
    return kernel


def _block_count(rows: int, block_rows: int | None) -> int:
    """Blocks for so many rows: at most 16, unless these would outgrow a task."""
    if block_rows is None:
        block_rows = min(_MOST_BLOCK_ROWS, max(DEFAULT_BLOCK_ROWS, math.ceil(rows / _BLOCKS)))
    return max(1, math.ceil(rows / block_rows))


def block_topk(queries: DataFrame, candidates: DataFrame, k: int, metric: str = "cosine",
               exclude_self: bool = False, block_rows: int | None = None,
               sizes: tuple[int, int] | None = None) -> DataFrame:
    """Best ``k`` candidates per query: rows (query_id, rank, cand_id, score).

    Both inputs have columns ``id`` (bigint, unique) and ``vector`` (array of
    numbers). ``metric`` 'cosine' scores by the inner product of unit vectors
    (a zero vector scores 0) and ranks high first; 'euclidean' ranks by
    distance, near first, and reports the distance. Ties go to the smaller id.
    ``block_rows`` sets the rows of a block; by default it follows from the rows.
    ``sizes`` (queries, candidates) saves two counts when the caller knows them.
    """
    if metric not in ("cosine", "euclidean"):
        raise ValueError(f"unknown metric {metric!r}")
    nq, nc = sizes if sizes else (queries.count(), candidates.count())
    bq, bc = _block_count(nq, block_rows), _block_count(nc, block_rows)
    q = (queries.select(F.col("id").cast("long").alias("id"),
                        F.col("vector").cast("array<double>").alias("vector"))
         .withColumn("qb", F.pmod(F.xxhash64("id"), F.lit(bq)))
         .withColumn("cb", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(bc - 1)))))
    c = (candidates.select(F.col("id").cast("long").alias("id"),
                           F.col("vector").cast("array<double>").alias("vector"))
         .withColumn("cb", F.pmod(F.xxhash64("id"), F.lit(bc)))
         .withColumn("qb", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(bq - 1)))))
    return grouped_topk(q, c, ["qb", "cb"], k, metric, exclude_self)


def grouped_topk(queries: DataFrame, candidates: DataFrame, group_cols: list[str], k: int,
                 metric: str = "cosine", exclude_self: bool = False) -> DataFrame:
    """Best ``k`` per query, scoring each query only against candidates of the same groups.

    Inputs carry ``id``, ``vector`` and ``group_cols``; a query may sit in several
    groups, a candidate in one group per query. Each group is one NumPy block
    product that keeps ``k`` per query; a window per query merges the groups.
    """
    schema = "query_id long, cand_id long, score double"
    # Fresh aliases keep the two sides distinct when they come from one DataFrame.
    cols = ["id", "vector", *group_cols]
    queries = queries.select(*[F.col(c).alias(c) for c in cols])
    candidates = candidates.select(*[F.col(c).alias(c) for c in cols])
    partial = (queries.groupBy(*group_cols).cogroup(candidates.groupBy(*group_cols))
               .applyInPandas(_block_kernel(k, metric, exclude_self), schema))
    rank = F.row_number().over(Window.partitionBy("query_id")
                               .orderBy(F.col("score").desc(), F.col("cand_id")))
    merged = partial.withColumn("rank", rank).where(F.col("rank") <= k)
    score = F.col("score") if metric == "cosine" else -F.col("score")
    return merged.select("query_id", F.col("rank").cast("int").alias("rank"), "cand_id",
                         score.alias("score"))
