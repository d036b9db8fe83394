"""Exact nearest other rows of every row, with cells ruled out by the triangle inequality.

Some rows serve as pivots, and every row belongs to the cell of its nearest
pivot. A search in its own cell bounds how far a row's neighbours can be. A
cell whose distance range from its pivot, or whose side of the border between
two pivots, lies beyond that bound holds none of them and is never compared.
Equal rows are searched once, so a large group of copies is no hot spot.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .knn import DEFAULT_BLOCK_ROWS, block_topk, grouped_topk, narrow_parts

_MOST_PIVOTS = 20_000
_PLACED = "id long, vector array<double>, cell int, own double"


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    square = (rows ** 2).sum(axis=1)[:, None] + (pivots ** 2).sum(axis=1) - 2.0 * rows @ pivots.T
    return np.sqrt(np.maximum(square, 0.0))


def choose_pivots(rows: DataFrame, total: int, seed: int) -> np.ndarray:
    """About four times the square root of ``total`` different rows, at most 20,000, chosen by hash of the id."""
    wanted = min(_MOST_PIVOTS, math.ceil(4 * math.sqrt(total)))
    found = rows.orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(wanted).select("vector").collect()
    return np.unique(np.array([r["vector"] for r in found], np.float64), axis=0)


def place_rows(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``rows`` with ``cell``, the number of the nearest pivot, and ``own``, the distance to it."""
    def place(batches):
        for rows in narrow_parts(batches, len(pivots)):
            far = _distances(np.vstack(rows["vector"]), pivots)
            yield rows.assign(cell=far.argmin(axis=1).astype(np.int32), own=far.min(axis=1))

    return rows.select("id", "vector").mapInPandas(place, _PLACED)


def cells_to_search(bounded: DataFrame, cells: pd.DataFrame, pivots: np.ndarray, k: int) -> DataFrame:
    """The other cells that may hold one of the ``k`` nearest: ``id, vector, cell``, a row for each.

    ``bounded`` is placed rows with ``bound``, a distance within which ``k``
    other rows are known; the pivots, which are rows too, may lower it.
    ``cells`` has each cell's ``low`` and ``high`` distance from its pivot.
    """
    low, high = (np.full(len(pivots), x) for x in (np.inf, -np.inf))
    low[cells["cell"]], high[cells["cell"]] = cells["low"], cells["high"]

    def route(batches):
        for rows in narrow_parts(batches, len(pivots)):
            far, own = _distances(np.vstack(rows["vector"]), pivots), rows["cell"].to_numpy()
            bound = rows["bound"].to_numpy()
            if len(pivots) > k:
                bound = np.minimum(bound, np.partition(far, k, axis=1)[:, k])
            # A little slack keeps rounding from ruling out a cell at the very bound.
            bound = bound[:, None] * (1 + 1e-9) + 1e-6
            apart = np.maximum(_distances(pivots[own], pivots), 1e-12)
            near = ((far - high <= bound) & (low - far <= bound)
                    & ((far ** 2 - rows["own"].to_numpy()[:, None] ** 2) / (2 * apart) <= bound))
            near[np.arange(len(rows)), own] = False
            at, cell = np.nonzero(near)
            for start in range(0, len(at), 10_000):
                part = at[start:start + 10_000]
                yield pd.DataFrame({"id": rows["id"].to_numpy()[part], "vector": rows["vector"].to_numpy()[part],
                                    "cell": cell[start:start + 10_000].astype(np.int32)})

    return bounded.select("id", "vector", "cell", "own", "bound").mapInPandas(
        route, "id long, vector array<double>, cell int")


def _among_different(rows: DataFrame, k: int, total: int, block_rows: int, seed: int) -> DataFrame:
    """``query_id, cand_id, score``: the ``k`` nearest other rows, where no two rows are equal."""
    if total <= 2 * block_rows:
        return block_topk(rows, rows, k, "euclidean", exclude_self=True, sizes=(total, total)).drop("rank")
    checkpoint_dir(rows.sparkSession)
    pivots = choose_pivots(rows, total, seed)
    placed = place_rows(rows, pivots).checkpoint()
    cells = placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.min("own").alias("low"),
                                       F.max("own").alias("high")).toPandas()
    # Large cells are cut in parts; a row's own part is enough to bound its neighbours.
    parts = F.broadcast(rows.sparkSession.createDataFrame(
        [(int(c), math.ceil(n / block_rows)) for c, n in zip(cells["cell"], cells["n"])], "cell int, parts int"))
    placed = placed.join(parts, "cell").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    home = grouped_topk(placed, placed, ["cell", "part"], k, "euclidean", exclude_self=True).checkpoint()
    bounds = (home.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("bound")))
    bounded = placed.join(bounds, "id", "left").fillna(math.inf, ["bound"])
    away = cells_to_search(bounded, cells, pivots, k).join(parts, "cell")
    away = away.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    beside = (placed.where("parts > 1").withColumnRenamed("part", "home")
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).where("part <> home"))
    searches = away.select("id", "vector", "cell", "part").union(beside.select("id", "vector", "cell", "part"))
    return _search_parts(searches, placed, k, block_rows).union(home.drop("rank"))


def _search_parts(searches: DataFrame, placed: DataFrame, k: int, block_rows: int) -> DataFrame:
    """Search the named parts of cells; the rows that search a part are themselves dealt to blocks."""
    asked = searches.groupBy("cell", "part").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("blocks"))
    searches = searches.join(asked, ["cell", "part"]).withColumn(
        "block", F.pmod(F.xxhash64("id", F.lit(3)), F.col("blocks")).cast("int"))
    held = placed.select("id", "vector", "cell", "part").join(asked, ["cell", "part"]).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return grouped_topk(searches, held, ["cell", "part", "block"], k, "euclidean", exclude_self=True).drop("rank")


def nearest_others(rows: DataFrame, k: int, block_rows: int = DEFAULT_BLOCK_ROWS, seed: int = 42) -> DataFrame:
    """The ``k`` nearest other rows of every row: ``query_id, rank, cand_id, score``.

    ``rows`` has ``id`` (whole number, unique) and ``vector``; ``score`` is the
    Euclidean distance. Ties go to the smaller id. The result is that of
    comparing all pairs.
    """
    rows = rows.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector"))
    checkpoint_dir(rows.sparkSession)
    # Nobody has more than k neighbours in a group of equal rows, and these have the smallest ids.
    alike = Window.partitionBy("vector").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    first = (rows.select("*", F.row_number().over(alike).alias("place"), F.first("id").over(alike).alias("group"))
             .where(F.col("place") <= k + 1).checkpoint())
    different = first.where("place = 1").select("id", "vector")
    near = _among_different(different, k, different.count(), block_rows, seed)
    own = different.select(F.col("id").alias("query_id"), F.col("id").alias("cand_id"), F.lit(0.0).alias("score"))
    found = (near.select("query_id", "cand_id", "score").union(own)
             .join(first.select(F.col("group").alias("cand_id"), "id"), "cand_id")
             .groupBy("query_id").agg(F.slice(F.array_sort(F.collect_set(F.struct("score", "id"))), 1, k + 1)
                                      .alias("near")))
    lists = different.join(found, F.col("id") == F.col("query_id")).select("vector", "near")
    others = rows.join(lists, "vector").select(
        F.col("id").alias("query_id"), F.slice(F.filter("near", lambda x: x["id"] != F.col("id")), 1, k).alias("near"))
    return (others.select("query_id", F.posexplode("near").alias("place", "hit"))
            .select("query_id", (F.col("place") + 1).alias("rank"), F.col("hit.id").alias("cand_id"), "hit.score"))
