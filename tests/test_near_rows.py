"""Exact neighbours with pruning against comparing all pairs. All rows are made up."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from learnlytics.operators import near_rows
from learnlytics.operators.knn import block_topk
from learnlytics.operators.near_rows import cells_to_search, choose_pivots, nearest_others, place_rows


def clusters(n, seed=3, width=6):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(12, width))[rng.integers(0, 12, n)] * 4 + rng.normal(size=(n, width))


def frame(spark, vectors):
    return spark.createDataFrame(pd.DataFrame({"id": range(len(vectors)), "vector": list(map(list, vectors))}),
                                 "id long, vector array<double>")


@pytest.mark.parametrize("decimals", [12, 0])
def test_same_neighbours_as_comparing_all_pairs(spark, decimals):
    vectors = clusters(900).round(decimals)  # whole numbers make ties and equal rows
    vectors[100:400] = vectors[7]
    rows = frame(spark, vectors)
    want = block_topk(rows, rows, 5, "euclidean", exclude_self=True).collect()
    got = nearest_others(rows, 5, block_rows=40).collect()
    assert sorted((r["query_id"], r["rank"], r["cand_id"], round(r["score"], 9)) for r in got) == \
        sorted((r["query_id"], r["rank"], r["cand_id"], round(r["score"], 9)) for r in want)


def test_few_rows_have_few_neighbours(spark):
    got = nearest_others(frame(spark, [[0.0], [3.0], [3.0]]), 5).collect()
    assert sorted((r["query_id"], r["rank"], r["cand_id"], r["score"]) for r in got) == [
        (0, 1, 1, 3.0), (0, 2, 2, 3.0), (1, 1, 2, 0.0), (1, 2, 0, 3.0), (2, 1, 1, 0.0), (2, 2, 0, 3.0)]
    assert nearest_others(frame(spark, [[1.0]]).where("id < 0"), 5).collect() == []


def compared(spark, n):
    """Distances computed for ``n`` rows when each row's bound is the true distance of its fifth neighbour."""
    vectors = clusters(n)
    rows = frame(spark, vectors)
    pivots = choose_pivots(rows, n, 42)
    far = near_rows._distances(vectors, vectors)
    bound = pd.DataFrame({"id": range(n), "bound": np.partition(far, 5, axis=1)[:, 5]})
    placed = place_rows(rows, pivots).join(spark.createDataFrame(bound), "id")
    cells = placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.min("own").alias("low"),
                                       F.max("own").alias("high")).toPandas()
    size = dict(zip(cells["cell"], cells["n"]))
    visits = cells_to_search(placed, cells, pivots, 5).groupBy("cell").count().collect()
    return n * len(pivots) + sum(v * v for v in size.values()) + sum(r["count"] * size[r["cell"]] for r in visits)


def test_compared_distances_grow_slower_than_the_square(spark):
    small, large = compared(spark, 1000), compared(spark, 4000)
    assert large < 4 ** 1.7 * small and large < 0.4 * 4000 ** 2


def test_distance_tables_stay_small_with_many_pivots(monkeypatch):
    sizes, distances = [], near_rows._distances
    monkeypatch.setattr(near_rows, "_distances", lambda a, b: sizes.append(len(a) * len(b)) or distances(a, b))

    class Rows:
        """Hands back the function that would run on the batches."""
        def select(self, *columns):
            return self

        def mapInPandas(self, function, schema):
            return function

    pivots, vectors = clusters(1500, seed=4), clusters(3000)
    batch = pd.DataFrame({"id": range(len(vectors)), "vector": list(vectors)})
    placed = pd.concat(place_rows(Rows(), pivots)([batch]))
    assert placed["id"].tolist() == batch["id"].tolist()
    assert placed["cell"].tolist() == distances(vectors, pivots).argmin(axis=1).tolist()
    cells = placed.groupby("cell")["own"].agg(low="min", high="max").reset_index()
    for _ in cells_to_search(Rows(), cells, pivots, 5)([placed.assign(bound=0.5)]):
        pass
    assert max(sizes) <= 1 << 20
