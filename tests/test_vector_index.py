"""The saved search index against an exact search of all rows. All vectors are made up."""

import os

import numpy as np
import pytest

from learnlytics.operators.search import COSINE_TOPK_SQL, topk_for_vector
from learnlytics.operators.vector_index import VectorIndex
from learnlytics.plans.vector_jobs import run_indexed_vector_topk
from learnlytics.session import new_scratch_path

from .conftest import duck_for, normalise


@pytest.fixture(scope="module")
def store(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(20, 8))[rng.integers(0, 20, 1500)] + rng.normal(size=(1500, 8)) * 0.15
    vectors[[3, 700]] = 0
    vectors[900] = vectors[12]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5001, [1.0, None] + [0.0] * 6)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def hits(df):
    return [(r["rank"], r["vec_id"], round(r["score"], 9)) for r in df.orderBy("rank").collect()]


def test_hits_equal_a_search_of_all_rows_and_few_lists_are_read(spark, store):
    path = new_scratch_path(spark, "index")
    VectorIndex.build(store, path)
    index = VectorIndex.load(spark.newSession(), path)
    assert sum(r["n"] for r in index.lists) == 1500
    queries = [r["embedding"] for r in store.where("vec_id in (0, 3, 12, 44)").orderBy("vec_id").collect()]
    for query in [*queries, [-1.0] * 8]:
        for k in (1, 7):
            assert hits(index.search(query, k)) == hits(topk_for_vector(store, query, k, "vec_id", "embedding"))
    assert len(index.lists_to_read(queries[0], 7)) < len(index.lists) / 3
    plan = index.search(queries[0], 7)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [list" in plan


def test_more_hits_wanted_than_rows_and_empty_store(spark, store):
    few = store.where("vec_id < 4")
    index = VectorIndex.build(few, new_scratch_path(spark, "index"))
    assert hits(index.search([1.0] * 8, 10)) == hits(topk_for_vector(few, [1.0] * 8, 10, "vec_id", "embedding"))
    nothing = VectorIndex.build(store.where("vec_id < 0"), new_scratch_path(spark, "index"))
    assert nothing.lists == []


def test_job_equals_reference_sql(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    assert normalise(run_indexed_vector_topk(spark, tables).collect()) == \
        normalise(duck_for(tables).execute(COSINE_TOPK_SQL).fetchall())
