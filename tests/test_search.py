import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from learnlytics.operators import knn
from learnlytics.operators import search as SE
from learnlytics.operators.knn import block_topk
from learnlytics.operators.store import StoreNotBuilt, VectorStore
from learnlytics.plans import vector_jobs as VJ
from learnlytics.session import new_scratch_path

from .conftest import duck_for, normalise


def _brute(vectors, k):
    v = np.array(vectors, dtype=np.float64)
    n = np.linalg.norm(v, axis=1, keepdims=True)
    u = np.where(n > 0, v / np.where(n > 0, n, 1), 0)
    s = u @ u.T
    out = {}
    for i in range(len(v)):
        order = sorted(range(len(v)), key=lambda j: (-round(s[i, j], 12), j))[:k]
        out[i] = [(j, s[i, j]) for j in order]
    return out


def test_block_topk_equals_brute_force_with_ties_and_zeros(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 6)).round(1).tolist()
    vectors[10] = [0.0] * 6          # a zero vector scores 0 with everything
    vectors[20] = list(vectors[21])  # identical vectors tie
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "id long, vector array<double>")
    got = block_topk(df, df, 4, block_rows=64).collect()
    want = _brute(vectors, 4)
    for r in got:
        j, s = want[r["query_id"]][r["rank"] - 1]
        assert abs(r["score"] - s) < 1e-9
        if r["cand_id"] != j:  # only exact ties may differ
            assert abs(r["score"] - want[r["query_id"]][r["rank"] - 1][1]) < 1e-12
    assert len(got) == 300 * 4


def test_euclidean_neighbours_exclude_self(spark):
    pts = [[0.0], [1.0], [3.0], [6.0], [10.0]]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(pts)], "id long, vector array<double>")
    hits = {(r[0], r[1]): r[2] for r in block_topk(df, df, 2, "euclidean", True).collect()}
    assert hits[(0, 1)] == 1 and hits[(0, 2)] == 2 and hits[(4, 1)] == 3


def test_vector_queries_match_reference_sql(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    con = duck_for(tables)
    for name, sql in [("all_pairs_vector_topk", SE.ALL_PAIRS_VECTOR_TOPK_SQL),
                      ("cosine_topk", SE.COSINE_TOPK_SQL),
                      ("l2_normalize", VJ.L2_NORMALIZE_SQL),
                      ("embedding_stats", VJ.EMBEDDING_STATS_SQL),
                      ("minmax_scale", VJ.MINMAX_SCALE_SQL),
                      ("similar_courses_numeric", VJ.SIMILAR_COURSES_NUMERIC_SQL),
                      ("join_hits_metadata", VJ.JOIN_HITS_METADATA_SQL)]:
        got = normalise(getattr(VJ, f"run_{name}")(spark, tables).collect(), 5)
        want = normalise(con.execute(sql).fetchall(), 5)
        assert got == want, name


def test_unknown_query_is_an_error(spark, data_root):
    e = spark.read.parquet(os.path.join(data_root, "sf0.001", "embeddings.parquet"))
    with pytest.raises(KeyError):
        SE.cosine_topk(e, -12345)


def test_approx_search_recall_and_exact_scores(spark, data_root):
    e = spark.read.parquet(os.path.join(data_root, "sf0.001", "embeddings.parquet"))
    exact = SE.all_pairs_topk(e, 5)
    approx = SE.approx_all_pairs_topk(e, 5)
    assert SE.recall_at_k(approx, exact, "vec_id") >= 0.9
    per_query = approx.groupBy("query_id").agg(F.countDistinct("vec_id").alias("n"))
    assert per_query.where("n != 5").count() == 0


def test_store_roundtrip_and_errors(spark):
    vectors = spark.createDataFrame(
        [("A", "J", [1.0, 0.0]), ("B", "J", [1.0, 1.0]), ("C", "J", [0.0, 0.0])],
        "code_module string, code_presentation string, vector array<double>")
    features = vectors.select("code_module", "code_presentation", *[
        F.lit(1).cast(t).alias(c) for c, t in
        [("duration_days", "int"), ("num_students", "long"), ("dropout_rate", "double"),
         ("pct_female", "double"), ("avg_age", "double"), ("avg_clicks", "double"),
         ("num_resources", "long"), ("num_assessments", "long"), ("avg_score", "double"),
         ("avg_dropout_day", "double")]])
    store = VectorStore.build(vectors, features)
    rows = {r["course_id"]: r for r in store.frame.collect()}
    assert [rows[c]["ordinal"] for c in ("A-J", "B-J", "C-J")] == [0, 1, 2]
    assert abs(sum(x * x for x in rows["B-J"]["vector"]) - 1) < 1e-6
    assert rows["C-J"]["vector"] == [0.0, 0.0]
    path = new_scratch_path(spark, "store-test")
    store.save(path)
    loaded = VectorStore.load(spark.newSession(), path)
    assert sorted(loaded.frame.collect()) == sorted(store.frame.collect())
    with pytest.raises(StoreNotBuilt):
        VectorStore().save(new_scratch_path(spark, "store-test"))
    with pytest.raises(ValueError):
        VectorStore.build(vectors.unionByName(vectors), features)


def test_rows_are_sent_to_no_more_blocks_as_they_grow():
    assert [knn._block_count(n, None) for n in (0, 2048, 2049, 32_768, 100_000, 500_000)] == [1, 1, 2, 16, 16, 16]
    assert knn._block_count(3_276_800, None) == 100  # beyond the limit, blocks stay as large as they are
    assert knn._block_count(300, 64) == 5


def test_nearest_lists_of_a_large_batch_come_in_small_parts():
    rng = np.random.default_rng(2)
    centres, vectors = rng.normal(size=(700, 4)), rng.normal(size=(4000, 4))
    parts = list(SE._nearest_lists(centres, 350)([pd.DataFrame({"id": range(4000), "vector": list(vectors)})]))
    assert max(len(p) for p in parts) * 700 <= 1 << 20
    got = pd.concat(parts)
    far = ((vectors[:, None, :] - centres) ** 2).sum(axis=2)
    assert got["id"].tolist() == list(range(4000))
    assert [x[0] for x in got["lists"]] == far.argmin(axis=1).tolist() and {len(x) for x in got["lists"]} == {350}
