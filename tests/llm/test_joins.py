"""Joins with few keys: the same rows as an ordinary join, while rows without a partner stay where they are."""

import random

import pytest
from pyspark.sql import functions as F

from learnlytics.llm import minhash, passages
from learnlytics.llm.joins import _marked, join_few, unique_rows


@pytest.mark.parametrize("most", [0, 1000])
def test_join_few_equals_a_plain_join(spark, most):
    rows = spark.range(3000).select((F.col("id") % 1000).alias("k"), F.col("id").alias("n")).union(
        spark.sql("select cast(null as long), -1L"))
    few = spark.sql("select id * 50 as k, 'x' || id as name from range(40) union all select null, 'none'")
    inner = {(r["k"], r["n"], r["name"]) for r in join_few(rows, few, "k", most=most).collect()}
    assert inner == {(n % 1000, n, f"x{n % 1000 // 50}") for n in range(0, 3000, 50)}
    left = join_few(rows, few, "k", "left", nulls=True, most=most)
    assert left.columns == ["k", "n", "name"]
    names = {r["n"]: r["name"] for r in left.collect()}
    assert left.count() == 3001
    assert names == {n: None if n % 50 else f"x{n % 1000 // 50}" for n in range(3000)} | {-1: "none"}


def test_rows_without_a_partner_are_mostly_not_shuffled(spark):
    marked, likely = _marked(spark.range(100_000), spark.range(0, 100_000, 20), "id", 5000)
    found = {r["id"] for r in marked.where(likely).select("id").collect()}
    assert found >= set(range(0, 100_000, 20))
    assert len(found) < 15_000


def test_unique_rows_keep_each_key_once(spark):
    rows = spark.range(1200).select((F.col("id") % 1000).alias("k")).withColumn("name", F.concat(F.lit("x"), "k"))
    assert sorted(map(tuple, unique_rows(rows, "k").collect())) == [(k, f"x{k}") for k in range(1000)]


def test_shared_stretches_are_found_without_joining_texts(spark, monkeypatch):
    joined = []
    monkeypatch.setattr(passages, "join_few", lambda rows, *a, **k: joined.append(rows.columns) or join_few(rows, *a, **k))
    same = " ".join(f"s{n}" for n in range(60))
    docs = spark.createDataFrame([(n, f"{same} " + " ".join(f"w{n}x{k}" for k in range(50)), []) for n in range(3)],
                                 "id long, text string, lost array<int>")
    found = passages._shared_stretches(docs, 5, 25, 50).collect()
    assert {(r["id"], r["kept_in"], r["removed"]) for r in found} == {(0, 0, False), (1, 0, True), (2, 0, True)}
    assert joined and not any("text" in columns for columns in joined)


def test_passages_do_not_depend_on_how_tables_are_joined(spark, monkeypatch):
    rng = random.Random(21)
    parts = [" ".join(f"{c}{rng.randrange(10 ** 6)}" for _ in range(70)) for c in "abcdefghijkl"]
    near = parts[0].rsplit(" ", 1)[0] + " other"
    docs = spark.createDataFrame([(0, f"{parts[0]}\n{parts[1]} {parts[2]}"), (1, f"{near}\n{parts[3]} {parts[2]}"),
                                  (2, f"{parts[4]}\n{parts[0]}"), (None, f"{parts[5]} {parts[2]} {parts[6]}"),
                                  (4, parts[7]), (5, None)], "doc_id long, text string")

    def result():
        found = passages.repeated_passages(docs)
        left = passages.remove_passages(docs, found)
        return [sorted(map(repr, x.collect())) for x in (found, left)]

    broadcast = result()
    assert len(broadcast[0]) > 5
    for module in (minhash, passages):
        monkeypatch.setattr(module, "join_few", lambda *a, **k: join_few(*a, **k | {"most": 0}))
    assert result() == broadcast
