"""The table that streaming jobs keep, against a plain dictionary."""

import os
import random

import pytest

from learnlytics.streaming import keyed_table as K

SCHEMA = "k long, name string, v long, tags array<long>"


@pytest.fixture
def small_fanout(monkeypatch):
    monkeypatch.setattr(K, "FANOUT", 3)


def _frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).coalesce(1)


def _current(spark, table, schema):
    return {(r["k"], r["name"]): (r["v"], r["tags"]) for r in K.read_keyed(spark, table, ["k", "name"], schema).collect()}


def test_newest_row_of_each_key_survives_merges_and_replays(spark, tmp_path, small_fanout):
    rng, table, want = random.Random(3), str(tmp_path / "t"), {}
    schema = _frame(spark, []).schema
    assert _current(spark, table, schema) == {}
    for batch in range(10):
        keys = {(rng.choice([None, 1, 2, 3, 4]), rng.choice([None, "a"])) for _ in range(3)}
        rows = [(*k, None if batch % 4 == 3 else batch, [batch]) for k in keys]
        want.update({r[:2]: r[2:] for r in rows})
        K.upsert(_frame(spark, rows), table, ["k", "name"], batch, schema)
        if batch in (4, 8):  # the same batch again, as after a failure
            before = sorted(os.listdir(table))
            K.upsert(_frame(spark, rows), table, ["k", "name"], batch, schema)
            assert sorted(os.listdir(table)) == before
        assert _current(spark, table, schema) == want
    assert [(r.first, r.last) for r in K._cover(K.complete_runs(spark, table))] == [(9, 9), (0, 8)]
    assert len(K.superseded_runs(spark, table)) == 12


def test_unfinished_merge_is_made_up_for(spark, tmp_path, small_fanout):
    table, schema = str(tmp_path / "t"), _frame(spark, []).schema
    for batch in range(3):
        K.upsert(_frame(spark, [(1, "a", batch, [])]), table, ["k", "name"], batch, schema)
    merged = next(r.path for r in K.complete_runs(spark, table) if r.last - r.first == 2)
    os.remove(os.path.join(merged.removeprefix("file:"), "_SUCCESS"))
    assert _current(spark, table, schema) == {(1, "a"): (2, [])}
    K.upsert(_frame(spark, [(1, "a", 2, [])]), table, ["k", "name"], 2, schema)
    assert [(r.first, r.last) for r in K._cover(K.complete_runs(spark, table))] == [(0, 2)]
    assert _current(spark, table, schema) == {(1, "a"): (2, [])}


def test_a_batch_writes_its_own_rows_only(spark, tmp_path):
    table, schema = str(tmp_path / "t"), _frame(spark, []).schema
    K.upsert(spark.range(50_000).selectExpr("id AS k", "'a' AS name", "id AS v", "array(id) AS tags"),
             table, ["k", "name"], 0, schema)
    K.upsert(_frame(spark, [(7, "a", 0, [])]), table, ["k", "name"], 1, schema)
    rows = {r.first: spark.read.parquet(r.path).count() for r in K.complete_runs(spark, table)}
    assert rows == {0: 50_000, 1: 1}
