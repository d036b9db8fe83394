"""Line quality on made-up texts whose bad lines are known."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from learnlytics.llm.line_quality import LineModel, _features, fit_line_model, measure_lines, text_quality

from .test_text_operators import DOCS, table


def prose(rng):
    return " ".join(rng.choice(["the", "river", "of", "morning", "light", "walked", "under"]) for _ in range(12)) + "."


def junk(rng):
    return " | ".join(rng.choice(["BUY", "menu", "NOW!!", "home", "$$$"]) for _ in range(12))


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(6)
    texts, good = [], []
    for k in range(160):
        lines = [prose(rng) for _ in range(rng.randint(1, 9))]
        if k % 3 == 0:
            lines[1:] = [junk(rng) for _ in range(len(lines) + 1)]
        texts.append("\n".join(lines))
        good.append(int(k % 3 != 0))
    return texts, good


@pytest.fixture(scope="module")
def model(spark, labelled):
    texts, good = labelled
    labels = spark.createDataFrame([(i, g, "x") for i, g in enumerate(good) if i % 4] + [(None, 1, "x"), (1, None, "x")],
                                   "doc_id long, quality int, text string")
    return fit_line_model(table(spark, texts), labels)


def test_unseen_texts_are_told_apart(spark, labelled, model):
    texts, good = labelled
    rows = table(spark, texts).select("doc_id", text_quality(F.col("text"), model).alias("s")).collect()
    unseen = [(r["s"] >= 0.5) == good[r["doc_id"]] for r in rows if r["doc_id"] % 4 == 0]
    assert sum(unseen) >= 0.97 * len(unseen)


def test_bad_lines_of_a_mixed_text_are_found(model):
    rng = random.Random(1)
    lines = measure_lines(pa.array(["\n".join([prose(rng), prose(rng), prose(rng), junk(rng), junk(rng), junk(rng)])]))
    chance = model.chances(lines, _features(lines))[0]
    assert (chance[:2] > 0.5).all() and (chance[4:] < 0.5).all()


def test_chances_equal_the_sum_over_all_labellings():
    rng = np.random.default_rng(3)
    lines = measure_lines(pa.array(["One.\nTWO | 2\n\nthree three\nFour!!", None, "alone", " \n "]))
    features = _features(lines)
    model = LineModel(rng.normal(size=features.max() + 1), rng.normal(size=(2, 2)))
    got, pairs = model.chances(lines, features)
    push = model.weights[features].sum(axis=1)
    for low, high in zip(lines.first[:-1], lines.first[1:]):
        n, total, good, both = high - low, 0.0, np.zeros(high - low), np.zeros((high - low, 2, 2))
        for code in range(2 ** n if n else 0):
            label = [(code >> k) & 1 for k in range(n)]
            w = np.exp(sum(push[low + k] * y for k, y in enumerate(label))
                       + sum(model.follow[a, b] for a, b in zip(label, label[1:])))
            total += w
            good += w * np.array(label)
            for k in range(1, n):
                both[k, label[k - 1], label[k]] += w
        if n:
            assert np.allclose(got[low:high], good / total)
            assert np.allclose(pairs[low:high], both / total)
    assert list(np.diff(lines.first)) == [4, 0, 1, 0]


def test_odd_texts_and_tables(spark, model):
    odd = [None, "", " \n\t\n", "x\n" * 30_000, "word " * 50_000, "Ünï", "\n\nlast"]
    got = table(spark, odd).select("doc_id", text_quality(F.col("text"), model).alias("s")).collect()
    scores = {r["doc_id"]: r["s"] for r in got}
    assert all(0 <= s <= 1 for s in scores.values()) and [scores[k] for k in range(3)] == [0, 0, 0]
    nothing = spark.createDataFrame([], DOCS)
    plain_model = fit_line_model(nothing, spark.createDataFrame([], "doc_id long, quality int"))
    assert table(spark, ["a line"]).select(text_quality(F.col("text"), plain_model)).first()[0] == 0.5
    assert nothing.select(text_quality(F.col("text"), model)).collect() == []
