"""Word vectors on made-up texts about two topics."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from learnlytics.operators.embed import text_vector_column
from learnlytics.operators.word_vectors import learned_words_encoder, word_vectors

TOPICS = [[f"{name}{i}" for i in range(12)] for name in ("star", "leaf")]


@pytest.fixture(scope="module")
def texts(spark):
    rng = random.Random(2)
    rows = [" ".join(["the", *rng.sample(TOPICS[k % 2], 6)]) for k in range(300)]
    return spark.createDataFrame([(t,) for t in [*rows, None, "", "once"]], "text string").repartition(3)


def test_vectors_approximate_the_mutual_information(spark, texts):
    words, shares, vectors = word_vectors(texts, "text", dim=25, reach=2)
    assert words[0] == "the" and "once" not in words and len(words) == 25 and shares.sum() == pytest.approx(1)
    pairs = Counter()
    for r in texts.collect():
        row = (r["text"] or "").split()
        for i, a in enumerate(row):
            pairs.update((a, b) for b in row[max(0, i - 2):i] + row[i + 1:i + 3])
    n = np.array([[pairs[a, b] for b in words] for a in words], float)
    with np.errstate(divide="ignore"):
        exact = np.maximum(np.log(n * n.sum() / np.outer(n.sum(axis=0), n.sum(axis=0))), 0)
    value, vector = np.linalg.eigh(exact)
    positive = (vector * np.maximum(value, 0)) @ vector.T
    assert np.allclose(vectors @ vectors.T, positive, atol=1e-6)


def test_texts_on_one_topic_are_close_without_a_common_word(spark, texts):
    encoder = learned_words_encoder(texts, "text")
    asked = [" ".join(t[k:k + 6]) for t in TOPICS for k in (0, 6)] + ["unseen words", ""]
    rows = spark.createDataFrame(list(enumerate(asked)), "id int, text string")
    got = [r["v"] for r in rows.select("id", text_vector_column(F.col("text"), encoder).alias("v")).orderBy("id").collect()]
    found = np.array(got)
    assert found.shape == (6, 384) and np.allclose(np.linalg.norm(found, axis=1), 1)
    close = found @ found.T
    assert min(close[0, 1], close[2, 3]) > 0.5 + max(close[0, 2], close[0, 3], close[1, 2], close[1, 3])


def test_no_texts_give_the_plain_encoder(spark, texts):
    encode = learned_words_encoder(texts.limit(0), "text")()
    assert np.allclose(np.linalg.norm(encode(np.array(["a b", ""], object)), axis=1), 1)
