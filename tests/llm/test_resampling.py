"""Importance resampling against a plain recomputation. All texts are made up."""

import hashlib
import math
import random
import zlib
from collections import Counter

import pytest

from learnlytics.llm.resampling import importance_resample, ranked

from .test_text_operators import plain, sentence, table


def runs(text, longest):
    words = plain(text)
    return [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    made = [sentence(rng, rng.choice([5, 19, 20, 21, 90])) for _ in range(120)]
    odd = [None, "", " \n", "Été à PARIS " * 8, "x" * 70 + " " + "y" * 200 + " a", sentence(rng, 6000)]
    return made + odd + made[:5]


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_equals_plain_recomputation(spark, texts, longest):
    aims = [sentence(random.Random(8), 60, words=50), None, "Paris " * 4]
    bucket = {"s": Counter(), "t": Counter()}
    for side, some in (("s", texts), ("t", aims)):
        for t in some:
            bucket[side].update(zlib.crc32(r.encode()) % 500 for r in runs(t, longest))
    source, target = (sum(bucket[k].values()) + 500 for k in "st")
    want = {}
    for i, t in enumerate(texts):
        codes = [zlib.crc32(r.encode()) % 500 for r in runs(t, longest)]
        gains = [math.floor(1000 * math.log((bucket["t"][c] + 1) * source / ((bucket["s"][c] + 1) * target)))
                 for c in codes]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        want[i] = [len(codes), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None]
    able = sorted((-want[i][2], i) for i, t in enumerate(texts) if len(plain(t)) >= 20)
    for place, (_, i) in enumerate(able[:len(able) * 30 // 100]):
        want[i][3] = place + 1
    got = importance_resample(table(spark, texts), spark.createDataFrame([(a, 1) for a in aims], "text string, id long"),
                              longest=longest, buckets=500, percent=30).collect()
    assert {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in got} == want


def test_ranks_are_exact_with_many_ties_and_repeated_ids(spark):
    rng = random.Random(2)
    rows = [(rng.randrange(3000), rng.choice([7, 7, 7, -5, 2 ** 40, -2 ** 40])) for _ in range(5000)] + [(None, 7)]
    got = ranked(spark.createDataFrame(rows, "id long, score long").repartition(9), len(rows)).collect()
    got = [(r["id"], r["score"]) for r in sorted(got, key=lambda r: r["rank"])]
    assert got == sorted(rows, key=lambda r: (-r[1], r[0] is None, r[0] or 0))


def test_empty_tables(spark, texts):
    nothing = table(spark, [])
    assert importance_resample(nothing, nothing).collect() == []
    same = table(spark, ["a b", "a b"])
    assert [r["weight"] for r in importance_resample(same, same).collect()] == [0, 0]
