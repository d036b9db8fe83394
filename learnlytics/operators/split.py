"""Seeded, exact and stratified hold-out split.

Each row gets a seeded hash of its enrolment key; within each label the rows
are taken in hash order and the first ``quota`` go to the hold-out set. The
quota per label is its share of ``ceil(test_share * n)``, rounded so that the
shares add up. Identical rows are first collapsed into one row with a count
(map-side, so a hot group of copies never sits in one task), positions are
running sums of those counts, and rows are expanded again at the end. Since
copies are interchangeable, the result depends only on the rows and the seed,
not on partitioning or row order. Computed measures, whose last bits depend on
the order in which Spark adds up, never decide a place: rows of one enrolment
share them and differ in codes and counts only.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import md5_long
from ..schemas import EK
from .ordering import prefix_sum

_MULT, _HASH, _START = "_copies", "_hash", "_start"
CHUNK_ROWS = 65_536
HASH_RANGE_BITS = 12


def _expand(collapsed: DataFrame, out: str) -> DataFrame:
    """One row per copy, with ``out`` = start + copy index.

    Rows with many copies are first cut into chunks that are spread over
    tasks, so a large group of copies is not rebuilt by one task.
    """
    light = collapsed.where(F.col(_MULT) <= CHUNK_ROWS)
    light = light.withColumn("_i", F.explode(F.sequence(F.lit(0).cast("long"),
                                                        F.col(_MULT) - 1)))
    heavy = collapsed.where(F.col(_MULT) > CHUNK_ROWS)
    heavy = (heavy.withColumn("_c", F.explode(F.sequence(
                F.lit(0).cast("long"), F.ceil(F.col(_MULT) / CHUNK_ROWS).cast("long") - 1)))
             .repartition(F.col(_HASH), F.col("_c"))
             .withColumn("_i", F.explode(F.sequence(
                 F.col("_c") * CHUNK_ROWS,
                 F.least(F.col(_MULT), (F.col("_c") + 1) * CHUNK_ROWS) - 1)))
             .drop("_c"))
    return (light.unionByName(heavy)
            .withColumn(out, F.col(_START) + F.col("_i")).drop("_i"))


def positions_within(df: DataFrame, group_cols: list[str], seed: int = 42,
                     out: str = "position", key_cols: Sequence[str] = tuple(EK)) -> DataFrame:
    """Add ``out``: each row's 0-based place within its group in seeded-hash order.

    The hash covers ``key_cols`` (the whole row if ``df`` has none of them);
    rows with the same key go by their other columns.
    """
    cols = df.columns
    keys = [c for c in cols if c in key_cols] or cols
    collapsed = (df.groupBy(*cols).agg(F.count(F.lit(1)).alias(_MULT))
                 .withColumn(_HASH, md5_long(F.lit(seed), F.to_json(F.struct(*keys)))))
    # The hash is uniform on [0, 2^60): its top bits are balanced, ordered ranges.
    ranges = F.shiftright(F.col(_HASH), 60 - HASH_RANGE_BITS)
    started = prefix_sum(collapsed, [_HASH, *keys, *[c for c in cols if c not in keys]], group_cols, weight=_MULT, out=_START,
                         bucket=ranges)
    return _expand(started, out).drop(_MULT, _HASH, _START).select(*cols, out)


def _share(test_share: float) -> Fraction:
    return Fraction(str(test_share))


def hold_out_size(n: int, test_share: float) -> int:
    """ceil(test_share * n), computed exactly."""
    f = _share(test_share)
    return -(-n * f.numerator // f.denominator)


def stratified_quotas(counts: dict, test_share: float) -> dict:
    """Hold-out rows per label: shares of ceil(test_share * n) that differ from the exact
    share by less than one and add up to the total (largest remainder)."""
    n = sum(counts.values())
    total = hold_out_size(n, test_share)
    exact = {k: total * v / n for k, v in counts.items()} if n else {}
    quotas = {k: math.floor(v) for k, v in exact.items()}
    left = total - sum(quotas.values())
    for k in sorted(exact, key=lambda k: (-(exact[k] - quotas[k]), str(k)))[:left]:
        quotas[k] += 1
    return quotas


def train_test_split(df: DataFrame, label_col: str = "label", test_share: float = 0.2,
                     seed: int = 42, stratify: bool = True, out: str = "split") -> DataFrame:
    """Add ``out`` = 'test' for exactly ceil(test_share * n) rows and 'train' for the rest."""
    group = [label_col] if stratify else []
    placed = positions_within(df, group, seed, out="_pos")
    if stratify:
        counts = {r[0]: r[1] for r in df.groupBy(label_col).count().collect()}
    else:
        counts = {None: df.count()}
    quotas = stratified_quotas(counts, test_share)
    if stratify:
        quota = F.lit(0)
        for label, q in quotas.items():
            quota = F.when(F.col(label_col).eqNullSafe(F.lit(label)), F.lit(q)).otherwise(quota)
    else:
        quota = F.lit(quotas[None])
    return placed.withColumn(out, F.when(F.col("_pos") < quota, F.lit("test"))
                             .otherwise(F.lit("train"))).drop("_pos")


def split_summary(labelled: DataFrame, feature_count: int, label_col: str = "label",
                  test_share: float = 0.2) -> DataFrame:
    """Training and hold-out sizes, the feature count and the overall withdrawal share."""
    f = _share(test_share)
    n = F.count(F.lit(1))
    # ceil(n * p / q) in integers.
    test = ((n * F.lit(f.numerator) + F.lit(f.denominator - 1)) / F.lit(f.denominator))
    test = F.floor(test).cast("long")
    return labelled.agg((n - test).cast("long").alias("train_rows"), test.alias("test_rows"),
                        F.lit(feature_count).cast("int").alias("feature_count"),
                        F.avg(F.col(label_col).cast("double")).alias("dropout_rate"))
