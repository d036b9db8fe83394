"""Global positions and running totals without a single-partition window.

A plain ``row_number()`` over an unpartitioned window moves every row into one
task. Here the sort key is cut into value ranges taken from a small sample;
rows are numbered (or summed) inside each range in parallel, and each range
adds the total of all earlier ranges, which is a tiny table of counts.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET, _LOCAL, _OFFSET, _N = "_rank_bucket", "_rank_local", "_rank_offset", "_rank_n"


def _range_bucket(df: DataFrame, lead: str, buckets: int, total: int, seed: int) -> Column:
    if buckets <= 1 or total == 0:
        return F.lit(0)
    fraction = min(1.0, 20.0 * buckets / total)
    # A bounded sample (about 20 values per range) picks the range boundaries.
    values = [r[0] for r in df.select(lead).where(F.col(lead).isNotNull())
              .sample(False, fraction, seed).orderBy(lead).collect()]
    if not values:
        return F.lit(0)
    bounds = []
    for i in range(1, buckets):
        v = values[min(len(values) - 1, i * len(values) // buckets)]
        if not bounds or v != bounds[-1]:
            bounds.append(v)
    lits = F.array(*[F.lit(b) for b in bounds])
    # Rows with a null key come first, in range 0, like an ascending sort.
    return F.coalesce(F.size(F.filter(lits, lambda b: b <= F.col(lead))), F.lit(0))


def prefix_sum(df: DataFrame, order_cols: Sequence[str | Column], group_cols: Sequence[str] = (),
               weight: str | Column | None = None, out: str = "prefix",
               rows_per_bucket: int = 500_000, max_buckets: int = 4096,
               seed: int = 17, bucket: Column | None = None) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over the rows before this one in its group.

    Rows are taken in ascending ``order_cols`` order (nulls first). With no
    weight each row weighs 1, so ``out`` is the 0-based position of the row.
    ``order_cols`` should order the rows of a group totally; tied rows get
    arbitrary but distinct places. The first order column must be a column
    name: it defines the value ranges. Groups times ranges must stay small,
    because that table of offsets is broadcast.

    ``bucket`` may give the ranges directly: an integer expression that never
    decreases along the order (for example the top bits of a hash key). Then
    no count or sample of the input is needed.
    """
    order_cols = list(order_cols)
    group_cols = list(group_cols)
    lead = order_cols[0]
    if not isinstance(lead, str):
        raise TypeError("the first order column must be given by name")
    w = F.lit(1).cast("long") if weight is None else (
        F.col(weight) if isinstance(weight, str) else weight)
    if bucket is None:
        total = df.count()
        buckets = min(max_buckets, max(1, math.ceil(total / rows_per_bucket)))
        bucket = _range_bucket(df, lead, buckets, total, seed)
    banded = df.withColumn(_BUCKET, bucket).withColumn(_N, w)
    counts = banded.groupBy(*group_cols, _BUCKET).agg(F.sum(_N).alias(_N))
    before = (Window.partitionBy(*group_cols).orderBy(_BUCKET)
              .rowsBetween(Window.unboundedPreceding, -1))
    # Groups match null-safe, so that rows with a null group keep their place too.
    offsets = counts.select(*[F.col(c).alias(f"{_OFFSET}_{c}") for c in [*group_cols, _BUCKET]],
                            F.coalesce(F.sum(_N).over(before), F.lit(0)).alias(_OFFSET))
    inside = (Window.partitionBy(*group_cols, _BUCKET).orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, -1))
    same = [F.col(c).eqNullSafe(F.col(f"{_OFFSET}_{c}")) for c in [*group_cols, _BUCKET]]
    ranked = (banded.withColumn(_LOCAL, F.coalesce(F.sum(_N).over(inside), F.lit(0)))
              .join(F.broadcast(offsets), reduce(Column.__and__, same))
              .withColumn(out, F.col(_OFFSET) + F.col(_LOCAL)))
    return ranked.drop(_BUCKET, _LOCAL, _OFFSET, _N, *[f"{_OFFSET}_{c}" for c in [*group_cols, _BUCKET]])


def rank_rows(df: DataFrame, order_cols: Sequence[str | Column], group_cols: Sequence[str] = (),
              out: str = "ordinal", **kwargs) -> DataFrame:
    """Add ``out``: each row's 0-based position within its group, ascending by ``order_cols``."""
    ranked = prefix_sum(df, order_cols, group_cols, None, out, **kwargs)
    return ranked.withColumn(out, F.col(out).cast("long"))
