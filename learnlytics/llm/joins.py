"""Joins of a large table with the few keys that matter, without shuffling all of the large one."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .scratch import saved

_BITS = 32_768  # in one bitmap of Spark's bitmap functions
_MOST_BITMAPS = 8_192  # 32 MB


def _marked(rows: DataFrame, few: DataFrame, on: str, count: int) -> tuple[DataFrame, Column]:
    """``rows`` and whether their key may be in ``few``: true for all that are, and for one in 16 others."""
    bitmaps = min(_MOST_BITMAPS, 1 << math.ceil(math.log2(max(1, 16 * count / _BITS))))

    def place(key: str) -> Column:
        return F.pmod(F.xxhash64(key, F.lit(11)), F.lit(bitmaps * _BITS))

    at = place(on) % _BITS
    keys = few.groupBy(F.floor(place(on) / _BITS).alias("few_map")).agg(F.bitmap_construct_agg(at).alias("few_bits"))
    byte = F.conv(F.hex(F.substring("few_bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = rows.join(F.broadcast(keys), F.floor(place(on) / _BITS) == F.col("few_map"), "left")
    return marked, F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))


def join_few(rows: DataFrame, few: DataFrame, on: str, how: str = "inner", *, nulls: bool = False,
             most: int = 1_000_000, size: int | None = None) -> DataFrame:
    """``rows`` joined with ``few`` on the column ``on``, where most rows have no partner.

    ``few`` is a saved table. Up to a ``size`` of ``most`` (its rows, if not
    given) it is broadcast. A larger one is joined by a shuffle, but a bitmap of
    its keys first tells which rows can have a partner, and only these are
    shuffled. ``how`` is 'inner' or 'left'; with ``nulls`` a null key equals
    another null key.
    """
    count = few.count()
    other = few.withColumnRenamed(on, "few_key")
    met = F.col(on).eqNullSafe(F.col("few_key")) if nulls else F.col(on) == F.col("few_key")
    if (count if size is None else size) <= most:
        return rows.join(F.broadcast(other), met, how).drop("few_key")
    marked, likely = _marked(rows, few, on, count)
    joined = marked.where(likely).select(*rows.columns).join(other, met, how).drop("few_key")
    if how == "inner":
        return joined
    return joined.unionByName(marked.where(~likely).select(*rows.columns), allowMissingColumns=True)


def unique_rows(rows: DataFrame, on: str) -> DataFrame:
    """The different rows of a saved table in which rows with the same key ``on`` are equal.

    Most keys occur once. The keys are counted first, and only rows whose key
    may occur again are shuffled as a whole. No key is null.
    """
    again = saved(rows.groupBy(on).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(on), "again")
    marked, likely = _marked(rows, again, on, again.count())
    once = saved(marked.where(likely).select(*rows.columns).distinct(), "once")
    return marked.where(~likely).select(*rows.columns).unionByName(once)
