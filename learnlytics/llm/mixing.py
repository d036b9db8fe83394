"""Mixing sources to target weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import broadcast_bounded
from .scratch import saved

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(totals: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Words to take from each source: ``totals`` (``source, source_size``) with ``target``.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    the sum of all sizes. No target exceeds ``most`` times its source's size;
    what is cut off is shared among the others by weight until none is above.
    Sorted by the share at which a source is full, the full ones come first, so
    one pass finds the common level of the rest. The table has a row per
    source, which is why its windows may span it whole.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1
    weighed = totals.select("*", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("weight"))
    weighed = weighed.select("*", (most * F.col("source_size")).alias("cap"),
                             (most * F.col("source_size") / F.col("weight")).alias("full_at"))
    rising = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    left = F.sum("source_size").over(every) - F.coalesce(
        F.sum("cap").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = left / F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    levels = weighed.select("*", F.row_number().over(rising).alias("place"), level.alias("level"))
    open_ = F.when(F.col("level") < F.col("full_at"), F.struct("place", "level"))
    return (levels.select("*", F.min(open_).over(every)["level"].alias("common"))
            .select("source", "source_size",
                    F.least("cap", F.coalesce(F.col("common") * F.col("weight"), F.col("cap"))).alias("target")))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", *,
                weights: Sequence[float] = (5, 2, 1), most: int = 3, block_words: int = 32,
                shard_docs: int = 2000, seed: int = 42) -> DataFrame:
    """How many words a mix takes from each document: ``id, size, source_size, target, taken``.

    Sizes count words. ``source_targets`` gives each source its share. A source
    is dealt by hash into shards of about ``shard_docs`` documents, and each
    shard, in a seeded order, is cut into equal blocks of about ``block_words``
    words. Blocks are allotted by the Sainte-Lague method: a shard whose part
    of the target is ``t`` gets a ``k``-th block as long as the quotient
    ``t / (2k - 1)`` reaches half a block, which is what handing out blocks by
    highest quotients comes to. A quota beyond all blocks of a shard takes the
    whole shard once or twice; the rest is a run of blocks from a seeded start.
    ``taken`` counts words as often as they are taken, at most ``most`` times.

    The same rows and seed give the same mix, however the rows are stored. One
    row per input row. A null text has no words; a null source is one more
    source; repeated rows are documents of their own. Further columns of
    ``docs`` are ignored; an empty table gives an empty result.
    """
    sizes = saved(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                              F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0))
                              .cast("long").alias("size")), "sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_docs"))
    targets = broadcast_bounded(saved(
        source_targets(totals.drop("source_docs"), weights, most).alias("t")
        .join(totals.alias("n"), F.col("t.source").eqNullSafe(F.col("n.source")))
        .select("t.*", F.ceil(F.col("source_docs") / shard_docs).alias("shards")), "targets"))
    dealt = (sizes.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
             .select("d.*", "source_size", "target",
                     F.pmod(F.xxhash64("id", F.lit(seed)), F.col("shards")).alias("shard")))
    shard = Window.partitionBy("source", "shard")
    order = shard.orderBy(F.xxhash64("id", F.lit(seed + 1)), "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = dealt.select("*", F.sum("size").over(shard).alias("words"), F.sum("size").over(order).alias("end"))
    blocks = placed.withColumn("blocks", F.greatest(F.lit(1), F.round(F.col("words") / block_words)).cast("long"))
    blocks = blocks.withColumn("block", F.col("words") / F.col("blocks"))
    quota = blocks.withColumn("quota", F.when(F.col("words") == 0, 0).otherwise(F.floor(
        F.col("target") * F.col("words") / F.col("source_size") / F.col("block") + 0.5)))
    first = F.pmod(F.xxhash64("source", "shard", F.lit(seed)), F.col("blocks"))
    chosen = (quota.withColumn("low", F.round(first * F.col("block")))
              .withColumn("high", F.round((first + F.col("quota") % F.col("blocks")) * F.col("block"))))

    def within(low, high):
        return F.greatest(F.lit(0), F.least(F.col("end"), high) - F.greatest(F.col("end") - F.col("size"), low))

    part = within(F.col("low"), F.col("high")) + within(F.lit(0), F.col("high") - F.col("words"))
    taken = F.floor(F.col("quota") / F.col("blocks")) * F.col("size") + part
    return chosen.select(F.col("id").alias(id_col), "size", "source_size", "target", taken.cast("long").alias("taken"))
