"""Importance resampling: drawing the documents that most resemble a target collection.

Documents and target texts become counts of hashed n-grams in a fixed number of
buckets. What a bucket is more frequent by in the target weighs the documents,
and seeded Gumbel noise turns the highest weights into a weighted draw without
replacement. The draw needs exact ranks of all documents; these come from a
parallel sort by regular sampling.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .scratch import saved
from .words import FOLD, slices, split_words, text_bytes

_LONG_WORD = 64
_SAMPLES = 16


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def _feed(state: np.ndarray, data: np.ndarray, at: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 registers after ``length`` further bytes from ``at``, for all words at once."""
    order = np.argsort(-length, kind="stable")
    state, at, falling = state[order], at[order], -length[order]
    for k in range(min(int(-falling[0]) if len(falling) else 0, _LONG_WORD)):
        # The longest words come first, so those with a byte left are a prefix.
        left = np.searchsorted(falling, -k)
        now = state[:left]
        state[:left] = _CRC[(now ^ data[at[:left] + k]) & 255] ^ (now >> 8)
    for i in range(np.searchsorted(falling, -_LONG_WORD)):
        rest = data[at[i] + _LONG_WORD:at[i] - falling[i]].tobytes()
        state[i] = zlib.crc32(rest, int(~state[i])) ^ 0xFFFFFFFF
    out = np.empty_like(state)
    out[order] = state
    return out


def ngram_buckets(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number and bucket of every run of 1 to ``longest`` words, and each text's number of words.

    The bucket is the CRC-32 of the run's words, joined by one space, modulo ``buckets``.
    """
    found = split_words(texts)
    if not len(found.at):
        return np.empty(0, np.int64), np.empty(0, np.int64), found.counts
    data = FOLD[text_bytes(texts)[0]]
    length = np.add.reduceat((data != 0).astype(np.int64), found.at)
    text = np.repeat(np.arange(len(texts)), found.counts)
    end = np.repeat(found.first[1:], found.counts)
    start, state = np.arange(len(found.at)), np.full(len(found.at), 0xFFFFFFFF, np.uint32)
    owners, codes = [], []
    for k in range(longest):
        if k:
            inside = start + k < end[start]
            start, state = start[inside], state[inside]
            state = _CRC[(state ^ ord(" ")) & 255] ^ (state >> 8)
        state = _feed(state, data, found.at[start + k], length[start + k])
        owners.append(text[start])
        codes.append((~state % np.uint32(buckets)).astype(np.int64))
    return np.concatenate(owners), np.concatenate(codes), found.counts


def bucket_counts(texts: DataFrame, text_col: str, longest: int, buckets: int) -> np.ndarray:
    """How many n-grams of all texts fall in each bucket. Each task sends one sum per bucket."""
    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches, "text"):
            total += np.bincount(ngram_buckets(batch.column("text"), longest, buckets)[1], minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["bucket", "n"])

    rows = (texts.select(F.col(text_col).alias("text")).mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    out = np.zeros(buckets, np.int64)
    out[rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's smoothed share in the target and the source."""
    size = len(source)
    all_source, all_target = float(source.sum() + size), float(target.sum() + size)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def text_weight(text: Column, gains: np.ndarray, longest: int) -> Column:
    """``n_words, n_features, weight`` of a text: the weight is the floored mean gain of its n-grams."""
    @F.arrow_udf("n_words long, n_features long, weight long")
    def weigh(texts: pa.Array) -> pa.Array:
        parts = [np.empty((3, 0), np.int64)]
        for part in slices([pa.record_batch([texts], names=["text"])], "text"):
            owner, code, words = ngram_buckets(part.column("text"), longest, len(gains))
            features = np.bincount(owner, minlength=part.num_rows)
            # Sums of whole numbers below 2**53 are exact as floating-point numbers.
            total = np.bincount(owner, gains[code], minlength=part.num_rows).astype(np.int64)
            parts.append(np.stack([words, features, total // np.maximum(features, 1)]))
        return pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(parts, axis=1)],
                                          names=["n_words", "n_features", "weight"])

    return weigh(text)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of a standard Gumbel variate, drawn by hash of ``seed`` and ``key``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def _sort_keys(score: pa.Array, ids: pa.Array) -> np.ndarray:
    """Byte strings that sort by falling score, then by rising id, null last."""
    parts = np.stack([~score.to_numpy(zero_copy_only=False),
                      ids.fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)], axis=1)
    return np.ascontiguousarray((parts.view(np.uint64) ^ np.uint64(1 << 63)).astype(">u8")).view("S16").ravel()


def ranked(rows: DataFrame, total: int) -> DataFrame:
    """``rows`` (with ``id`` and ``score``, both long) with ``rank``: 1 for the highest score, ties by id.

    A parallel sort by regular sampling. Every partition is sorted into a run,
    and rows at regular distances of all runs give splitters that cut the order
    into segments of nearly equal size, however the scores are spread. The
    segments are exchanged and sorted on their own; the numbers of rows in
    earlier segments make their places exact ranks. There are as many segments
    as shuffle partitions; only splitters and segment sizes reach the driver.
    """
    spark = rows.sparkSession
    segments = int(spark.conf.get("spark.sql.shuffle.partitions"))
    distance = max(1, total // (segments * _SAMPLES))
    order = [F.col("score").desc(), F.col("id").asc_nulls_last()]

    def regular(batches):
        seen = 0
        for batch in batches:
            yield batch.take(pa.array(np.arange(-seen % distance, batch.num_rows, distance)))
            seen += batch.num_rows

    sample = (rows.select("score", "id").sortWithinPartitions(*order)
              .mapInArrow(regular, "score long, id long").toArrow().combine_chunks())
    keys = np.sort(_sort_keys(sample.column("score").combine_chunks(), sample.column("id").combine_chunks()))
    splitters = keys[[k * len(keys) // segments for k in range(1, segments)]] if len(keys) else keys

    @F.arrow_udf("int")
    def segment(score: pa.Array, ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(splitters, _sort_keys(score, ids), side="right").astype(np.int32))

    dealt = saved(rows.withColumn("segment", segment("score", "id")), "segments")
    sizes = sorted(dealt.groupBy("segment").agg(F.count(F.lit(1)).alias("n")).collect())
    before = np.cumsum([0, *[r["n"] for r in sizes]]).tolist()
    starts = spark.createDataFrame([(r["segment"], n) for r, n in zip(sizes, before)], "segment int, before long")
    place = F.row_number().over(Window.partitionBy("segment").orderBy(*order))
    return (dealt.withColumn("place", place).join(F.broadcast(starts), "segment")
            .withColumn("rank", F.col("before") + F.col("place")).drop("segment", "place", "before"))


def importance_resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        target_text_col: str = "text", *, longest: int = 1, buckets: int = 10_000,
                        percent: int = 10, min_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents, likelier the more they resemble ``target``.

    Returns ``id, n_words, n_features, weight, score, rank`` for every row of
    ``docs``. Features are runs of 1 to ``longest`` words. ``weight`` is the
    floored mean gain of a text's features in thousandths (see
    ``bucket_gains``) and ``score`` adds the noise. Of the documents with at
    least ``min_words`` words, the highest scores are drawn, ties to the
    smaller id; ``rank`` is their place from 1 and null for all others.

    Ids are whole numbers. Rows with the same id are documents of their own
    and share their noise; a null id comes last among equal scores. A null or
    empty text has no features, weight 0 and is never drawn unless
    ``min_words`` is 0. Without target texts all gains come from the documents
    alone. Further columns are ignored; an empty table gives an empty result.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, longest, buckets),
                         bucket_counts(target, target_text_col, longest, buckets))
    weighed = docs.select(F.col(id_col).cast("long").alias("id"), text_weight(F.col(text_col), gains, longest).alias("w"))
    scored = saved(weighed.select("id", "w.*", (F.col("w.weight") + gumbel_noise(F.col("id"), seed)).alias("score")),
                   "scores")
    able = scored.where(F.col("n_words") >= min_words)
    total = able.count()
    drawn = F.when(F.col("rank") <= percent * total // 100, F.col("rank"))
    others = scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked(able, total).withColumn("rank", drawn).unionByName(others).withColumnRenamed("id", id_col)
