"""Groups of near-identical texts: MinHash banding, then exact comparison.

Texts are sets of shingles (runs of ``words`` consecutive words). Each set gets
a MinHash signature, cut into bands. Texts that share the hash of a band meet
in a bucket; their signatures drop clearly different ones, and the rest are
compared on their full shingle sets. All comparing happens in blocks of bounded
size, and no pair is ever a row: a block gives one row per text with the number
of its links, so a group of thousands of near copies stays small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .joins import join_few, unique_rows
from .scratch import saved
from .words import Words, mix, slices, split_words

BLOCK = 256


def bands_for(threshold: float, rows: int, recall: float) -> int:
    """Fewest bands of ``rows`` minima that bring pairs at ``threshold`` together with chance ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold ** rows))


def shingles(words: Words, size: int) -> Words:
    """Hashes of the runs of ``size`` words; a shorter text has one, of all its words."""
    n = len(words.hashes)
    if not n:
        return words
    end = np.repeat(words.first[1:], words.counts)
    begin = np.repeat(words.first[:-1], words.counts)
    at = np.arange(n)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        part = np.zeros(n, np.uint64)
        part[:max(0, n - k)] = words.hashes[k:]
        total = total * np.uint64(0xD6E8FEB86659FD93) + np.where(at + k < end, part, np.uint64(0))
    keep = (at + size <= end) | (at == begin)
    return Words(mix(total[keep]), np.concatenate([[0], np.cumsum(keep)])[words.first])


def signatures(sets: Words, length: int, seed: int = 1) -> np.ndarray:
    """One row of ``length`` 16-bit minima per text that has shingles, in order."""
    full = sets.first[:-1][sets.counts > 0]
    draw = np.random.default_rng(seed).integers(1, 2 ** 63, length, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.empty((len(full), length), np.uint16)
    for k, factor in enumerate(draw) if len(full) else ():
        hashed = ((sets.hashes * factor) >> np.uint64(32)).astype(np.uint32)
        out[:, k] = np.minimum.reduceat(hashed, full) & 0xFFFF
    return out


def _sign(length: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingles(split_words(batch.column("text")), size)
            rows = np.flatnonzero(sets.counts > 0)
            if len(rows):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(pa.array(rows)),
                     pa.array([x.tobytes() for x in signatures(sets, length)], pa.binary())],
                    names=["key", "sign"])
    return run


def in_blocks(members: DataFrame, group: str, cells: int) -> DataFrame:
    """Deal the members of each group to cells in which all pairs of the group meet.

    ``members`` has ``group``, ``key`` and ``size`` (members in the group). Small
    groups share ``cells`` cells. A large group is cut into parts of about
    ``BLOCK`` members, and each two parts meet in a cell of their own.
    """
    parts = F.ceil(F.col("size") / BLOCK).cast("int")
    return (members.withColumn("parts", parts)
            .withColumn("own", F.pmod(F.xxhash64("key", F.lit(7)), F.col("parts")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
            .withColumn("cell", F.when(F.col("parts") == 1, F.pmod(F.xxhash64(group), F.lit(cells)))
                        .otherwise(F.xxhash64(group, "low", "high")))
            .drop("size", "parts", "other"))


def _groups(rows: pd.DataFrame, group: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of each group's block in a cell, and which pairs of them are to be compared there.

    Rows go by key, so that a text has the same root in as many blocks as possible.
    """
    names = rows[[group, "low", "high"]].to_numpy()
    order = np.lexsort([rows["key"].to_numpy(), *names.T])
    names = names[order]
    cuts = np.flatnonzero((names[1:] != names[:-1]).any(axis=1)) + 1
    own = rows["own"].to_numpy()
    for at in np.split(order, cuts):
        if len(at) > 1:
            part = own[at]
            across = rows["low"].iat[at[0]] != rows["high"].iat[at[0]]
            yield at, (part[:, None] != part[None, :]) if across else ~np.eye(len(at), dtype=bool)


def _roots(linked: np.ndarray) -> np.ndarray:
    """Smallest member of each one's component."""
    label = np.arange(len(linked))
    while True:
        new = np.minimum(label, np.where(linked, label[None, :], len(linked)).min(axis=1))
        new = np.minimum(new, new[new])
        if (new == label).all():
            return label
        label = new


def _agreeing(length: int, least: float):
    """Links between the texts of a bucket whose signatures agree in a share of at least ``least``."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        keys = rows["key"].to_numpy()
        sign = np.frombuffer(b"".join(rows["sign"]), np.uint16).reshape(-1, length)
        a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for at, pairs in _groups(rows, "bucket"):
            own = sign[at]
            step = max(1, (4 << 20) // own.size)
            share = np.concatenate([(own[k:k + step, None] == own[None]).mean(axis=2)
                                    for k in range(0, len(at), step)])
            roots = _roots((share >= least) & pairs)
            moved = roots != np.arange(len(at))
            a.append(keys[at[moved]])
            b.append(keys[at[roots[moved]]])
        return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)}).drop_duplicates()
    return run


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common elements of each two sets."""
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = np.bincount(column, minlength=len(values)) > 1
    place = np.cumsum(common) - 1
    row, column = row[common[column]], place[column[common[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total, width = np.zeros((len(sets), len(sets)), np.float32), 8192
    for start in range(0, int(common.sum()), width):
        low, high = np.searchsorted(column, [start, start + width])
        has = np.zeros((len(sets), width), np.float32)
        has[row[low:high], column[low:high] - start] = 1
        total += has @ has.T
    return total


def _verified(size: int, threshold: float):
    """Per text of a block: its exact links, counting copies, and the root of what they connect."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        keys, copies = rows["key"].to_numpy(), rows["copies"].to_numpy()
        out = [pd.DataFrame({"key": keys[:0], "root": keys[:0], "links": copies[:0]})]
        for at, pairs in _groups(rows, "root"):
            found = shingles(split_words(pa.array(rows["text"].to_numpy()[at], pa.string())), size)
            sets = [np.unique(x) for x in np.split(found.hashes, found.first[1:-1])]
            both = _shared(sets)
            lengths = np.array([len(s) for s in sets], np.float32)
            linked = pairs & (both >= threshold * (lengths[:, None] + lengths[None] - both) - 1e-3)
            has = linked.any(axis=1)
            out.append(pd.DataFrame({"key": keys[at], "root": keys[at[_roots(linked)]],
                                     "links": linked @ copies[at]})[has])
        return pd.concat(out)
    return run


def near_groups(texts: DataFrame, *, words: int = 5, threshold: float = 0.8, rows: int = 6,
                recall: float = 0.999) -> DataFrame:
    """Texts with a near copy of other wording: ``key, root, links``.

    ``texts`` has ``key`` (``xxhash64`` of the text) and ``text``; equal texts
    may occur any number of times. Two texts are linked when the Jaccard
    similarity of their sets of ``words``-word shingles is at least
    ``threshold``. ``root`` is the same for all texts that links connect;
    ``links`` counts the rows with a linked text of other wording. Texts
    without such a link, without words or null are not in the result. A pair at
    the threshold is missed with a chance of at most ``1 - recall``; closer
    pairs are missed less often.
    """
    bands = bands_for(threshold, rows, recall)
    length = bands * rows
    source = texts.select("key", "text").where("key is not null and text is not null")
    signed = unique_rows(saved(source.mapInArrow(_sign(length, words), "key long, sign binary"), "signatures"), "key")
    # 40 bits: different bands rarely share a bucket, which only costs a comparison, and less is shuffled.
    buckets = signed.select("key", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)), lambda i: F.shiftrightunsigned(
            F.xxhash64(F.substring("sign", i * (2 * rows) + 1, F.lit(2 * rows)), i), 24))).alias("bucket"))
    shared = saved(buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "shared-buckets")
    members = saved(join_few(buckets, shared, "bucket"), "buckets")
    signs = join_few(signed, saved(members.select("key").distinct(), "members"), "key")
    # Five standard deviations of the estimate below the threshold: true links pass.
    least = threshold - 5 * math.sqrt(threshold * (1 - threshold) / length)
    likely = (in_blocks(members, "bucket", members.count() // 2000 + 1).join(signs, "key")
              .groupBy("cell").applyInPandas(_agreeing(length, least), "a long, b long"))
    candidates = components(likely)
    sizes = candidates.groupBy("root").agg(F.count(F.lit(1)).alias("size"))
    candidates = saved(candidates.join(sizes, "root").withColumnRenamed("node", "key"), "candidates")
    once = (join_few(source, candidates.select("key"), "key")
            .groupBy("key").agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies")))
    blocks = (in_blocks(candidates.join(once, "key"), "root", candidates.count() // 500 + 1)
              .groupBy("cell").applyInPandas(_verified(words, threshold), "key long, root long, links long"))
    verified = saved(blocks, "verified")
    joined = components(verified.select(F.col("key").alias("a"), F.col("root").alias("b")))
    return (verified.groupBy("key").agg(F.sum("links").alias("links"))
            .join(joined.withColumnRenamed("node", "key"), "key").select("key", "root", "links"))
