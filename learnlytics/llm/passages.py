"""Passages that repeat across documents, and their removal."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate, compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .joins import join_few
from .minhash import near_groups
from .scratch import saved
from .words import Words, mix, slices, split_words, text_bytes

_SHORT = np.uint64(24)  # bits that a short key leaves out
_TEXT_BYTES = 1 << 20  # handled at once: a stretch takes about a hundred times the memory of its words


def _chained(words: Words, at: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each place of ``at``."""
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words.hashes[at + k]
    return mix(total)


def _sliding(values: np.ndarray, size: int, best: np.ufunc) -> np.ndarray:
    """``best`` of each ``size`` consecutive values."""
    span = 1
    while 2 * span <= size:
        values = best(values[:-span], values[span:])
        span *= 2
    return best(values[:len(values) - size + span], values[size - span:]) if size > span else values


def stretch_starts(words: Words, words_in_shingle: int, run: int, passage: int) -> np.ndarray:
    """Words at which a stretch of ``run`` words begins, chosen by what the text says there.

    Each window of ``passage - run + 1`` shingles has its smallest hash as
    one-row MinHash signature, and a stretch begins at that shingle. So two
    texts that share ``passage`` words in a row have a stretch in common,
    whatever stands around them.
    """
    window = passage - run + 1
    if len(words.hashes) < passage:
        return np.empty(0, np.int64)
    order = _chained(words, np.arange(len(words.hashes) - words_in_shingle + 1), words_in_shingle)
    least = _sliding(order, window, np.minimum)[:len(words.hashes) - passage + 1]
    end = np.repeat(words.first[1:], words.counts)[:len(least)]
    least[np.arange(len(least)) + passage > end] = 0
    edge = np.zeros(window - 1, np.uint64)
    chosen = _sliding(np.concatenate([edge, least, edge]), window, np.maximum)
    return np.flatnonzero((chosen > 0) & (chosen == order[:len(chosen)]))


def _lost_words(batch: pa.RecordBatch, words: Words) -> np.ndarray:
    """Which words stand in lines that the column ``lost`` lists by number."""
    data, offsets = text_bytes(batch.column("text"))
    breaks = np.flatnonzero(data == ord("\n"))
    text = np.repeat(np.arange(batch.num_rows), words.counts)
    numbers = batch.column("lost")
    owner = np.repeat(np.arange(batch.num_rows), numbers.value_lengths().to_numpy(zero_copy_only=False))
    # The text's number is added, as a new text begins a new line without a line break.
    lost = np.searchsorted(breaks, offsets[owner]) + owner + numbers.flatten().to_numpy(zero_copy_only=False)
    return np.isin(np.searchsorted(breaks, words.at) + text, lost)


def _stretches(batch: pa.RecordBatch, words: Words, shape: tuple[int, int, int]) -> tuple[np.ndarray, ...]:
    """First word and hash of each stretch outside the ``lost`` lines of its text, and which words are in these lines."""
    begin, run, gone = stretch_starts(words, *shape), shape[1], _lost_words(batch, words)
    lost = np.concatenate([[0], np.cumsum(gone)])
    begin = begin[lost[begin + run] == lost[begin]]
    return begin, _chained(words, begin, run), gone


def _short_keys(*shape: int):
    """Rows ``short``: the first 40 bits of each stretch's hash, enough to tell most of those that occur once."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _TEXT_BYTES):
            _, keys, _ = _stretches(batch, split_words(batch.column("text")), shape)
            yield pa.RecordBatch.from_arrays([pa.array((keys >> _SHORT).view(np.int64))], names=["short"])
    return rows


def _bitmap(short: DataFrame) -> np.ndarray:
    """Two bits for each short key, set in a bitmap of 32 MB at most."""
    size = min(28, max(15, math.ceil(math.log2(24 * short.count() + 1))))
    places = F.array(F.shiftrightunsigned("short", 40 - size), F.col("short").bitwiseAND((1 << size) - 1))
    parts = (short.select(F.explode(places).alias("place")).groupBy(F.shiftright("place", 15).alias("part"))
             .agg(F.bitmap_construct_agg(F.col("place") % (1 << 15)).alias("bits")).toArrow())
    bits = np.zeros((1 << size - 15, 1 << 12), np.uint8)
    for part, found in zip(parts.column("part").to_pylist(), parts.column("bits").to_pylist()):
        bits[part] = np.frombuffer(found, np.uint8)
    return bits.ravel()


def _in_bitmap(bits: np.ndarray, short: np.ndarray) -> np.ndarray:
    """Whether a short key may be in the bitmap: true for all that are, and for about one in a hundred others."""
    size = (8 * len(bits)).bit_length() - 1
    high, low = (short >> np.uint64(40 - size)).astype(np.int64), (short & np.uint64((1 << size) - 1)).astype(np.int64)
    return (bits[high >> 3] >> (high & 7) & bits[low >> 3] >> (low & 7) & 1).astype(bool)


def _binary(table: np.ndarray) -> pa.Array:
    """Each row of ``table`` as one binary value."""
    ends = (np.arange(len(table) + 1) * table.shape[1] * table.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(table), [None, pa.py_buffer(ends),
                                                           pa.py_buffer(np.ascontiguousarray(table))])


def _by_byte(steps: np.ndarray) -> np.ndarray:
    """The lowest bytes of each row's numbers, then the next ones: the high bytes of small numbers compress to nothing."""
    parts = np.ascontiguousarray(steps, np.int32).view(np.uint8).reshape(*steps.shape, 4)
    return parts.transpose(0, 2, 1).reshape(len(steps), -1)


def _from_bytes(parts: np.ndarray) -> np.ndarray:
    """The numbers that ``_by_byte`` took apart."""
    rows = parts.reshape(len(parts), 4, -1).transpose(0, 2, 1)
    return np.ascontiguousarray(rows).view(np.int32)[:, :, 0]


def _surroundings(repeated: Broadcast, *shape: int):
    """Rows ``id, at, key, before, after, places`` of the stretches that may be in the bitmap ``repeated``.

    ``before`` and ``after`` are 32-bit hashes of the words on either side, as
    many as a passage is longer than a stretch, the nearest first; 0 stands for
    those beyond the text or in ``lost`` lines. For 0 words more and up to that
    number, ``places`` has the line and the character in it at which the stretch
    then begins, and the characters from its own beginning to the new one and to
    the new end. Each of these four series is kept as its steps.
    """
    run, reach = shape[1], max(shape[2] - shape[1], 1)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _TEXT_BYTES):
            words = split_words(batch.column("text"))
            begin, key, gone = _stretches(batch, words, shape)
            likely = _in_bitmap(repeated.value, key >> _SHORT)
            if not likely.any():
                continue
            data, offsets = text_bytes(batch.column("text"))
            begin, key = begin[likely], key[likely].view(np.int64)
            row = np.searchsorted(words.first, begin, side="right") - 1
            low, high = words.first[row][:, None], words.first[row + 1][:, None]
            more = np.arange(reach + 1)
            left, right = begin[:, None] - more, begin[:, None] + run - 1 + more
            hashes = np.where(gone, np.uint64(0), words.hashes >> np.uint64(32)).astype(np.uint32)
            first, last = np.maximum(left, low), np.minimum(right, high - 1)
            before = np.where(left >= low, hashes[first], np.uint32(0))[:, 1:]
            after = np.where(right < high, hashes[last], np.uint32(0))[:, 1:]

            chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            breaks = np.flatnonzero(data == ord("\n"))
            text = np.repeat(np.arange(batch.num_rows), words.counts)
            passed, earlier = np.searchsorted(breaks, words.at), np.searchsorted(breaks, offsets[text])
            line = np.where(passed > earlier, np.append(breaks, 0)[passed - 1] + 1, offsets[text])
            line_end = np.minimum(np.append(breaks, len(data))[passed], offsets[text + 1])
            start, stop = chars[words.at], chars[np.minimum(np.append(words.at[1:], len(data)), line_end)]
            origin = start[begin][:, None]
            places = np.concatenate([np.diff(x, axis=1, prepend=0) for x in (
                (passed - earlier)[first], (start - chars[line])[first], start[first] - origin, stop[last] - origin)],
                axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row)), pa.array((begin - words.first[row]).astype(np.int32)),
                 pa.array(key), _binary(before), _binary(after), _binary(_by_byte(places))],
                names=["id", "at", "key", "before", "after", "places"])
    return rows


def _widened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches to remove, with the words on both sides that they share with the kept one."""
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        removed = batch.column("removed").to_numpy(zero_copy_only=False)

        def table(column: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(batch.column(column).to_pylist()), kind).reshape(n, -1)

        def common(side: str) -> np.ndarray:
            own = table(side, np.uint32)
            same = (own == table(f"kept_{side}", np.uint32)) & (own != 0)
            return np.where(removed, np.logical_and.accumulate(same, axis=1).sum(axis=1), 0)

        steps = np.split(_from_bytes(table("places", np.uint8)), 4, axis=1)
        line, start, begin, end = (x.cumsum(axis=1, dtype=np.int32) for x in steps)
        row, back, on = np.arange(n), common("before"), common("after")
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(line[row, back]), pa.array(start[row, back]),
             pa.array(end[row, on] - begin[row, back]), *[batch.column(c) for c in ("key", "kept_in", "removed")]],
            names=["id", "paragraph", "start", "length", "class_id", "kept_in", "removed"])


def _with_lists(docs: DataFrame, rows: DataFrame, value: Column, name: str, how: str) -> DataFrame:
    """``docs`` with the column ``name``: the set of values that ``rows`` has for their ``id``."""
    lists = saved(rows.groupBy("id").agg(F.collect_set(value).alias(name)), name)
    entries = lists.agg(F.sum(F.size(name))).first()[0] or 0
    return join_few(docs, lists, "id", how, nulls=True, most=10_000, size=entries)


def _shared_stretches(docs: DataFrame, words: int, run: int, passage: int) -> DataFrame:
    """Stretches that occur in two documents or more; the one with the lowest id keeps its own."""
    name, shape = docs.schema["id"].dataType.simpleString(), (words, run, passage)
    docs = docs.where(F.length("text") >= 2 * passage - 1)
    repeated = saved(docs.select("text", "lost").mapInArrow(_short_keys(*shape), "short long")
                     .groupBy("short").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("short"), "repeated-keys")
    # The texts are read again instead of shuffled: a bitmap tells which of their stretches can have a partner.
    around = saved(docs.mapInArrow(_surroundings(docs.sparkSession.sparkContext.broadcast(_bitmap(repeated)), *shape),
                                   f"id {name}, at int, key long, before binary, after binary, places binary"), "around")
    shared = saved(
        around.groupBy("key").agg(F.min(F.struct("id", "at")).alias("kept"), F.max(F.struct("id")).alias("last"))
        .where(~F.col("kept.id").eqNullSafe(F.col("last.id")))
        .select(F.struct("key", F.col("kept.id").alias("id"), F.col("kept.at").alias("at")).alias("place")), "shared")
    first = join_few(around.withColumn("place", F.struct("key", "id", "at")), shared, "place")
    kept = saved(first.groupBy("key").agg(
        F.first("id").alias("kept_in"), F.first("before").alias("kept_before"), F.first("after").alias("kept_after")),
        "kept")
    # Both tables are written first, so that a hot stretch can be split among tasks in the join.
    return (join_few(around.drop("at"), kept, "key", most=100_000)
            .withColumn("removed", ~F.col("id").eqNullSafe(F.col("kept_in")))
            .mapInArrow(_widened, f"id {name}, paragraph int, start int, length int, class_id long, "
                                  f"kept_in {name}, removed boolean"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                      min_words: int = 20, words: int = 5, threshold: float = 0.8, recall: float = 0.999,
                      run: int = 25, passage: int = 50) -> DataFrame:
    """Passages that occur more than once: ``id, paragraph, start, length, class_id, kept_in, removed``.

    There are two kinds. A *paragraph* is a line of at least ``min_words``
    words; shorter ones repeat by chance and are left alone. Two paragraphs are
    linked when they are equal or when the Jaccard similarity of their
    ``words``-word shingles is at least ``threshold``. What links connect is one
    class. Its first paragraph (lowest id, then lowest number) stays, the others
    are marked as ``removed``. A *stretch* is a run of ``run`` words that stands
    in two documents or more, inside longer paragraphs or across line breaks;
    all but the document with the lowest id lose it. Any ``passage`` equal words
    in a row contain a common stretch; a longer passage has several, which
    overlap. Those to remove are widened to both sides, by up to ``passage -
    run`` words, as far as the kept text has the same words, so that together
    they cover all of a common passage. Paragraphs marked as ``removed``
    neither keep nor lose stretches. Stretches inside a paragraph that is in the
    result with the same ``kept_in`` and ``removed`` are left out.

    ``kept_in`` is the id of the document that keeps the passage. ``paragraph``
    counts all lines of the document from 0; the passage begins ``start``
    characters into that line and has ``length`` characters, line breaks
    included.

    A null text has no passages. Repeated rows count as one document. A null
    id sorts before all others. Further columns of ``docs`` are ignored; an
    empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    lines = (docs.select("id", F.posexplode(F.split("text", "\n")).alias("paragraph", "text"))
             .where((F.length("text") >= 2 * min_words - 1) & (F.regexp_count("text", F.lit(r"\S+")) >= min_words))
             .withColumn("key", F.xxhash64("text")))
    groups = near_groups(lines.select("key", "text"), words=words, threshold=threshold, rows=4, recall=recall)
    places = saved(lines.select("id", "paragraph", F.length("text").alias("length"), "key"), "paragraphs")
    copies = places.groupBy("key").agg(F.min(F.struct("id", "paragraph")).alias("first"),
                                       F.max(F.struct("id", "paragraph")).alias("last"))
    classes = saved(copies.join(groups, "key", "left").where("root is not null or not (first <=> last)")
                    .select("key", F.coalesce("root", "key").alias("class_id"), "first"), "classes")
    kept = classes.groupBy("class_id").agg(F.min("first").alias("kept"))
    paragraphs = saved(
        places.join(classes.select("key", "class_id").join(kept, "class_id"), "key")
        .select("id", "paragraph", F.lit(0).alias("start"), "length", "class_id", F.col("kept.id").alias("kept_in"),
                (~F.struct("id", "paragraph").eqNullSafe(F.col("kept"))).alias("removed")), "repeated")
    rest = (_with_lists(docs, paragraphs.where("removed"), F.col("paragraph"), "lost", "left")
            .select("id", "text", F.coalesce("lost", F.array().cast("array<int>")).alias("lost")))
    s, p = _shared_stretches(rest, words, run, passage).alias("s"), paragraphs.alias("p")
    inside = ((F.col("s.paragraph") == F.col("p.paragraph")) & F.col("s.id").eqNullSafe(F.col("p.id"))
              & F.col("s.kept_in").eqNullSafe(F.col("p.kept_in")) & (F.col("s.removed") == F.col("p.removed"))
              & (F.col("s.start") + F.col("s.length") <= F.col("p.length")))
    return paragraphs.unionByName(s.join(p, inside, "left_anti")).withColumnRenamed("id", id_col)


def _cut(text: str, passages: list[dict]) -> str:
    """``text`` without the passages; lines that lose all their words go."""
    lines = text.split("\n")
    begins = list(accumulate((len(x) + 1 for x in lines), initial=0))
    stays = np.ones(begins[-1], bool)
    for p in passages:
        begin = begins[p["paragraph"]] + p["start"]
        stays[begin:begin + p["length"]] = False
    rest = []
    for line, begin in zip(lines, begins):
        part = stays[begin:begin + len(line)]
        left = line if part.all() else "".join(compress(line, part))
        if left is line or any(map(str.isalnum, left)):
            rest.append(left)
    return "\n".join(rest)


@F.pandas_udf(T.StringType())
def _without(text: pd.Series, gone: pd.Series) -> pd.Series:
    return pd.Series([_cut(*x) for x in zip(text, gone)], dtype=object)


def remove_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``docs`` without the passages that ``repeated_passages`` marks as removed.

    Columns stay as they are, but for the text of documents that lose a
    passage. A document of which no word is left goes; documents that lose
    nothing stay, empty ones included.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.struct("*").alias("g_row"))
    joined = _with_lists(rows, passages.where("removed").withColumnRenamed(id_col, "id"),
                         F.struct("paragraph", "start", "length"), "gone", "left")
    whole = F.col("g_row")[text_col]
    hit = F.col("gone").isNotNull() & whole.isNotNull()
    none = F.array().cast("array<struct<paragraph:int,start:int,length:int>>")
    text = F.when(hit, _without(F.when(hit, whole).otherwise(""), F.when(hit, F.col("gone")).otherwise(none)))
    rest = joined.select(hit.alias("g_hit"), text.alias("g_text"), "g_row")
    return (rest.where(~F.col("g_hit") | F.col("g_text").rlike(r"\S"))
            .select(*[F.when(F.col("g_hit"), F.col("g_text")).otherwise(F.col("g_row")[c]).alias(c)
                      if c == text_col else F.col("g_row")[c].alias(c) for c in docs.columns]))
