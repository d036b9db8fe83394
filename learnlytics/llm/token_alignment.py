"""Aligning the tokens that two tokenizers make of the same texts.

Both cut a text into runs of bytes, so each has a token-byte incidence matrix.
Their product links tokens that overlap; where no overlap crosses, both end and
a group of tokens is complete. The product of the group incidences links the
token ids that stand for the same stretch of text.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scratch import saved
from .words import slices

_PRODUCTS = 1 << 22
_LONG_TEXT = 100_000
# How byte-level vocabularies split a text before they merge bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WORD_END = re.compile(r"(?<=[!-~\w])(?= \S)")
# The same within a token's bytes; a no-break space (C2 A0) ends no word.
_WORD_END_BYTES = re.compile(rb"([!-~]|(?<!\xC2)[\x80-\xFF]) ")


@dataclass
class Rows:
    """A sparse matrix by rows: row ``r`` has ``column`` and ``value`` from ``first[r]`` to ``first[r + 1]``."""

    first: np.ndarray
    column: np.ndarray
    value: np.ndarray


def from_cells(row: np.ndarray, column: np.ndarray, height: int, width: int) -> Rows:
    """The matrix that counts how often each cell is named."""
    cell, value = np.unique(row * width + column, return_counts=True)
    return Rows(np.searchsorted(cell, np.arange(height + 1) * width), cell % width, value)


def transposed(m: Rows, width: int) -> Rows:
    row = np.repeat(np.arange(len(m.first) - 1), np.diff(m.first))
    order = np.argsort(m.column, kind="stable")
    return Rows(np.concatenate([[0], np.cumsum(np.bincount(m.column, minlength=width))]), row[order], m.value[order])


def product(a: Rows, b: Rows, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of the cells of ``a`` times ``b``, which has ``width`` columns.

    By Gustavson's method: a row of the product adds up the rows of ``b`` that
    the columns of this row of ``a`` name. Rows are taken in blocks with a
    bounded number of single products (one row at least).
    """
    reach = np.diff(b.first)[a.column]
    done = np.concatenate([[0], np.cumsum(reach)])
    out, start, height = [np.empty((3, 0), np.int64)], 0, len(a.first) - 1
    while start < height:
        stop = int(np.searchsorted(done[a.first], done[a.first[start]] + _PRODUCTS, side="right")) - 1
        stop = min(max(stop, start + 1), height)
        low, high = a.first[start], a.first[stop]
        times = reach[low:high]
        row = np.repeat(np.repeat(np.arange(start, stop), np.diff(a.first[start:stop + 1])), times)
        at = np.arange(len(row)) + np.repeat(b.first[a.column[low:high]] - done[low:high] + done[low], times)
        cell, value = row * width + b.column[at], np.repeat(a.value[low:high], times) * b.value[at]
        if (cell[1:] < cell[:-1]).any():
            order = np.argsort(cell, kind="stable")
            cell, value = cell[order], value[order]
        new = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]])[:len(cell)])
        if len(new):
            out.append(np.stack([cell[new] // width, cell[new] % width, np.add.reduceat(value, new)]))
        start = stop
    return tuple(np.concatenate(out, axis=1))


def _spelled_bytes() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


def _by_rank(spec: dict, table: list[bytes]):
    """A faster encoder for a byte-level vocabulary that numbers its tokens in the order of its merges, else None."""
    from tiktoken import Encoding
    names, merges = spec["model"]["vocab"], spec["model"].get("merges", [])
    made = [names["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
    splits = spec["pre_tokenizer"] or {}
    if (spec["normalizer"] or splits.get("type") != "ByteLevel" or splits.get("add_prefix_space")
            or not splits.get("use_regex", True) or made != list(range(256, 256 + len(made)))):
        return None
    return Encoding("ranks", pat_str=_SPLIT, mergeable_ranks={table[i]: i for i in names.values()}, special_tokens={})


@lru_cache(maxsize=4)
def _encoder(kind: str, data: bytes) -> tuple[Callable[[list[str]], list[list[int]]], list[bytes]]:
    """A function from texts to token ids, and the bytes that each id stands for."""
    if kind == ".json":
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks share the cores already
        from tokenizers import Tokenizer
        bpe = Tokenizer.from_str(data.decode())
        bpe.encode_special_tokens = True
        spelled, names = _spelled_bytes(), bpe.get_vocab(with_added_tokens=True)
        table = [b""] * (max(names.values()) + 1)
        for name, token in names.items():
            table[token] = bytes(spelled[c] for c in name)
        ranked = _by_rank(json.loads(data), table)

        def encode(texts: list[str]) -> list[list[int]]:
            # Very long runs of blanks are too much for the faster encoder.
            return [ranked.encode_ordinary(f" {t}") if ranked and len(t) < _LONG_TEXT
                    else bpe.encode(f" {t}", add_special_tokens=False).ids for t in texts]

        return encode, table
    from sentencepiece import SentencePieceProcessor
    pieces = SentencePieceProcessor(model_proto=data)
    table = [bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i)
             else pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(pieces.get_piece_size())]
    return lambda texts: pieces.encode(texts, num_threads=1), table


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer's file, sent to the tasks as it is: ``.json`` (byte-level BPE) or ``.model`` (pieces)."""

    kind: str
    data: bytes

    @staticmethod
    def read(path: str) -> TokenizerFile:
        with open(path, "rb") as file:
            return TokenizerFile(os.path.splitext(path)[1], file.read())

    def encoder(self) -> tuple[Callable[[list[str]], list[list[int]]], list[bytes]]:
        return _encoder(self.kind, self.data)

    @property
    def size(self) -> int:
        return len(self.encoder()[1])


@lru_cache(maxsize=4)
def _printed(sizes: tuple[int, int]) -> np.ndarray:
    """Every id of both vocabularies in decimal, after a comma and after the sign that begins its side of a group."""
    return np.array([f"{sign}{i}" for size, begin in zip(sizes, ";|") for sign in (",", begin) for i in range(size)],
                    dtype=object)


def _written_groups(found: Aligned, count: int, sizes: tuple[int, int]) -> list[str]:
    """The groups of each text: ids by comma, ``|`` between both sides, ``;`` between groups."""
    begins = [np.diff(g, prepend=-1) > 0 for g in found.group]
    signed = np.concatenate([found.ids[0] + sizes[0] * begins[0], found.ids[1] + sizes[1] * begins[1] + 2 * sizes[0]])
    order = np.argsort(np.concatenate([found.group[0] * 2, found.group[1] * 2 + 1]), kind="stable")
    parts = _printed(sizes)[signed[order]].tolist()
    edges = np.searchsorted(np.concatenate(found.text)[order], np.arange(count + 1)).tolist()
    return ["".join(parts[low:high])[1:] for low, high in zip(edges[:-1], edges[1:])]


@dataclass
class Aligned:
    """The tokens of some texts and their links. ``text`` and ``group`` number both from 0."""

    ids: tuple[np.ndarray, np.ndarray]
    text: tuple[np.ndarray, np.ndarray]
    group: tuple[np.ndarray, np.ndarray]
    overlaps: tuple[np.ndarray, np.ndarray, np.ndarray]
    links: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def align(texts: list[str | None], first: TokenizerFile, second: TokenizerFile) -> Aligned:
    """Encode texts twice and link the tokens.

    ``overlaps`` has the numbers of two tokens and their common bytes; ``links``
    has text, both ids and how many pairs of tokens with these ids share a
    group. A text that is empty or null, or whose tokens do not spell a space
    and the text, has no tokens.
    """
    some = [i for i, t in enumerate(texts) if t]
    sides = []
    for tokenizer in (first, second):
        encode, spelled = tokenizer.encoder()
        sides.append((encode([texts[i] for i in some]), spelled))
    wanted = [b" " + texts[i].encode() for i in some]
    kept = np.ones(len(some), bool)
    for found, spelled in sides:
        kept &= [b"".join(map(spelled.__getitem__, ids)) == text for ids, text in zip(found, wanted)]
    ids, text, matrices = [], [], []
    for found, spelled in sides:
        count = np.fromiter(map(len, found), np.int64, len(some))
        token = np.fromiter(chain.from_iterable(found), np.int64, count.sum())[np.repeat(kept, count)]
        edges = np.concatenate([[0], np.cumsum(np.fromiter(map(len, spelled), np.int64, len(spelled))[token])])
        ids.append(token)
        text.append(np.repeat(np.array(some, np.int64)[kept], count[kept]))
        matrices.append(Rows(edges, np.arange(edges[-1]), np.ones(edges[-1], np.int64)))
    a, b, shared = product(matrices[0], transposed(matrices[1], len(matrices[1].column)), len(ids[1]))
    # Sorted overlaps go down like stairs: both tokens change only where both tokenizers end one.
    stairs = np.cumsum((np.diff(a, prepend=-1) > 0) & (np.diff(b, prepend=-1) > 0)) - 1
    group = [np.empty(len(x), np.int64) for x in ids]
    group[0][a], group[1][b] = stairs, stairs
    groups, widest = int(stairs[-1]) + 1 if len(stairs) else 0, len(sides[1][1])
    own, row = np.unique(text[0] * len(sides[0][1]) + ids[0], return_inverse=True)
    row, column, times = product(from_cells(row, group[0], len(own), groups),
                                 from_cells(group[1], ids[1], groups, widest), widest)
    text_of, id_of = np.divmod(own[row], len(sides[0][1]))
    return Aligned(tuple(ids), tuple(text), tuple(group), (a, b, shared), (text_of, id_of, column, times))


def _gathered(first: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the given ``rows`` of a ragged table, one after the other: the row's place and each cell's number."""
    size = np.diff(first)[rows]
    start = np.concatenate([[0], np.cumsum(size)])
    return np.repeat(np.arange(len(rows)), size), np.arange(start[-1]) + np.repeat(first[rows] - start[:-1], size)


def _aligned_texts(first: TokenizerFile, second: TokenizerFile):
    """Align texts word by word: each different word of a batch is encoded and linked once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = first.size, second.size
        # A text can be cut before a space if no token of either vocabulary reaches from a word into it.
        alone = not any(_WORD_END_BYTES.search(token) for t in (first, second) for token in t.encoder()[1])
        for batch in slices(batches, "text", limit=2 << 20):
            n, words = batch.num_rows, {}
            cut = [(_WORD_END.split(f" {t}") if alone else [f" {t}"]) if t else [] for t in batch.column("text").to_pylist()]
            used = np.array([words.setdefault(w, len(words)) for parts in cut for w in parts], np.int64)
            text = np.repeat(np.arange(n), [len(parts) for parts in cut])
            found = align([w[1:] for w in words], first, second)
            tokens = np.stack([np.bincount(t, minlength=len(words)) for t in found.text])
            whole = np.ones(n, bool)
            whole[text[tokens[0][used] == 0]] = False
            used, text = used[whole[text]], text[whole[text]]

            def per_text(of_word: np.ndarray) -> pa.Array:
                return pa.array(np.bincount(text, of_word[used], minlength=n).astype(np.int64))

            written = _written_groups(found, len(words), sizes)
            edges = np.searchsorted(text, np.arange(n + 1)).tolist()
            digests = [hashlib.sha256(";".join([written[w] for w in used[low:high].tolist()]).encode()).hexdigest()
                       if high > low else "" for low, high in zip(edges[:-1], edges[1:])]
            groups = np.bincount(found.text[0][np.diff(found.group[0], prepend=-1) > 0], minlength=len(words))
            overlaps = np.bincount(found.text[0][found.overlaps[0]], minlength=len(words))
            word, a, b, times = found.links
            part, at = _gathered(np.searchsorted(word, np.arange(len(words) + 1)), used)
            wide = sizes[0] * sizes[1]
            pairs, same = np.unique(text[part] * wide + a[at] * sizes[1] + b[at], return_inverse=True)
            offsets = pa.array(np.searchsorted(pairs, np.arange(n + 1) * wide), pa.int32())
            often = np.bincount(same, times[at], minlength=len(pairs)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), per_text(tokens[0]), per_text(tokens[1]), per_text(groups), per_text(overlaps),
                 per_text(np.bincount(word, times, minlength=len(words))), pa.array(digests, pa.string()),
                 pa.ListArray.from_arrays(offsets, pa.array(pairs % wide)), pa.ListArray.from_arrays(offsets, pa.array(often))],
                names=["id", "n_a", "n_b", "n_groups", "n_overlaps", "n_links", "groups_sha256", "pairs", "times"])
    return run


def _frequent(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The id pairs found in most texts, ``most`` at the utmost, sorted, with their counts."""
    level = F.floor(F.log2("n"))
    sizes = {r["level"]: r["n"] for r in counts.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("n")).collect()}
    bar, total = 64, 0
    for at in sorted(sizes, reverse=True):
        total += sizes[at]
        if total > most:
            break
        bar = at
    found = counts.where(level >= bar).toArrow()
    pair, n = (found.column(c).to_numpy() for c in ("pair", "n"))
    order = np.argsort(pair)
    return pair[order], n[order]


def align_tokens(docs: DataFrame, first: TokenizerFile, second: TokenizerFile, id_col: str = "doc_id",
                 text_col: str = "text", *, frequent: int = 1_000_000) -> DataFrame:
    """How the tokens of two tokenizers correspond in each text, and how usual these links are.

    Returns ``id, n_a, n_b`` (tokens), ``n_groups``, ``n_overlaps`` (token
    pairs with common bytes), ``n_links`` (token pairs that share a group),
    ``n_best, count_sum`` and ``groups_sha256``. The count of an id pair is the
    number of texts that hold it linked. ``count_sum`` adds it up over a text's
    links, and ``n_best`` counts the links whose pair has the highest count
    that its first id reaches anywhere, ties included.

    The ``frequent`` most usual pairs are looked up inside the tasks, so that
    none of them becomes a hot key; the rare rest is joined. Repeated rows are
    texts of their own. A null or empty text, or one that either tokenizer
    changes, has no tokens: zeros and an empty digest. Further columns are
    ignored; an empty table gives an empty result.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = (f"id {kind}, n_a long, n_b long, n_groups long, n_overlaps long, n_links long, groups_sha256 string, "
              "pairs array<long>, times array<long>")
    texts = saved(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                  .mapInArrow(_aligned_texts(first, second), schema)
                  .withColumn("row", F.monotonically_increasing_id()), "alignment")
    counts = saved(texts.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n")),
                   "pair-counts")
    width = second.size
    tops = counts.groupBy(F.expr(f"pair div {width}").alias("a")).agg(F.max("n").alias("top")).toArrow()
    best = np.zeros(first.size, np.int64)
    best[tops.column("a").to_numpy()] = tops.column("top").to_numpy()
    known, known_n = _frequent(counts, frequent)

    @F.arrow_udf("n_best long, count_sum long, rest array<struct<pair: long, times: long, top: long>>")
    def look_up(pairs: pa.Array, times: pa.Array) -> pa.Array:
        edges = pairs.offsets.to_numpy().astype(np.int64)
        pair, often = (x.values.to_numpy(zero_copy_only=False)[edges[0]:edges[-1]] for x in (pairs, times))
        edges = edges - edges[0]
        at = np.minimum(np.searchsorted(known, pair), max(len(known) - 1, 0))
        hit = known[at] == pair if len(known) else np.zeros(len(pair), bool)
        n, top = (known_n[at] * hit if len(known) else np.zeros(len(pair), np.int64)), best[pair // width]
        sums = [np.diff(np.concatenate([[0], np.cumsum(x)])[edges]) for x in (often * (hit & (n == top)), often * n)]
        rest = pa.StructArray.from_arrays([pa.array(x[~hit]) for x in (pair, often, top)], names=["pair", "times", "top"])
        left = pa.array(np.concatenate([[0], np.cumsum(~hit)])[edges], pa.int32())
        return pa.StructArray.from_arrays([*map(pa.array, sums), pa.ListArray.from_arrays(left, rest)],
                                          names=["n_best", "count_sum", "rest"])

    found = saved(texts.select("*", look_up("pairs", "times").alias("f")).drop("pairs", "times")
                  .select("*", "f.*").drop("f"), "frequent-pairs")
    rare = (found.select("row", F.inline("rest")).join(counts, "pair").groupBy("row")
            .agg(F.sum(F.when(F.col("n") == F.col("top"), F.col("times")).otherwise(0)).alias("rare_best"),
                 F.sum(F.col("n") * F.col("times")).alias("rare_sum")))
    return (found.join(rare, "row", "left")
            .select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_overlaps", "n_links",
                    (F.col("n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
                    (F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"), "groups_sha256"))
