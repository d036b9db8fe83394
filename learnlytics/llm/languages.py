"""Language identification with error-correcting output codes."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import slices, text_bytes

WIDTH = 2048
_LETTERS = np.arange(256, dtype=np.uint32)
_LETTERS[:128] = ord(" ")
_LETTERS[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTERS[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def ngram_vectors(texts: pa.Array) -> np.ndarray:
    """Unit vectors of hashed counts of letter runs of three bytes, a row per text."""
    data, offsets = text_bytes(texts)
    out = np.zeros((len(texts), WIDTH), np.float32)
    if len(data) > 2:
        letters = _LETTERS[data]
        code = ((letters[:-2] * np.uint32(0x01000193) + letters[1:-1]) * np.uint32(0x01000193) + letters[2:])
        code = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - int(math.log2(WIDTH)))
        row = np.repeat(np.arange(len(texts)), np.diff(offsets))
        inside = row[:-2] == row[2:]
        counts = np.bincount(row[:-2][inside] * WIDTH + code[inside], minlength=out.size)
        out = np.sqrt(counts.reshape(out.shape), dtype=np.float32)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def codewords(n: int, seed: int = 1) -> np.ndarray:
    """A row of -1 and 1 per class: all ways to part up to seven classes in two, else random ones."""
    if n <= 7:
        return np.array([[1 if k == 0 or (split >> (k - 1)) & 1 else -1 for split in range(2 ** (n - 1) - 1)]
                         for k in range(n)], np.float32).reshape(n, -1)
    return np.random.default_rng(seed).choice(np.float32([-1, 1]), (n, 12 * math.ceil(math.log2(n))))


@dataclass
class LanguageModel:
    """One linear classifier per bit of the codewords; ``trust`` weighs the bits when decoding."""

    names: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def shares(self, vectors: np.ndarray) -> np.ndarray:
        """For each text, what speaks for each language: from the weighted hinge losses to its codeword."""
        margins = vectors @ self.weights + self.bias
        loss = np.stack([np.maximum(0, 1 - margins * code) @ self.trust for code in self.codes], axis=1)
        odds = np.exp(4 * (loss.min(axis=1, keepdims=True) - loss))
        return odds / odds.sum(axis=1, keepdims=True)


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", *,
                  per_language: int = 500, ridge: float = 0.1, seed: int = 42) -> LanguageModel:
    """Fit the classifiers on about ``per_language`` documents of each language, chosen by hash of the id.

    Only their n-gram vectors reach the driver. Rows with a null text or
    language are not used; without any row the model knows no language.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    rows = rows.where("lang is not null and text is not null")
    known = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not known:
        return LanguageModel([], *[np.empty(0)] * 4)
    share = F.create_map(*[F.lit(x) for lang, n in known.items() for x in (lang, min(1.0, per_language / n))])
    drawn = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1_000_000)) < 1_000_000 * F.element_at(share, F.col("lang"))

    def vectors(batches):
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), pa.array([v.tobytes() for v in ngram_vectors(batch.column("text"))])],
                names=["lang", "vector"])

    sample = rows.where(drawn).select("lang", "text").mapInArrow(vectors, "lang string, vector binary").toArrow()
    found = sample.column("lang").to_pylist()
    names = sorted(set(found))
    x = np.frombuffer(b"".join(sample.column("vector").to_pylist()), np.float32).reshape(-1, WIDTH)
    codes = codewords(len(names))
    y = codes[np.searchsorted(names, found)]
    centre = x.mean(axis=0)
    inner = x - centre
    weights = inner.T @ np.linalg.solve(inner @ inner.T + ridge * np.eye(len(x), dtype=np.float32), y - y.mean(axis=0))
    bias = y.mean(axis=0) - centre @ weights
    right = ((x @ weights + bias) * y > 0).mean(axis=0)
    trust = np.maximum(right - 0.5, 0.01)
    return LanguageModel(names, codes, weights.astype(np.float32), bias.astype(np.float32), trust / trust.sum())


def language(text: Column, model: LanguageModel, *, ambiguous_below: float = 0.2) -> Column:
    """The language of a text as a struct: ``lang, score, ambiguous``.

    ``score`` is the share of what speaks for the language (0 to 1), and
    ``ambiguous`` tells that the second language comes closer than
    ``ambiguous_below``. A null text or one without a letter is ``und``, with
    score 0.
    """
    names = np.array([*model.names, "und"], dtype=object)

    @F.arrow_udf("lang string, score double, ambiguous boolean")
    def decode(texts: pa.Array) -> pa.Array:
        best, score, gap = ([np.empty(0, t)] for t in (int, float, float))
        for part in slices([pa.record_batch([texts], names=["text"])], "text"):
            if model.names:
                shares = model.shares(ngram_vectors(part.column("text")))
                top = np.sort(np.pad(shares, ((0, 0), (1, 0))), axis=1)
                best.append(shares.argmax(axis=1))
                score.append(top[:, -1])
                gap.append(top[:, -1] - top[:, -2])
            else:
                best.append(np.zeros(part.num_rows, int))
                score.append(np.zeros(part.num_rows))
                gap.append(np.zeros(part.num_rows))
        return pa.StructArray.from_arrays(
            [pa.array(names[np.concatenate(best)], pa.string()), pa.array(np.concatenate(score).astype(float)),
             pa.array(np.concatenate(gap) < ambiguous_below)], names=["lang", "score", "ambiguous"])

    none = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), decode(text)).otherwise(none)
