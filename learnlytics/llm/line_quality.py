"""Document quality from its lines, by a linear-chain conditional random field.

Every line is good or bad. What speaks for either are measures of the line and
of its neighbours, each cut into a few levels with a weight of their own, and
how often good and bad lines follow each other. The chance that a line is good,
given all lines of the text, comes from a forward and a backward pass; weighted
by length, these chances give the quality of the document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import mix, slices, split_words, text_bytes

LEVELS = 8
_SHARES = np.array([0.005, 0.02, 0.05, 0.1, 0.2, 0.4, 0.7])
_SIZES = np.array([8, 20, 50, 100, 250, 800, 3000])
_WORD_SIZES = np.array([2, 3, 4, 5.5, 7, 9, 13])
_CLASSES = ("upper-case letters", "lower-case letters", "digits", "spaces", "sentence marks", "exclamation marks",
            "other signs", "bytes beyond ASCII")
MEASURES = len(_CLASSES) + 5
_NEIGHBOURS = (0, -1, 1)


def _byte_classes() -> np.ndarray:
    table = np.full(256, 6, np.uint8)
    for k, members in enumerate(("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789",
                                 " \t\r\v\f", ".,;:?'\"()-", "!")):
        table[[ord(c) for c in members]] = k
    table[128:] = 7
    return table


_CLASS = _byte_classes()


@dataclass
class Lines:
    """The lines of some texts: levels of their measures, lengths, and the first line of each text."""

    levels: np.ndarray
    length: np.ndarray
    first: np.ndarray


def measure_lines(texts: pa.Array) -> Lines:
    """Measure every line that has more than blanks; other lines are no part of the chain."""
    data, offsets = text_bytes(texts)
    at = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(data == ord("\n")) + 1]))
    at = at[at < len(data)]
    if not len(at):
        return Lines(np.empty((0, MEASURES), np.uint8), np.empty(0, np.int64), np.zeros(len(texts) + 1, np.int64))
    kind = _CLASS[data]
    kind[data == ord("\n")] = 255
    counts = np.stack([np.add.reduceat((kind == k).astype(np.int64), at) for k in range(len(_CLASSES))], axis=1)
    gap = (kind == 3) | (kind == 255)
    begins = ~gap
    begins[1:] &= gap[:-1]
    words = np.maximum(np.add.reduceat(begins.astype(np.int64), at), 1)
    length = counts.sum(axis=1)
    seen = length - counts[:, 3]
    # Equal lines of a text have equal sums of hashed bytes, each taken with its place in the line.
    place = np.arange(len(data)) - np.repeat(at, np.diff(at, append=len(data)))
    hashed = np.add.reduceat(mix(place.astype(np.uint64) * np.uint64(256) + data) * (kind != 255), at)
    text = np.searchsorted(offsets, at, side="right") - 1
    _, same, often = np.unique(mix(hashed) + text.astype(np.uint64), return_inverse=True, return_counts=True)
    found = split_words(texts)
    stutter = found.at[1:][found.hashes[1:] == found.hashes[:-1]]
    stutters = np.bincount(np.searchsorted(at, stutter, side="right") - 1, minlength=len(at))
    last = np.maximum(np.maximum.reduceat(np.where(gap, 0, np.arange(len(data))), at), at)
    levels = np.concatenate([
        np.searchsorted(_SHARES, counts / np.maximum(length, 1)[:, None]),
        np.searchsorted(_SIZES, length)[:, None], np.searchsorted(_WORD_SIZES, seen / words)[:, None],
        np.minimum(often[same] - 1, LEVELS - 1)[:, None],
        np.searchsorted(_SHARES, stutters / words)[:, None], kind[last][:, None] % LEVELS], axis=1).astype(np.uint8)
    some = seen > 0
    return Lines(levels[some], length[some], np.searchsorted(text[some], np.arange(len(texts) + 1)))


def _features(lines: Lines) -> np.ndarray:
    """Which weights speak for each line: one per measure of the line itself, the one before and the one after."""
    n, block = len(lines.length), MEASURES * (LEVELS + 1)
    own = lines.levels + np.arange(MEASURES) * (LEVELS + 1)
    none = np.full(MEASURES, LEVELS) + np.arange(MEASURES) * (LEVELS + 1)
    text = np.repeat(np.arange(len(lines.first) - 1), np.diff(lines.first))
    parts = []
    for k, step in enumerate(_NEIGHBOURS):
        at = np.clip(np.arange(n) + step, 0, max(n - 1, 0))
        there = (text[at] == text) & ((at != np.arange(n)) | (step == 0))
        parts.append(np.where(there[:, None], own[at], none) + k * block)
    return np.concatenate(parts, axis=1)


def _running_products(steps: np.ndarray, since: np.ndarray) -> np.ndarray:
    """For each line, the scaled product of the 2 x 2 ``steps`` from the first line of its text on.

    Doubles the stretch covered in each pass, so that a text of any length
    takes a logarithmic number of passes over all lines.
    """
    out, distance, longest = steps.copy(), 1, int(since.max(initial=0))
    while distance <= longest:
        far = np.flatnonzero(since >= distance)
        a, b = out[far - distance], out[far]
        joined = a[:, :, :1] * b[:, :1] + a[:, :, 1:] * b[:, 1:]
        out[far] = joined / joined.sum(axis=(1, 2), keepdims=True)
        distance *= 2
    return out


@dataclass
class LineModel:
    """Weights for a good line, log-weights of what follows what (bad, good), and the scale of the result."""

    weights: np.ndarray
    follow: np.ndarray
    slope: float = 1.0
    base: float = 0.0

    def chances(self, lines: Lines, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chance that each line is good, and the chances of each pair with the line before."""
        n = len(lines.length)
        text = np.repeat(np.arange(len(lines.first) - 1), np.diff(lines.first))
        since, left = np.arange(n) - lines.first[text], lines.first[text + 1] - 1 - np.arange(n)
        good = 1 / (1 + np.exp(-np.clip(self.weights[features].sum(axis=1), -30, 30)))
        own = np.stack([1 - good, good], axis=1)
        follow = np.exp(self.follow - self.follow.max())
        steps = np.where((since > 0)[:, None, None], follow, 1.0) * own[:, None, :]
        forward = _running_products(steps, since)[:, 0]
        back = np.where((left > 0)[:, None, None], follow.T * np.roll(own, -1, axis=0)[:, :, None], 1.0)
        backward = _running_products(back[::-1], left[::-1])[::-1].sum(axis=1)
        line = forward * backward
        pairs = np.roll(forward, 1, axis=0)[:, :, None] * follow * (own * backward)[:, None, :]
        pairs *= (since > 0)[:, None, None]
        return (line / line.sum(axis=1, keepdims=True))[:, 1], \
            pairs / np.maximum(pairs.sum(axis=(1, 2), keepdims=True), 1e-300)

    def good_share(self, lines: Lines) -> np.ndarray:
        """Length-weighted mean chance of a good line per text; 0 for a text without lines."""
        chance = self.chances(lines, _features(lines))[0]
        total = np.concatenate([[0.0], np.cumsum(chance * lines.length)])
        size = np.concatenate([[0], np.cumsum(lines.length)])
        return np.diff(total[lines.first]) / np.maximum(np.diff(size[lines.first]), 1)

    def quality(self, lines: Lines) -> np.ndarray:
        scaled = 1 / (1 + np.exp(-np.clip(self.slope * self.good_share(lines) + self.base, -30, 30)))
        return np.where(np.diff(lines.first) > 0, scaled, 0.0)


def train_line_model(lines: Lines, good_text: np.ndarray, *, passes: int = 2, steps: int = 60,
                     rate: float = 0.1, ridge: float = 1e-3) -> LineModel:
    """Fit the field to texts of which only the whole is labelled.

    At first, lines are taken to be as good as their text. Each further pass
    takes the lines of a bad text for what the model thinks of them, but for
    the worst one, which stays bad.
    """
    n = len(lines.length)
    text = np.repeat(np.arange(len(lines.first) - 1), np.diff(lines.first))
    features, since = _features(lines), np.arange(n) - lines.first[text]
    label = good_text[text].astype(np.float64)
    # Both labels weigh the same, whatever their share of the lines.
    weight = np.where(good_text[text], 0.5 / max(good_text[text].sum(), 1), 0.5 / max((~good_text[text]).sum(), 1))
    model = LineModel(np.zeros(len(_NEIGHBOURS) * MEASURES * (LEVELS + 1)), np.zeros((2, 2)))
    for _ in range(passes):
        first, second = [0.0, 0.0], [0.0, 0.0]
        both = np.stack([1 - label, label], axis=1)
        seen = np.roll(both, 1, axis=0)[:, :, None] * both[:, None, :] * (since > 0)[:, None, None]
        for step in range(1, steps + 1):
            chance, pairs = model.chances(lines, features)
            error = np.repeat((chance - label) * weight, features.shape[1])
            grads = (np.bincount(features.ravel(), error, minlength=len(model.weights)) + ridge * model.weights,
                     ((pairs - seen) * weight[:, None, None]).sum(axis=0) + ridge * model.follow)
            for k, (value, grad) in enumerate(zip((model.weights, model.follow), grads)):
                first[k] += 0.1 * (grad - first[k])
                second[k] += 0.01 * (grad ** 2 - second[k])
                value -= rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
        chance = model.chances(lines, features)[0]
        worst = np.full(len(good_text), 2.0)
        np.minimum.at(worst, text, chance)
        label = np.where(good_text[text], 1.0, (chance > 0.5) & (chance > worst[text]))
    share, some = model.good_share(lines), np.diff(lines.first) > 0
    return _scaled(model, share[some], good_text[some])


def _scaled(model: LineModel, share: np.ndarray, good: np.ndarray) -> LineModel:
    """``model`` with the logistic curve from the share of good lines to the text's label."""
    x = np.stack([share, np.ones(len(share))], axis=1)
    fit = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        slope = x.T @ (p - good) + 0.01 * fit
        fit = fit - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), slope)
    return LineModel(model.weights, model.follow, float(fit[0]), float(fit[1]))


def fit_line_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   quality_col: str = "quality", *, per_label: int = 1000, seed: int = 42) -> LineModel:
    """Fit the model on up to ``per_label`` documents of quality 1 and as many of quality 0.

    They are chosen by hash of the id. Only the levels of their line measures,
    a dozen bytes a line, reach the driver. Null labels and texts are not used.
    Without rows of both labels, the model rates every text that has a line 0.5.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(quality_col).alias("good"))
    chosen = [known.where(F.col("good") == k).orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(per_label)
              for k in (0, 1)]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")

    def measured(batches):
        for batch in slices(batches, "text"):
            lines = measure_lines(batch.column("text"))
            parts = [x.tobytes() for x in np.split(lines.levels, lines.first[1:-1])]
            sizes = [x.tobytes() for x in np.split(lines.length, lines.first[1:-1])]
            yield pa.RecordBatch.from_arrays([batch.column("good"), pa.array(parts, pa.binary()),
                                              pa.array(sizes, pa.binary())], names=["good", "levels", "length"])

    sample = (rows.join(F.broadcast(chosen[0].union(chosen[1])), "id").select(F.col("good").cast("boolean"), "text")
              .mapInArrow(measured, "good boolean, levels binary, length binary").toArrow())
    good = np.array(sample.column("good").to_pylist(), bool)
    if good.all() or not good.any():
        return LineModel(np.zeros(len(_NEIGHBOURS) * MEASURES * (LEVELS + 1)), np.zeros((2, 2)), 0.0)
    levels, length = (b"".join(sample.column(c).to_pylist()) for c in ("levels", "length"))
    counts = [len(x) // 8 for x in sample.column("length").to_pylist()]
    lines = Lines(np.frombuffer(levels, np.uint8).reshape(-1, MEASURES), np.frombuffer(length, np.int64),
                  np.concatenate([[0], np.cumsum(counts)]))
    return train_line_model(lines, good)


def text_quality(text: Column, model: LineModel) -> Column:
    """Quality of a text from 0 to 1. A null text and one of blanks only have quality 0."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.empty(0), *[
            model.quality(measure_lines(part.column("text")))
            for part in slices([pa.record_batch([texts], names=["text"])], "text")]]))

    return score(text)
