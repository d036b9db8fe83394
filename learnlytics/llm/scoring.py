"""Masked pseudo-likelihood of documents under a language model of the whole corpus.

The model knows every word of the corpus. It predicts a masked word in two
steps. A network sees both neighbours and predicts the word's class: the most
frequent words are classes of their own, all others go by their ending. Within
its class, a word is as likely as it is frequent in the corpus.

Classes are few, so the network and the counts it learns from stay small. The
word counts grow with the corpus: those of common words go to every task, and
the rest is a table that is joined.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scratch import saved
from .words import FOLD, Words, slices, split_words, text_bytes

EDGE, OTHER = 0, 1
ENDINGS = 1 << 16


def word_endings(texts: pa.Array, found: Words) -> np.ndarray:
    """The last two bytes of each word as one number."""
    data, offsets = text_bytes(texts)
    folded = FOLD[data]
    ends = folded != 0
    stops = np.zeros(len(data) + 1, bool)
    stops[offsets] = True
    ends[:-1] &= (folded[1:] == 0) | stops[1:-1]
    end = np.flatnonzero(ends)
    return np.where(end > found.at, folded[end - 1], 0).astype(np.int32) * 256 + folded[end]


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each word (by hash) occurs in all documents: ``word, ending, n``."""
    def count(batches):
        for batch in slices(batches, "text"):
            found = split_words(batch.column("text"))
            word, first, n = np.unique(found.hashes, return_index=True, return_counts=True)
            ending = word_endings(batch.column("text"), found)[first]
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(ending), pa.array(n)],
                                             names=["word", "ending", "n"])

    return (docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word long, ending int, n long")
            .groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")))


def _find(values: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each value in the sorted ``table``, and whether it is there."""
    if not len(table):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    place = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return place, table[place] == values


@dataclass
class WordClasses:
    """``frequent`` words (sorted hashes) have the classes from 2 on; others that of their ending."""

    frequent: np.ndarray
    of_ending: np.ndarray
    size: int

    def windows(self, texts: pa.Array, found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Classes of each word's left neighbour, of itself and of the right one; texts end in an edge."""
        place, known = _find(found.hashes, self.frequent)
        own = np.where(known, place + 2, self.of_ending[word_endings(texts, found)])
        left, right = np.roll(own, 1), np.roll(own, -1)
        some = found.counts > 0
        left[found.first[:-1][some]] = EDGE
        right[found.first[1:][some] - 1] = EDGE
        return left, own, right


def window_counts(docs: DataFrame, text_col: str, classes: WordClasses) -> np.ndarray:
    """How often each class stands between each two others, over all documents.

    A table of (left, right) by class. Each task sums up its own rows, so what
    is shuffled and collected is bounded by the cube of the number of classes.
    """
    size = classes.size

    def count(batches):
        total = np.zeros(size ** 3, np.int64)
        for batch in slices(batches, "text"):
            texts = batch.column("text")
            left, own, right = classes.windows(texts, split_words(texts))
            total += np.bincount((left * size + right) * size + own, minlength=size ** 3)
        some = np.flatnonzero(total)
        for low in range(0, len(some), 100_000):
            part = some[low:low + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(total[part])], names=["window", "n"])

    rows = (docs.select(F.col(text_col).alias("text")).mapInArrow(count, "window long, n long")
            .groupBy("window").agg(F.sum("n").alias("n")).toArrow())
    table = np.zeros(size ** 3, np.float32)
    table[rows.column("window").to_numpy()] = rows.column("n").to_numpy()
    return table.reshape(size * size, size)


def train_window_network(counts: np.ndarray, *, width: int = 16, steps: int = 150, rate: float = 0.05,
                         seed: int = 1) -> np.ndarray:
    """Train a network that predicts a class from both neighbours; return its log-probabilities.

    The embeddings of the left and the right neighbour are added, squashed and
    projected to all classes. As ``counts`` has every window of the corpus with
    its frequency, each step follows the gradient over the whole corpus.
    """
    size = counts.shape[1]
    draw = np.random.default_rng(seed)
    left, right, out = (draw.normal(0, 0.1, (size, width)).astype(np.float32) for _ in range(3))
    bias = np.log((counts.sum(axis=0) + 0.5) / (counts.sum() + 0.5 * size)).astype(np.float32)
    weights = [left, right, out, bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    seen = counts.sum(axis=1, keepdims=True)
    total = max(float(seen.sum()), 1.0)

    def forward() -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(left[:, None] + right[None]).reshape(-1, width)
        logits = hidden @ out.T + bias
        logits -= logits.max(axis=1, keepdims=True)
        return hidden, logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    for step in range(1, steps + 1):
        hidden, logs = forward()
        error = (np.exp(logs) * seen - counts) / total
        inner = ((error @ out) * (1 - hidden ** 2)).reshape(size, size, width)
        for k, grad in enumerate((inner.sum(axis=1), inner.sum(axis=0), error.T @ hidden, error.sum(axis=0))):
            first[k] += 0.1 * (grad - first[k])
            second[k] += 0.01 * (grad ** 2 - second[k])
            weights[k] -= rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
    return forward()[1].astype(np.float32)


@dataclass
class WindowModel:
    """``network`` gives the log-probability of a class by (left, right).

    ``common`` are the sorted hashes of common words and ``shares`` their
    log-probabilities within their classes. ``rest`` has the counts of all
    other words, and ``sizes`` the logarithm of what to divide them by.
    """

    classes: WordClasses
    network: np.ndarray
    common: np.ndarray
    shares: np.ndarray
    sizes: np.ndarray
    rest: DataFrame


def fit_window_model(docs: DataFrame, text_col: str = "text", *, frequent: int = 64, endings: int = 62,
                     common: int = 1 << 17) -> WindowModel:
    """Fit the model on all documents.

    The ``frequent`` most frequent words (ties by hash) and the ``endings``
    most frequent endings of other words have classes of their own; one class
    takes all further words. Word and window counts cover every text; nothing
    is sampled or left out. At most ``common`` words, the most frequent ones,
    are sent to the tasks; this bounds memory and does not change results.
    """
    counts = saved(word_counts(docs, text_col), "word-counts")
    banded = counts.withColumn("band", F.floor(F.log2("n") * 4))
    least, total = np.inf, 0
    for band, words in sorted(banded.groupBy("band").count().collect(), reverse=True):
        total += words
        if total > common:
            break
        least = band
    is_common = F.col("band") >= F.lit(float(least))
    top = banded.where(is_common).select("word", "ending", "n").toArrow()
    word, ending, n = (top.column(c).to_numpy() for c in ("word", "ending", "n"))
    word = word.view(np.uint64)

    first = np.lexsort((word, -n))[:frequent]
    by_ending = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("word").alias("words")).toArrow()
    mass, words = np.zeros(ENDINGS, np.int64), np.zeros(ENDINGS, np.int64)
    mass[by_ending.column("ending").to_numpy()] = by_ending.column("n").to_numpy()
    words[by_ending.column("ending").to_numpy()] = by_ending.column("words").to_numpy()
    np.subtract.at(mass, ending[first], n[first])
    np.subtract.at(words, ending[first], 1)
    usual = np.argsort(-mass, kind="stable")[:endings]
    usual = usual[mass[usual] > 0]
    of_ending = np.full(ENDINGS, OTHER)
    of_ending[usual] = 2 + len(first) + np.arange(len(usual))
    classes = WordClasses(np.sort(word[first]), of_ending, 2 + len(first) + len(usual))

    # One more than each count, so that words which the corpus lacks keep a share as well.
    sizes = np.log(np.bincount(of_ending, mass + words, minlength=classes.size) + 1)
    shares = np.log(n + 1) - sizes[of_ending[ending]]
    shares[first] = 0
    order = np.argsort(word)
    return WindowModel(classes, train_window_network(window_counts(docs, text_col, classes)),
                       word[order], shares[order], sizes, banded.where(~is_common).select("word", "n"))


def pseudo_likelihood(docs: DataFrame, model: WindowModel, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Log-probability of each document: ``id, n_words, log_prob``.

    ``log_prob`` sums, over all words, the log-probability of the word given
    both neighbours, as if it were masked.

    One row per input row, repeated rows and null ids included. A null text
    counts as empty: no words and a sum of 0. Further columns of ``docs`` are
    ignored; an empty table gives an empty result.
    """
    classes, network, common, shares, sizes = (model.classes, model.network, model.common, model.shares, model.sizes)

    @F.arrow_udf("n_words long, log_prob double, rare array<long>")
    def score(texts: pa.Array) -> pa.Array:
        parts = []
        for part in slices([pa.record_batch([texts], names=["text"])], "text"):
            found = split_words(part.column("text"))
            left, own, right = classes.windows(part.column("text"), found)
            place, known = _find(found.hashes, common)
            within = -sizes[own]
            within[known] = shares[place[known]]
            logs = np.concatenate([[0.0], np.cumsum(network[left * classes.size + right, own] + within)])
            rare = np.concatenate([[0], np.cumsum(~known)])[found.first].astype(np.int32)
            parts.append(pa.StructArray.from_arrays(
                [pa.array(found.counts), pa.array(logs[found.first[1:]] - logs[found.first[:-1]]),
                 pa.ListArray.from_arrays(pa.array(rare), pa.array(found.hashes[~known].view(np.int64)))],
                names=["n_words", "log_prob", "rare"]))
        return pa.concat_arrays(parts)

    scored = saved(docs.select(F.col(id_col).alias("id"), score(F.col(text_col)).alias("s"))
                   .select("id", "s.*", F.monotonically_increasing_id().alias("row")), "scored")
    rare = (scored.select("row", F.explode("rare").alias("word")).join(model.rest, "word")
            .groupBy("row").agg(F.sum(F.log1p("n")).alias("more")))
    return (scored.drop("rare").join(rare, "row", "left")
            .select(F.col("id").alias(id_col), "n_words",
                    (F.col("log_prob") + F.coalesce("more", F.lit(0.0))).alias("log_prob")))
