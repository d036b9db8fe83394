"""A text encoder learned from the texts themselves.

Words that appear beside the same other words get similar vectors: the
positive pointwise mutual information of neighbouring words is a symmetric
matrix, and a word's vector is its row in the best approximation of low rank.
Spark counts the neighbours and multiplies the matrix; the driver only sees
one vector for each word of a bounded vocabulary.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import TEXT_DIM
from ..session import checkpoint_dir
from .embed import _WORD, EncoderFactory, hashed_words_encoder

_SPARE = 10  # further random directions, which make the leading ones exact enough


def neighbour_counts(words: DataFrame, vocabulary: list[str], reach: int) -> DataFrame:
    """How often two words of the ``vocabulary`` stand within ``reach`` words: ``a, b, n``, both ways round.

    ``words`` has one array of words per text. All rows of one ``a`` are in one partition.
    """
    size, known = len(vocabulary), pa.array(vocabulary, pa.string())

    def count(batches):
        for batch in batches:
            lists = batch.column(0)
            ids = pc.fill_null(pc.index_in(lists.flatten(), value_set=known), -1).to_numpy().astype(np.int64)
            text = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
            codes = []
            for step in range(1, min(reach, len(ids) - 1) + 1):
                a, b = ids[:-step], ids[step:]
                near = (a >= 0) & (b >= 0) & (text[:-step] == text[step:])
                codes += [a[near] * size + b[near], b[near] * size + a[near]]
            if codes:
                code, n = np.unique(np.concatenate(codes), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(n)], names=["code", "n"])

    return (words.mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
            .select(F.expr(f"int(code div {size})").alias("a"), F.expr(f"int(code % {size})").alias("b"), "n")
            .repartition("a"))


def _times(counts: DataFrame, totals: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """The mutual-information matrix times ``matrix``, which has one row per word."""
    whole = totals.sum()

    def multiply(batches):
        out = np.zeros_like(matrix)
        for batch in batches:
            a, b, n = (c.to_numpy() for c in batch.columns)
            order = np.argsort(a, kind="stable")
            a, b, n = a[order], b[order], n[order]
            value = np.maximum(np.log(n * whole / (totals[a] * totals[b])), 0)
            word, first = np.unique(a, return_index=True)
            if len(word):
                out[word] += np.add.reduceat(value[:, None] * matrix[b], first)
        some = np.flatnonzero(out.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(list(out[some]), pa.list_(pa.float64()))],
                                         names=["word", "row"])

    rows = counts.mapInArrow(multiply, "word long, row array<double>").toArrow()
    product = np.zeros_like(matrix)
    if rows.num_rows:
        product[rows.column("word").to_numpy()] = np.stack(rows.column("row").to_numpy())
    return product


def word_vectors(texts: DataFrame, text_col: str, *, dim: int = TEXT_DIM, max_words: int = 20_000, reach: int = 5,
                 seed: int = 7) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Words, their shares of all words and their vectors, by a randomised eigendecomposition.

    The ``max_words`` most frequent words that occur twice or more have
    vectors, counted over all texts. Null and empty texts count for nothing.
    """
    checkpoint_dir(texts.sparkSession)
    words = texts.where(F.col(text_col).isNotNull()).select(
        F.regexp_extract_all(F.lower(F.col(text_col)), F.lit(r"(?U)(\w+)")).alias("words"))
    counted = words.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    top = counted.where("n > 1").orderBy(F.desc("n"), "word").limit(max_words).collect()
    vocabulary, n = [r["word"] for r in top], np.array([r["n"] for r in top], float)
    vectors = np.zeros((len(vocabulary), dim))
    if vocabulary:
        counts = neighbour_counts(words, vocabulary, reach).checkpoint()
        totals = np.ones(len(vocabulary))
        for r in counts.groupBy("a").agg(F.sum("n").alias("n")).collect():
            totals[r["a"]] = r["n"]
        basis = np.random.default_rng(seed).normal(size=(len(vocabulary), min(dim + _SPARE, len(vocabulary))))
        for _ in range(2):
            basis = np.linalg.qr(_times(counts, totals, basis))[0]
        inner = basis.T @ _times(counts, totals, basis)
        value, vector = np.linalg.eigh((inner + inner.T) / 2)
        best = np.argsort(-value)[:dim]
        found = basis @ vector[:, best] * np.sqrt(np.maximum(value[best], 0))
        found *= np.where(found[np.abs(found).argmax(axis=0), np.arange(found.shape[1])] < 0, -1, 1)
        vectors[:, :found.shape[1]] = found
    return vocabulary, n / max(n.sum(), 1), vectors


def learned_words_encoder(texts: DataFrame, text_col: str, *, rare: float = 1e-3, **options) -> EncoderFactory:
    """An encoder for ``text_embed`` and ``text_vector_column``, learned from ``texts``.

    A text's vector is the mean of its words' vectors, scaled to unit length;
    a word with the share ``p`` of all words weighs ``rare / (rare + p)``. A text
    without a learned word gets the vector of ``hashed_words_encoder``.
    """
    vocabulary, shares, vectors = word_vectors(texts, text_col, **options)
    weighted = (vectors * (rare / (rare + shares))[:, None]).astype(np.float32)
    place = {w: i for i, w in enumerate(vocabulary)}
    plain = hashed_words_encoder(vectors.shape[1])

    def make():
        fallback = plain()

        def encode(batch: np.ndarray) -> np.ndarray:
            out = np.array(fallback(batch))
            for i, text in enumerate(batch):
                known = [place[w] for w in _WORD.findall(str(text).lower()) if w in place]
                total = weighted[known].sum(axis=0, dtype=np.float64)
                length = np.linalg.norm(total)
                if length > 0:
                    out[i] = total / length
            return out
        return encode
    return make
