"""Course vectors: a sentence vector of the course description followed by scaled measures.

Text is encoded in batches with ``predict_batch_udf``: the encoder is built
once per Python worker and fed Arrow batches of ``batch_size`` texts. The
encoder is pluggable. The default, :func:`hashed_words_encoder`, is a
deterministic stand-in (a signed hashed bag of words of unit length); it
keeps the pipeline and its laws testable without model files, but it does not
give a pretrained sentence model's similarities.
"""

from __future__ import annotations

import hashlib
import logging
import re
from typing import Callable

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import course_description
from ..schemas import CK, TEXT_DIM, VECTOR_DIM
from .scale import minmax_scale

log = logging.getLogger(__name__)

EncoderFactory = Callable[[], Callable[[np.ndarray], np.ndarray]]
DEFAULT_BATCH_SIZE = 32
_WORD = re.compile(r"\w+", re.UNICODE)


def hashed_words_encoder(dim: int = TEXT_DIM) -> EncoderFactory:
    """Factory of the stand-in encoder: signed hashed bag of lower-case words, unit length."""
    def make() -> Callable[[np.ndarray], np.ndarray]:
        def encode(texts: np.ndarray) -> np.ndarray:
            out = np.zeros((len(texts), dim), dtype=np.float64)
            for i, text in enumerate(texts):
                for word in _WORD.findall(str(text).lower()):
                    h = int.from_bytes(hashlib.blake2b(word.encode("utf-8"),
                                                       digest_size=8).digest(), "little")
                    out[i, h % dim] += 1.0 if (h >> 32) & 1 else -1.0
            norms = np.linalg.norm(out, axis=1)
            nz = norms > 0
            out[nz] /= norms[nz, None]
            out[~nz, 0] = 1.0
            return out
        return encode
    return make


def text_vector_column(text: str | Column, encoder: EncoderFactory | None = None,
                       batch_size: int = DEFAULT_BATCH_SIZE) -> Column:
    """The encoder's vector of each text, computed in batches by Python workers."""
    udf = predict_batch_udf(encoder or hashed_words_encoder(),
                            return_type=T.ArrayType(T.DoubleType()), batch_size=batch_size)
    return udf(F.col(text) if isinstance(text, str) else text)


def text_embed(course_features: DataFrame, encoder: EncoderFactory | None = None,
               batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Each course with the sentence vector of its description text."""
    described = course_features.select(*CK, course_description().alias("description"))
    return described.select(*CK, "description",
                            text_vector_column("description", encoder, batch_size)
                            .alias("text_vector"))


def vector_concat(text_vectors: DataFrame, numeric: DataFrame,
                  expected_dim: int = VECTOR_DIM) -> DataFrame:
    """Text vector followed by the scaled measures, matched on the course key.

    A width other than ``expected_dim`` is logged as a warning, not raised.
    """
    joined = text_vectors.join(numeric, CK).select(
        *CK, F.concat(F.col("text_vector"), F.col("numeric")).alias("vector"))
    widths = [r[0] for r in joined.select(F.size("vector")).distinct().limit(5).collect()]
    if any(w != expected_dim for w in widths):
        log.warning("vector width %s differs from the expected %d", widths, expected_dim)
    return joined


def hybrid_embedding(course_features: DataFrame, encoder: EncoderFactory | None = None,
                     batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Each course's vector: 384 text numbers, then its ten measures scaled to [0, 1]."""
    return vector_concat(text_embed(course_features, encoder, batch_size),
                         minmax_scale(course_features))


def embedding_lookup(vectors: DataFrame | None, module: str, presentation: str) -> DataFrame:
    """The raw vector of one course; unknown courses and unbuilt vectors are errors."""
    if vectors is None:
        raise ValueError("the course vectors have not been built")
    hit = vectors.where((F.col("code_module") == F.lit(module))
                        & (F.col("code_presentation") == F.lit(presentation)))
    found = hit.limit(2).count()
    if found == 0:
        raise KeyError(f"course {module}-{presentation} not found")
    if found > 1:
        raise ValueError(f"course {module}-{presentation} has more than one vector")
    return hit.select(*CK, "vector")
