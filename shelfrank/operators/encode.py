"""Item text to item vectors.

Two encoders:

* ``embed_hashed`` - the offline stand-in, a hashed bag of tokens written as
  Spark expressions (no Python at all);
* ``embed_with`` - any batch encoder (``list[str] -> matrix``), run as an
  iterator pandas UDF: each Python task builds the encoder once from a
  picklable factory and encodes Arrow batches of texts, so a model is loaded
  once per task and never on the driver.

``sentence_encoder`` returns a factory for a pretrained multilingual
sentence encoder when its package and weights are available.
"""

from __future__ import annotations

import hashlib
import importlib.util
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from shelfrank.config import VECTOR_DIM
from shelfrank.functions.text import hashed_embedding

Encoder = Callable[[list[str]], np.ndarray]

# The pretrained multilingual sentence encoder the item vectors are built with.
SENTENCE_MODEL = "paraphrase-multilingual-MiniLM-L12-v2"


def embed_hashed(texts: Column, dim: int = VECTOR_DIM) -> Column:
    """Hashed token counts of a text column (see ``hashed_embedding``)."""
    return hashed_embedding(texts, dim)


def batch_encoder_udf(encoder_factory: Callable[[], Encoder], dim: int = VECTOR_DIM, batch_size: int = 256):
    """An iterator pandas UDF ``string -> array<float>`` around a batch encoder.

    The encoder is built on first use in each task and fed ``batch_size``
    texts at a time; a vector of another length stops the job.
    """
    @F.pandas_udf(ArrayType(FloatType()))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = None
        for texts in batches:
            if encoder is None:
                encoder = encoder_factory()
            out = []
            values = texts.fillna("").tolist()
            for start in range(0, len(values), batch_size):
                m = np.asarray(encoder(values[start:start + batch_size]), dtype=np.float32)
                if m.ndim != 2 or m.shape[1] != dim:
                    raise ValueError(f"encoder returned shape {m.shape}, expected (n, {dim})")
                out.extend(list(m))
            yield pd.Series(out, dtype=object)

    return encode


def embed_with(df: DataFrame, text: str, encoder_factory: Callable[[], Encoder], out: str = "embedding",
               dim: int = VECTOR_DIM) -> DataFrame:
    """``df`` with ``out`` = the encoder's vector of column ``text``."""
    return df.withColumn(out, batch_encoder_udf(encoder_factory, dim)(F.col(text)))


class HashedEncoder:
    """The hashed token encoder as a batch encoder, for the ``embed_with`` path.

    Same definition as ``hashed_embedding``: lower-case, tokens are runs of
    Unicode letters and digits, bucket = first 8 hex digits of the token's
    MD5 modulo ``dim``.
    """

    def __init__(self, dim: int = VECTOR_DIM):
        import regex

        self.dim = dim
        self.token = regex.compile(r"[\p{L}\p{N}]+")

    def __call__(self, texts: list[str]) -> np.ndarray:
        m = np.zeros((len(texts), self.dim), dtype=np.float32)
        for row, t in enumerate(texts):
            for tok in self.token.findall(t.lower()):
                b = int(hashlib.md5(tok.encode("utf-8")).hexdigest()[:8], 16) % self.dim
                m[row, b] += 1.0
        return m


def hashed_encoder(dim: int = VECTOR_DIM) -> Callable[[], Encoder]:
    """Factory of the hashed batch encoder."""
    def factory() -> Encoder:
        return HashedEncoder(dim)
    return factory


def sentence_encoder(model: str = SENTENCE_MODEL, device: str = "cpu") -> Callable[[], Encoder]:
    """Factory of a sentence-transformers encoder, loaded on the executor."""
    def factory() -> Encoder:
        from sentence_transformers import SentenceTransformer

        m = SentenceTransformer(model, device=device)
        return lambda texts: m.encode(texts, batch_size=len(texts), convert_to_numpy=True)
    return factory


def sentence_encoder_available() -> bool:
    """Whether the sentence encoder package can be imported here."""
    return importlib.util.find_spec("sentence_transformers") is not None
