"""Secret scans: fixed patterns, and character Markov models for all else.

Two first-order Markov models over the characters of tokens are compared: one of
random strings, one of ordinary identifiers and words.  A token whose
log-likelihood ratio favours the random model is reported as a secret.  The
labelled samples come from the corpus: values that the fixed patterns find are
random strings, all other text is ordinary.  Both models are tables of character
pairs, at most ``2 * 68 * 68`` counts however large the corpus is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.batches import add_columns, slices

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
#: Kinds of spans, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")

#: Log-likelihood ratio (in nats) from which a token is taken for random.
MIN_RATIO = 15.0

_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-."
_STATES = len(_ALPHABET) + 1  # state 0: any other character
_STATE = np.zeros(256, np.int64)
_STATE[[ord(c) for c in _ALPHABET]] = np.arange(1, _STATES)
_IN_TOKEN = (_STATE > 0) & (_STATE != _STATE[ord(".")])  # a token holds no full stop
_SPANS = "array<struct<kind:string,start:int,end:int>>"


def pattern_spans(text: str) -> list[tuple[int, int, int, int]]:
    """``(start, kind, end, value start)`` of the secrets that fixed patterns find."""
    found = []
    low = text.lower()
    if any(k in low for k in ("passw", "secret", "token", "api")):
        found += [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text) if m.end() - m.start() >= 16]
    return sorted(found)


def _pairs(text: str) -> np.ndarray:
    """Number of each pair of neighbouring characters, as ``first * states + second``."""
    s = _STATE[np.frombuffer(text.encode("latin-1", "replace"), np.uint8)]
    return s[:-1] * _STATES + s[1:]


def fit_models(docs: DataFrame) -> DataFrame:
    """Character-pair counts of the two models over all of ``docs.text``.

    Returns ``is_random, pair, n``.  Every task adds up its own texts first, so at
    most two rows per pair and task are shuffled.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, _STATES * _STATES), np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                for text in part.column("text").to_pylist():
                    if not text:
                        continue
                    pairs, at = _pairs(text), 0
                    for _, _, end, start in pattern_spans(text):
                        start = max(start, at)
                        if start < end:
                            total[0] += np.bincount(pairs[at:max(start - 1, at)], minlength=total.shape[1])
                            total[1] += np.bincount(pairs[start:end - 1], minlength=total.shape[1])
                            at = end
                    total[0] += np.bincount(pairs[at:], minlength=total.shape[1])
        label, pair = np.nonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(label == 1), pa.array(pair.astype(np.int32)), pa.array(total[label, pair])],
            names=["is_random", "pair", "n"])

    return docs.select("text").mapInArrow(count, "is_random boolean, pair int, n long") \
        .groupBy("is_random", "pair").agg(F.sum("n").alias("n"))


def log_ratios(models: DataFrame) -> np.ndarray:
    """Log-likelihood ratio, random to ordinary, of each character pair.

    Transitions are smoothed by half a count, so a model without samples is uniform.
    """
    counts = np.full((2, _STATES, _STATES), 0.5)
    for r in models.collect():  # bounded by the alphabet
        counts[int(r["is_random"]), r["pair"] // _STATES, r["pair"] % _STATES] += r["n"]
    counts = counts[:, :, 1:]  # given that the token goes on
    p = np.log(counts / counts.sum(axis=2, keepdims=True))
    ratio = np.zeros((_STATES, _STATES))
    ratio[:, 1:] = p[1] - p[0]
    return ratio.ravel()


def random_tokens(text: str, ratio: np.ndarray, min_ratio: float = MIN_RATIO) -> list[tuple[int, int]]:
    """``(start, end)`` of the tokens, of any length, whose log-likelihood ratio is at least ``min_ratio``."""
    pairs = _pairs(text)
    sums = np.concatenate([[0.0], np.cumsum(ratio[pairs])])
    inside = np.zeros(len(text) + 2, bool)
    inside[1:-1] = _IN_TOKEN[np.frombuffer(text.encode("latin-1", "replace"), np.uint8)]
    starts, ends = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2).T
    random = sums[ends - 1] - sums[starts] >= min_ratio
    return list(zip(starts[random].tolist(), ends[random].tolist()))


def scan(docs: DataFrame, ratio: np.ndarray, min_ratio: float = MIN_RATIO) -> DataFrame:
    """``docs`` with ``secrets``: all spans found in each whole text.

    A span has ``kind``, ``start`` and ``end`` (code points, end exclusive); spans
    are ordered by start, then by kind.  Spans of different patterns may overlap;
    ``random`` spans are tokens that no pattern touches.  A NULL or empty text has
    none.  An input column called ``secrets`` is replaced; repeated rows are kept.
    """
    def spans(text: str | None) -> list[dict]:
        if not text:
            return []
        found = [s[:3] for s in pattern_spans(text)]
        fixed = [(a, b) for a, _, b in found]
        found += [(a, 3, b) for a, b in random_tokens(text, ratio, min_ratio) if not any(x < b and a < y for x, y in fixed)]
        return [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(found)]

    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    return add_columns(docs, "text", {"secrets": _SPANS},
                       lambda: lambda texts: [pa.array([spans(t) for t in texts.to_pylist()], kind)])


def redact(text: Column, secrets: Column, mark: str = "[SECRET]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans get one mark."""
    def step(done: Column, s: Column) -> Column:
        start, end = s["start"], s["end"]
        fresh = F.concat(done["text"], F.substring(text, done["at"] + 1, start - done["at"]), F.lit(mark))
        return F.struct(F.when(start >= done["at"], fresh).otherwise(done["text"]).alias("text"),
                        F.greatest(end, done["at"]).alias("at"))

    cleaned = F.aggregate(secrets, F.struct(F.lit("").alias("text"), F.lit(0).alias("at")), step,
                          lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, cleaned).otherwise(text)
