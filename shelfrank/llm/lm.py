"""Language-model scoring with a weighted backoff automaton.

States are the word sequences seen in the texts learnt from.  A state has one arc per
word that has followed it, and a failure arc to the state of its shorter suffix.  With
``c`` the number of occurrences, ``h`` a state and ``h'`` its suffix:

    failure weight  b(h) = PRIOR / (c(h) + PRIOR)
    arc weight      p(w | h) = c(h w) / (c(h) + PRIOR) + b(h) p(w | h')

so all words together keep probability 1 in every state.  Both weights follow from
counts alone, and a sequence counts from its first occurrence on, at any corpus size.

The counts are added up across chunks of texts (``tally``).  Each chunk builds the part
of the automaton that its texts can reach and reads them from left to right: a word
follows its arc if the state has one, else the failure arc, until a state has.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm import tally

#: Weight of the shorter context's probability, in occurrences.
PRIOR = 4.0
#: Bytes of text in a chunk, and of the texts whose sequences one range of hashes adds up.
CHUNK_BYTES = 8 << 20
RANGE_BYTES = 8 << 20
#: Tokens read at a time from a long text.  A stretch starts two tokens early, which
#: leads to the very state that reading from the start would, as states hold two words.
STRETCH = 512
# Sequences of several words are known by 56 bits, of which fewer have to be sent.
_SEQUENCE = ~np.uint64(255)
_END = b"\n"  # no word holds white space, so this cannot be one


def tokens(text: str | None) -> list[bytes]:
    """Words with A-Z lower-cased, cut at ASCII white space, then one end token."""
    return (text or "").encode().lower().split() + [_END]


def _word_keys(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens per text, and the keys of all tokens."""
    hashed = [np.fromiter(map(xxhash.xxh64_intdigest, tokens(t.as_py())), np.uint64) for t in texts]
    return np.array([len(h) for h in hashed]), np.concatenate(hashed) & tally.KEY


def _sequence_keys(sizes: np.ndarray, words: np.ndarray):
    """``(n, place, keys)`` for n = 1, 2, 3: the keys of the n words that end at each place."""
    at = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    keys = words
    yield 1, np.arange(len(words)), keys
    for n in (2, 3):
        keys = np.concatenate([np.zeros(n - 1, np.uint64), tally.joined(keys[n - 2:-1], words[n - 1:])])
        place = np.flatnonzero(at >= n - 1)
        yield n, place, keys[place] & _SEQUENCE


def _numbers(keys: np.ndarray) -> np.ndarray:
    """Each key's place among the sorted distinct ones."""
    return np.unique(keys, return_inverse=True)[1].astype(np.int32)


@dataclass
class Automaton:
    """State 0 knows no word; then come the states of one word, then those of two.

    An arc's key is its state times the number of words, plus its word.  Only state 0 has
    an arc for every word."""

    n_words: int
    arcs: np.ndarray
    next_state: np.ndarray
    log_p: np.ndarray
    failure: np.ndarray
    log_failure: np.ndarray

    def follow(self, states: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The states after one more word each, and the log10 probabilities of these words."""
        states, gained, todo = states.copy(), np.zeros(len(states)), np.arange(len(states))
        while len(todo):
            key = states[todo] * self.n_words + words[todo]
            arc = np.minimum(np.searchsorted(self.arcs, key), len(self.arcs) - 1)
            found = self.arcs[arc] == key
            hit, arc, todo = todo[found], arc[found], todo[~found]
            gained[hit] += self.log_p[arc]
            states[hit] = self.next_state[arc]
            gained[todo] += self.log_failure[states[todo]]
            states[todo] = self.failure[states[todo]]
        return states, gained


def build(sizes: np.ndarray, keys: np.ndarray, counts: list[np.ndarray], total: int,
          distinct: int) -> tuple[np.ndarray, np.ndarray, Automaton]:
    """Word numbers of all tokens, the number of times each word was learnt, and the automaton.

    ``counts`` has the occurrences of the distinct sequences of one, two and three words,
    in the order of their keys."""
    ones, twos, threes = counts
    n_words = len(ones)
    p = (ones + 1) / (total + distinct + 1)
    # The number of the word and of the pair that end at each place, and one place per distinct pair and triple.
    word, pair = np.zeros(len(keys), np.int32), np.zeros(len(keys), np.int32)
    ends = [np.zeros(len(c), np.int32) for c in counts]
    for n, place, sequences in _sequence_keys(sizes, keys):
        number = _numbers(sequences)
        ends[n - 1][number] = place
        if n < 3:
            (word, pair)[n - 1][place] = number
    _, end2, end3 = ends
    word, pair = word.astype(np.int64), pair.astype(np.int64)
    p2 = (twos + PRIOR * p[word[end2]]) / (ones[word[end2 - 1]] + PRIOR)
    p3 = (threes + PRIOR * p2[pair[end3]]) / (twos[pair[end3 - 1]] + PRIOR)
    pair_state = 1 + n_words + np.arange(len(twos))
    seen2, seen3 = np.flatnonzero(twos), np.flatnonzero(threes)
    arcs = np.concatenate([np.arange(n_words), (1 + word[end2 - 1][seen2]) * n_words + word[end2][seen2],
                           pair_state[pair[end3 - 1][seen3]] * n_words + word[end3][seen3]])
    leads_to = np.concatenate([np.where(ones > 0, 1 + np.arange(n_words), 0), pair_state[seen2],
                               pair_state[pair[end3][seen3]]])
    order = np.argsort(arcs)
    context = np.concatenate([[0], ones, twos])
    return word, ones, Automaton(
        n_words, arcs[order], leads_to[order], np.log10(np.concatenate([p, p2[seen2], p3[seen3]]))[order],
        np.concatenate([np.zeros(1 + n_words, np.int64), 1 + word[end2]]), np.log10(PRIOR / (context + PRIOR)))


def walk(sizes: np.ndarray, words: np.ndarray, automaton: Automaton) -> np.ndarray:
    """log10 probability of each text, read from left to right; texts are read side by side."""
    parts = -(-sizes // STRETCH)
    text = np.repeat(np.arange(len(sizes)), parts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)
    begin = (np.cumsum(sizes) - sizes)[text] + nth * STRETCH
    end = np.minimum(begin + STRETCH, np.cumsum(sizes)[text])
    lead = np.where(nth > 0, 2, 0)
    order = np.argsort(begin - lead - end, kind="stable")  # longest first
    text, begin, end, lead = text[order], begin[order] - lead[order], end[order], lead[order]
    states, score = np.zeros(len(text), np.int64), np.zeros(len(text))
    for step in range(int((end - begin).max(initial=0))):
        open_to = np.searchsorted(begin - end, -step)
        states[:open_to], gained = automaton.follow(states[:open_to], words[begin[:open_to] + step])
        score[:open_to] += np.where(step >= lead[:open_to], gained, 0)
    return np.bincount(text, score, len(sizes))


def score(docs: DataFrame) -> DataFrame:
    """``doc_id, learn, n_tokens, n_known, train_tokens, base_score, score`` for every document.

    The model is learnt from the documents whose ``learn`` is true.  ``score`` is the
    log10 probability of the whole text under it, ``base_score`` the same with every word
    on its own; ``n_known`` counts tokens that the model has seen and ``train_tokens`` all
    it was learnt from.  NULL and empty texts hold only the end token.  Repeated rows are
    scored one by one.  A text longer than a chunk is a chunk of its own; an empty table
    gives no rows; other columns are ignored.
    """
    dealt, ranges = tally.deal(docs.select("doc_id", F.coalesce("learn", F.lit(False)).alias("learn"), "text"),
                               CHUNK_BYTES, RANGE_BYTES)

    def keys_of(chunk: pa.Table) -> tally.Keys:
        sizes, words = _word_keys(chunk["text"])
        learnt = np.repeat(chunk["learn"].to_numpy(), sizes)
        for n, place, keys in _sequence_keys(sizes, words):
            yield n, keys, learnt[place]

    def read(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        sizes, keys = _word_keys(chunk["text"])
        total, distinct = answers["learnt"][0].as_py().values()
        words, known, automaton = build(sizes, keys, [tally.received(answers, n) for n in (1, 2, 3)], total, distinct)
        starts, known = np.cumsum(sizes) - sizes, known[words]
        alone = np.add.reduceat(np.log10((known + 1) / (total + distinct + 1)), starts)
        return pa.table({
            "doc_id": chunk["doc_id"], "learn": chunk["learn"], "n_tokens": pa.array(sizes, pa.int64()),
            "n_known": pa.array(np.add.reduceat((known > 0).astype(np.int64), starts)),
            "train_tokens": pa.array(np.full(len(sizes), total, np.int64)),
            "base_score": pa.array(alone), "score": pa.array(walk(sizes, words, automaton))})

    asked = tally.ask(dealt, ranges, keys_of)
    learnt = tally.totals(asked, 1)
    answers = tally.answer(asked).withColumn("learnt", learnt.select(F.struct("total", "distinct")).scalar())
    return dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        read, "doc_id long, learn boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
