"""Collocations: phrases whose words occur together more often than their parts suggest.

The texts are read as a weighted de Bruijn graph.  Nodes are sequences of four words, and
every run of five adds to the edge between the two nodes that overlap in it.  The count of
a shorter phrase is the flow through it: all edges that begin with it, and the runs that
ended too soon to be an edge.  Where a phrase is always continued by the same word, the
path has no branch and only its longest phrase is kept.

No phrase occurs more often than the pairs of words inside it, so runs are first cut at
pairs that are rarer than the threshold in all texts (``tally``).  Nothing that can reach
the threshold is lost, and rare pairs never leave their chunk as text.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm import tally
from shelfrank.sources.checkpoints import materialize

#: Words in the longest phrases.
LONGEST = 5
#: Bytes of text in a chunk, and of the texts whose pairs one range of hashes adds up.
CHUNK_BYTES = 8 << 20
RANGE_BYTES = 16 << 20
_BREAKS = re.compile(rb"[.,;:!?\n-\r]+")
_BREAK = b"."  # ends a piece, so no word is equal to it


def _read(chunk: pa.Table) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """Words of all texts with a break after each piece, their keys, the number of their
    language, and the places whose word continues on the next one in the same piece."""
    found, sizes = [], []
    for text in chunk["text"]:
        words = _BREAKS.sub(b" . ", (text.as_py() or "").encode().lower()).split()
        words.append(_BREAK)
        found += words
        sizes.append(len(words))
    keys = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    apart = keys == np.uint64(xxhash.xxh64_intdigest(_BREAK))
    lang = np.repeat(chunk["lang"].combine_chunks().dictionary_encode().indices.to_numpy(), sizes)
    return found, keys, lang, np.flatnonzero(~apart[:-1] & ~apart[1:])


def _pair_keys(chunk: pa.Table, keys: np.ndarray, lang: np.ndarray, at: np.ndarray) -> np.ndarray:
    names = chunk["lang"].combine_chunks().dictionary_encode().dictionary.to_pylist()
    own = np.array([xxhash.xxh64_intdigest(n) for n in names], np.uint64)
    return tally.joined(tally.joined(keys[at], keys[at + 1]), own[lang[at]])


def longest_runs(docs: DataFrame, least: int) -> DataFrame:
    """``lang, run, words, n``: for every word, the longest run of up to five words that begins
    with it and has no pair rarer than ``least``; equal runs are counted."""
    dealt, ranges = tally.deal(docs, CHUNK_BYTES, RANGE_BYTES)

    def pairs(chunk: pa.Table) -> tally.Keys:
        _, keys, lang, at = _read(chunk)
        yield 2, _pair_keys(chunk, keys, lang, at), True

    def runs(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        found, keys, lang, at = _read(chunk)
        frequent = tally.received(answers, 2).astype(bool)
        linked = np.zeros(len(found) + LONGEST, bool)
        linked[at] = frequent[np.unique(_pair_keys(chunk, keys, lang, at), return_inverse=True)[1]]
        begins = np.flatnonzero(keys != np.uint64(xxhash.xxh64_intdigest(_BREAK)))
        run, length, going = keys[begins] + lang[begins].astype(np.uint64), np.ones(len(begins), np.int64), None
        for n in range(LONGEST - 1):
            going = linked[begins + n] if going is None else going & linked[begins + n]
            run[going] = tally.joined(run[going], keys[begins[going] + n + 1])
            length += going
        _, one, n = np.unique(run ^ length.astype(np.uint64), return_index=True, return_counts=True)
        a, size = begins[one], length[one]
        return pa.table({
            "lang": chunk["lang"].combine_chunks().dictionary_encode().dictionary.take(pa.array(lang[a])),
            "run": pa.array([b" ".join(found[i:i + m]) for i, m in zip(a.tolist(), size.tolist())],
                            pa.binary()).cast(pa.string()),
            "words": pa.array(size, pa.int32()), "n": pa.array(n, pa.int64())})

    answers = tally.answer(tally.ask(dealt, ranges, pairs), lambda n: n >= least)
    return dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")) \
        .applyInArrow(runs, "lang string, run string, words int, n long") \
        .groupBy("lang", "run", "words").agg(F.sum("n").alias("n"))


def _cut(phrase: str, words: Column | int) -> Column:
    """The first words of a phrase, or its last ones if ``words`` is negative."""
    words = F.lit(words) if isinstance(words, int) else words
    return F.call_function("substring_index", F.col(phrase), F.lit(" "), words)


def phrase_counts(runs: DataFrame, least: int) -> DataFrame:
    """``lang, phrase, words, n`` of all phrases that occur ``least`` times or more: each begins
    the runs that flow through it.  The phrase of no words begins them all."""
    flow = runs.withColumn("m", F.explode(F.sequence(F.lit(0), "words")))
    return flow.groupBy("lang", _cut("run", F.col("m")).alias("phrase"), F.col("m").alias("words")) \
        .agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def collocations(docs: DataFrame, least: int = 100, most: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``most`` best phrases of every language.

    Phrases have two to five words, lower-cased in A-Z, within a piece of text between
    punctuation marks or line ends, and occur ``a >= least`` times.  Cut in two at the place
    where that scores lowest, the parts occur ``l`` and ``r`` times among the ``n`` words of
    the language: ``score = floor(1000 a n / (l r))``, exactly.  Phrases that only occur
    inside one longer phrase are left out.  A NULL language is ``und``; NULL and empty texts
    have no words; repeated rows count each time; an empty table gives no rows.
    """
    docs = docs.select("doc_id", "text", F.coalesce("lang", F.lit("und")).alias("lang"))
    known = materialize(phrase_counts(longest_runs(docs, least), least))
    size = known.where("words = 0").select("lang", F.col("n").alias("size"))
    phrases = known.where("words > 1")
    # Either neighbour is enough: what lies deeper inside a phrase lies in one a word shorter, too.
    longer = phrases.where("words > 2").select("lang", "n", F.explode(F.array(
        _cut("phrase", F.col("words") - 1), _cut("phrase", 1 - F.col("words")))).alias("phrase"))
    cuts = phrases.join(longer, ["lang", "phrase", "n"], "left_anti") \
        .withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))) \
        .withColumn("left", _cut("phrase", F.col("k"))).withColumn("right", _cut("phrase", F.col("k") - F.col("words")))
    count_of = known.select("lang", F.col("phrase").alias("part"), F.col("n").alias("times"))
    for side, count in (("left", "l"), ("right", "r")):
        part = count_of.withColumnRenamed("part", side).withColumnRenamed("times", count)
        cuts = cuts.join(part, ["lang", side])
    whole = cuts.join(size, "lang")
    a, n, l, r = (F.col(c).cast("decimal(18,0)") for c in ("n", "size", "l", "r"))
    scored = whole.withColumn("a", a).withColumn("an", a * n * F.lit(1000)).withColumn("lr", l * r) \
        .withColumn("score", F.expr("an div lr"))
    best = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "n", "l", "r", "size")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("cut.n").desc(), "phrase")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select(
        "lang", "rank", "phrase", F.col("cut.n").alias("a"), "cut.l", "cut.r", F.col("cut.size").alias("n"), "cut.score")
