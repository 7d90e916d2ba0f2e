"""Quality rules: how much a text reads like trusted documents.

Two multinomials over hashed word n-grams (single words and word pairs) are
counted: one from trusted documents, one from the whole raw corpus.  A document
scores the mean, over its n-grams, of ``log p_trusted - log p_raw``; it passes
when that length-normalised ratio reaches a fixed threshold.  Plain rules on
length and on repeated passages come first.

Everything is a column expression: n-grams are hashed, looked up and summed
inside the row, so a document's text is never shuffled.  What moves between
tasks is one partial count per bucket and task.  The fitted model has one number
per bucket, which bounds what reaches the driver and every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm.words import SPACE, words

BUCKETS = 10_000
#: At most this many trusted documents are used to fit the trusted multinomial.
TRUSTED_DOCUMENTS = 50_000
#: Mean log ratio below which a document is rejected.
THRESHOLD = -0.03
#: Weight of the raw distribution in the trusted one, in n-grams per bucket.
PRIOR = 30.0
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Words in a passage that counts as repeated when it occurs again in its text.
PASSAGE = 8


def _ngram_buckets(hashes: Column, buckets: int) -> Column:
    """Bucket of every word and of every pair of neighbouring words."""
    n = F.lit(buckets).cast("long")
    pairs = F.greatest(F.size(hashes) - 1, F.lit(0))
    return F.concat(
        F.transform(hashes, lambda h: F.pmod(h, n).cast("int")),
        F.zip_with(F.slice(hashes, 1, pairs), F.slice(hashes, 2, pairs),
                   lambda a, b: F.pmod(F.xxhash64(a, b), n).cast("int")),
    )


def trusted_ids(labels: DataFrame, limit: int = TRUSTED_DOCUMENTS) -> DataFrame:
    """Ids of documents labelled good and not toxic, at most ``limit`` of them,
    picked by the hash of the id so that the choice is repeatable."""
    good = labels.where("quality = 1 AND coalesce(toxic, 0) = 0 AND doc_id IS NOT NULL")
    return good.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def fit_ratio(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Log ratio of the trusted to the raw multinomial for every bucket.

    ``docs`` has ``doc_id`` and ``text`` and is counted whole; ``trusted`` has
    the ``doc_id`` of trusted documents and is broadcast (``trusted_ids`` bounds
    it).  Returns ``bucket int, log_ratio double``, one row per bucket.  The
    raw multinomial is smoothed by one count per bucket and the trusted one by
    ``PRIOR`` n-grams per bucket that are spread like the raw ones.  A few trusted
    documents thus say little about words they happen not to hold, and without any
    every ratio is 0.
    """
    marked = docs.select("doc_id", "text").join(
        F.broadcast(trusted.select("doc_id", F.lit(1).alias("trusted"))), "doc_id", "left")
    hashed = marked.select("trusted", F.transform(words("text"), lambda w: F.xxhash64(w)).alias("hashes"))
    counts = hashed.select("trusted", F.explode(_ngram_buckets(F.col("hashes"), buckets)).alias("bucket")) \
        .groupBy("bucket").agg(F.count(F.lit(1)).alias("raw"), F.count("trusted").alias("good"))
    every = docs.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    filled = every.join(counts, "bucket", "left").fillna(0, ["raw", "good"])
    whole = Window.partitionBy()  # one row per bucket, so never more than ``buckets`` rows

    raw = (F.col("raw") + 1) / (F.sum("raw").over(whole) + buckets)
    good = (F.col("good") + PRIOR * buckets * raw) / (F.sum("good").over(whole) + PRIOR * buckets)
    return filled.select("bucket", F.log(good / raw).alias("log_ratio"))


def _with_repeats(rows: DataFrame, size: int) -> DataFrame:
    """Adds ``n_repeat_words``: words lying in a passage of ``size`` words found
    twice or more in the same text, the first occurrence included.

    Passages are compared by hash.  Only texts in which some hash repeats sort
    their passages; a walk over the repeated positions then adds up what each one
    newly covers, so overlapping passages count each word once.
    """
    hashes, grams, ordered = F.col("hashes"), F.col("passages"), F.col("ordered")
    starts = F.sequence(F.lit(1), F.size(hashes) - (size - 1))
    rows = rows.withColumn("passages", F.when(
        F.size(hashes) >= size, F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, size)))))
    rows = rows.withColumn("ordered", F.when(
        F.size(F.array_distinct(grams)) < F.size(grams),
        F.sort_array(F.transform(grams, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    repeated = F.filter(ordered, lambda x, i: F.get(ordered, i - 1)["h"].eqNullSafe(x["h"])
                        | F.get(ordered, i + 1)["h"].eqNullSafe(x["h"]))
    covered = F.aggregate(
        F.sort_array(F.transform(repeated, lambda x: x["i"])),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, i: F.struct((a["n"] + i + size - F.greatest(i, a["end"])).alias("n"), (i + size).alias("end")),
        lambda a: a["n"])
    return rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))


def assess(docs: DataFrame, ratio: DataFrame, threshold: float = THRESHOLD, min_words: int = MIN_WORDS,
           max_repeated_percent: int = MAX_REPEATED_PERCENT) -> DataFrame:
    """Judge every document; returns ``document`` (the input row as a struct) and its findings.

    ``word_chars`` (characters in words), ``n_symbols`` (characters of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier
    line), ``n_repeat_words``, ``score`` (the mean log ratio; NULL without
    words), ``base_failed`` (too short or too repetitive) and ``kept``.

    A NULL or empty text has no words and is rejected.  Equal texts get equal
    verdicts, rows are neither merged nor dropped, and since the input row stays
    inside one struct its column names cannot clash.
    """
    model = ratio.orderBy("bucket").collect()  # one number per bucket
    buckets = len(model)
    weights = F.split(F.lit(",".join(repr(r["log_ratio"]) for r in model)), ",").cast("array<double>")
    text, found = F.coalesce(F.col("document.text"), F.lit("")), F.col("found")
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.regexp_replace(x, SPACE + "+", "")) > 0)
    rows = docs.select(F.struct("*").alias("document"))
    rows = rows.withColumn("found", words(text)).withColumn("lines", lines)
    rows = rows.select(
        "document",
        F.size(found).cast("long").alias("n_words"),
        F.length(F.array_join(found, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform(found, lambda w: F.xxhash64(w)).alias("hashes"),
    )
    rows = _with_repeats(rows, PASSAGE).withColumn("grams", _ngram_buckets(F.col("hashes"), buckets))
    total = F.aggregate("grams", F.lit(0.0), lambda acc, b: acc + F.get(weights, b))
    score = F.when(F.size("grams") > 0, total / F.size("grams"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    # The row number keeps the findings in one piece: otherwise a filter on one of them would
    # be moved below the steps above and work each step out again for every element.
    judged = rows.select("document", F.when(F.monotonically_increasing_id() >= 0, F.struct(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", score.alias("score"),
        failed.alias("base_failed"),
        (~failed & (F.coalesce(score, F.lit(0.0)) >= threshold)).alias("kept"))).alias("findings"))
    return judged.select("document", "findings.*")
