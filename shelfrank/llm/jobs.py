"""Corpus jobs: each applies one operator to the tables of a folder.

Every function takes a session and the folder that holds ``documents.parquet``
and its companions, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm import bpe, lm, mixing, neighbours, phrases, quality, secrets, sharding, simhash, topk
from shelfrank.sources.tables import read_table


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Quality findings and verdict for every document."""
    docs = read_table(spark, base, "documents")
    trusted = quality.trusted_ids(read_table(spark, base, "labels"))
    judged = quality.assess(docs, quality.fit_ratio(docs, trusted))
    return judged.select("document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "score")


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document the weighted mix of sources takes."""
    mixed = mixing.mix(read_table(spark, base, "documents"))
    return mixed.select("document.doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "copies")


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place on 16 shards, and its shard if a seventeenth is added."""
    placed = sharding.assign_shards(read_table(spark, base, "documents"), sharding.even_topology(16),
                                    sharding.even_topology(17))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def token_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of the text decoded from them."""
    tokenizer = bpe.read_tokenizer()
    coded = bpe.encode(read_table(spark, base, "documents").select("doc_id", "text"), tokenizer).drop("text")
    return bpe.decode(coded, tokenizer).select(
        "doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Secrets found in every document, as counts and positions."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = secrets.scan(docs, secrets.log_ratios(secrets.fit_models(docs)))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", number("assign"), number("access"), number("hex"),
                        F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
                        number("random"))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(read_table(spark, base, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 10 vectors with the highest inner product for every hundredth vector, searched among all."""
    rows = topk.scaled(read_table(spark, base, "embeddings"))
    return topk.top_k(rows.where(F.col("vec_id") % 100 == 0), rows)


def text_likelihoods(spark: SparkSession, base: str) -> DataFrame:
    """log10 probability of every document under a model learnt from six sevenths of them."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return lm.score(docs.withColumn("learn", ~held_out)).select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def collocations(spark: SparkSession, base: str) -> DataFrame:
    """The 2000 strongest collocations of every language."""
    return phrases.collocations(read_table(spark, base, "documents"))


def close_vectors(spark: SparkSession, base: str) -> DataFrame:
    """20 nearest neighbours of every twentieth vector, found through stable projections."""
    rows = read_table(spark, base, "embeddings")
    return neighbours.nearest(rows.where(F.col("vec_id") % 20 == 0), rows)
