"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, base)``, where ``docs`` has the columns of the
``documents`` table and ``base`` is the folder with its companion tables, and
returns a DataFrame.  All but the last return those same columns.  ``run`` stores
each stage's result as Parquet before the next one reads it, so a lost executor
costs at most one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm import bpe, mixing, quality, secrets, simhash
from shelfrank.sources.checkpoints import work_dir
from shelfrank.sources.tables import read_table


def reject_poor_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keeps the documents that pass the quality rules."""
    trusted = quality.trusted_ids(read_table(spark, base, "labels"))
    return quality.assess(docs, quality.fit_ratio(docs, trusted)).where("kept").select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates: that with the smallest id, if any has one.

    Documents are told apart by their whole rows, so ids may repeat or be missing."""
    row = ["row1", "row2"]
    marked = docs.select("*", *[F.xxhash64(F.lit(n), *docs.columns).alias(c) for n, c in enumerate(row)])
    found = simhash.near_duplicates(marked, keep=tuple(row))
    kept = found.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *row)).alias("one")).select("one.*")
    return marked.join(kept.select(*row), row, "left_semi").dropDuplicates(row).select(*docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replaces secrets by a mark; texts without secrets stay as they are."""
    found = secrets.scan(docs, secrets.log_ratios(secrets.fit_models(docs)))
    cleaned = found.withColumn("text", secrets.redact(F.col("text"), F.col("secrets")))
    changed = F.size("secrets") > 0
    return cleaned.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))) \
        .select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeats and thins documents so that sources reach their target weights."""
    return mixing.emit(mixing.mix(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of every document of the mix, packed as little-endian unsigned 32-bit integers."""
    coded = bpe.encode(docs, bpe.read_tokenizer())
    return coded.select("doc_id", "lang", "source", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
                        "tokens")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", reject_poor_texts),
    ("near-duplicates", keep_one_of_each_group),
    ("secrets", remove_secrets),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over ``documents``, each written to a new folder and read again."""
    docs, folder = read_table(spark, base, "documents"), work_dir(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
