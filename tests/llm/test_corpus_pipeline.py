"""The corpus pipeline: its stages on small made-up rows, and a whole run."""

import numpy as np
import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], DOCUMENTS)


def test_one_of_each_group_stays_whatever_the_ids(spark):
    def text(start):
        return " ".join(f"w{start}x{n * n % 97}" for n in range(60))

    rows = [(5, text(1)), (3, text(1)), (None, text(1)), (7, text(2)), (7, text(3)), (None, text(4)), (None, text(5)),
            (9, text(6)), (9, text(6)), (None, text(7)), (8, text(7))]
    docs = documents(spark, rows)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    got = sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str)
    assert got == sorted([(3, text(1)), (7, text(2)), (7, text(3)), (None, text(4)), (None, text(5)), (9, text(6)),
                          (8, text(7))], key=str)
    assert corpus_pipeline.keep_one_of_each_group(spark, docs.limit(0), "").isEmpty()


def test_secrets_are_replaced_and_other_texts_stay(spark):
    # The credentials are made up.
    docs = documents(spark, [(1, "nothing to hide here"), (2, "password = Abc123def456ghi and more"), (3, None), (4, "")])
    got = {r["doc_id"]: r for r in corpus_pipeline.remove_secrets(spark, docs, "").collect()}
    assert [got[i]["text"] for i in (1, 3, 4)] == ["nothing to hide here", None, ""]
    assert "Abc123def456ghi" not in got[2]["text"] and got[2]["text"].endswith(" and more")
    assert got[2]["n_chars"] == len(got[2]["text"])


def test_a_whole_run(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    out = corpus_pipeline.run(spark, small)
    assert out.columns == ["doc_id", "lang", "source", "n_tokens", "tokens"] and not out.isEmpty()
    rows = out.collect()
    assert {r["doc_id"] for r in rows} <= {r["doc_id"] for r in docs.select("doc_id").collect()}
    assert all(len(np.frombuffer(r["tokens"], "<u4")) == r["n_tokens"] for r in rows)
    poor = corpus_pipeline.reject_poor_texts(spark, docs, small)
    assert poor.columns == docs.columns and 0 < poor.count() < docs.count()
    assert poor.exceptAll(docs).isEmpty()
    mixed = corpus_pipeline.mix_sources(spark, docs, small)
    assert mixed.columns == docs.columns and mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2
