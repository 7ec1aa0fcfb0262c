import os

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_copies(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    names = [name for name, _ in corpus_pipeline.STAGES]
    languages, duplicates, masked, mixed = (f for _, f in corpus_pipeline.STAGES[:4])
    known = languages(spark, docs, folder)
    assert names[0] == "languages" and known.columns == docs.columns
    assert known.count() == docs.where("text rlike '[[:alpha:]]' OR text rlike '\\\\p{L}'").count()
    single = duplicates(spark, docs, folder).cache()
    assert single.columns == docs.columns and docs.selectExpr("lower(text)").distinct().count() >= single.count() > docs.count() / 2
    assert masked(spark, docs, folder).where("text like '%[EMAIL]%'").count() > 0
    assert masked(spark, docs, folder).schema.names == docs.columns and mixed(spark, docs, folder).columns == docs.columns


@pytest.mark.parametrize("label", [None, "und"])
def test_documents_without_language_labels_stay(spark, label):
    rows = [(1, "some words", label), (2, "été", label), (3, "12 + 3", label), (4, "", label), (5, None, label)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == rows[:2]


def test_missing_languages_are_filled_in(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    hidden = docs.withColumn("lang", F.expr("CASE WHEN doc_id % 7 = 0 THEN NULL WHEN doc_id % 7 = 1 THEN 'und' ELSE lang END"))
    found = corpus_pipeline.keep_known_languages(spark, hidden, "").select("doc_id", F.col("lang").alias("named"))
    rows = found.join(docs.where("length(text) > 100"), "doc_id").selectExpr("doc_id % 7 < 2 AS filled", "named = lang AS same").collect()
    filled = [r.same for r in rows if r.filled]
    assert all(r.same for r in rows if not r.filled) and len(filled) > 100 and sum(filled) > 0.9 * len(filled)


def test_later_stages_take_odd_rows(spark):
    rows = [(1, None, None, None, None), (2, "", "en", "a", 0), (3, "a@b.cc now", None, "a", 10), (3, "a@b.cc now", None, "a", 10),
            (None, "some words here", "en", None, 15)]  # the address is made up
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    masked, mixed, encoded = (f for _, f in corpus_pipeline.STAGES[2:])
    assert sorted(map(str, masked(spark, docs, "").select("doc_id", "text", "n_chars").collect())) == sorted(map(str, [
        Row(doc_id=1, text=None, n_chars=None), Row(doc_id=2, text="", n_chars=0), *[Row(doc_id=3, text="[EMAIL] now", n_chars=11)] * 2,
        Row(doc_id=None, text="some words here", n_chars=15)]))
    assert {r.doc_id for r in mixed(spark, docs, "").collect()} <= {1, 2, 3, None}
    assert {r.doc_id: r.ids and len(r.ids) > 0 for r in encoded(spark, docs, "").collect()} == {1: None, 2: [], 3: True, None: True}
    for stage in (masked, mixed, encoded):
        assert stage(spark, docs.limit(0), "").count() == 0


def test_repeated_ids_keep_one_document_of_each_group(spark):
    one, other = (" ".join(f"{x}{i}" for i in range(60)) for x in "ab")
    alone = " ".join(f"c{i}" for i in range(60))
    rows = [(1, one), (1, one), (1, one + " end"), (1, other), (2, one), (None, other), (None, alone), (3, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()]
    assert len(kept) == 4 and {(1, other), (None, alone), (3, None)} < set(kept) and {r[0] for r in kept} == {None, 1, 3}


def test_whole_run(spark, data_dir):
    found = corpus_pipeline.run(spark, os.path.join(data_dir, "sf0.001"))
    assert found.columns == ["doc_id", "source", "lang", "ids", "score", "others"] and found.where("size(ids) > 0").count() > 50
