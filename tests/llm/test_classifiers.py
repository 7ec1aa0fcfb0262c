import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from stationflow.llm import language, quality


def test_languages_of_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    found = language.document_languages(spark, folder).cache()
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = found.join(truth, "doc_id").where("held_out AND lang IS NOT NULL AND lang_pred != 'und'")
    assert found.count() == truth.count() and rows.count() > 150
    assert rows.where("lang = lang_pred").count() > 0.97 * rows.count()
    assert found.where("score < 0 OR score > 1 OR score IS NULL").count() == 0


def test_texts_without_letters_have_no_language(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "le chat et le chien", "fr"), (3, None, "en"), (4, "", None),
            (5, "12 !?", None), (6, "THE CAT", None), (None, "le chien " * 5000, None), (1, "the cat and the dog", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("has_letter", F.lit(0))
    found = language.identify(docs, language.train(docs, F.lit(True)))
    assert found.columns == ["doc_id", "text", "lang", "has_letter", "lang_pred", "lang_score"]
    by_id = {r["doc_id"]: r["lang_pred"] for r in found.collect()}
    assert [by_id[i] for i in (3, 4, 5)] == ["und"] * 3 and by_id[1] == "en" and by_id[2] == "fr" and by_id[None] in ("en", "fr")
    assert language.train(docs.limit(0), F.lit(True)) is None
    assert {r["lang_pred"] for r in language.identify(docs, None).collect()} == {"und"}


def test_quality_of_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = quality.document_quality(spark, folder).join(labels, "doc_id").where("held_out").select("score", "quality").collect()
    good, bad = ([r["score"] for r in rows if r["quality"] == q] for q in (1, 0))
    assert min(len(good), len(bad)) > 50
    above = sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))
    accuracy = sum((r["score"] >= 0.3) == r["quality"] for r in rows) / len(rows)
    print("area", above, "accuracy", accuracy)
    assert above > 0.9 and accuracy > 0.9


def test_quality_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 1), (3, "good words here", 1), (None, "BAD!! BAD!!", 0), (4, "x" * 99999, None)],
                                 "doc_id long, text string, quality int")
    scores = quality.score(docs, quality.train(docs)).collect()
    assert len(scores) == 5 and all(0 <= r["quality_score"] <= 1 for r in scores)
    assert quality.score(docs.limit(0), quality.train(docs.limit(0))).count() == 0


def test_lookup_tables_equal_a_plain_convolution():
    network = language.ByteNetwork(["en", "fr", "de"])
    text = b"the cat sat on the mat" * 20
    windows, _, sizes = language._windows(pa.array([text.decode()]))
    found = network.probabilities(windows, network.pair_tables())
    for window, row in zip(windows, found):
        pooled = []
        for width, filters in network.filters.items():
            for f in range(language.FILTERS):
                pooled.append(max(sum(float(filters[j][window[i + j]][f]) for j in range(width))
                                  for i in range(len(window) - width + 1)))
        scores = [sum(max(p, 0) * float(w) for p, w in zip(pooled, network.dense[:-1, c])) + float(network.dense[-1, c])
                  for c in range(3)]
        total = sum(map(math.exp, scores))
        assert np.allclose(row, [math.exp(s) / total for s in scores], atol=1e-4)
    assert sizes.sum() == len(text)


def test_language_training_does_not_depend_on_partitions(spark):
    words = {"en": "the cat and dog ", "fr": "le chat et chien "}
    docs = spark.createDataFrame([(i, f"{i} " + words[lang] * (20 + i), lang) for i in range(60) for lang in words],
                                 "doc_id long, text string, lang string")
    one, seven = (language.train(docs.repartition(n, "doc_id"), F.lit(True)) for n in (1, 7))
    assert np.array_equal(one.dense, seven.dense)


def test_quality_score_is_a_sparse_dot_product(spark):
    weights = np.random.default_rng(4).normal(size=(1 << quality.BUCKET_BITS) + 1)
    texts = ["Good words here, good words!", "", "A 12 b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("quality_score", F.lit("x"))
    found = {r["doc_id"]: r["quality_score"] for r in quality.score(docs, weights).collect()}
    for i, text in enumerate(texts):
        counts = Counter(quality._features(pa.array([text]))[1].tolist())
        length = math.sqrt(sum(c * c for c in counts.values())) or 1.0
        total = sum(c * weights[b] for b, c in counts.items()) / length + weights[-1]
        assert math.isclose(found[i], 1 / (1 + math.exp(-total)), abs_tol=1e-5)


def test_very_long_texts_are_not_learned_from(spark, monkeypatch):
    monkeypatch.setattr(quality, "TRAINING_BUCKETS", 40)
    rows = [(1, "fine words", 1), (2, "bad! bad!", 0)]
    long = (3, " ".join(f"w{i}" for i in range(500)), 0)
    with_long, without = (quality.train(spark.createDataFrame(r, "doc_id long, text string, quality int"))
                          for r in ([*rows, long], rows))
    assert np.array_equal(with_long, without)
