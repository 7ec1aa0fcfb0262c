from collections import Counter

from pyspark.sql import functions as F

from stationflow.llm.repeated_passages import remove_repeated_passages


def brute_force(rows, window=35):
    words = [(t or "").encode().split() for _, t in rows]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for (doc, _), w in zip(rows, words):
        gone = {i + j for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for j in range(window)}
        out.append((doc, len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return sorted(out, key=repr)


def test_matches_every_window_counted_one_by_one(spark, corpus):
    docs = spark.createDataFrame(corpus, "doc_id long, text string").withColumn("start", F.lit(1)).repartition(5)
    found = sorted((tuple(r) for r in remove_repeated_passages(docs).collect()), key=repr)
    assert found == brute_force(corpus)
    assert sum(r[2] for r in found) > 1000


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
