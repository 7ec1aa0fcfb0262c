import os
import random
import re

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from stationflow.llm.divergence import SOURCE_DIVERGENCE_SQL, _shares, document_source_divergence, sorted_runs, source_divergence, term_pointers

TEXTS = [None, "", "a", "A-b a b", "12345678 abcdefgh abcdefghi ABCDEFGH", "é É ée e", "x" * 300 + " " + "x" * 299, "end", "end", "\x00 9 _[", "☃☃ ☃"]


def expected(rows):
    with duckdb.connect() as db:
        db.register("documents", pa.table({name: pa.array(column, pa.string()) for name, column in zip(("text", "lang", "source"), zip(*rows))}))
        return sorted(db.sql(SOURCE_DIVERGENCE_SQL).fetchall())


def test_equal_runs_are_the_terms_of_each_group():
    group = np.arange(len(TEXTS)) % 2
    data, starts, ends, text = term_pointers(pa.array(TEXTS))
    order, runs = sorted_runs(data, starts, ends, group[text])
    term = [bytes(data[a:b]).decode() for a, b in zip(starts, ends)]
    found = [[(group[text[i]], term[i], text[i]) for i in run] for run in np.split(order, runs[1:])]
    truth = [(i % 2, "".join(c.lower() if c.isascii() else c for c in t), i)
             for i, x in enumerate(TEXTS) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", x or "")]
    assert [x for run in found for x in run] == sorted(truth, key=lambda x: (x[0], x[1].encode(), x[2]))
    assert all(len({x[:2] for x in run}) == 1 for run in found) and len(found) == len({x[:2] for x in truth})


def test_shares_are_exact_for_large_counts():
    counts, size = [0, 1, 10 ** 12, 4 * 10 ** 14], 4 * 10 ** 14 + 7
    assert _shares(np.array(counts), np.array([size] * 4)).tolist() == [1 + 10 ** 9 * (n + 1) // size for n in counts]


def test_small_table_with_odd_rows(spark):
    rng = random.Random(6)
    rows = [(" ".join(rng.choice(["the", "The", "ée", "xy", "longerthaneight", "one", "q"]) for _ in range(rng.randint(0, 30))),
             rng.choice(["en", "fr", None]), rng.choice(["a", "B", "é", None])) for _ in range(80)]
    rows += [(t, "en", "a") for t in TEXTS] + [(None, "xx", "a"), ("once", "xx", "b"), ("", "en", "silent")] + rows[:5]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").selectExpr("*", "'x' AS term", "1L AS n").repartition(6)
    assert sorted(map(tuple, source_divergence(docs).collect())) == expected(rows)
    assert source_divergence(docs.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_whole_corpus_equals_reference_sql(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    found = sorted(map(tuple, document_source_divergence(spark, path).collect()))
    with duckdb.connect() as db:
        db.sql(f"CREATE VIEW documents AS FROM '{path}/documents.parquet'")
        assert found == sorted(db.sql(SOURCE_DIVERGENCE_SQL).fetchall())
