import hashlib
import re
import time

import pytest
from pyspark.sql import functions as F

from stationflow.llm.mixing import mix_sources
from stationflow.llm.personal_data import find_personal_data, mask_personal_data, personal_data_report


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


PATTERNS = {  # the plain patterns and their checks
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(d := re.sub(r"\D", "", m)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub(r"\D", "", m)) <= 15),
}


def base_spans(text):
    found = [(m.start(), i, k, m.end()) for i, (k, (p, ok)) in enumerate(PATTERNS.items())
             for m in re.finditer(p, text or "") if ok(m[0])]
    return [f"{k}:{s}:{e}" for s, _, k, e in sorted(found)]


# Every address, number and account here is made up for the test.
TEXTS = ["mail a.b@c.de or a@b.c%d@e.f, x@y @z.w q@r..s", "é☃𝄞 +1 (286) 555-5136 and 4111 1111 1111 1111", "1.2.3.4.5.6.7.8 300.1.1.1 0001.2.3.4",
         "4111-1111-1111-1112 4087441028983991", "+49 30 1234567 8901 2345", None, "", "9" * 30000, "a" * 30000 + "@b.cc", "1-" * 9000,
         "bank GB82 WEST 1234 5698 7654 32 or GB82 WEST 1234 5698 7654 33", "ssn 078-05-1120, part 078-05-1121", "+" * 50 + "123456789.1.1.1",
         " x@y.z " * 300]


def test_base_spans_match_plain_patterns(spark, tmp_path):
    docs = spark.createDataFrame(list(enumerate(TEXTS)) + [(None, "a@b.cc")], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r["doc_id"]: r for r in personal_data_report(spark, str(tmp_path)).collect()}
    for i, text in enumerate(TEXTS):
        truth = base_spans(text)
        assert rows[i]["base_sha256"] == hashlib.sha256(",".join(truth).encode()).hexdigest(), (text or "")[:60]
        assert [rows[i][f"n_{k}"] for k in PATTERNS] == [sum(s.startswith(k) for s in truth) for k in PATTERNS]
        assert set(truth) <= set(rows[i]["spans"].split(",")) | {""}
    assert "iban:5:32" in rows[10]["spans"] and rows[10]["spans"].count("iban") == 1
    assert "ssn:4:15" in rows[11]["spans"]


def test_masking(spark):
    docs = spark.createDataFrame([(1, "é write a@b.cc, call +49 30 1234567!"), (2, None), (3, "clean 12 text")], "pii long, text string")
    assert [tuple(r) for r in mask_personal_data(docs).orderBy("pii").collect()] == [
        (1, "é write [EMAIL], call [PHONE]!"), (2, None), (3, "clean 12 text")]
    assert find_personal_data(docs.limit(0)).count() == 0


def test_time_grows_with_the_number_of_matches(spark):
    text = "é " + "ab@c.de " * 100_000 + "end"  # made-up addresses
    docs = spark.createDataFrame([(text, "kept", "kept", "kept")], "text string, pii_text string, pii_email string, masked_spans string")
    began = time.time()
    spans = find_personal_data(docs).selectExpr("size(pii) AS n", "pii[99999].start AS last").first()
    assert tuple(spans) == (100_000, 2 + 8 * 99_999)
    assert tuple(mask_personal_data(docs).first()) == ("é " + "[EMAIL] " * 100_000 + "end", "kept", "kept", "kept")
    print("seconds", time.time() - began)
    assert time.time() - began < 60


def test_context_counts_on_both_sides(spark):
    docs = spark.createDataFrame([("078-05-1120 is the ssn",), ("078-05-1120 is the part",)], "text string")  # made-up numbers
    assert [len(r.pii) for r in find_personal_data(docs).collect()] == [1, 0]


@pytest.mark.parametrize("weights", [(5.0, 2.0, 1.0), (1.0,)])
def test_mix_meets_its_targets(spark, weights):
    sources = [None, "", "a", "B", "é", "z", *(f"s{i}" for i in range(11))]
    rows = [(i, "word " * (i * 7 % 40), sources[min(i % 23, 16)]) for i in range(3000)] + [(None, None, "a"), (5000, "one two", "tiny")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns(
        {"size": F.lit("x"), "mix_row": F.lit("kept"), "mix_plan": F.lit("kept")})
    assert {"mix_row", "mix_plan"} < set(mix_sources(docs, weights=weights).columns)
    found = mix_sources(docs, weights=weights).select("doc_id", "source", "mix.*").collect()
    assert len(found) == len(rows)
    sizes, targets, taken, words = {}, {}, {}, {}
    for r in found:
        assert 0 <= r["copies"] <= 2
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["size"] * r["copies"]
        targets[r["source"]] = r["target"]
        words[r["source"]] = words.get(r["source"], 0) + r["words"]
        assert abs(r["words"] - r["size"] * r["copies"]) <= r["size"] / 2 and r["words"] <= 2 * r["size"]
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    goal, left, open_ = {}, 1.5 * sum(sizes.values()), set(order)
    while open_:  # share by weight, fill what is full, share the rest again
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] >= 2 * sizes[s]}
        for s in full or open_:
            goal[s] = 2 * sizes[s] if full else share[s]
            left -= goal[s] if full else 0
        open_ = open_ - full if full else set()
    for s in order:
        assert targets[s] == pytest.approx(goal[s]) and abs(taken[s] - targets[s]) <= 20 and abs(words[s] - targets[s]) < 1
    assert sorted(map(str, found)) == sorted(map(str, mix_sources(docs.repartition(7), weights=weights).select("doc_id", "source", "mix.*").collect()))
    assert mix_sources(docs.limit(0)).count() == 0
