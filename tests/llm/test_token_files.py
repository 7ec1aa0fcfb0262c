import json
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from stationflow.llm.token_files import default_tokenizer, read_token_files, write_token_files

TEXTS = [None, "", " ", "Two  words", "don't   STOP!!\nnow\x1cthen", "snow ☃ été Σας", "the nation " * 3000, "x" * 5000, "Two  words", '"',
         "a<|endoftext|>b", "it's ''s .'s '.s x'.y İstanbul e\u0301 =\u0338 a=\u0338 ….a… 12ab_c ǅ \u1112\u1161\u11ab ª"]


@pytest.mark.parametrize("words_apart", [False, True])
def test_files_hold_every_document_in_order(spark, scratch, words_apart):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    rows = [(100 - i, text, i, "x") for i, text in enumerate(TEXTS)] + [(97, TEXTS[3], 3, "x"), (97, "other", 3, "x"), (None, "no id", 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int, key string").repartition(5)
    write_token_files(docs, scratch, words_apart=words_apart)
    found = read_token_files(spark, scratch).orderBy("start").collect()
    assert [r["doc_id"] for r in found] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    texts = {}
    for row in rows:
        texts.setdefault(row[0], []).append(tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [1])
    ids = []
    for row in found:
        assert row["start"] == len(ids) and row["n_tokens"] == len(row["ids"]) // 4
        own = np.frombuffer(row["ids"], "<u4").tolist()
        texts[row["doc_id"]].remove(own)
        ids += own
    assert not any(texts.values())
    with open(os.path.join(scratch, "index.json")) as file:
        index = json.load(file)
    flat = [np.memmap(os.path.join(scratch, p["name"] + ".ids"), f"<u{index['width']}", "r") for p in index["parts"]]
    assert np.concatenate(flat).tolist() == ids
    assert [p["base"] for p in index["parts"]] == [0, *np.cumsum([len(x) for x in flat])[:-1]]


def test_no_documents(spark, scratch):
    docs = spark.createDataFrame([], "doc_id string, text string")
    write_token_files(docs, scratch)
    assert read_token_files(spark, scratch, "string").count() == 0
