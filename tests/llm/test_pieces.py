import itertools
import math

import pytest

from stationflow.llm.pieces import BYTE_COST, SPACE, load_pieces
from stationflow.llm.segmentation import decode, encode, segmentations
from stationflow.llm.token_counts import count_tokens, terminal_counts


@pytest.fixture(scope="module")
def pieces():
    return load_pieces()


def all_segmentations(word, pieces):
    for cuts in itertools.product([0, 1], repeat=len(word) - 1):
        parts = "".join(c + ("\0" if cut else "") for c, cut in zip(word, [*cuts, 0])).split("\0")
        scores = [pieces.scores.get(p, (BYTE_COST * len(p.encode()) if len(p) == 1 else -math.inf,))[0] for p in parts]
        if sum(scores) > -math.inf:
            yield sum(scores), parts


@pytest.mark.parametrize("word", ["thonhe", "nation", "", "a", "ab☃c", "éüñ", "\n\nx", "x" * 12, "-" * 12])
def test_best_segmentations_match_full_enumeration(pieces, word):
    truth = sorted((s for s, _ in all_segmentations(SPACE + word, pieces)), reverse=True)[:6]
    found = segmentations(word, pieces, 6)
    assert [s for s, _ in found] == pytest.approx(truth)
    assert all(b"".join(pieces.spelled[i] for i in ids).decode() == " " + word for _, ids in found)
    assert len({tuple(ids) for _, ids in found}) == len(found)


@pytest.mark.parametrize("char", "x-")
def test_long_run_of_one_character(pieces, char):
    found = segmentations(char * 100_000, pieces, 3)
    assert len({tuple(ids) for _, ids in found}) == 3
    assert all(b"".join(pieces.spelled[i] for i in ids).decode() == " " + char * 100_000 for _, ids in found)


def test_shared_prefixes_do_not_change_counts(pieces):
    words = ["the", "then", "thenation", "nation", "", "th", "national", "☃", "then\n", "zzzzqq"]
    assert terminal_counts(words, pieces) == {w: len(segmentations(w, pieces, 1)[0][1]) for w in words}


def test_texts_come_back(spark, pieces):
    texts = [None, "", " ", "  two  spaces ", "line\nbreak\ttab", "▁ written ▁", "snow ☃ été", "x" * 3000, "the nation " * 400,
             "the nation"]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, "the nation")], "doc_id long, text string")
    docs = docs.selectExpr("*", "doc_id AS ids", "doc_id AS n_tokens")
    rows = decode(encode(docs, pieces), pieces).collect()
    counts = {(r["doc_id"], r["text"]): r["n_tokens"] for r in count_tokens(docs, pieces).collect()}
    for row in rows:
        assert row["decoded"] == row["text"]
        assert counts[row["doc_id"], row["text"]] == len(row["ids"] or []) and (row["ids"] is None) == (row["text"] is None)
        scores = [row["score"], *(o["score"] for o in row["others"])]
        assert scores == sorted(scores, reverse=True)
    plain = next(r for r in rows if r["doc_id"] == 9)
    truth = sorted((a[0] + b[0] for a in segmentations("the", pieces, 5) for b in segmentations("nation", pieces, 5)), reverse=True)
    assert [plain["score"], *(o["score"] for o in plain["others"])] == pytest.approx(truth[:3])
    assert count_tokens(docs.limit(0), pieces).count() == encode(docs.limit(0), pieces).count() == 0
