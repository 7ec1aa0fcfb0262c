import random

import pytest

from stationflow.llm.components import connected_components
from stationflow.llm.near_duplicates import near_duplicate_groups


def shingles(text, size):
    words = [w.decode() for w in (text or "").translate({c: c + 32 for c in range(65, 91)}).encode().split()]
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def brute_force(rows, size, percent):
    sets = [shingles(t, size) for _, t in rows]
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                group[root(i)] = root(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least.setdefault(root(i), []).append(doc)
    least = {k: min((x for x in v if x is not None), default=None) for k, v in least.items()}
    return sorted(((doc, len(s), least[root(i)]) for i, ((doc, _), s) in enumerate(zip(rows, sets))), key=repr)


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_matches_all_pairs(spark, corpus, size, percent):
    rng = random.Random(3)
    rows = list(corpus)
    for base in range(3):  # made-up groups of edited copies, around the threshold
        words = [f"w{rng.randint(0, 500)}" for _ in range((40, 150, 400)[base])]
        for i in range(40):
            copy = list(words)
            for _ in range(rng.randint(0, len(words) // 25)):
                copy[rng.randrange(len(copy))] = f"x{rng.randint(0, 10 ** 6)}"
            rows.append((1000 * base + 500 + i, " ".join(copy).upper() if i % 9 == 0 else " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = sorted((tuple(r) for r in near_duplicate_groups(docs, shingle_words=size, percent=percent).collect()), key=repr)
    assert found == brute_force(rows, size, percent)


def filled_templates(rng, n):
    """Made-up texts from one template of 110 words with a few values each, most pairs just too different to link."""
    fixed = [f"t{i}" for i in range(110)]
    rows = []
    for i in range(n):
        words = list(fixed)
        for at in (20, 40, 60, 80):
            words[at] = f"v{rng.randrange(n // 3)}"
        rows.append((i, " ".join(words)))
    return rows


def test_texts_of_one_template(spark):
    rows = filled_templates(random.Random(7), 240)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((tuple(r) for r in near_duplicate_groups(docs).collect()), key=repr)
    assert found == brute_force(rows, 5, 80)
    assert len({r[2] for r in found}) > 20


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(70, 80), (80, 75), (5, 5)], "a long, b long")
    found = dict(map(tuple, connected_components(links).collect()))
    assert found == {i: 1 for i in range(1, 61)} | {70: 70, 75: 70, 80: 70}
