import random

import pytest


def _word(rng):
    return "".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 4)))


@pytest.fixture()
def corpus():
    """Made-up texts with copied passages, copies, periodic text, odd white space, nulls and empties."""
    rng = random.Random(5)
    passage = " ".join(_word(rng) for _ in range(60))
    line = " ".join(_word(rng) for _ in range(36))
    texts = []
    for i in range(60):
        words = [_word(rng) for _ in range(rng.choice([0, 1, 5, 34, 35, 36, 80, 300]))]
        if i % 4 == 0:
            words.insert(len(words) // 2, passage)
        if i % 5 == 0:
            words.insert(len(words) // 3, line)
        texts.append(rng.choice([" ", "\n", "  ", "\t\x0b"]).join(words))
    texts += [texts[8], texts[8], None, None, "", " \n ", "spam " * 400, "a b c " * 30, "é x \x1cy " * 20]
    edited = texts[7 + 5].split()
    for k in range(0, min(len(edited), 60), 20):
        edited[k] = "changed"
        texts.append(" ".join(edited))
    return [(i, t) for i, t in enumerate(texts)] + [(None, passage), (3, texts[3])]
