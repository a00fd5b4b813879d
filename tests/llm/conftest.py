from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Made-up texts: random words, copies, near copies, shared lines and
    passages, and odd ones."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choice("abcdeéü") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    some = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    base, passage, line = some(120), some(70), " ".join(some(14))
    found: dict[int, str | None] = {}
    for i in range(60):
        words = some(rng.randint(60, 200))
        if i % 3 == 0:  # near copies with up to 14 changed words
            words = list(base)
            for k in rng.sample(range(len(words)), i // 4):
                words[k] = rng.choice(vocabulary)
        elif i % 3 == 1:
            at = rng.randrange(len(words))
            words[at:at] = passage[rng.randint(0, 10) : rng.randint(55, 70)]
        text = " ".join(words)
        found[i] = f"{text}\n{line}\n{text[:200]}" if i % 4 == 0 else text
    odd = [None, "", " \n\t ", "one", "One two", "one\ttwo", line, f" {line} ", " ".join(passage * 40), "x" * 3000, "  a b", found[5], found[5]]
    return found | dict(enumerate(odd, 60))


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as a table with a column that operators use themselves."""
    return spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, first string").repartition(5)
