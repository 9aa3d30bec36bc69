"""Small corpora for the tests, with odd rows. All texts and credentials are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, score string, found string"


def invented_texts(n: int, seed: int = 7) -> list[str]:
    """Texts over a small vocabulary, many of which share passages with earlier ones."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("aeioubdgklmnrst", k=rng.randint(2, 8))) for _ in range(400)]
    texts: list[str] = []
    for _ in range(n):
        words = rng.choices(vocabulary, k=rng.choice([3, 40, 49, 50, 51, 120, 300]))
        for _ in range(rng.randint(0, 3)):
            if texts:
                other = rng.choice(texts).split()
                at, length = rng.randrange(len(other)), rng.choice([20, 49, 50, 51, 90, 400])
                into = rng.randrange(len(words))
                words[into:into] = other[at : at + length]
        texts.append(" ".join(words))
    return texts


def odd_docs(spark, texts: list[str | None]):
    """The texts with ids from 0 on, then null, empty and blank texts, a row without id, and a repeated row.

    The extra columns have names that results use as well.
    """
    rows = [(i, t, "mine", "mine") for i, t in enumerate(texts)]
    n = len(rows)
    rows += [(n, None, None, None), (n + 1, "", "x", "x"), (n + 2, " \n\t ", "x", "x"), (None, texts[0], "x", "x"), rows[-1]]
    return spark.createDataFrame(rows, SCHEMA)
