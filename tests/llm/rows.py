"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, n_chars long, row string, key string, count long"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(words))


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Ids and texts: nulls, empty and long texts, copies, shared passages, repeated and missing ids."""
    rng = random.Random(3)
    shared, long = sentence(rng, 40), sentence(rng, 4000)
    texts = [sentence(rng, 60) for _ in range(12)]
    near = texts[0].split(" ")
    near[30] = "changed"
    return [
        *enumerate(texts),
        (20, None), (21, ""), (22, "   \n\t\n "), (23, long), (24, long), (25, texts[1]), (26, " ".join(near)),
        (27, f"{texts[2]}\n{shared}\n{shared}"), (28, f"{shared.upper()}  \n{texts[3]}"), (29, f"x {shared} y"), (30, "word " * 300),
        (31, "ÀÉ œuvre 한글 😀 <|endoftext|> l'eau don't 12½"), (32, "a" * 3000), (33, f"{shared}\nshort\nshort\n\n"),
        (40, texts[5]), (40, texts[5]), (40, texts[6]), (None, texts[7]), (None, texts[7]), (None, None),
    ]


def documents(spark, texts=None):
    """A table whose extra columns have names that operators use themselves."""
    texts = odd_texts() if texts is None else texts
    rows = [(i, t, None if k % 5 == 0 else f"host{k % 3}", len(t or ""), "r", "k", k) for k, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
