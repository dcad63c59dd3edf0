"""Small tables of invented documents with odd rows, made for these tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, text_key string, row int, host string"
VOCABULARY = ["über", "the", "Straße", "of", "and", "niño", "river", "stone", "cloud", "été", "seven", "paper", "glass", "moon"]


def words(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(VOCABULARY) + rng.choice(["", "s", "ing", "."]) + rng.choice("abcdefgh") for _ in range(n))


def documents(spark, texts: list, partitions: int = 3):
    """Documents with ids from 0 and extra columns whose names operators use themselves."""
    rows = [(i, t, "en", f"host{i % 2}", len(t or ""), "clash", 1, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(partitions)


@pytest.fixture(scope="session")
def odd_texts() -> list:
    """Null, empty, blank, very long, without white space, repeated and nearly repeated texts."""
    rng = random.Random(5)
    long, base, passage = words(rng, 6000), words(rng, 150), words(rng, 90)
    edited = base.split(" ")
    edited[70] = "changed"
    return [None, "", " \n\t ", "a", "a b", "a  b", "A B", base, base, base + "\n", base.replace(" ", "\n", 3), " ".join(edited),
            long, "x" * 3000, "ab" * 900, words(rng, 60) + " " + passage + "\n" + words(rng, 50),
            passage + " " + words(rng, 80), words(rng, 40) + passage, "one line of text\n" * 40, "é" * 500, "Ünïcode ▁ \x00 end",
            "a\u00a0b\u2028c", *(words(rng, rng.randint(1, 120)) for _ in range(12))]
