"""Small made-up tables for the training-data operators."""

from __future__ import annotations

import os
import random

import pytest

WORDS = "river stone light garden window morning paper silver quiet walking under across people letter summer".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "ly", "ing", ","]) for _ in range(words)) + "."


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Null, empty, blank, short, repeated, long and non-Latin texts, and texts with blanks in a row."""
    copy = prose(1, 120)
    return [None, "", "  \n ", "one", "two words", copy, copy, copy + " end", "x  y \n z ", "é 字 😀 <|endoftext|>",
            prose(2, 9000), prose(3, 60), "a\tb \t c", "the end. " * 80]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts with an extra column and columns whose names operators use themselves."""
    rows = [(i, t, "en", i, "x") for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, size long, id string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("doc_id < 0")


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
