"""Small made-up documents with the odd rows every operator has to bear."""

from __future__ import annotations

import random

import pytest

# Extra columns carry names that operators use inside.
DOCUMENTS = "doc_id long, text string, id int, row string, n int, score string, `group` int"


def made_up_text(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    rng = random.Random(4)
    long = made_up_text(rng, 20_000)
    texts = [None, "", " ", "a", "same text here", "same text here", long, long + " end", made_up_text(rng, 300)]
    return [(i, t, None, None, None, None, None) for i, t in enumerate(texts)] + [(8, texts[8], 1, "x", 1, "x", 1), (None, "no id", None, None, None, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def odd(spark, odd_rows):
    return spark.createDataFrame(odd_rows, DOCUMENTS)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    import os

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]
