"""Documents that tests build: prose made of few syllables, with odd rows among them."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def sentence(rng: random.Random, n: int) -> str:
    """``n`` invented words, some of them frequent."""
    return " ".join(rng.choice(("the", "of", "and", "".join(rng.choices(("ta", "ri", "mo", "él", "su", "ken"), k=3)))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Texts of all kinds: null, empty, blank, beyond ASCII, special tokens, repeated, long."""
    rng = random.Random(7)
    plain = [sentence(rng, n) for n in (1, 2, 5, 40, 80, 400)]
    return [
        None, "", " ", "\n\t  \n", "a", "A B", "word", "Ünï  cödé 　 x  y", "it's they'll I'M x'y 's", "a<|endoftext|>b <|endoftext|>",
        "tabs\tand\r\nlines\x0b\x0cend ", "é ≠ ﬁ ΑΣ Σ", "日本語 テキスト 12345 a1b2 3.14!?", "x" * 3000, "▁ marks ▁▁", "😀😀 ok\x00\x1c\x1dz", *plain, *plain[:2], sentence(rng, 30_000),
    ]


@pytest.fixture()
def odd_docs(spark, odd_texts):
    """The odd texts with columns whose names the operators use themselves, and a repeated row."""
    rows = [(i, t, None if i % 3 else "en", "s", None if t is None else len(t), "x", 1) for i, t in enumerate(odd_texts)]
    return spark.createDataFrame([*rows, rows[8]], f"{SCHEMA}, row string, key int")


@pytest.fixture()
def no_docs(spark):
    """A documents table without rows."""
    return spark.createDataFrame([], SCHEMA)
