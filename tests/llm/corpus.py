"""Small synthetic test corpora. All clean, low-quality and toxic text is generated from random syllables."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df

SCHEMA = "doc_id bigint, text string"
SYLLABLES = "ba be do ka ki la le lo ma mi na ne pa ra ri sa so ta te va".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "a b   c\x00d \U0001f600\U0001f600 café İΣ 中文",
    "\n\nline\r\nline\r\n line \n",
    "x" * 3000,
    "same " * 20_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row rank words document position key arc locator leads cleaned original group draw a.b".split()


def prose(draw: random.Random, words: int) -> str:
    def generate_word() -> str:
        return "".join(draw.choices(SYLLABLES, k=draw.randint(1, 3))) + draw.choice(
            [" "] * 18 + [". ", ".\n"]
        )

    return "".join(generate_word() for _ in range(words)).strip()


def junk(draw: random.Random, words: int) -> str:
    """Generate low-quality text by uppercasing, appending symbols to or repeating each word."""
    corrupt_word = draw.choice(
        (str.upper, lambda word: word + "###", lambda word: " ".join([word] * 8))
    )
    return " ".join(map(corrupt_word, prose(draw, words).split()))


def apply_random_edits(draw: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in draw.sample(range(len(words)), num_edits):
        words[index] = f"edit{draw.randrange(10**9)}"
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, SCHEMA, *enumerate(texts)).repartition(3)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)}
    )
