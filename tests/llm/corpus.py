"""Helpers for building small test corpora. All text is synthetic."""

import re
from random import Random

from tests.building import table

DOCS_SCHEMA = "doc_id long, text string"
PYTHON_NODE_PATTERN = re.compile("Python|Arrow|Pandas")


def make_documents(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, DOCS_SCHEMA, list(enumerate(texts)))


def random_words(
    rng: Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(count)]


def apply_random_edits(rng: Random, words: list[str], num_edits: int) -> list[str]:
    words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = random_words(rng, 1)[0]
    return words


def tokenize_ascii(text: str | None) -> list[bytes]:
    """Lowercase ASCII letters and split the text on ASCII whitespace."""
    return (text or "").encode().lower().split()


def with_clashing_columns(df, *names: str):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in names))


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
