"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cabstand.sources.literals import inline_table

_SYLLABLES = (
    "ba be do du fa gi ho ka lo lu ma mi ne no pa ri sa se ta tö vé wu ing ent".split()
)
_STOP_WORDS = "the of and to a in is it".split()

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = "id mark row words size key hash window first found n_hit spans rest number a.b".split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "one",
    "Two  words",
    "\x00 \x1c\xa0ÄÖ  日本語 😀\x0bend\x0c",
)


def prose(seed: int, n_words: int = 120) -> str:
    """Generate synthetic prose with a compression ratio close to that of natural language."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(_STOP_WORDS)
        punctuation = rng.choices(["", ",", ".", ".\n"], [85, 6, 6, 3])[0]
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) + punctuation

    return " ".join(generate_word() for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with new tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs from 0, in up to three partitions."""
    return create_docs_df(spark, enumerate(texts))


def create_docs_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows, in up to three partitions."""
    return inline_table(spark, rows, "doc_id long, text string").coalesce(3)


def add_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` as passthrough columns that no operator may read or modify."""
    return docs.select(
        "*", *(lit("untouched").alias(name) for name in CONFLICTING_COLUMNS)
    )


def preserves_conflicting_columns(df: DataFrame) -> bool:
    """Return whether all ``CONFLICTING_COLUMNS`` still hold their original values."""
    actual = (
        df.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS)).distinct().collect()
    )
    return actual == [("untouched",) * len(CONFLICTING_COLUMNS)]
