"""Synthetic documents and helpers for the text operator tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

_SYLLABLES = "ka lo mi ren tu sha vé no pri est ul dom ia ße qu".split()
_COMMON_WORDS = "the of and a to in".split()

# Names the operators use for intermediate columns, included to test for name collisions.
CONFLICTING_COLUMN_NAMES = (
    "row whole document to bucket lot tie found first words label item_id a.b".split()
)


def generate_text(seed: int, n_words: int = 80) -> str:
    rng = random.Random(seed)

    def generate_word() -> str:
        rare_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        return (
            rng.choice(_COMMON_WORDS) if rng.random() < 0.3 else rare_word
        ) + rng.choice(["", "", "", "", ",", "."])

    return " ".join(generate_word() for _ in range(n_words))


# Covers nulls, empty and very long texts, a duplicate row, duplicate IDs, and IDs near the int64 limits.
EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "x"),
    (9005, "Ünï çödé  日本語 😀 \x00 İ" * 9),
    (9006, generate_text(9006, 70_000)),
    (9007, "z" * 30_000),
    (9008, generate_text(9008)),
    (9008, generate_text(9008)),
    (9008, generate_text(9009)),
    (None, generate_text(9008)),
    (None, generate_text(9010)),
    (None, None),
    (-(2**63), generate_text(9011)),
    (2**63 - 2, generate_text(9011)),
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text`, plus one column per conflicting name with that name as its value."""
    docs = create_df(spark, "doc_id long, text string", rows)
    return docs.select(
        "*", *[lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def create_labels_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    return create_df(spark, "doc_id long, label int", rows)


def records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame derived from `create_documents_df` as a list of dicts.

    Assert that column names are unique and the pass-through columns are unchanged.
    """
    assert len(set(df.columns)) == len(df.columns)
    rows = df.toArrow().to_pylist()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)
    return rows


def get_id_text_pairs(rows: Iterable[dict]) -> list[tuple]:
    return sorted(((row["doc_id"], row["text"]) for row in rows), key=repr)
