"""Shared helpers for the minimal document schema that the operators expect.

Documents have a `text` column and, where ordering or labels matter, an integer `doc_id`. Both are nullable and
ids need not be unique. Other columns pass through unchanged unless an output column has the same name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    xxhash64,
)

# Maximum number of labelled ids to broadcast (a few tens of megabytes).
MAX_BROADCAST_IDS = 1_000_000


def text_or_empty(col_name: str = "text") -> Column:
    """Cast the column to string, replacing nulls with the empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def document_key() -> Column:
    """Return a non-null key that distinguishes documents with duplicate ids and sorts by id, nulls last."""
    return F.struct(
        isnull("doc_id").alias("unnumbered"),
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def tiebreaker_hash(docs: DataFrame) -> Column:
    """Hash everything not covered by `document_key`, to break ties between rows with the same key."""
    non_text_cols = [
        col("`" + name.replace("`", "``") + "`") for name in docs.drop("text").columns
    ]
    return xxhash64(isnull("text"), F.struct(*non_text_cols).cast("string"))


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as columns, evaluating it once per row regardless of downstream use."""
    fields = inline(array(struct))
    field_names = df.select(fields).columns
    expanded_df = df.select("*", fields)
    return expanded_df.drop(
        *[df[name] for name in df.columns if name.lower() in field_names]
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for at most `max_rows` documents, sampled by a hash of their id.

    `labels` has `doc_id` and `label`; rows with a null id or a label other than 0 or 1 are ignored. Ids are
    deduplicated: conflicting labels resolve to 1, and multiple texts resolve to the lexicographically greatest.
    """
    if not 0 < max_rows <= MAX_BROADCAST_IDS:
        raise ValueError(
            f"a training sample has 1 to {MAX_BROADCAST_IDS} rows, not {max_rows}"
        )
    sampled_labels_df = (
        labels.select("doc_id", col("label").cast("int"))
        .where(isnotnull("doc_id") & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    labelled_df = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels_df), "doc_id"
    )
    return labelled_df.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
