"""Join results back to documents whose ids may be null or duplicated.

A document is identified by the composite key of ``doc_id`` and ``text_hash``, a hash of its text.
Rows with the same key are duplicates of one document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, struct, xxhash64

IDENTITY_COLUMNS = ["doc_id", "text_hash"]


def select_with_identity(documents_df: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``text`` for every row."""
    return documents_df.select(
        col("doc_id").cast("bigint"), xxhash64("text").alias("text_hash"), "text"
    )


def select_with_row_id(documents_df: DataFrame) -> DataFrame:
    """Like ``select_with_identity``, plus a unique ``row`` id, stable only once materialized."""
    return select_with_identity(documents_df).select(
        monotonically_increasing_id().alias("row"), "*"
    )


def identity_key() -> Column:
    """Return a result row's identity columns as a single null-safe join key."""
    return struct(*IDENTITY_COLUMNS)


def exclude_documents(documents_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Return the rows of ``documents_df`` with no match in ``results_df``, unchanged."""
    return _join_on_identity(documents_df, results_df, "left_anti").select("document.*")


def select_distinct_documents(
    documents_df: DataFrame, results_df: DataFrame
) -> DataFrame:
    """Return the original rows with a match in ``results_df``, deduplicated by identity key."""
    return (
        _join_on_identity(documents_df, results_df, "left_semi")
        .dropDuplicates(["key"])
        .select("document.*")
    )


def _join_on_identity(
    documents_df: DataFrame, results_df: DataFrame, how: str
) -> DataFrame:
    join_key = struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )
    keyed_df = documents_df.select(join_key.alias("key"), struct("*").alias("document"))
    return keyed_df.join(results_df.select(identity_key().alias("key")), "key", how)
