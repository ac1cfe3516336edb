"""Strategies for merging source rows into a target table by primary key.

Inputs are never modified. Each strategy returns the merged rows with the target table's columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from spendlens.functions.flags import null_to_false
from spendlens.scaling.claims import losing_claimants
from spendlens.scaling.joins import find_existing_keys, skew_join
from spendlens.scaling.picking import get_first_row_per_key, get_last_row_per_key
from spendlens.sources.scratch import materialize


class KeyConflictError(ValueError):
    """Raised when a strict insert would write a null or duplicate key."""


def insert_ignore(
    target: DataFrame, source: DataFrame, *, key: str, order: Sequence[str]
) -> DataFrame:
    """Insert the first source row for each new key, skipping null, duplicate and existing keys.

    ``origin`` is "stored" or "inserted". Target rows pass through without a shuffle.
    """
    deduplicated = get_first_row_per_key(source.dropna(subset=key), [key], order)
    new_rows = deduplicated.join(
        find_existing_keys(target, deduplicated, key), key, "left_anti"
    )
    return target.withColumn("origin", lit("stored")).union(
        new_rows.select(*target.columns, lit("inserted"))
    )


def get_latest_arrivals(
    source: DataFrame, versions: DataFrame | None, *, key: str, order: Sequence[str]
) -> DataFrame:
    """Return the latest row per non-null key, unless ``versions`` has a later ``order`` for it."""
    latest_rows = get_last_row_per_key(source.dropna(subset=key), [key], order)
    if versions is None:
        return latest_rows
    applied_versions = versions.select(key, struct(*order).alias("_applied"))
    is_stale = null_to_false(struct(*order) < col("_applied"))
    return (
        latest_rows.join(applied_versions, key, "left")
        .filter(~is_stale)
        .select(source.columns)
    )


def upsert(target: DataFrame, latest_rows: DataFrame, *, key: str) -> DataFrame:
    """Upsert the output of ``get_latest_arrivals``, replacing matched target rows in full.

    ``origin`` is "stored", "updated" or "inserted".
    """
    latest_rows = latest_rows.select(target.columns)
    # Updates are far rarer than inserts, so their keys can often be broadcast when all keys cannot.
    updated_keys = materialize(find_existing_keys(target, latest_rows, key))
    update_markers = updated_keys.withColumn("origin", lit("updated"))
    unchanged_rows = target.join(updated_keys, key, "left_anti")
    return unchanged_rows.select(
        *target.columns, lit("stored").alias("origin")
    ).unionByName(
        latest_rows.join(update_markers, key, "left").fillna("inserted", "origin")
    )


def insert_strict(target: DataFrame, source: DataFrame, *, key: str) -> DataFrame:
    """Insert all rows, or raise ``KeyConflictError`` on a null, duplicate or existing key."""
    conflict = (
        _check_key_conflicts(target, source, key, [])
        .filter("conflicts")
        .orderBy(key)
        .first()
    )
    if conflict:
        raise KeyConflictError(
            f"Cannot insert {key} {conflict[key]!r}: it is null, repeated or stored"
        )
    return target.union(source.select(target.columns))


def strict_batch_verdicts(
    target: DataFrame, source: DataFrame, *, key: str, batch: str
) -> DataFrame:
    """Determine which batches commit when applied as strict inserts in ``batch`` order.

    A row also conflicts if an earlier committed batch has its key. Failed batches reserve no keys.
    Returns ``batch``, ``row_count``, ``conflict_count`` and ``committed``.
    """
    batch_keys = materialize(_check_key_conflicts(target, source, key, [batch]))
    invalid_batches = batch_keys.filter("conflicts").select(batch).distinct()
    candidate_keys = materialize(
        skew_join(batch_keys, invalid_batches, batch, "left_anti")
        .select(batch, key)
        .toDF("claimant", "key")
    )
    committed_keys = candidate_keys.join(
        losing_claimants(candidate_keys), "claimant", "left_anti"
    ).toDF("holder", key)
    has_conflict = col("conflicts") | null_to_false(col("holder") < col(batch))
    return (
        batch_keys.join(committed_keys, key, "left")
        .groupBy(batch)
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(has_conflict, col("count")).otherwise(0)).alias(
                "conflict_count"
            ),
        )
        .withColumn("committed", col("conflict_count") == 0)
    )


def _check_key_conflicts(
    target: DataFrame, source: DataFrame, key: str, group_columns: list[str]
) -> DataFrame:
    """Return each key's row ``count`` and a ``conflicts`` flag, ignoring cross-batch conflicts."""
    existing_keys = find_existing_keys(target, source, key).withColumn(
        "taken", lit(True)
    )
    key_counts = skew_join(
        source.groupBy(*group_columns, key).count(), existing_keys, key, "left"
    )
    has_conflict = col(key).isNull() | (col("count") > 1) | null_to_false(col("taken"))
    return key_counts.select(
        *group_columns, key, "count", has_conflict.alias("conflicts")
    )
