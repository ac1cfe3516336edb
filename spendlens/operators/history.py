"""Reconstruct cost center history from the change feed.

Changes are applied in event-time order, regardless of arrival order. When changes share a
timestamp, the one with the highest ``change_id`` is used.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, year

from spendlens.functions.dates import end_of_utc_day
from spendlens.functions.flags import null_to_false
from spendlens.functions.money import total
from spendlens.scaling.joins import union_all
from spendlens.scaling.picking import get_last_row_per_key
from spendlens.scaling.running import (
    MAX,
    MIN,
    assign_range_partitions,
    with_running_aggregate,
)
from spendlens.sources.schemas import COST_CENTERS

_CENTER_KEYS = [COST_CENTERS.key]
_TRACKED_COLUMNS = COST_CENTERS.columns[1:]


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Keep one change per cost center and timestamp, which also drops redelivered duplicates."""
    return get_last_row_per_key(changes, [*_CENTER_KEYS, "changed_at"], ["change_id"])


def cost_center_versions(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per cost center version.

    ``valid_to`` is exclusive and null for the current version. A no-op change does not create a
    version, but reverting to earlier values does.
    """
    window_kwargs = {"keys": _CENTER_KEYS, "order": ["changed_at"]}
    partitioned = assign_range_partitions(
        deduplicate_changes(changes), [*_CENTER_KEYS, "changed_at"]
    )
    tracked_values = struct(*_TRACKED_COLUMNS).alias("details")
    with_previous = with_running_aggregate(
        partitioned,
        "previous",
        MAX,
        struct("changed_at", tracked_values),
        **window_kwargs,
    )
    version_starts = with_previous.filter(
        ~null_to_false(col("previous.details") == tracked_values)
    )
    versions = with_running_aggregate(
        version_starts,
        "valid_to",
        MIN,
        col("changed_at"),
        backwards=True,
        **window_kwargs,
    )
    return versions.select(
        *_CENTER_KEYS,
        col("changed_at").alias("valid_from"),
        "valid_to",
        *_TRACKED_COLUMNS,
    )


def spend_by_owner_of_record(invoices: DataFrame, changes: DataFrame) -> DataFrame:
    """Aggregate yearly spend by the center's budget owner as of the end of the invoice's UTC day.

    The owner is null if none had been recorded by then. Invoices without a date are excluded.
    """
    daily_spend = (
        invoices.dropna(subset="invoice_date")
        .groupBy("invoice_date", *_CENTER_KEYS)
        .agg(count("*").alias("invoices"), F.sum("amount_gross").alias("spend"))
        .withColumn("day_end", end_of_utc_day("invoice_date"))
    )
    return (
        with_state_as_of(daily_spend, "day_end", changes, ["budget_owner"])
        .groupBy("budget_owner", year("invoice_date").alias("year"))
        .agg(
            F.sum("invoices").alias("invoice_count"),
            total("spend").alias("total_spend"),
        )
    )


def with_state_as_of(
    events: DataFrame, timestamp_column: str, changes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add cost center ``columns`` to each event using an as-of join on ``timestamp_column``.

    The columns are null if no change had taken effect yet. Events and changes are unioned into one
    timeline and the latest change is forward-filled, which avoids join fan-out. The first column
    of ``events`` should distinguish events within a cost center, so that events with the same
    timestamp can be split across partitions.
    """
    required_columns = dict.fromkeys(
        [*_CENTER_KEYS, "changed_at", "change_id", *columns]
    )
    timeline = union_all(
        [
            events.withColumns({"_at": col(timestamp_column), "_is_event": lit(True)}),
            deduplicate_changes(changes.select(*required_columns)).select(
                *_CENTER_KEYS,
                col("changed_at").alias("_at"),
                lit(False).alias("_is_event"),
                struct("changed_at", *columns).alias("_state"),
            ),
        ]
    )
    order = ["_at", "_is_event", events.columns[0]]
    partitioned = assign_range_partitions(timeline, [*_CENTER_KEYS, *order])
    return (
        with_running_aggregate(
            partitioned, "_in_force", MAX, col("_state"), keys=_CENTER_KEYS, order=order
        )
        .filter("_is_event")
        .select(*events.columns, *[f"_in_force.{name}" for name in columns])
    )
