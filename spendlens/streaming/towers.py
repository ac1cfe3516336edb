"""Spend by IT tower, updated incrementally as invoices are added and revised.

A revision must retract the previous version's contribution, so a ledger records each invoice's
tower and amount: ``opening_ledger``, written once, for the stored invoices, and ``revised_ledger``
for those inserted or updated by the stream. Each micro-batch looks up only its own invoices in the
ledgers and applies the deltas to the totals.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from spendlens.functions.money import total
from spendlens.operators.dimensions import with_center, with_vendor
from spendlens.operators.taxonomy import classify_spend
from spendlens.scaling.joins import skew_join, union_all
from spendlens.scaling.picking import get_last_row_per_key
from spendlens.sources.output import Folder, Output, Release
from spendlens.sources.schemas import INBOX
from spendlens.sources.scratch import materialize
from spendlens.sources.tables import Folders, Tables, open_tables
from spendlens.streaming.runner import (
    BEFORE_FIRST_BATCH,
    run_foreach_batch,
    read_stream,
)

TOTALS_TABLE = "tower_totals"
OPENING_LEDGER_TABLE = "opening_ledger"
REVISED_LEDGER_TABLE = "revised_ledger"

# Sort key for invoice versions. Stored invoices have nulls here, so they sort as the oldest.
_VERSION_COLUMNS = ["submitted_at", "submission_id"]
_CLASSIFICATION_COLUMNS = ["vendor_id", "cost_center_id", "category"]


def stream_tower_refresh(
    spark: SparkSession,
    source: Folders,
    output: Folder | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain invoice count and spend per tower from new and revised invoices in the inbox."""
    target = Output(spark, output)
    if OPENING_LEDGER_TABLE not in target:
        tables = open_tables(
            spark, source, verify=["invoices", "it_vendors", "cost_centers"]
        )
        null_version_columns = {
            name: lit(None).cast(INBOX.schema[name].dataType)
            for name in _VERSION_COLUMNS
        }
        stored_invoices = tables.invoices.withColumns(null_version_columns)
        with target.release(BEFORE_FIRST_BATCH) as release:
            entries = _build_ledger_entries(stored_invoices, tables).orderBy(
                "invoice_id"
            )
            opening_ledger = release.replace(OPENING_LEDGER_TABLE, entries)
            release.replace(
                TOTALS_TABLE,
                _aggregate_tower_totals(_to_signed_deltas(opening_ledger, 1)),
            )

    def apply_revisions(batch_df: DataFrame, release: Release) -> None:
        latest_submissions = get_last_row_per_key(
            batch_df, ["invoice_id"], _VERSION_COLUMNS
        )
        incoming_entries = _build_ledger_entries(
            latest_submissions, open_tables(spark, source)
        )
        changes = materialize(
            _detect_changes(incoming_entries, _get_current_entries(batch_df, target))
        )
        new = changes.select("new.*")
        old = changes.select("old.*")
        release.accumulate(REVISED_LEDGER_TABLE, new, ["invoice_id"])
        release.replace(
            TOTALS_TABLE,
            _aggregate_tower_totals(
                target.read(TOTALS_TABLE),
                _to_signed_deltas(new, 1),
                _to_signed_deltas(old, -1),
            ),
        )

    inbox = (
        read_stream(spark, source, "invoice_inbox", files_per_batch)
        .filter(col("invoice_id").isNotNull())
        .select(
            "invoice_id", "amount_gross", *_CLASSIFICATION_COLUMNS, *_VERSION_COLUMNS
        )
    )
    run_foreach_batch(inbox, target, apply_revisions, interval)
    return target.read(TOTALS_TABLE)


def _build_ledger_entries(invoices: DataFrame, tables: Tables) -> DataFrame:
    """Return each invoice's tower and amount. The tower is null for an unknown vendor or center."""
    vendor_columns = ["vendor_name", "vendor_category"]
    invoices_with_vendor = with_vendor(
        invoices, tables.it_vendors, *vendor_columns, how="left"
    )
    enriched = with_center(
        invoices_with_vendor, tables.cost_centers, "department_name", how="left"
    )
    has_dimensions = col("vendor_name").isNotNull() & col("department_name").isNotNull()
    tower = when(has_dimensions, col("it_tower")).alias("it_tower")
    return classify_spend(enriched).select(
        "invoice_id", tower, "amount_gross", *_VERSION_COLUMNS
    )


def _get_current_entries(submissions: DataFrame, target: Output) -> DataFrame:
    """Return the current ledger entry, if any, for each submitted invoice.

    The opening ledger is sorted by id, so an id range filter skips the files of older invoices.
    """
    min_id, max_id = submissions.agg(F.min("invoice_id"), F.max("invoice_id")).first()
    ledgers = [
        target.read(name)
        for name in (OPENING_LEDGER_TABLE, REVISED_LEDGER_TABLE)
        if name in target
    ]
    entries_in_range = union_all(ledgers).filter(
        col("invoice_id").between(min_id, max_id)
    )
    submitted_ids = submissions.select("invoice_id").distinct()
    entries = skew_join(entries_in_range, submitted_ids, "invoice_id", "left_semi")
    return get_last_row_per_key(entries, ["invoice_id"], _VERSION_COLUMNS)


def _detect_changes(
    incoming_entries: DataFrame, current_entries: DataFrame
) -> DataFrame:
    """Return ``new`` and ``old`` structs for each new invoice or newer invoice version."""

    def pack_as_struct(entries: DataFrame, name: str) -> DataFrame:
        version = struct(*_VERSION_COLUMNS).alias(f"{name}_version")
        return entries.select(
            "invoice_id", version, struct(*entries.columns).alias(name)
        )

    return (
        pack_as_struct(incoming_entries, "new")
        .join(pack_as_struct(current_entries, "old"), "invoice_id", "left")
        .filter(col("old").isNull() | (col("new_version") > col("old_version")))
        .select("new", "old")
    )


def _to_signed_deltas(entries: DataFrame, sign: int) -> DataFrame:
    """Convert ledger entries to deltas: sign 1 adds to the totals and -1 subtracts from them."""
    return entries.filter(col("it_tower").isNotNull()).select(
        "it_tower",
        lit(sign).alias("transaction_count"),
        (col("amount_gross") * sign).alias("total_spend"),
    )


def _aggregate_tower_totals(*deltas: DataFrame) -> DataFrame:
    return (
        union_all(deltas)
        .groupBy("it_tower")
        .agg(
            F.sum("transaction_count").alias("transaction_count"),
            total("total_spend").alias("total_spend"),
        )
        .filter(col("transaction_count") > 0)
    )
