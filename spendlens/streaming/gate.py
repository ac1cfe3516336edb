"""Streaming invoice validation. Each micro-batch is checked against the current cost centers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spendlens.operators import gate
from spendlens.scaling.joins import find_existing_keys
from spendlens.sources.output import Folder, Output, Release
from spendlens.sources.scratch import materialize
from spendlens.sources.tables import Folders, open_tables
from spendlens.streaming.runner import run_foreach_batch, read_stream

ACCEPTED_TABLE = "accepted_invoices"
QUARANTINE_TABLE = "quarantine"
DAILY_REJECTIONS_TABLE = "daily_rejections"
PROCESSED_SUBMISSIONS_TABLE = "taken_submissions"


def validate_invoice_stream(
    spark: SparkSession,
    source: Folders,
    output: Folder | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Route incoming invoices to ``accepted_invoices`` or ``quarantine`` and return the union."""
    target = Output(spark, output)

    def route_invoices(batch_df: DataFrame, release: Release) -> None:
        submissions = _deduplicate_and_record_submissions(batch_df, target, release)
        validated = gate.validate_invoices(
            submissions, open_tables(spark, source).cost_centers
        )
        release.accumulate(ACCEPTED_TABLE, validated.filter("accepted"))
        release.accumulate(QUARANTINE_TABLE, validated.filter(~col("accepted")))

    inbox = read_stream(spark, source, "invoice_inbox", files_per_batch)
    run_foreach_batch(inbox, target, route_invoices, interval)
    return (
        target.read(ACCEPTED_TABLE)
        .union(target.read(QUARANTINE_TABLE))
        .select(
            "submission_id",
            "invoice_id",
            "cost_center_id",
            "amount_gross",
            "accepted",
            "error_message",
        )
    )


def stream_rejection_rates(
    spark: SparkSession,
    source: Folders,
    output: Folder | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain submission and rejection counts by UTC submission date."""
    target = Output(spark, output)

    def update_daily_counts(batch_df: DataFrame, release: Release) -> None:
        submissions = _deduplicate_and_record_submissions(batch_df, target, release)
        previous_counts = (
            target.read(DAILY_REJECTIONS_TABLE)
            if DAILY_REJECTIONS_TABLE in target
            else None
        )
        cost_centers = open_tables(spark, source).cost_centers
        release.replace(
            DAILY_REJECTIONS_TABLE,
            gate.daily_rejections(submissions, cost_centers, previous_counts),
        )

    inbox = read_stream(spark, source, "invoice_inbox", files_per_batch).select(
        "submission_id", "submitted_at", "cost_center_id", "amount_gross"
    )
    run_foreach_batch(inbox, target, update_daily_counts, interval)
    return target.read(DAILY_REJECTIONS_TABLE)


def _deduplicate_and_record_submissions(
    batch_df: DataFrame, target: Output, release: Release
) -> DataFrame:
    """Deduplicate submissions within and across batches, and record the new ones as processed.

    In-batch deduplication uses partial aggregation, which absorbs retry storms.
    Ids increase with arrival time, so an id range filter skips files from older batches.
    """
    submissions = gate.distinct_submissions(batch_df)
    if PROCESSED_SUBMISSIONS_TABLE in target:
        min_id, max_id = batch_df.agg(
            F.min("submission_id"), F.max("submission_id")
        ).first()
        processed_ids = target.read(PROCESSED_SUBMISSIONS_TABLE).filter(
            col("submission_id").between(min_id, max_id)
        )
        duplicate_ids = find_existing_keys(processed_ids, batch_df, "submission_id")
        submissions = submissions.join(duplicate_ids, "submission_id", "left_anti")
    submissions = materialize(submissions)
    release.accumulate(PROCESSED_SUBMISSIONS_TABLE, submissions.select("submission_id"))
    return submissions
