"""Governance: contract alerts, cost center validation, approvals and cost center history."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spendlens.functions.dates import first_of_month
from spendlens.operators import approvals, contracts, gate, history
from spendlens.plans import REPORTING_DATE
from spendlens.sources.output import Folder, Output
from spendlens.sources.schemas import INVOICES
from spendlens.sources.tables import Source, open_tables

ALERT_TABLE = "contract_alerts"


def contract_expiry_alerts(
    spark: SparkSession, source: Source, *, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return notice deadlines in the next 30 days, with severity and the budget owner to notify."""
    tables = open_tables(spark, source)
    return contracts.contract_expiry_alerts(
        tables.contracts, tables.it_vendors, tables.cost_centers, as_of
    )


def validate_invoices(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run cost center validation, marking each inbox row as accepted or rejected."""
    tables = open_tables(spark, source)
    submissions = tables.invoice_inbox.select("submission_id", *INVOICES.columns)
    return gate.validate_invoices(submissions, tables.cost_centers)


def validate_invoices_at_submission(spark: SparkSession, source: Source) -> DataFrame:
    """Validate invoices against the cost center state at submission time, for backfills."""
    tables = open_tables(spark, source)
    return gate.validate_at_submission(tables.invoice_inbox, tables.cost_center_changes)


def invoice_approval_routing(spark: SparkSession, source: Source) -> DataFrame:
    """Assign an approver to each valid invoice submission based on signing limits."""
    return approvals.route_approvals(open_tables(spark, source))


def spend_by_owner_of_record(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate yearly spend by point-in-time budget owner rather than current owner."""
    tables = open_tables(spark, source)
    return history.spend_by_owner_of_record(tables.invoices, tables.cost_center_changes)


def module_reports(
    spark: SparkSession, source: Source, as_of: date
) -> dict[str, DataFrame]:
    """Return this module's reports for the full analysis, keyed by name."""
    return {
        "contract_expiry_alerts": contract_expiry_alerts(spark, source, as_of=as_of)
    }


def governance_module(
    spark: SparkSession,
    source: Source,
    output: Folder | None = None,
    *,
    first_day: date | None = None,
    last_day: date = REPORTING_DATE,
    missing_only: bool = False,
) -> DataFrame:
    """Publish daily contract alerts and return a daily digest for each budget owner.

    Covers ``first_day`` (by default the first of the month) through ``last_day``, inclusive. Each
    day overwrites only its own partition. If ``missing_only`` is set, existing partitions are left
    unchanged and only missing days are backfilled.
    """
    first_day = first_day or first_of_month(last_day)
    tables = open_tables(
        spark, source, verify=["contracts", "it_vendors", "cost_centers"]
    )
    alerts = contracts.daily_alerts(
        tables.contracts, tables.it_vendors, tables.cost_centers, first_day, last_day
    )
    target = Output(spark, output)
    days = {
        str(first_day + timedelta(n)) for n in range((last_day - first_day).days + 1)
    }
    days = sorted(days.difference(target.parts(ALERT_TABLE)) if missing_only else days)
    if days:
        partition_col = col("alert_date").cast("string")
        with target.release() as release:
            release.append_parts(
                ALERT_TABLE,
                alerts.filter(partition_col.isin(days)),
                partition_col,
                days,
            )
    published_alerts = target.read(ALERT_TABLE).filter(
        col("alert_date").between(first_day, last_day)
    )
    return contracts.alert_digest(published_alerts)


def governed_invoice_batches(
    spark: SparkSession, source: Source, output: Folder | None = None
) -> DataFrame:
    """Validate insert batches atomically: one rejected invoice fails its entire batch.

    Publishes ``accepted_invoices``, ``failed_batches`` and the returned ``batch_verdicts``.
    """
    tables = open_tables(spark, source, verify=["invoice_inbox", "cost_centers"])
    submissions = gate.distinct_submissions(tables.invoice_inbox)
    with Output(spark, output).release() as release:
        batch_results = release.replace(
            "batch_verdicts", gate.batch_verdicts(submissions, tables.cost_centers)
        )
        accepted_df = submissions.join(
            batch_results.filter("committed"), "batch_id", "left_semi"
        )
        release.replace_all(
            {
                "accepted_invoices": accepted_df.select(submissions.columns),
                "failed_batches": batch_results.filter(~col("committed")),
            }
        )
    return batch_results


def cost_center_history(
    spark: SparkSession, source: Source, output: Folder | None = None
) -> DataFrame:
    """Merge cost center changes into the published version history (SCD Type 2).

    The change log is also stored, as ``applied_changes``, because a no-op change can still start
    a new version if a late-arriving change precedes it.
    """
    changes = open_tables(
        spark, source, verify=["cost_center_changes"]
    ).cost_center_changes
    target = Output(spark, output)
    if "applied_changes" in target:
        changes = changes.unionByName(target.read("applied_changes"))
    with target.release() as release:
        applied_changes = release.replace(
            "applied_changes", history.deduplicate_changes(changes)
        )
        return release.replace(
            "cost_center_history", history.cost_center_versions(applied_changes)
        )
