"""Emit one alert per cost center for the first invoice that takes it over its annual budget."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from spendlens.functions.flags import null_to_false, is_active
from spendlens.functions.money import to_money, money_or_zero, total
from spendlens.operators.budgets import first_overspend, is_charged_to
from spendlens.plans import REPORTING_DATE
from spendlens.scaling.joins import skew_join
from spendlens.sources.output import Folder, Output, Release
from spendlens.sources.scratch import materialize
from spendlens.sources.tables import Folders, open_tables
from spendlens.streaming.runner import run_foreach_batch, read_stream

ALERTS_TABLE = "budget_alerts"
CHARGES_TABLE = "budget_charges"
RUNNING_SPEND_TABLE = "running_spend"

_COST_CENTER_KEY = "cost_center_id"


def stream_budget_alerts(
    spark: SparkSession,
    source: Folders,
    output: Folder | None = None,
    *,
    as_of: date = REPORTING_DATE,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Alert each budget owner once, when the as-of year's spend first exceeds the budget.

    Invoices are summed in booking order (by id). A later credit does not retract an alert, and
    exceeding the budget again does not add one. If an invoice arrives out of order, its cost
    center's spend is recomputed and its alert corrected. Use one output folder per budget year.
    """
    target = Output(spark, output)

    def update_alerts(batch_df: DataFrame, release: Release) -> None:
        charges = batch_df
        existing_alerts = target.read(ALERTS_TABLE) if ALERTS_TABLE in target else None
        charge_summary = materialize(_summarize_charges(batch_df, target))
        out_of_order_centers = charge_summary.filter("is_overtaken").select(
            _COST_CENTER_KEY
        )
        needs_recompute = not out_of_order_centers.isEmpty()
        if needs_recompute:
            charges = charges.union(
                skew_join(
                    target.read(CHARGES_TABLE),
                    out_of_order_centers,
                    _COST_CENTER_KEY,
                    "left_semi",
                )
            )
            charge_summary = materialize(_summarize_charges(charges, target))
            existing_alerts = existing_alerts.join(
                out_of_order_centers, _COST_CENTER_KEY, "anti"
            )

        new_alerts = _detect_new_alerts(
            charges,
            charge_summary,
            open_tables(spark, source).cost_centers,
            existing_alerts,
        )
        if needs_recompute:
            release.replace(ALERTS_TABLE, existing_alerts.union(new_alerts))
        else:
            release.accumulate(ALERTS_TABLE, new_alerts)
        spent = to_money(col("spent_before") + col("net")).alias("spent")
        release.accumulate(
            RUNNING_SPEND_TABLE,
            charge_summary.select(_COST_CENTER_KEY, spent, "highest_id"),
            [_COST_CENTER_KEY],
        )
        release.accumulate(CHARGES_TABLE, batch_df)

    charges = (
        read_stream(spark, source, "invoices", files_per_batch)
        .filter(is_charged_to(as_of.year) & col("amount_gross").isNotNull())
        .select(_COST_CENTER_KEY, "invoice_id", "amount_gross")
    )
    run_foreach_batch(charges, target, update_alerts, interval)
    return target.read(ALERTS_TABLE)


def _summarize_charges(charges: DataFrame, target: Output) -> DataFrame:
    """Compute ``net`` charges, ``debits``, ``highest_id`` and ``spent_before`` per cost center.

    ``is_overtaken`` flags centers with an out-of-order charge; their ``spent_before`` is zero.
    """
    charge_summary = charges.groupBy(_COST_CENTER_KEY).agg(
        total("amount_gross").alias("net"),
        total("amount_gross", where=col("amount_gross") > 0).alias("debits"),
        F.min("invoice_id").alias("lowest_id"),
        F.max("invoice_id").alias("highest_id"),
    )
    if RUNNING_SPEND_TABLE not in target:
        return charge_summary.withColumns(
            {"is_overtaken": lit(False), "spent_before": to_money(lit(0))}
        )
    running_spend = target.read(RUNNING_SPEND_TABLE).withColumnRenamed(
        "highest_id", "counted_to"
    )
    is_out_of_order = null_to_false(col("lowest_id") <= col("counted_to"))
    return charge_summary.join(running_spend, _COST_CENTER_KEY, "left").select(
        *charge_summary.columns,
        is_out_of_order.alias("is_overtaken"),
        money_or_zero(when(~is_out_of_order, col("spent"))).alias("spent_before"),
    )


def _detect_new_alerts(
    charges: DataFrame,
    charge_summary: DataFrame,
    cost_centers: DataFrame,
    existing_alerts: DataFrame | None,
) -> DataFrame:
    """Return new alerts, sorting invoices only for cost centers that could exceed their budget."""
    budgets = cost_centers.filter(is_active()).select(
        _COST_CENTER_KEY, "budget_owner", "annual_budget"
    )
    at_risk_centers = charge_summary.join(budgets, _COST_CENTER_KEY).filter(
        col("spent_before") + col("debits") > col("annual_budget")
    )
    if existing_alerts is not None:
        at_risk_centers = at_risk_centers.join(
            existing_alerts, _COST_CENTER_KEY, "left_anti"
        )
    return budgets.join(first_overspend(charges, at_risk_centers), _COST_CENTER_KEY)
