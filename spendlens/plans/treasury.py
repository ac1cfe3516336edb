"""Treasury: currency conversion and known costs for the year ahead."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spendlens.operators import budgets, currency, planning, procurement, spend
from spendlens.plans import REPORTING_DATE
from spendlens.sources.output import Folder, Output
from spendlens.sources.tables import Source, open_tables


def restate_spend_in_pln(
    spark: SparkSession,
    source: Source,
    output: Folder | None = None,
    *,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Convert invoices to PLN at the invoice-date rate and compute the exchange loss at payment.

    Publishes ``invoices_in_pln``, ``unconverted_invoices`` (those with an amount but no rate),
    and the tower, budget and vendor reports in PLN. A rerun overwrites all outputs.
    """
    input_tables = ["invoices", "exchange_rates", "it_vendors", "cost_centers"]
    tables = open_tables(spark, source, verify=input_tables)
    vendors = tables.it_vendors
    cost_centers = tables.cost_centers
    with Output(spark, output).release() as release:
        converted_df = currency.with_exchange_loss(
            tables.invoices, tables.exchange_rates, as_of
        )
        converted_df = release.replace("invoices_in_pln", converted_df)
        is_missing_rate = col("amount_gross").isNotNull() & col("booking_rate").isNull()
        restated_df = converted_df.withColumn("amount_gross", col("amount_pln"))
        release.replace_all(
            {
                "unconverted_invoices": converted_df.filter(is_missing_rate),
                "spend_by_tower": spend.spend_by_tower(
                    restated_df, vendors, cost_centers
                ),
                "budget_vs_actual": budgets.budget_vs_actual(
                    cost_centers, restated_df, as_of
                ),
                "vendor_concentration": procurement.vendor_concentration(
                    vendors, restated_df
                ),
            }
        )
    metric_cols = [
        "amount_gross",
        "booking_rate",
        "amount_pln",
        "paid_pln",
        "exchange_loss",
    ]
    return converted_df.select("invoice_id", "currency", *metric_cols)


def forward_cost_plan(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = REPORTING_DATE,
    months: int = planning.PLANNED_MONTHS,
) -> DataFrame:
    """Project monthly contract, renewal, hardware refresh and depreciation costs by department."""
    tables = open_tables(spark, source)
    return planning.forward_cost_plan(
        tables.cost_centers,
        tables.contracts,
        tables.software_licenses,
        tables.hardware_assets,
        as_of,
        months=months,
    )
