"""Estimates, forecasts and models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendlens.functions.dates import first_of_month
from spendlens.operators import category_model, estimates, lateness_model, trends
from spendlens.plans import REPORTING_DATE
from spendlens.sources.tables import Source, open_tables


def approx_vendor_base(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct vendor, contract and department counts by year and category."""
    return estimates.approx_vendor_base(open_tables(spark, source).invoices)


def approx_payment_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate payment delay quantiles per vendor to show typical and tail delays a mean hides."""
    return estimates.approx_payment_quantiles(open_tables(spark, source).invoices)


def cloud_trend_forecast(
    spark: SparkSession, source: Source, *, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Forecast each department's year-end cloud cost from its two-year trend.

    The actual spend column is named after the last complete month, e.g. ``actual_to_may``.
    """
    tables = open_tables(spark, source)
    forecast = trends.forecast_cloud_cost(tables.invoices, tables.cost_centers, as_of)
    actual_col_name = f"actual_to_{first_of_month(as_of, -1):%B}".lower()
    return forecast.withColumnRenamed("actual_to_date", actual_col_name)


def license_seat_forecast(
    spark: SparkSession, source: Source, *, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Forecast the seats each license will need at renewal, to size the next order."""
    tables = open_tables(spark, source)
    return trends.forecast_license_seats(
        tables.software_licenses, tables.license_usage_log, as_of
    )


def invoice_category_model(
    spark: SparkSession, source: Source, *, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Train on prior years to impute missing invoice categories and check current-year ones."""
    tables = open_tables(spark, source)
    return category_model.backtest(
        tables.invoices, tables.it_vendors, date(as_of.year, 1, 1)
    )


def late_payment_model(
    spark: SparkSession, source: Source, *, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Train on prior years to predict the late payment probability of current-year invoices."""
    tables = open_tables(spark, source)
    return lateness_model.backtest(
        tables.invoices, tables.it_vendors, date(as_of.year, 1, 1)
    )
