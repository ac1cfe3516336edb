"""Linear regression forecasts, fitted from aggregates so no series is collected to the driver."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    greatest,
    lit,
    month,
    regr_intercept,
    regr_slope,
    year,
)

from spendlens.functions.dates import first_of_month
from spendlens.functions.flags import is_active
from spendlens.functions.money import total
from spendlens.operators.finops import is_cloud
from spendlens.operators.usage import get_daily_readings

TREND_MONTHS = 24
MIN_READINGS = 3


def forecast_cloud_cost(
    invoices: DataFrame, centers: DataFrame, as_of: date, *, months: int = TREND_MONTHS
) -> DataFrame:
    """Forecast each active cost center's cloud cost for the as-of year from its linear trend.

    The trend is fitted to the ``months`` complete months before ``as_of``, treating months without
    invoices as 0. The forecast is ``actual_to_date`` (spend in this year's complete months) plus
    the prediction for each remaining month, floored at 0.
    """
    if months < 12:
        raise ValueError(
            "The trend needs at least twelve months, to cover the year so far"
        )
    start = first_of_month(as_of, -months)
    end = first_of_month(as_of)
    invoice_date = col("invoice_date")
    month_index = (
        (year(invoice_date) - start.year) * 12 + month(invoice_date) - start.month
    )
    # Double the centered month index so the weight is an integer and the sum stays exact.
    weight = (2 * month_index - (months - 1)).cast("decimal(6,0)")
    center_totals = (
        invoices.filter(is_cloud() & (invoice_date >= start) & (invoice_date < end))
        .groupBy("cost_center_id")
        .agg(
            total("amount_gross").cast("double").alias("spend"),
            total(col("amount_gross") * weight).cast("double").alias("moment"),
            total("amount_gross", where=year(invoice_date) == as_of.year).alias(
                "actual_to_date"
            ),
        )
    )
    mean = col("spend") / months
    slope = 6 * col("moment") / (months**3 - months)
    midpoint = (months - 1) / 2
    remaining_forecast = sum(
        greatest(mean + slope * (months + offset - midpoint), lit(0.0))
        for offset in range(13 - as_of.month)
    )
    return center_totals.join(centers.filter(is_active()), "cost_center_id").select(
        "cost_center_id",
        "annual_budget",
        "actual_to_date",
        (col("actual_to_date") + remaining_forecast).alias("forecast_year_total"),
    )


def forecast_license_seats(
    licenses: DataFrame,
    usage_log: DataFrame,
    as_of: date,
    *,
    min_readings: int = MIN_READINGS
) -> DataFrame:
    """Forecast the seats each active license needs at its upcoming renewal, floored at 1.

    The linear trend is fitted to one reading of active seats per day, through ``as_of``.
    """
    valid_readings = usage_log.filter(
        col("seats_active").isNotNull() & (col("snapshot_date") <= as_of)
    )
    day_offset = datediff("snapshot_date", lit(as_of))
    coefficients = (
        get_daily_readings(valid_readings, "seats_active")
        .groupBy("license_id")
        .agg(
            count("*").alias("point_count"),
            regr_slope("seats_active", day_offset).alias("seats_per_day"),
            regr_intercept("seats_active", day_offset).alias("seats_now"),
        )
        .filter(col("point_count") >= min_readings)
    )
    days_to_renewal = datediff("renewal_date", lit(as_of))
    seats_at_renewal = col("seats_now") + col("seats_per_day") * days_to_renewal
    upcoming_renewals = licenses.filter(is_active() & (col("renewal_date") >= as_of))
    return upcoming_renewals.join(coefficients, "license_id").select(
        "license_id",
        "renewal_date",
        "seats_purchased",
        "point_count",
        greatest(seats_at_renewal, lit(1.0)).alias("predicted_seats"),
    )
