"""Convert invoice amounts to PLN using daily exchange rates."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, explode, last, max_by, trim, upper, when

from spendlens.functions.money import to_money
from spendlens.operators.procurement import is_paid
from spendlens.sources.scratch import materialize

HOME_CURRENCY = "PLN"


def currency_code() -> Column:
    """Return the trimmed, uppercased currency code used as a join key."""
    return upper(trim("currency"))


def convert_to_pln(invoices: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the ``booking_rate`` as of the invoice date and the converted ``amount_pln``.

    PLN always has a rate of 1, even if the date is null. If no rate is available, both columns are
    null, so an unconverted amount is never reported as PLN.
    """
    with_booking_rate = _with_rate(
        invoices, "invoice_date", "booking_rate", _build_daily_rates(invoices, rates)
    )
    return with_booking_rate.withColumn(
        "amount_pln", to_money(col("amount_gross") * col("booking_rate"))
    )


def with_exchange_loss(invoices: DataFrame, rates: DataFrame, as_of: date) -> DataFrame:
    """Add the ``convert_to_pln`` columns and, for invoices paid by ``as_of``, ``paid_pln`` at the
    payment date's rate and ``exchange_loss`` (paid minus booked, negative for a gain).
    """
    daily_rates = _build_daily_rates(invoices, rates)
    with_booking_rate = _with_rate(
        invoices, "invoice_date", "booking_rate", daily_rates
    )
    is_settled = is_paid() & (col("paid_date") <= as_of)
    booked_pln = to_money(col("amount_gross") * col("booking_rate"))
    paid_pln = when(is_settled, to_money(col("amount_gross") * col("payment_rate")))
    return (
        _with_rate(with_booking_rate, "paid_date", "payment_rate", daily_rates)
        .withColumns(
            {
                "amount_pln": booked_pln,
                "paid_pln": paid_pln,
                "exchange_loss": to_money(paid_pln - booked_pln),
            }
        )
        .drop("payment_rate")
    )


def _with_rate(
    invoices: DataFrame, date_column: str, output_column: str, daily_rates: DataFrame
) -> DataFrame:
    with_join_keys = invoices.withColumns(
        {"code": currency_code(), "day": col(date_column)}
    )
    rate = (
        when(col("code") == HOME_CURRENCY, 1)
        .otherwise(col("rate"))
        .cast("decimal(10,6)")
    )
    return with_join_keys.join(daily_rates, ["code", "day"], "left").select(
        *invoices.columns, rate.alias(output_column)
    )


def _build_daily_rates(invoices: DataFrame, rates: DataFrame) -> DataFrame:
    """Forward-fill the latest positive ``rate`` per ``code`` to each invoice or payment ``day``.

    If a day has several quotes, the highest ``rate_id`` is used. The window processes at most one
    row per currency and calendar day, regardless of invoice volume.
    """
    day = explode(array("invoice_date", "paid_date"))
    currency_dates = invoices.select(currency_code().alias("code"), day.alias("day"))
    quotes = rates.filter(col("rate_to_pln") > 0).select(
        currency_code().alias("code"),
        col("rate_date").alias("day"),
        "rate_id",
        "rate_to_pln",
    )
    forward_fill_window = Window.partitionBy("code").orderBy("day")
    return materialize(
        currency_dates.unionByName(quotes, allowMissingColumns=True)
        .dropna(subset=["code", "day"])
        .groupBy("code", "day")
        .agg(max_by("rate_to_pln", "rate_id").alias("rate"))
        .withColumn("rate", last("rate", ignorenulls=True).over(forward_fill_window))
        .dropna(subset="rate")
    )
