"""Shift the business dates in the stored tables by whole years."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spendlens.functions.dates import add_years

SHIFT_YEARS = 5

# Date columns to shift per table. Hire dates and vendor relationship start dates are excluded.
SHIFTED_COLUMNS = {
    "hardware_assets": ["purchase_date", "end_of_life_date", "warranty_expiry"],
    "contracts": ["start_date", "end_date"],
    "software_licenses": ["purchase_date", "renewal_date"],
    "license_usage_log": ["snapshot_date"],
    "invoices": ["invoice_date", "due_date", "paid_date"],
}


def shift_dates(
    df: DataFrame, columns: Sequence[str], years: int = SHIFT_YEARS
) -> DataFrame:
    """Shift ``columns`` by ``years``. Other columns are unchanged, so statuses may become stale."""
    return df.withColumns({name: add_years(name, years) for name in columns})
