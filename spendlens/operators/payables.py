"""Accounts payable risk reports: duplicate invoices and aging of unpaid invoices."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    datediff,
    lit,
    lower,
    posexplode,
    struct,
    upper,
    when,
)

from spendlens.functions.flags import null_to_false
from spendlens.functions.money import total
from spendlens.functions.text import empty_to_null
from spendlens.operators.dimensions import with_vendor
from spendlens.operators.procurement import is_paid
from spendlens.scaling.joins import skew_join
from spendlens.sources.scratch import materialize

# Invoices that match on these columns are duplicate candidates.
_DUPLICATE_MATCH_KEYS = ["vendor_id", "invoice_date", "amount_gross", "currency"]


def duplicate_invoices(invoices: DataFrame) -> DataFrame:
    """Return duplicate invoices, each linked to the matching invoice with the lowest ID.

    Vendor, date, amount and currency can match by chance, so duplicates must also share an invoice
    number, or a cost center and description. Matching is case-insensitive; zero amounts, nulls and
    empty strings never match. ``paid_twice`` means the duplicate and an earlier match were both paid.
    """
    valid_invoices = (
        invoices.dropna(subset=_DUPLICATE_MATCH_KEYS)
        .filter(col("amount_gross") != 0)
        .withColumn("currency", upper("currency"))
    )
    duplicate_keys = materialize(
        valid_invoices.groupBy(*_DUPLICATE_MATCH_KEYS)
        .count()
        .filter("count > 1")
        .select(_DUPLICATE_MATCH_KEYS)
    )

    def build_match_key(cost_center: Column, text_col: str) -> Column:
        return struct(
            cost_center.alias("center"), empty_to_null(lower(text_col)).alias("text")
        )

    number_key = build_match_key(lit(None), "invoice_number")
    description_key = build_match_key(col("cost_center_id"), "description")
    candidates = materialize(
        valid_invoices.join(duplicate_keys, _DUPLICATE_MATCH_KEYS, "left_semi")
        .select(
            "invoice_id",
            *_DUPLICATE_MATCH_KEYS,
            "status",
            posexplode(array(number_key, description_key)),
        )
        .withColumnsRenamed({"pos": "kind", "col": "evidence"})
        .filter(col("evidence.text").isNotNull())
    )
    join_keys = [*_DUPLICATE_MATCH_KEYS, "kind", "evidence"]
    originals = candidates.groupBy(join_keys).agg(
        F.min("invoice_id").alias("first_id"),
        F.min(when(is_paid(), col("invoice_id"))).alias("first_paid_id"),
    )
    is_duplicate_payment = is_paid() & (col("first_paid_id") < col("invoice_id"))
    return (
        skew_join(candidates, originals, join_keys)
        .filter(col("first_id") < col("invoice_id"))
        .groupBy("invoice_id", *_DUPLICATE_MATCH_KEYS)
        .agg(
            F.min("first_id").alias("original_invoice_id"),
            (F.min("kind") == 0).alias("same_number"),
            null_to_false(bool_or(is_duplicate_payment)).alias("paid_twice"),
        )
        .select(
            "invoice_id",
            "original_invoice_id",
            *_DUPLICATE_MATCH_KEYS,
            "same_number",
            "paid_twice",
        )
    )


def payables_aging(invoices: DataFrame, vendors: DataFrame, as_of: date) -> DataFrame:
    """Return open balances on ``as_of`` per vendor and currency, bucketed by days past due.

    An invoice is open if it is dated on or before ``as_of`` and either is not Paid or was paid
    later. A null due date counts as not yet due. Unmatched vendors are kept with a null name.
    """
    is_open = ~null_to_false(is_paid()) | null_to_false(col("paid_date") > as_of)
    days_past_due = coalesce(datediff(lit(as_of), "due_date"), lit(0))
    aging_buckets = {
        "not_yet_due": days_past_due <= 0,
        "late_1_to_30": days_past_due.between(1, 30),
        "late_31_to_90": days_past_due.between(31, 90),
        "late_over_90": days_past_due > 90,
    }
    open_balances = (
        invoices.filter((col("invoice_date") <= as_of) & is_open)
        .groupBy("vendor_id", "currency")
        .agg(
            count("*").alias("open_invoices"),
            *[
                total("amount_gross", where=condition).alias(name)
                for name, condition in aging_buckets.items()
            ],
        )
    )
    return with_vendor(open_balances, vendors, "vendor_name", how="left").select(
        "vendor_id", "vendor_name", "currency", "open_invoices", *aging_buckets
    )
