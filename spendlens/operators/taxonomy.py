"""Technology Business Management (TBM) spend classification: tower, service and Run/Grow."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, coalesce, col, get, lit, lower, trim

from spendlens.functions.text import empty_to_null
from spendlens.operators.merging import insert_ignore


class CostClassification(NamedTuple):
    it_tower: str
    it_service: str
    cost_type: str


UNCLASSIFIED = CostClassification("Other/Unclassified", "Other Services", "Run")

# Category-to-classification mapping used by the standard reports.
STANDARD_TAXONOMY = {
    "Infrastructure": CostClassification("Infrastructure", "Core Infra", "Run"),
    "SaaS": CostClassification("Applications", "SaaS Apps", "Run"),
    "Software": CostClassification("Applications", "On-Premise Software", "Run"),
    "Hardware": CostClassification("End User", "Client Computing", "Grow"),
    "Consulting": CostClassification("IT Management", "Professional Services", "Grow"),
    "Support": CostClassification("IT Management", "Helpdesk/Support", "Run"),
    "Telecom": CostClassification("Infrastructure", "Network", "Run"),
    "Security": CostClassification("Security", "Security Ops", "Run"),
}

# Alternative preset, keyed by the category names used on invoices.
INVOICE_TAXONOMY = {
    "Cloud Services": CostClassification("Infrastructure", "Public Cloud", "Run"),
    "Software License": CostClassification("Applications", "SaaS/Software", "Run"),
    "Hardware": CostClassification("End User", "Client Computing", "Grow"),
    "Consulting": CostClassification("IT Management", "Professional Services", "Grow"),
    "Telecom": CostClassification("Infrastructure", "Network", "Run"),
    "Security": CostClassification("Security", "Security Ops", "Run"),
}

Taxonomy = Mapping[str, CostClassification] | DataFrame


def raw_category() -> Column:
    """Return the trimmed invoice category, falling back to the vendor's if it is null or empty.

    Trimming is applied last, so a category of only spaces becomes empty and does not fall back.
    """
    return trim(coalesce(empty_to_null("category"), empty_to_null("vendor_category")))


def classify_spend(df: DataFrame, taxonomy: Taxonomy = STANDARD_TAXONOMY) -> DataFrame:
    """Add ``raw_category`` and its classification, based on ``category`` and ``vendor_category``.

    ``taxonomy`` is a mapping, which needs no join, or a lookup table from ``merge_taxonomy_entries``.
    """
    df = df.withColumn("raw_category", raw_category())
    if isinstance(taxonomy, DataFrame):
        lookup = taxonomy.select(
            lower("invoice_category").alias("_key"), *CostClassification._fields
        )
        joined = df.join(lookup, lower("raw_category") == col("_key"), "left")
        return joined.drop("_key").fillna(UNCLASSIFIED._asdict())
    categories = lit([category.lower() for category in taxonomy])
    position = coalesce(array_position(categories, lower("raw_category")), lit(0)).cast(
        "int"
    )
    field_labels = zip(
        CostClassification._fields, zip(UNCLASSIFIED, *taxonomy.values())
    )
    return df.withColumns(
        {field: get(lit(list(labels)), position) for field, labels in field_labels}
    )


def merge_taxonomy_entries(
    entries: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Insert ``entries`` into the ``existing`` taxonomy, deduplicating by category.

    Category matching is case-insensitive. Existing rows are never updated; among duplicate new
    entries, the one with the lowest ``entry_id`` is kept.
    """
    columns = ["invoice_category", *CostClassification._fields]
    existing = entries.limit(0) if existing is None else existing
    merge_key = lower("invoice_category")
    return insert_ignore(
        existing.select(columns).withColumn("_key", merge_key),
        entries.withColumn("_key", merge_key),
        key="_key",
        order=["entry_id"],
    ).select(columns)
