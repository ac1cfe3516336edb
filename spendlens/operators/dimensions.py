"""Enrich rows with attributes from the vendor and cost center dimensions.

Both lookups are plain joins of stored tables, so adaptive query execution can split partitions
that are skewed toward one vendor or cost center.
"""

from pyspark.sql import DataFrame


def with_vendor(
    df: DataFrame, vendors: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Add vendor ``columns``. The vendor's category is exposed as ``vendor_category``."""
    vendor_dim = vendors.withColumnRenamed("category", "vendor_category")
    return df.join(vendor_dim.select("vendor_id", *columns), "vendor_id", how)


def with_center(
    df: DataFrame, centers: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Add cost center ``columns``. If none are given, only filter to rows whose center exists."""
    return df.join(centers.select("cost_center_id", *columns), "cost_center_id", how)
