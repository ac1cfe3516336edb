"""Core spend reports: master invoice views, spend classification and shadow IT."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    inline,
    lit,
    lower,
    struct,
    when,
    year,
)

from spendlens.functions.flags import null_to_false
from spendlens.functions.money import to_money, percent, total
from spendlens.operators.dimensions import with_center, with_vendor
from spendlens.operators.profiling import category_crosscheck
from spendlens.operators.rollups import aggregate_metric
from spendlens.operators.taxonomy import (
    STANDARD_TAXONOMY,
    CostClassification,
    Taxonomy,
    classify_spend,
)
from spendlens.scaling.joins import skew_join

# Labels shown in the spend views.
CAPEX = "CapEx"
OPEX = "OpEx"
CAPEX_LONG_LABEL = "Capital Expenditure (CapEx)"
OPEX_LONG_LABEL = "Operating Expenditure (OpEx)"
REVIEW_SUFFIX = " (Review Required)"


def financial_category(capex_label: str = CAPEX, opex_label: str = OPEX) -> Column:
    """Return the CapEx label when ``is_capex`` is 1, and the OpEx label otherwise."""
    return when(col("is_capex") == 1, capex_label).otherwise(opex_label)


def has_no_contract() -> Column:
    """Match invoices with a null ``contract_id``, which the dashboard counts as shadow IT."""
    return col("contract_id").isNull()


def booked_invoices(
    invoices: DataFrame, vendors: DataFrame, centers: DataFrame
) -> DataFrame:
    """Join invoices to vendors and cost centers to build the input for the three spend views."""
    projected = invoices.select(
        "invoice_id",
        "vendor_id",
        "cost_center_id",
        "invoice_date",
        "amount_gross",
        "currency",
        "category",
        "is_capex",
        "status",
    )
    enriched = with_vendor(projected, vendors, "vendor_name", "vendor_category")
    return with_center(enriched, centers, "department_name", "budget_owner")


def master_spend(booked_df: DataFrame) -> DataFrame:
    """Return each booked invoice with its vendor, department and expenditure type."""
    return booked_df.select(
        "invoice_id",
        "invoice_date",
        "vendor_name",
        "vendor_category",
        "department_name",
        "budget_owner",
        "amount_gross",
        "currency",
        financial_category(CAPEX_LONG_LABEL, OPEX_LONG_LABEL).alias("financial_type"),
        col("status").alias("payment_status"),
    )


def master_spend_reviewed(booked_df: DataFrame) -> DataFrame:
    """Return booked invoices, flagging categories that do not match the vendor's for review."""
    suffix = when(_needs_review(), REVIEW_SUFFIX).otherwise("")
    return booked_df.select(
        "invoice_id",
        "vendor_name",
        concat("category", suffix).alias("final_category"),
        "department_name",
        "amount_gross",
        "is_capex",
    )


def category_mismatches(invoices: DataFrame, vendors: DataFrame) -> DataFrame:
    """The pairs of invoice and vendor category that differ by more than case; none with a null."""
    pairs = category_crosscheck(invoices, vendors).select("invoice_cat", "vendor_cat")
    return pairs.filter(lower("invoice_cat") != lower("vendor_cat"))


def classified_spend(
    booked_df: DataFrame, taxonomy: Taxonomy = STANDARD_TAXONOMY
) -> DataFrame:
    """Classify each booked invoice by tower, service, Run/Grow and CapEx/OpEx."""
    return classify_spend(booked_df, taxonomy).select(
        "invoice_id",
        "invoice_date",
        "vendor_name",
        "raw_category",
        *CostClassification._fields,
        financial_category().alias("financial_category"),
        "department_name",
        "amount_gross",
    )


def spend_by_tower(
    invoices: DataFrame,
    vendors: DataFrame,
    centers: DataFrame,
    taxonomy: Taxonomy = STANDARD_TAXONOMY,
) -> DataFrame:
    """Aggregate classified spend by tower, Run/Grow and CapEx/OpEx, largest first."""
    subtotals = _aggregate_booked_spend(
        invoices,
        vendors,
        centers,
        category=col("category"),
        financial_category=financial_category(),
    )
    return _aggregate_by_tower(subtotals, taxonomy)


def booked_spend_by_tower(
    booked_df: DataFrame, taxonomy: Taxonomy = STANDARD_TAXONOMY
) -> DataFrame:
    """Compute ``spend_by_tower`` from an existing ``booked_invoices`` result."""
    subtotals = booked_df.groupBy(
        "category", "vendor_category", financial_category().alias("financial_category")
    ).agg(count("*").alias("invoices"), F.sum("amount_gross").alias("spend"))
    return _aggregate_by_tower(subtotals, taxonomy)


def spend_by_service(
    invoices: DataFrame, vendors: DataFrame, centers: DataFrame, taxonomy: Taxonomy
) -> DataFrame:
    """Aggregate classified spend by tower, service and Run/Grow."""
    subtotals = _aggregate_booked_spend(
        invoices, vendors, centers, category=col("category")
    )
    return (
        classify_spend(subtotals, taxonomy)
        .groupBy(*CostClassification._fields)
        .agg(
            F.sum("invoices").alias("transaction_count"),
            to_money(F.sum("spend")).alias("total_spend"),
        )
    )


def tower_exposure(
    invoices: DataFrame, vendors: DataFrame, centers: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Return total, CapEx, review-required and shadow IT spend for each tower."""
    subtotals = _aggregate_booked_spend(
        invoices,
        vendors,
        centers,
        category=col("category"),
        financial_category=financial_category(),
        no_contract=has_no_contract(),
    )
    contracted_vendors = _get_contracted_vendor_ids(contracts).withColumn(
        "contracted", lit(True)
    )
    return (
        classify_spend(skew_join(subtotals, contracted_vendors, "vendor_id", "left"))
        .groupBy("it_tower")
        .agg(
            F.sum("invoices").alias("invoice_count"),
            total("spend").alias("total_spend"),
            total("spend", where=col("financial_category") == CAPEX).alias(
                "capex_spend"
            ),
            total("spend", where=_needs_review()).alias("review_spend"),
            total("spend", where=col("contracted").isNull()).alias(
                "shadow_vendor_spend"
            ),
            total("spend", where=col("no_contract")).alias("no_contract_spend"),
        )
    )


def capex_opex_split(
    invoices: DataFrame, vendors: DataFrame, centers: DataFrame
) -> DataFrame:
    """Split classified spend into CapEx and OpEx, each with its percentage of the total."""
    category_totals = (
        _aggregate_booked_spend(
            invoices, vendors, centers, financial_category=financial_category()
        )
        .groupBy("financial_category")
        .agg(to_money(F.sum("spend")).alias("total_spend"))
    )
    summary = category_totals.agg(
        collect_list(struct(*category_totals.columns)).alias("kinds"),
        F.sum("total_spend").alias("whole"),
    )
    return summary.select(inline("kinds"), "whole").select(
        *category_totals.columns,
        percent(col("total_spend"), col("whole")).alias("share_pct"),
    )


def spend_cube(
    invoices: DataFrame, vendors: DataFrame, centers: DataFrame
) -> DataFrame:
    """Compute spend and exact distinct vendor counts for every grouping set of four dimensions.

    ``rollup_mask`` sets bits 8, 4, 2 and 1 when year, vendor category, financial category and
    currency, respectively, are rolled up. This distinguishes totals from null dimension values.

    A plain cube with a distinct count would shuffle sixteen copies of its input. Instead, each
    vendor's totals are rolled up within its partition, so the distinct count becomes a row count.
    """
    dimensions = ["year", "vendor_category", "financial_category", "currency"]
    subtotals = _aggregate_booked_spend(
        invoices,
        vendors,
        centers,
        year=year("invoice_date"),
        financial_category=financial_category(),
        currency=col("currency"),
        no_contract=has_no_contract(),
    )

    def expand_grouping_sets(df: DataFrame, masks: list[int]) -> DataFrame:
        """Replicate each row per mask, nulling out the dimensions whose bits are set."""
        mask = col("rollup_mask") + col("added")
        masked_dimensions = {
            name: when(mask.bitwiseAND(bit) == 0, col(name))
            for name, bit in zip(dimensions, (8, 4, 2, 1))
        }
        exploded = df.withColumn("added", explode(lit(masks)))
        return exploded.withColumns({**masked_dimensions, "rollup_mask": mask})

    agg_exprs = [F.sum("invoice_count").alias("invoice_count")]
    agg_exprs += [
        total(name).alias(name) for name in ("total_spend", "shadow_it_spend")
    ]
    group_cols = ["rollup_mask", *dimensions]
    base_totals = subtotals.groupBy(
        "vendor_id", lit(0).alias("rollup_mask"), *dimensions
    ).agg(
        F.sum("invoices").alias("invoice_count"),
        total("spend").alias("total_spend"),
        total("spend", where=col("no_contract")).alias("shadow_it_spend"),
    )
    category_totals = (
        expand_grouping_sets(
            base_totals.repartition("vendor_id"), [0, 1, 2, 3, 8, 9, 10, 11]
        )
        .groupBy("vendor_id", *group_cols)
        .agg(*agg_exprs)
        .groupBy(*group_cols)
        .agg(*agg_exprs, count("*").alias("vendor_count"))
    )
    # Each vendor has one category, so vendor counts are additive across categories.
    return (
        expand_grouping_sets(category_totals, [0, 4])
        .groupBy(*group_cols)
        .agg(*agg_exprs, F.sum("vendor_count").alias("vendor_count"))
        .select(
            *group_cols,
            "invoice_count",
            "vendor_count",
            "total_spend",
            "shadow_it_spend",
        )
    )


def spend_by_year(invoices: DataFrame) -> DataFrame:
    """Aggregate gross spend of all invoices by year; undated invoices have a null year."""
    return _aggregate_spend(invoices, year("invoice_date").alias("year"))


def spend_by_category(invoices: DataFrame) -> DataFrame:
    """Aggregate gross spend of all invoices by their stored category."""
    return _aggregate_spend(invoices, col("category"))


def shadow_it_vendors(
    invoices: DataFrame, vendors: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Return spend for vendors that have no contract of any status or date, largest first."""
    uncontracted_spend = (
        invoices.groupBy("vendor_id")
        .agg(
            aggregate_metric(invoices, "invoices").alias("total_invoices"),
            to_money(F.sum("amount_gross")).alias("unauthorized_spend_pln"),
        )
        .join(_get_contracted_vendor_ids(contracts), "vendor_id", "left_anti")
    )
    vendor_cols = ["vendor_name", "vendor_category"]
    return (
        with_vendor(uncontracted_spend, vendors, *vendor_cols)
        .select("vendor_id", *vendor_cols, "total_invoices", "unauthorized_spend_pln")
        .orderBy(desc("unauthorized_spend_pln"), "vendor_id")
    )


def shadow_it_spend(invoices: DataFrame, *group_cols: str) -> DataFrame:
    """Sum spend on invoices without a contract, grouped by the invoice columns ``group_cols``."""
    uncontracted_invoices = invoices.filter(has_no_contract())
    return uncontracted_invoices.groupBy(*group_cols).agg(
        F.sum("amount_gross").alias("shadow_it_spend")
    )


def shadow_it_invoices(
    invoices: DataFrame, vendors: DataFrame, centers: DataFrame
) -> DataFrame:
    """Return the master spend rows for invoices without a contract."""
    return master_spend(
        booked_invoices(invoices.filter(has_no_contract()), vendors, centers)
    )


def _aggregate_booked_spend(
    invoices: DataFrame, vendors: DataFrame, centers: DataFrame, **group_exprs: Column
) -> DataFrame:
    """Count and sum invoices with a known vendor and cost center, by vendor and ``group_exprs``.

    Catalyst does not push aggregates below joins, so this pre-aggregates before the vendor join to
    reduce skew from hot keys. Also grouping by cost center would barely reduce the row count.
    """
    subtotals = (
        with_center(invoices, centers)
        .groupBy(
            "vendor_id", *[column.alias(name) for name, column in group_exprs.items()]
        )
        .agg(count("*").alias("invoices"), F.sum("amount_gross").alias("spend"))
    )
    return with_vendor(subtotals, vendors, "vendor_category")


def _aggregate_by_tower(subtotals: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    return (
        classify_spend(subtotals, taxonomy)
        .groupBy("it_tower", "cost_type", "financial_category")
        .agg(
            to_money(F.sum("spend")).alias("total_spend_pln"),
            F.sum("invoices").alias("transaction_count"),
        )
        .orderBy(desc("total_spend_pln"), "it_tower", "cost_type", "financial_category")
    )


def _needs_review() -> Column:
    categories_match = null_to_false(lower("category") == lower("vendor_category"))
    return col("category").isNotNull() & ~categories_match


def _get_contracted_vendor_ids(contracts: DataFrame) -> DataFrame:
    return contracts.select("vendor_id").distinct()


def _aggregate_spend(invoices: DataFrame, group_col: Column) -> DataFrame:
    return invoices.groupBy(group_col).agg(
        to_money(F.sum("amount_gross")).alias("total_spend"),
        aggregate_metric(invoices, "invoices").alias("invoice_count"),
    )
