"""Compute dashboard measures across the star schema for any combination of slicers.

Each fact table references up to three conformed dimensions: cost centers, vendors and the calendar.
A ``View`` selects slicers to group and filter by, and may override a fact's default relationship,
for example to date invoices by payment date. A slicer with no relationship to a fact leaves it
unfiltered: budgets have no date, so every year shows the full budget, and assets have no vendor.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    quarter,
    struct,
    when,
    year,
)

from spendlens.functions.dates import month_of
from spendlens.functions.flags import is_active, is_inactive
from spendlens.functions.money import to_money, money_or_zero, percent, ratio
from spendlens.functions.text import matches_any_label
from spendlens.operators import budgets, hardware, software, usage
from spendlens.operators.contracts import is_in_force
from spendlens.operators.dimensions import with_center, with_vendor
from spendlens.operators.finops import is_cloud
from spendlens.operators.procurement import days_overdue, is_paid
from spendlens.operators.spend import CAPEX, financial_category, has_no_contract
from spendlens.operators.taxonomy import CostClassification, classify_spend
from spendlens.scaling.joins import skew_join, union_all
from spendlens.sources.scratch import materialize
from spendlens.sources.tables import Tables

CENTER_SLICERS = ("department_name", "budget_owner")
VENDOR_SLICERS = ("vendor_name", "vendor_category", "region", "preferred")
CALENDAR_SLICERS = {"year": year, "quarter": quarter, "month": month_of}
TOWER_SLICERS = CostClassification._fields
FACT_SLICERS = (
    "cost_center_id",
    "vendor_id",
    "currency",
    "invoice_category",
    "payment_status",
    "financial_category",
    *TOWER_SLICERS,
    "product_name",
    "license_category",
    "license_type",
    "asset_category",
    "condition_status",
    "warranty_status",
    "location",
    "contract_type",
)

# Maps each slicer to its join key in the fact tables.
_SLICER_JOIN_KEYS = {
    **dict.fromkeys(CENTER_SLICERS, "cost_center_id"),
    **dict.fromkeys(VENDOR_SLICERS, "vendor_id"),
    **{name: name for name in (*CALENDAR_SLICERS, *FACT_SLICERS)},
}

# Alternative relationships: maps each fact column to the default join key it can override.
RELATIONSHIPS = {
    "due_date": "day",
    "paid_date": "day",
    "renewal_date": "day",
    "end_date": "day",
    "end_of_life_date": "day",
    "warranty_expiry": "day",
    "holder_cost_center_id": "cost_center_id",
    "contract_cost_center_id": "cost_center_id",
    "contract_vendor_id": "vendor_id",
}

# The cost center an invoice is charged to; null unless it counts against this year's budget.
_CHARGED_CENTER_COLUMN = "charged_center_id"


@dataclass(frozen=True)
class View:
    """A named query: slicers to group ``by``, slicer filters and ``RELATIONSHIPS`` to activate."""

    name: str
    by: Sequence[str] = ()
    where: Mapping[str, Sequence] = field(default_factory=dict)
    using: Sequence[str] = ()

    def __post_init__(self):
        unknown = [
            name for name in (*self.by, *self.where) if name not in _SLICER_JOIN_KEYS
        ]
        unknown += [name for name in self.using if name not in RELATIONSHIPS]
        if unknown:
            raise ValueError(f"Unknown slicer or relationship: {', '.join(unknown)}")

    @property
    def links(self) -> set[str]:
        return {_SLICER_JOIN_KEYS[name] for name in (*self.by, *self.where)}


STANDARD_VIEWS = (
    View("total"),
    View("department", by=["department_name"]),
    View(
        "department of holder", by=["department_name"], using=["holder_cost_center_id"]
    ),
    View("vendor category", by=["vendor_category"]),
    View("currency", by=["currency"]),
    View("year incurred", by=["year"]),
    View("year paid", by=["year"], using=["paid_date"]),
    View(
        "year due",
        by=["year"],
        using=["due_date", "renewal_date", "end_date", "end_of_life_date"],
    ),
)


@dataclass(frozen=True)
class _Fact:
    """A fact table with its default date column and additive measures."""

    rows: DataFrame
    day: str | None
    amounts: Mapping[str, Column] = field(default_factory=dict)
    counts: Mapping[str, Column] = field(default_factory=dict)

    def links(self, view: View) -> dict[str, str]:
        """Map each of the view's join keys that this fact supports to its source column."""
        columns = self.rows.columns
        active_relationships = [name for name in view.using if name in columns]
        overrides = {RELATIONSHIPS[name]: name for name in active_relationships}
        if len(overrides) < len(active_relationships):
            raise ValueError(
                f"View {view.name} uses two relationships for one link: {active_relationships}"
            )
        join_keys = {
            name: overrides.get(name, name) for name in view.links if name in columns
        }
        if self.day:
            date_column = overrides.get("day", self.day)
            join_keys |= {
                part: f"{part} of {date_column}"
                for part in view.links & CALENDAR_SLICERS.keys()
            }
        return join_keys

    def reached_by(self, view: View, slicers: Iterable[str]) -> list[str]:
        join_keys = self.links(view)
        return [name for name in slicers if _SLICER_JOIN_KEYS[name] in join_keys]


def evaluate(
    tables: Tables, as_of: date, views: Sequence[View] = STANDARD_VIEWS
) -> DataFrame:
    """Compute all measures, returning one row per view and combination of slicer values.

    Each fact is scanned once, regardless of the number of views, and pre-aggregated by its join
    keys before being joined to the dimensions. Facts that support all of a view's group-by slicers
    determine its rows. Totals from the other facts are joined on the slicers they do support.
    """
    if len({view.name for view in views}) != len(views) or not views:
        raise ValueError("Give at least one view, and each a name of its own")
    facts = _build_facts(tables, as_of, views)
    supported_slicers = {
        n: {v.name: fact.reached_by(v, v.by) for v in views}
        for n, fact in facts.items()
    }
    supported_views = {
        n: [v.name for v in views if supported_slicers[n][v.name] == list(v.by)]
        for n in facts
    }
    unsupported_views = [
        v.name
        for v in views
        if not any(v.name in names for names in supported_views.values())
    ]
    if unsupported_views:
        raise ValueError(
            f"No fact has all the slicers of: {', '.join(unsupported_views)}"
        )

    slicers = list(dict.fromkeys(name for view in views for name in view.by))
    totals = materialize(_aggregate_view_totals(tables, facts, views, slicers))
    measures = [
        name for fact in facts.values() for name in (*fact.amounts, *fact.counts)
    ]
    result = (
        totals.filter(_matches_fact_view(supported_views))
        .groupBy("view", *slicers)
        .agg(*[F.max(name).alias(name) for name in measures])
    )
    for name, fact in facts.items():
        partial_views = {
            view: by
            for view, by in supported_slicers[name].items()
            if view not in supported_views[name]
        }
        if partial_views:
            result = _join_fact_measures(
                result,
                totals.filter(_matches_fact_view({name: partial_views})),
                fact,
                partial_views,
            )
    amounts = [name for fact in facts.values() for name in fact.amounts]
    zero_filled = {
        n: money_or_zero(n) if n in amounts else coalesce(n, lit(0)) for n in measures
    }
    return result.withColumns(zero_filled).withColumns(_derived_measures())


def _aggregate_view_totals(
    tables: Tables,
    facts: Mapping[str, _Fact],
    views: Sequence[View],
    slicers: Sequence[str],
) -> DataFrame:
    """Aggregate measures per ``fact`` and ``view``, filtering and grouping by supported slicers."""
    aggregates = union_all(
        _sum_by_join_keys(fact, views).withColumn("fact", lit(name))
        for name, fact in facts.items()
    )
    center_status = tables.cost_centers.select(
        col("cost_center_id").alias(_CHARGED_CENTER_COLUMN), "is_active"
    )
    aggregates = skew_join(
        aggregates, center_status, _CHARGED_CENTER_COLUMN, "left"
    ).withColumn("total_spend_ytd", when(is_active(), col("total_spend_ytd")))
    predicates = [
        ~_matches_fact_view(
            {
                n: [view.name]
                for n, fact in facts.items()
                if fact.reached_by(view, [slicer])
            }
        )
        | col(slicer).isin(list(values))
        for view in views
        for slicer, values in view.where.items()
    ]
    grouping_columns = {
        name: when(col("view").isin([v.name for v in views if name in v.by]), col(name))
        for name in slicers
    }
    measures = [
        name for fact in facts.values() for name in (*fact.amounts, *fact.counts)
    ]
    return (
        _with_dimensions(aggregates, tables, views)
        .filter(reduce(and_, predicates, lit(True)))
        .withColumns(grouping_columns)
        .groupBy("fact", "view", *slicers)
        .agg(*[F.sum(name).alias(name) for name in measures])
    )


def _join_fact_measures(
    df: DataFrame,
    totals: DataFrame,
    fact: _Fact,
    slicers_by_view: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Fill in a fact's measures by joining on each view's slicers in ``slicers_by_view``."""
    slicers = sorted({name for names in slicers_by_view.values() for name in names})
    slicer_values = [
        when(
            col("view").isin(
                [view for view in slicers_by_view if name in slicers_by_view[view]]
            ),
            col(name),
        )
        for name in slicers
    ]
    join_key = struct(
        "view", *[value.alias(name) for value, name in zip(slicer_values, slicers)]
    )
    measures = [*fact.amounts, *fact.counts]
    measure_lookup = totals.select(
        join_key.alias("context"), struct(*measures).alias("found")
    )
    return (
        skew_join(df.withColumn("context", join_key), measure_lookup, "context", "left")
        .withColumns({name: coalesce(name, f"found.{name}") for name in measures})
        .drop("context", "found")
    )


def _matches_fact_view(views_by_fact: Mapping[str, Iterable[str]]) -> Column:
    labels = [
        f"{fact}: {view}" for fact, views in views_by_fact.items() for view in views
    ]
    return concat_ws(": ", "fact", "view").isin(labels)


def _build_facts(
    tables: Tables, as_of: date, views: Sequence[View]
) -> dict[str, _Fact]:
    relationships = {name for view in views for name in view.using}
    invoices = tables.invoices.withColumns(
        {
            "invoice_category": col("category"),
            "payment_status": col("status"),
            "financial_category": financial_category(),
            _CHARGED_CENTER_COLUMN: when(
                budgets.is_charged_to(as_of.year), col("cost_center_id")
            ),
        }
    )
    if any(view.links.intersection(TOWER_SLICERS) for view in views):
        invoices = classify_spend(
            with_vendor(invoices, tables.it_vendors, "vendor_category", how="left")
        )
    if relationships & {"contract_cost_center_id", "contract_vendor_id"}:
        contract_keys = tables.contracts.select(
            "contract_id",
            col("cost_center_id").alias("contract_cost_center_id"),
            col("vendor_id").alias("contract_vendor_id"),
        )
        invoices = invoices.join(contract_keys, "contract_id", "left")
    active_centers = tables.cost_centers.filter(is_active())
    return {
        "invoices": _build_invoice_fact(invoices),
        "budgets": _Fact(
            active_centers, None, {"total_annual_budget": col("annual_budget")}
        ),
        "licenses": _build_license_fact(tables),
        "assets": _build_asset_fact(tables, as_of),
        "contracts": _build_contract_fact(tables),
        "staff": _Fact(
            tables.employees.filter(is_active()), None, counts={"headcount": lit(1)}
        ),
    }


def _build_invoice_fact(invoices: DataFrame) -> _Fact:
    gross = col("amount_gross")
    amounts = {
        "total_spend": gross,
        "capex_spend": when(col("financial_category") == CAPEX, gross),
        "cloud_spend": when(is_cloud(), gross),
        "shadow_it_spend": when(has_no_contract(), gross),
        "paid_spend": when(is_paid(), gross),
        "total_spend_ytd": when(col(_CHARGED_CENTER_COLUMN).isNotNull(), gross),
    }
    counts = {
        "invoice_count": lit(1),
        "priced_invoice_count": gross.isNotNull(),
        "disputed_invoice_count": matches_any_label("status", "Disputed"),
        "late_payment_count": is_paid() & (days_overdue() > 0),
    }
    return _Fact(invoices, "invoice_date", amounts, counts)


def _build_license_fact(tables: Tables) -> _Fact:
    licenses = usage.get_peak_usage(tables.software_licenses, tables.license_usage_log)
    has_vendor = col("vendor_name").isNotNull()
    has_seats = software.unused_seats().isNotNull()
    amounts = {
        "license_annual_cost": col("annual_cost"),
        "monthly_wasted_cost": when(has_vendor, software.monthly_waste()),
        "potential_license_savings": usage.rightsizing_savings(),
    }
    counts = {
        "active_licenses": lit(1),
        "seats_bought": when(has_seats, col("seats_purchased")),
        "seats_in_use": when(has_seats, col("seats_used")),
    }
    licenses_with_vendor = with_vendor(
        licenses, tables.it_vendors, "vendor_name", how="left"
    )
    fact_df = licenses_with_vendor.withColumnRenamed("category", "license_category")
    return _Fact(fact_df, "purchase_date", amounts, counts)


def _build_asset_fact(tables: Tables, as_of: date) -> _Fact:
    assignees = tables.employees.select(
        col("employee_id").alias("assigned_to_employee"),
        col("cost_center_id").alias("holder_cost_center_id"),
        is_inactive().alias("holder_has_left"),
    )
    active_assets = tables.hardware_assets.filter(is_active())
    assets = active_assets.join(assignees, "assigned_to_employee", "left")
    book_value = col("current_book_value")
    warranty_status = hardware.warranty_band(as_of)
    amounts = {
        "asset_book_value": book_value,
        "hardware_recovery_value": when(col("holder_has_left"), book_value),
        "refresh_cost": when(
            col("department_name").isNotNull(), hardware.refresh_cost(as_of)
        ),
    }
    counts = {
        "active_assets": lit(1),
        "out_of_warranty_count": warranty_status == hardware.OUT_OF_WARRANTY,
        "expiring_soon_count": warranty_status == hardware.EXPIRING_SOON,
        "zombie_count": hardware.is_zombie(),
    }
    assets_with_center = with_center(
        assets, tables.cost_centers, "department_name", how="left"
    )
    fact_df = assets_with_center.withColumnRenamed(
        "category", "asset_category"
    ).withColumn("warranty_status", warranty_status)
    return _Fact(fact_df, "purchase_date", amounts, counts)


def _build_contract_fact(tables: Tables) -> _Fact:
    amounts = {
        "contract_annual_value": col("annual_value"),
        "auto_renewing_value": when(col("auto_renewal") == 1, col("annual_value")),
    }
    active_contracts = tables.contracts.filter(is_in_force())
    return _Fact(active_contracts, "start_date", amounts, {"active_contracts": lit(1)})


def _derived_measures() -> dict[str, Column]:
    spend, spend_ytd, budget = map(
        col, ["total_spend", "total_spend_ytd", "total_annual_budget"]
    )
    budget_utilization = budgets.share_of_budget(spend_ytd, budget)
    return {
        "opex_spend": to_money(spend - col("capex_spend")),
        "avg_invoice_value": to_money(ratio(spend, col("priced_invoice_count"), 2)),
        "shadow_it_pct": percent(col("shadow_it_spend"), spend),
        "spend_per_employee": to_money(ratio(spend, col("headcount"), 2)),
        "remaining_budget": to_money(budget - spend_ytd),
        "budget_utilization": when(budget.isNotNull(), budget_utilization),
        "seat_utilization_pct": percent(col("seats_in_use"), col("seats_bought")),
    }


def _sum_by_join_keys(fact: _Fact, views: Sequence[View]) -> DataFrame:
    """Pre-aggregate a fact's measures, tagging each row with its view and that view's join keys.

    Rows are aggregated once per grain. Views with the same join keys share a grain. All views
    without a cost center or vendor key also share one, since their combined cardinality is low.
    """
    common_keys = (
        {_CHARGED_CENTER_COLUMN: _CHARGED_CENTER_COLUMN}
        if _CHARGED_CENTER_COLUMN in fact.rows.columns
        else {}
    )
    keys_by_view = {view.name: fact.links(view) | common_keys for view in views}
    coarse_views = [
        view
        for view in keys_by_view
        if not keys_by_view[view].keys() & {"cost_center_id", "vendor_id"}
    ]
    grains = {
        name: frozenset(columns.values()) for name, columns in keys_by_view.items()
    }
    grains |= dict.fromkeys(
        coarse_views, frozenset().union(*(grains[name] for name in coarse_views))
    )
    columns = sorted(set().union(*grains.values()))
    join_keys = sorted(set().union(*keys_by_view.values()))

    def build_view_struct(view: str) -> Column:
        grouping_id = sum(
            1 << bit for bit, c in enumerate(columns[::-1]) if c not in grains[view]
        )
        key_values = {name: col(column) for name, column in keys_by_view[view].items()}
        return struct(
            lit(view).alias("view"),
            (col("grain") == grouping_id).alias("serves_view"),
            *[key_values.get(name, lit(None)).alias(name) for name in join_keys],
        )

    measures = {
        **fact.amounts,
        **{name: n.cast("bigint") for name, n in fact.counts.items()},
    }
    return (
        fact.rows.withColumns(
            measures | {name: _resolve_join_key(name) for name in columns}
        )
        .groupingSets(sorted(map(sorted, set(grains.values()))), *columns)
        .agg(
            F.grouping_id().alias("grain"),
            *[F.sum(name).alias(name) for name in measures],
        )
        .select(inline(array(*map(build_view_struct, keys_by_view))), *measures)
        .filter("serves_view")
    )


def _resolve_join_key(column: str) -> Column:
    """Resolve a join key to a fact column or a date part such as "year of paid_date"."""
    part, _, date_column = column.partition(" of ")
    return CALENDAR_SLICERS[part](date_column) if date_column else col(column)


def _with_dimensions(
    aggregates: DataFrame, tables: Tables, views: Sequence[View]
) -> DataFrame:
    used_slicers = {name for view in views for name in (*view.by, *view.where)}
    if used_slicers & set(CENTER_SLICERS):
        aggregates = with_center(
            aggregates, tables.cost_centers, *CENTER_SLICERS, how="left"
        )
    if used_slicers & set(VENDOR_SLICERS):
        aggregates = with_vendor(
            aggregates, tables.it_vendors, *VENDOR_SLICERS, how="left"
        )
    return aggregates
