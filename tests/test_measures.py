from datetime import date

import pytest

from spendlens import Tables
from spendlens.operators.measures import View
from spendlens.plans import dashboard
from spendlens.plans.dashboard import dashboard_measure_model
from spendlens.sources.schemas import STORED_TABLES
from spendlens.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    collect_column_by_key,
    make_df,
    collect_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def model(spark, awkward):
    return materialize(dashboard_measure_model(spark, awkward))


def collect_sql_rows(sql: str, data_dir) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def test_total_view_matches_kpi_summary(spark, awkward, model):
    kpi_df = dashboard.kpi_summary(spark, awkward)
    assert_same_rows(
        collect_rows(model.filter("view = 'total'"), *kpi_df.columns),
        collect_rows(kpi_df),
    )


def test_measures_sum_to_total_for_related_slicers_and_repeat_for_unrelated(model):
    measures = [
        "total_spend",
        "invoice_count",
        "total_spend_ytd",
        "license_annual_cost",
    ]
    measures += [
        "contract_annual_value",
        "active_assets",
        "total_annual_budget",
        "headcount",
    ]
    additive_counts = {
        "department": 8,
        "department of holder": 8,
        "vendor category": 5,
        "currency": 3,
    }
    additive_counts |= dict.fromkeys(["year incurred", "year paid", "year due"], 6)
    rows = collect_rows(model, "view", *measures)
    [totals] = [row[1:] for row in rows if row[0] == "total"]
    for view, count in additive_counts.items():
        columns = list(zip(*(row[1:] for row in rows if row[0] == view)))
        assert tuple(map(sum, columns[:count])) == totals[:count]
        assert list(map(set, columns[count:])) == [{total} for total in totals[count:]]
    assert model.filter("budget_utilization IS NULL").isEmpty()


@pytest.fixture(scope="module")
def company(spark):
    def make_table(name: str, columns: str, *rows: tuple):
        return make_df(spark, name, *[dict(zip(columns.split(), row)) for row in rows])

    return Tables.of(
        cost_centers=make_table(
            "cost_centers",
            "cost_center_id department_name annual_budget is_active",
            (1, "Ops", 1000, 1),
            (2, "Labs", 600, 1),
            (3, "Closed", 50, 0),
        ),
        it_vendors=make_table(
            "it_vendors",
            "vendor_id vendor_name category",
            (1, "A", "SaaS"),
            (2, "B", ""),
        ),
        employees=make_table(
            "employees", "employee_id is_active", (1, 1), (2, 1), (3, 1), (4, 0)
        ),
        invoices=make_table(
            "invoices",
            "vendor_id cost_center_id contract_id invoice_date amount_gross currency category "
            "is_capex status due_date paid_date",
            (
                1,
                1,
                1,
                "2026-01-10",
                100,
                "PLN",
                "Cloud Services",
                0,
                "Paid",
                "2026-02-01",
                "2026-02-02",
            ),
            (2, 2, None, "2026-03-01", 300, "EUR", "Hardware", 1, "Pending"),
            (
                1,
                3,
                1,
                "2026-03-01",
                40,
                "PLN",
                None,
                0,
                "Paid",
                "2026-04-01",
                "2026-04-01",
            ),
            (2, 1, None, "2025-03-01", 60, "PLN", "Hardware", 0, "Disputed"),
            (2, 1, 1, "2025-03-02", None, "PLN", "Hardware", 0, "Disputed"),
        ),
        software_licenses=make_table(
            "software_licenses",
            "license_id vendor_id license_type seats_purchased seats_used unit_price_monthly "
            "annual_cost is_active",
            (1, 1, "Per-Seat", 10, 4, 5, 600, 1),
            (2, 2, "Enterprise", 30, 26, 9, 2000, 1),
            (3, 1, "Per-Seat", 99, 0, 1, 7, 0),
        ),
        license_usage_log=make_table(
            "license_usage_log", "license_id utilization_pct", (1, 40), (1, 10), (2, 90)
        ),
        hardware_assets=make_table(
            "hardware_assets",
            "cost_center_id assigned_to_employee purchase_price current_book_value "
            "condition_status is_active warranty_expiry end_of_life_date",
            (1, 4, 900, 200, "Good", 1, "2026-06-14", "2027-06-15"),
            (1, None, 100, 51, "Good", 1, "2026-06-15", "2027-06-16"),
            (2, 1, 500, 0, "End of Life", 1, "2020-01-01", "2025-01-01"),
            (2, 4, 8, 8, "End of Life", 0, "2020-01-01", "2026-07-01"),
        ),
        contracts=make_table(
            "contracts",
            "annual_value auto_renewal status",
            (700, 1, "Active"),
            (80, 0, "active"),
            (5, 1, "Expired"),
        ),
    )


def test_all_measures_match_hand_computed_values(spark, company):
    [actual] = (
        dashboard_measure_model(spark, company, views=[View("all")])
        .drop("view")
        .collect()
    )
    assert {name: float(value) for name, value in actual.asDict().items()} == {
        "total_spend": 500,
        "capex_spend": 300,
        "opex_spend": 200,
        "cloud_spend": 100,
        "shadow_it_spend": 360,
        "shadow_it_pct": 72,
        "paid_spend": 140,
        "invoice_count": 5,
        "priced_invoice_count": 4,
        "avg_invoice_value": 125,
        "disputed_invoice_count": 2,
        "late_payment_count": 1,
        "total_spend_ytd": 400,
        "total_annual_budget": 1600,
        "remaining_budget": 1200,
        "budget_utilization": 0.25,
        "license_annual_cost": 2600,
        "monthly_wasted_cost": 30,
        "potential_license_savings": 360,
        "active_licenses": 2,
        "seats_bought": 40,
        "seats_in_use": 30,
        "seat_utilization_pct": 75,
        "asset_book_value": 251,
        "hardware_recovery_value": 200,
        "refresh_cost": 900,
        "active_assets": 3,
        "out_of_warranty_count": 2,
        "expiring_soon_count": 1,
        "zombie_count": 2,
        "contract_annual_value": 780,
        "auto_renewing_value": 700,
        "active_contracts": 2,
        "headcount": 3,
        "spend_per_employee": 166.67,
    }


def test_slicers_filter_related_facts_without_filtering_budget(spark, company):
    expected = {
        "year": ("budget_utilization", {2026: 0.25, 2025: 0, None: 0}),
        "currency": ("budget_utilization", {"PLN": 0.0625, "EUR": 0.1875}),
        "vendor_name": ("remaining_budget", {"A": 1500, "B": 1300, None: 1600}),
        "it_tower": (
            "total_spend",
            {"End User": 360, "Applications": 40, "Other/Unclassified": 100},
        ),
        "it_service": (
            "invoice_count",
            {"Client Computing": 3, "SaaS Apps": 1, "Other Services": 1},
        ),
        "cost_type": ("total_spend", {"Grow": 360, "Run": 140}),
        "license_type": ("license_annual_cost", {"Per-Seat": 600, "Enterprise": 2000}),
        "condition_status": ("active_assets", {"Good": 2, "End of Life": 1}),
    }
    views = [View(slicer, by=[slicer]) for slicer in expected]
    views.append(View("filtered", where={"year": [2026], "department_name": ["Ops"]}))
    result_df = materialize(dashboard_measure_model(spark, company, views=views))
    for slicer, (measure, values) in expected.items():
        assert (
            collect_column_by_key(
                result_df.filter(result_df.view == slicer), slicer, measure
            )
            == values
        )
    assert collect_rows(
        result_df.filter("view = 'filtered'"), "budget_utilization"
    ) == [(0.1,)]


@pytest.mark.parametrize(
    "view, day",
    [
        ("year incurred", "invoice_date"),
        ("year paid", "paid_date"),
        ("year due", "due_date"),
    ],
)
def test_invoices_are_grouped_by_selected_date_column(awkward, model, view, day):
    result_df = model.filter((model.view == view) & (model.invoice_count > 0))
    sql = f"SELECT year({day}), count(*), coalesce(sum(amount_gross), 0) FROM invoices GROUP BY 1"
    columns = ["year", "invoice_count", "total_spend"]
    assert_same_rows(collect_rows(result_df, *columns), collect_sql_rows(sql, awkward))


def test_slicers_and_filters_combine_across_dimensions(spark, awkward):
    view = View(
        "mix", ["budget_owner", "month"], {"preferred": [1], "currency": ["EUR", "eur"]}
    )
    result_df = dashboard_measure_model(spark, awkward, views=[view]).filter(
        "invoice_count > 0"
    )
    sql = """
        SELECT budget_owner, date_trunc('month', invoice_date)::DATE, count(*),
               (SELECT coalesce(sum(annual_budget), 0)
                FROM cost_centers own
                WHERE is_active = 1 AND own.budget_owner IS NOT DISTINCT FROM c.budget_owner)
        FROM invoices
        JOIN it_vendors USING (vendor_id)
        LEFT JOIN cost_centers c USING (cost_center_id)
        WHERE preferred = 1 AND currency IN ('EUR', 'eur')
        GROUP BY 1, 2
    """
    columns = ["budget_owner", "month", "invoice_count", "total_annual_budget"]
    assert collect_sql_rows(sql, awkward)
    assert_same_rows(collect_rows(result_df, *columns), collect_sql_rows(sql, awkward))


def test_alternative_relationships_attribute_rows_to_different_cost_centers(spark):
    rows = {
        "employees": [{"employee_id": 1, "cost_center_id": 2}],
        "hardware_assets": [
            {"cost_center_id": 1, "assigned_to_employee": 1, "is_active": 1}
        ],
        "contracts": [{"contract_id": 1, "cost_center_id": 3}],
        "invoices": [{"cost_center_id": 1, "contract_id": 1}],
    }
    tables = Tables.of(
        **{name: make_df(spark, name, *rows.get(name, [])) for name in STORED_TABLES}
    )
    relationships = ["holder_cost_center_id", "contract_cost_center_id"]
    views = [
        View("usual", ["cost_center_id"]),
        View("other", ["cost_center_id"], using=relationships),
    ]
    result_df = dashboard_measure_model(spark, tables, views=views)
    assert_same_rows(
        collect_rows(
            result_df, "view", "cost_center_id", "active_assets", "invoice_count"
        ),
        [("usual", 1, 1, 1), ("other", 2, 1, 0), ("other", 3, 0, 1)],
    )


def test_ytd_total_respects_as_of_date(spark, awkward):
    as_of = date(2025, 3, 1)
    result_df = dashboard_measure_model(
        spark, awkward, as_of=as_of, views=[View("all")]
    )
    [(expected,)] = collect_rows(
        dashboard.budget_utilization(spark, awkward, as_of=as_of, by=()),
        "total_spend_ytd",
    )
    assert collect_column_by_key(result_df, "view", "total_spend_ytd") == {
        "all": expected
    }


def test_invalid_views_are_rejected(spark, empty):
    with pytest.raises(ValueError, match="Unknown slicer"):
        View("typo", by=["departement"])
    for view, expected_error in [
        (View("apart", by=["currency", "asset_category"]), "No fact has"),
        (
            View("both", by=["year"], using=["due_date", "paid_date"]),
            "two relationships",
        ),
    ]:
        with pytest.raises(ValueError, match=expected_error):
            dashboard_measure_model(spark, empty, views=[view])
