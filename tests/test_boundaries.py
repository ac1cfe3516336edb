"""Hand-computed edge cases, to catch logic errors shared by an operator and its reference SQL."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from spendlens.functions.money import percent, ratio
from spendlens.operators import (
    anomalies,
    currency,
    history,
    payables,
    planning,
    spend,
    taxonomy,
    trends,
    usage,
)
from spendlens.operators.shifting import shift_dates
from spendlens.sources.schemas import DECLARED_TABLES
from tests.support import assert_same_rows, collect_column_by_key, make_df, collect_rows

AS_OF = date(2026, 6, 15)

# Unless a test says otherwise, rows are active and belong to vendor 1 and cost center 1.
ROW_DEFAULTS = {"vendor_id": 1, "cost_center_id": 1, "license_id": 1, "is_active": 1}


def day(offset: int | None) -> date | None:
    return None if offset is None else AS_OF + timedelta(offset)


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in values]


def collect_in_key_order(df, column: str) -> list:
    return [
        value
        for _, value in sorted(collect_column_by_key(df, df.columns[0], column).items())
    ]


@pytest.fixture
def table(spark):
    """Return a DataFrame factory for declared tables, with primary keys numbered from 1."""

    def build_table(name: str, *rows: dict):
        table_spec = DECLARED_TABLES[name]
        defaults = {
            column: value
            for column, value in ROW_DEFAULTS.items()
            if column in table_spec.columns
        }
        return make_df(
            spark,
            name,
            *[defaults | {table_spec.key: n} | r for n, r in enumerate(rows, 1)],
        )

    return build_table


@pytest.fixture
def vendors(table):
    return table(
        "it_vendors", {"category": "Hardware", "payment_terms_days": 30}, {}, {}
    )


@pytest.fixture
def centers(table):
    return table("cost_centers", {"department_name": "Ops", "annual_budget": 2600})


@pytest.mark.parametrize(
    "numerator, denominator, expected",
    [
        ("1", "8", "0.13"),
        ("-1", "8", "-0.13"),
        ("1", "-8", "-0.13"),
        ("499999999999999999.99", "99999999999999999999.99", "0.00"),
        ("99999999999999999999.99", "0.01", "9999999999999999999999.00"),
        ("1", "0", "None"),
    ],
)
def test_ratio_is_exact_and_rounds_half_away_from_zero(
    spark, numerator, denominator, expected
):
    quotient = ratio(lit(Decimal(numerator)), lit(Decimal(denominator)), 2)
    assert str(spark.range(1).select(quotient).first()[0]) == expected


def test_percent_does_not_overflow_on_max_long(spark):
    assert spark.range(1).select(percent(lit(2**62), lit(2**63 - 1))).first()[0] == 50


def test_avg_utilization_includes_only_licenses_below_80_percent(table):
    licenses = table(
        "software_licenses", {"seats_purchased": 100}, {"seats_purchased": 100}
    )
    snapshots = [(1, 78), (1, 79), (2, 79), (2, 81)]
    log = table(
        "license_usage_log",
        *[{"license_id": k, "seats_active": n} for k, n in snapshots],
    )
    assert collect_rows(usage.license_avg_utilization(licenses, log)) == [
        (1, None, 100, 79, 22, 78.5)
    ]


def test_only_null_or_empty_category_falls_back_to_vendor_category(
    table, vendors, centers
):
    categories = [None, "", " ", "hardware", "Cloud Services"]
    invoices = table("invoices", *[{"category": category} for category in categories])
    booked = spend.booked_invoices(invoices, vendors, centers)
    towers = ["End User", "End User", "Other/Unclassified", "End User"]
    assert collect_in_key_order(spend.classified_spend(booked), "it_tower") == [
        *towers,
        towers[2],
    ]
    classified = spend.classified_spend(booked, taxonomy.INVOICE_TAXONOMY)
    assert collect_in_key_order(classified, "it_tower") == [*towers, "Infrastructure"]
    assert collect_in_key_order(
        spend.master_spend_reviewed(booked), "final_category"
    ) == [
        None,
        " (Review Required)",
        "  (Review Required)",
        "hardware",
        "Cloud Services (Review Required)",
    ]


def test_shadow_it_definitions_differ_for_expired_contract(table, vendors):
    invoices = table("invoices", {"amount_gross": 5})
    expired_contracts = table("contracts", {"status": "Expired"})
    assert spend.shadow_it_vendors(invoices, vendors, expired_contracts).isEmpty()
    assert collect_rows(spend.shadow_it_spend(invoices)) == [(5,)]


def test_savings_differ_between_latest_and_peak_utilization(table, vendors):
    licenses = table("software_licenses", *[{"annual_cost": 1000}] * 3)
    snapshots = [
        (1, -9, 90),
        (1, 0, 45),
        (1, 0, 40),
        (1, None, 1),
        (2, 0, 90),
        (2, -9, 40),
    ]
    log = table(
        "license_usage_log",
        *[
            {"license_id": k, "snapshot_date": day(n), "utilization_pct": u}
            for k, n, u in snapshots
        ],
    )
    latest_savings = usage.renewal_radar(licenses, log, vendors)
    assert collect_rows(latest_savings, "license_id", "potential_annual_saving") == [
        (1, 600)
    ]
    peak_savings = usage.peak_utilization_savings(licenses, log, "license_id")
    assert collect_in_key_order(peak_savings, "potential_annual_savings") == [
        0,
        0,
        1000,
    ]


def test_low_utilization_streak_ends_on_null_but_not_on_date_gap(table):
    snapshots = {
        -900: 10,
        -3: 30,
        -2: 20,
        -1: None,
        0: 10,
        1: 10,
        2: 50,
        3: 1,
        4: 2,
        5: 3,
    }
    log = [
        {"snapshot_date": day(n), "utilization_pct": pct}
        for n, pct in snapshots.items()
    ]
    streaks = usage.sustained_low_utilization(
        table("software_licenses", {}), table("license_usage_log", *log)
    )
    assert sorted(collect_rows(streaks)) == [
        (1, day(-900), day(-2), 3, 30, False),
        (1, day(3), day(5), 3, 3, True),
    ]


@pytest.mark.parametrize("as_of, to_date", [(AS_OF, 105), (date(2026, 1, 1), 0)])
def test_cloud_cost_forecast_extrapolates_linear_trend(table, centers, as_of, to_date):
    months = {n: date(2024 + (n + 5) // 12, (n + 5) % 12 + 1, 9) for n in range(-5, 25)}
    invoices = [
        {"category": "Cloud Services", "invoice_date": month, "amount_gross": n}
        for n, month in months.items()
    ]
    [row] = collect_rows(
        trends.forecast_cloud_cost(table("invoices", *invoices), centers, as_of)
    )
    assert row[2:] == (to_date, pytest.approx(sum(range(19, 31))))


def test_paid_twice_is_flagged_only_from_second_payment(table):
    base_row = {
        "invoice_date": day(0),
        "amount_gross": 9,
        "currency": "EUR",
        "invoice_number": "N",
    }
    invoices = table(
        "invoices", *[base_row | {"status": s} for s in ("Disputed", "Paid", "Paid")]
    )
    duplicates = payables.duplicate_invoices(invoices)
    actual = collect_rows(duplicates, "invoice_id", "original_invoice_id", "paid_twice")
    assert sorted(actual) == [(2, 1, False), (3, 1, True)]


def test_equal_amounts_alone_are_not_duplicates(table):
    base_row = {"invoice_date": day(0), "amount_gross": 9, "currency": "EUR"}
    details = [
        ("A", 1, "toner"),
        ("B", 2, "toner"),
        ("a", 3, None),
        ("C", 2, "Toner"),
        (None, 3, None),
    ]
    invoice_rows = rows("invoice_number cost_center_id description", *details)
    duplicates = payables.duplicate_invoices(
        table("invoices", *[base_row | row for row in invoice_rows])
    )
    actual = collect_rows(
        duplicates, "invoice_id", "original_invoice_id", "same_number"
    )
    assert sorted(actual) == [(3, 1, True), (4, 2, False)]


def test_payables_aging_starts_day_after_due_date(table, vendors):
    due_offsets = [None, 0, -1, -30, -31, -90, -91]
    invoice_rows = [
        {"due_date": day(offset), "amount_gross": 2**n}
        for n, offset in enumerate(due_offsets)
    ]
    invoice_rows += [
        {"status": "Paid", "paid_date": day(n), "amount_gross": 1000}
        for n in (None, 0, 1)
    ]
    invoice_rows += [{"invoice_date": day(1), "amount_gross": 5000}]
    invoices = table(
        "invoices", *[{"invoice_date": day(-100)} | row for row in invoice_rows]
    )
    [aging_row] = collect_rows(payables.payables_aging(invoices, vendors, AS_OF))
    assert aging_row[3:] == (8, 1 + 2 + 1000, 4 + 8, 16 + 32, 64)


@pytest.fixture
def changes(table):
    """Ann's cost center opens on March 1, moves to Bob late on March 2, and closes on March 4."""
    return table(
        "cost_center_changes",
        *rows(
            "changed_at budget_owner is_active department_name",
            ("2026-03-04", "Cy", 0, "Ops"),
            ("2026-03-01T12:00", "Typo", 0, "Ops"),
            ("2026-03-01T12:00", "Ann", 1, "Ops"),
            ("2026-03-02T23:59:59", "Bob", 1, "Ops"),
        ),
    )


def test_spend_is_attributed_to_owner_as_of_end_of_invoice_date(table, changes):
    dates = ["2026-02-28", "2026-03-01", "2026-03-02", "2026-03-03", "2027-01-01", None]
    invoices = table(
        "invoices",
        *rows("invoice_date amount_gross", *zip(dates, [1, 2, 4, 8, 16, 32])),
    )
    expected = [
        (None, 2026, 1, 1),
        ("Ann", 2026, 1, 2),
        ("Bob", 2026, 2, 12),
        ("Cy", 2027, 1, 16),
    ]
    assert_same_rows(
        collect_rows(history.spend_by_owner_of_record(invoices, changes)), expected
    )


def test_seat_forecast_fits_linear_trend_to_one_snapshot_per_day(table):
    licenses = table("software_licenses", *[{"renewal_date": day(20)}] * 3)
    rising = [
        (1, day(-20), 10),
        (1, day(-10), 99),
        (1, day(-10), 15),
        (1, day(0), 20),
        (1, day(1), 0),
    ]
    falling = [(2, day(-10 * n), 5 * n) for n in range(3)]
    snapshots = rows(
        "license_id snapshot_date seats_active", *rising, *falling, (3, day(0), 5)
    )
    forecast = trends.forecast_license_seats(
        licenses, table("license_usage_log", *snapshots), AS_OF, min_readings=3
    )
    actual = collect_rows(forecast, "license_id", "point_count", "predicted_seats")
    assert_same_rows(actual, [(1, 3, 30.0), (2, 3, 1.0)])


def test_cube_counts_distinct_vendors_and_distinguishes_totals_from_nulls(table):
    vendors = table("it_vendors", {"category": "SaaS"}, {"category": None})
    invoice_rows = [
        (1, "2025-05-01", "EUR", 7, 1),
        (1, "2026-05-01", "EUR", None, 2),
        (2, None, "PLN", 7, 4),
    ]
    invoice_rows = rows(
        "vendor_id invoice_date currency contract_id amount_gross",
        *invoice_rows,
        (9, None, "PLN", 7, 8),
    )
    cube = collect_rows(
        spend.spend_cube(
            table("invoices", *invoice_rows), vendors, table("cost_centers", {})
        )
    )
    assert len(cube) == 8 * 3 + 6 * 2 + 2
    assert_same_rows(
        [row for row in cube if row[0] in (7, 11, 15)],
        [
            (7, 2025, None, None, None, 1, 1, 1, 0),
            (7, 2026, None, None, None, 1, 1, 2, 2),
            (7, None, None, None, None, 1, 1, 4, 0),
            (11, None, "SaaS", None, None, 2, 1, 3, 2),
            (11, None, None, None, None, 1, 1, 4, 0),
            (15, None, None, None, None, 3, 2, 7, 2),
        ],
    )


def test_exchange_rate_is_valid_until_next_positive_quote(table):
    quotes = [
        ("EUR", day(-9), "4"),
        (" eur", day(-9), "4.5"),
        ("EUR", day(-5), "0"),
        ("EUR", day(0), "4.4"),
    ]
    rates = table("exchange_rates", *rows("currency rate_date rate_to_pln", *quotes))
    invoice_rows = rows(
        "currency invoice_date amount_gross status paid_date",
        ("Eur ", day(-1), "-0.01", "Paid", day(0)),
        ("EUR", day(-9), 10, "Paid", day(1)),
        ("EUR", day(-10), 10, "PAID", day(0)),
        ("pln", None, 10, "Pending", day(0)),
        (None, day(0), 10, "Paid", day(0)),
    )
    converted = currency.with_exchange_loss(
        table("invoices", *invoice_rows), rates, AS_OF
    )
    actual = collect_rows(
        converted.orderBy("invoice_id"), "amount_pln", "paid_pln", "exchange_loss"
    )
    assert actual[0] == tuple(map(Decimal, ["-0.05", "-0.04", "0.01"]))
    assert actual[1:] == [
        (45, None, None),
        (None, 44, None),
        (10, None, None),
        (None, None, None),
    ]


def test_anomaly_requires_over_ten_times_trailing_twelve_month_lower_median(table):
    baseline = [
        ("2025-06-01", "100.01"),
        *[("2026-05-31", 100)] * 4,
        *[("2026-01-09", "100.02")] * 5,
    ]
    edge_cases = [
        ("2025-05-31", 1),
        ("2026-06-01", "1000.10"),
        ("2026-06-30", "1000.11"),
        ("2026-02-01", 0),
    ]
    invoice_rows = [
        row | {"currency": "EUR"}
        for row in rows("invoice_date amount_gross", *baseline, *edge_cases)
    ]
    outliers = anomalies.amount_anomalies(table("invoices", *invoice_rows))
    actual = collect_rows(
        outliers, "invoice_id", "history_count", "usual_amount", "excess_amount"
    )
    assert actual == [(13, 10, Decimal("100.01"), Decimal("900.10"))]


def test_cost_plan_splits_contracts_at_end_date_and_depreciates_hardware(table):
    terms = [
        ("2026-07-10", 1, 25, 365),
        ("2026-07-10", 1, 26, 3650),
        ("2026-08-02", 0, 99, "1.00"),
    ]
    contract_rows = rows(
        "end_date auto_renewal notice_period_days annual_value", *terms
    )
    asset = {
        "end_of_life_date": "2026-08-04",
        "purchase_price": 900,
        "current_book_value": 100,
    }
    plan = planning.forward_cost_plan(
        table("cost_centers", {"is_active": 0}),
        table("contracts", *[row | {"status": "ACTIVE"} for row in contract_rows]),
        table("software_licenses", {"renewal_date": "2026-07-31", "annual_cost": 70}),
        table("hardware_assets", asset, asset | {"cost_center_id": 9}),
        AS_OF,
        months=2,
    )
    assert collect_rows(plan.orderBy("month")) == [
        (1, date(2026, 7, 1), Decimal("110.08"), 210, 21, 70, 0, 62.0),
        (1, date(2026, 8, 1), Decimal("0.01"), 310, 31, 0, 900, 8.0),
    ]


def test_reverting_to_earlier_values_creates_new_version(table):
    owners = [(3, "A"), (1, "A"), (2, "C"), (2, None), (4, "A")]
    changes = [
        {"changed_at": f"2026-01-0{n}", "budget_owner": owner} for n, owner in owners
    ]
    versions = history.cost_center_versions(table("cost_center_changes", *changes))
    actual = versions.select(F.day("valid_from"), F.day("valid_to"), "budget_owner")
    assert sorted(collect_rows(actual)) == [(1, 2, "A"), (2, 3, None), (3, None, "A")]


def test_shift_dates_handles_leap_days_month_ends_and_year_overflow(table):
    dates = ["2024-02-29", "2023-02-28", None, "9995-01-01"]
    shifted = shift_dates(
        table("invoices", *[{"due_date": d} for d in dates]), ["due_date"]
    )
    assert collect_in_key_order(shifted, "due_date") == [
        date(2029, 2, 28),
        date(2028, 2, 28),
        None,
        None,
    ]
