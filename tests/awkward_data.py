"""Generate random edge-case tables that guarantee only primary keys and required columns.

All values are synthetic, and the CSV lines are deliberately corrupted. Values are sampled from
small pools so that ties, duplicates and boundary cases are common.
"""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from spendlens.plans import REPORTING_DATE
from spendlens.sources import schemas
from spendlens.sources.schemas import STORED_TABLES, Field, Table
from tests.plain_csv import render_field

TABLE_SIZES = {
    "cost_centers": 24,
    "it_vendors": 50,
    "contracts": 260,
    "employees": 60,
    "software_licenses": 120,
    "hardware_assets": 200,
    "invoices": 1500,
    "license_usage_log": 900,
}

EDGE_CASE_STRINGS = [
    "",
    " ",
    "NULL",
    "null",
    'say "hi"',
    '"',
    "a,b",
    "two\nlines",
    "dos\r\nend\r",
    "Żółć",
]
CATEGORIES = [
    *["Cloud Services"] * 6,
    *[
        "Software License",
        "Hardware",
        "SaaS",
        "Telecom",
        "Security",
        "Sécurity",
        "Consulting",
    ],
    *["Support", "Infrastructure", "Software", "", " ", "\tSaaS"],
]
LABELS = {
    "category": CATEGORIES,
    "invoice_category": CATEGORIES,
    "status": ["Active", "Active", "Active", "Expired"],
    "contract_type": ["Cloud Commitment", "Support"],
    "currency": ["PLN", "EUR"],
    "description": ["AWS usage", "bylaws", "MultiCloud", "azure", "paper 12", "toner"],
    "job_title": ["Controller", "Head of Unit", "Buyer"],
    "cost_type": ["Run", "Grow"],
}
NUMBERS = {
    "is_active": [1, 1, 1, 1, 1, 0, 0, 2],
    "notice_period_days": [0, 1, 14, 30, 60, 90, -5, 32767, 32768],
    "payment_terms_days": [0, 10, 11, 14, 30, 60, 127, 128, -(2**31)],
}
FLAGS = [0, 0, 1, 1, 2, -128, -129, 127, 128]
SEATS = [0, 1, 2, 3, 8, 16, 40, 79, 80, 100, 100, -4, 40_000, 2**31 - 1, -(2**31)]
PERCENTAGES = [
    "0",
    "12.5",
    "25",
    "33.33",
    "40",
    "49.99",
    "50",
    "80",
    "133.33",
    "-5",
    "9999.99",
]
AMOUNTS = [
    "0",
    "0.01",
    "0.05",
    "-0.05",
    "50",
    "50.01",
    "100",
    "100",
    "1200.5",
    "-300",
    "7777.77",
]
DAY_OFFSETS = [
    -700,
    -400,
    -166,
    -165,
    -90,
    -31,
    -15,
    -1,
    0,
    1,
    14,
    15,
    30,
    31,
    90,
    91,
    365,
    366,
]
EDGE_CASE_DATES = [
    date(2024, 2, 29),
    date(2026, 12, 31),
    date(9994, 12, 31),
    date(9995, 1, 1),
]
EDGE_CASE_DATES += [date(1582, 10, 10), date(2024, 5, 31), date(2024, 6, 1)]

BAD_FIELDS = [
    *[
        "",
        " 1",
        "1 ",
        "+1",
        "1.",
        ".5",
        "1.234",
        "1e3",
        "٣",
        "-",
        "007",
        "-0",
        '"5"',
        '"NULL"',
    ],
    *["2147483648", "9223372036854775808", "10000000000.00", "0" * 50 + "7", '"1\n"'],
    *[
        "2026-02-30",
        "0000-01-01",
        "0001-01-01",
        "2026-1-5",
        "2026-01-05T",
        '"2024-02-29"',
    ],
    *['a"b', '"open', '"a"b', '"a""', "bare\nbreak", "bare\r", "NULL"],
]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = {
        name: _generate_rows(rng, table, TABLE_SIZES[name])
        for name, table in STORED_TABLES.items()
    }
    tables["invoice_inbox"] = _generate_inbox(rng)
    tables["cost_center_changes"] = _generate_cost_center_changes(rng)
    tables["taxonomy_entries"] = _generate_rows(rng, schemas.TAXONOMY_ENTRIES, 24)
    tables["export_lines"] = _generate_export_lines(rng)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables | _generate_finance_tables(rng)


def _generate_rows(
    rng: random.Random, table: Table, num_rows: int, oddness: float = 0.1
) -> list[dict]:
    return [
        {table.key: key}
        | {field.name: _random_value(rng, field, oddness) for field in table.fields[1:]}
        for key in range(-2, num_rows - 2)
    ]


def _random_value(rng: random.Random, field: Field, oddness: float) -> object:
    is_edge_case = rng.random() < oddness
    if not field.required and rng.random() < 0.1:
        return None
    if field.parent:
        parent_key = (
            1
            if rng.random() < 0.3
            else rng.randrange(-2, TABLE_SIZES[field.parent] - 5)
        )
        return parent_key + 10**12 if is_edge_case else parent_key
    if field.data_type == schemas.DATE:
        typical_date = REPORTING_DATE + timedelta(rng.choice(DAY_OFFSETS))
        return rng.choice(EDGE_CASE_DATES) if is_edge_case else typical_date
    if field.data_type == schemas.INT:
        numbers = NUMBERS.get(
            field.name, FLAGS if field.bounds == schemas.TINYINT_RANGE else SEATS
        )
        return rng.choice(
            numbers if is_edge_case else [n for n in numbers if 0 <= n <= 100]
        )
    if field.data_type == schemas.TEXT:
        return _random_text(rng, field, is_edge_case)
    if field.name == "utilization_pct":
        return Decimal(rng.choice(PERCENTAGES))
    max_value = Decimal(10**field.data_type.precision - 1).scaleb(-2)
    return (
        rng.choice([max_value, -max_value])
        if is_edge_case
        else Decimal(rng.choice(AMOUNTS))
    )


def _random_text(rng: random.Random, field: Field, is_edge_case: bool) -> str:
    default_choices = [f"É{rng.randrange(9_999 if field.unique else 9)}"]
    text = rng.choice(field.choices or LABELS.get(field.name, default_choices))
    if not is_edge_case:
        return rng.choice([text, text, text, text.lower()])
    max_length_text = "💶" * (field.length or 3)
    return rng.choice(
        [
            text.upper(),
            f" {text}",
            f"{text} ",
            max_length_text,
            f"{max_length_text} ",
            *EDGE_CASE_STRINGS,
        ]
    )


def _random_timestamp(rng: random.Random) -> datetime:
    midnight = datetime(2026, 3, 1, tzinfo=UTC) + timedelta(rng.randrange(9))
    return midnight + timedelta(microseconds=rng.choice([-1, 0, 1]))


def _generate_inbox(rng: random.Random) -> list[dict]:
    rows = []
    for index, row in enumerate(
        _generate_rows(rng, schemas.INVOICES, 700, oddness=0.04)
    ):
        row["invoice_id"] = (
            TABLE_SIZES["invoices"] + rng.randrange(-30, 500) if index % 40 else None
        )
        if rng.random() < 0.8:
            row["invoice_number"] = f"{rng.choice('nN')}{rng.randrange(400)}"
        submission_metadata = {
            "submission_id": index - 3,
            "batch_id": rng.randrange(-3, 330),
        }
        rows.append(
            row | submission_metadata | {"submitted_at": _random_timestamp(rng)}
        )
    return rows + rng.choices(rows, k=60) + rows[5:6] * 30


def _generate_cost_center_changes(rng: random.Random) -> list[dict]:
    states = _generate_rows(rng, schemas.COST_CENTERS, 2)
    states += [states[0] | {"is_active": flag} for flag in (0, 1, None)]
    rows = [
        rng.choice(states)
        | {
            "change_id": change_id,
            "changed_at": _random_timestamp(rng),
            "cost_center_id": rng.randrange(-2, 15),
        }
        for change_id in range(300)
    ]
    return rows + rng.choices(rows, k=30)


def _generate_finance_tables(rng: random.Random) -> dict[str, list[dict]]:
    rates = [None, *map(Decimal, ["0", "-1", "0.1", "4.312345", "4.5", "9999.999999"])]
    rate_rows = _generate_rows(rng, schemas.EXCHANGE_RATES, 60)
    return {
        "exchange_rates": [
            row | {"rate_to_pln": rng.choice(rates)} for row in rate_rows
        ],
        "approval_limits": _generate_rows(rng, schemas.APPROVAL_LIMITS, 12),
        "budget_owners": [
            {
                "cost_center_id": cost_center_id,
                "employee_id": rng.choice([None, *range(70)]),
            }
            for cost_center_id in range(18)
        ],
    }


def _generate_export_lines(rng: random.Random) -> list[dict]:
    lines = []
    for name, table in STORED_TABLES.items():
        for row in _generate_rows(
            rng, table, min(TABLE_SIZES[name], 400), oddness=0.02
        ):
            lines += [_generate_export_line(rng, table, row)] * rng.choice(
                [1] * 12 + [2]
            )
    lines += [lines[0] | {"table_name": name} for name in ("Invoices", "vendors", "")]
    rng.shuffle(lines)
    return [line | {"line_id": line_id} for line_id, line in enumerate(lines)]


def _generate_export_line(rng: random.Random, table: Table, row: dict) -> dict:
    columns = [f.name for f in table.fields if f.required or rng.random() < 0.85]
    rng.shuffle(columns)
    fields = [render_field(row[name]) for name in columns]
    corruption_type = rng.randrange(60) if row[table.key] != 1 else None
    if corruption_type in range(8):
        fields[rng.randrange(len(fields))] = rng.choice(BAD_FIELDS)
    elif corruption_type == 8:
        fields = rng.choice([fields[1:], [*fields, ""], [""], columns])
    elif corruption_type == 9:
        columns[0] = rng.choice(
            [columns[-1], columns[0].upper(), f'"{columns[0]}"', ""]
        )
    return {
        "table_name": table.name,
        "file_name": f"{table.name}.csv",
        "header_line": ",".join(columns),
        "line_text": ",".join(fields),
    }
