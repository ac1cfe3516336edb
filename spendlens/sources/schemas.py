"""Table definitions: column types and constraints.

Parquet enforces none of the constraints. The readers use the types defined here; the data quality
checks and the loaders use the constraints.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


@dataclass(frozen=True)
class Field:
    """A column and its constraints. For a foreign key, ``parent`` names the referenced table."""

    name: str
    data_type: DataType
    required: bool = False
    unique: bool = False
    length: int | None = None
    choices: tuple[str, ...] = ()
    bounds: tuple[int, int] | None = None
    default: int | str | None = None
    parent: str | None = None


@dataclass(frozen=True)
class Table:
    """A table definition. The first column is the primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def unique_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.unique]

    @property
    def foreign_keys(self) -> dict[str, str]:
        """A mapping from each foreign key column to the table it references."""
        return {field.name: field.parent for field in self.fields if field.parent}

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )


ID = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
AMOUNT = DecimalType(12, 2)
PRICE = DecimalType(10, 2)

# Value ranges of one-byte and two-byte integers.
TINYINT_RANGE = (-128, 127)
SMALLINT_RANGE = (-32_768, 32_767)


def _primary_key(name: str) -> Field:
    return Field(name, ID, required=True, unique=True)


def _flag_field(name: str, default: int) -> Field:
    return Field(name, INT, bounds=TINYINT_RANGE, default=default)


COST_CENTERS = Table(
    "cost_centers",
    (
        _primary_key("cost_center_id"),
        Field("department_name", TEXT, length=60, required=True),
        Field("annual_budget", AMOUNT, required=True),
        Field("budget_owner", TEXT, length=100),
        Field("cost_center_code", TEXT, length=6, unique=True),
        _flag_field("is_active", default=1),
    ),
)

VENDORS = Table(
    "it_vendors",
    (
        _primary_key("vendor_id"),
        Field("vendor_name", TEXT, length=100, required=True),
        Field("category", TEXT, length=40),
        Field("region", TEXT, length=10),
        Field("status", TEXT, length=20),
        Field("credit_score", INT, bounds=TINYINT_RANGE),
        Field("relationship_since", DATE),
        Field("payment_terms_days", INT, bounds=TINYINT_RANGE),
        Field("account_manager", TEXT, length=100),
        _flag_field("preferred", default=0),
    ),
)

CONTRACTS = Table(
    "contracts",
    (
        _primary_key("contract_id"),
        Field("vendor_id", ID, required=True, parent=VENDORS.name),
        Field("cost_center_id", ID, required=True, parent=COST_CENTERS.name),
        Field("contract_name", TEXT, length=200),
        Field("contract_type", TEXT, length=50),
        Field("start_date", DATE),
        Field("end_date", DATE),
        Field("total_value", AMOUNT),
        Field("annual_value", AMOUNT),
        _flag_field("auto_renewal", default=0),
        Field("notice_period_days", INT, bounds=SMALLINT_RANGE),
        Field("status", TEXT, length=20),
        Field("signed_by", TEXT, length=100),
    ),
)

EMPLOYEES = Table(
    "employees",
    (
        _primary_key("employee_id"),
        Field("first_name", TEXT, length=50),
        Field("last_name", TEXT, length=50),
        Field("email", TEXT, length=120, unique=True),
        Field("cost_center_id", ID, parent=COST_CENTERS.name),
        Field("location", TEXT, length=60),
        Field("hire_date", DATE),
        _flag_field("is_active", default=1),
        Field("job_title", TEXT, length=80),
    ),
)

LICENSES = Table(
    "software_licenses",
    (
        _primary_key("license_id"),
        Field("vendor_id", ID, required=True, parent=VENDORS.name),
        Field("cost_center_id", ID, required=True, parent=COST_CENTERS.name),
        Field("product_name", TEXT, length=100),
        Field("category", TEXT, length=40),
        Field(
            "license_type",
            TEXT,
            choices=("Per-Seat", "Enterprise", "Open Source", "Trial"),
        ),
        Field("seats_purchased", INT, bounds=SMALLINT_RANGE),
        Field("seats_used", INT, bounds=SMALLINT_RANGE),
        Field("unit_price_monthly", PRICE),
        Field("annual_cost", AMOUNT),
        Field("purchase_date", DATE),
        Field("renewal_date", DATE),
        _flag_field("is_active", default=1),
        Field("contract_id", ID, parent=CONTRACTS.name),
    ),
)

ASSETS = Table(
    "hardware_assets",
    (
        _primary_key("asset_id"),
        Field("asset_tag", TEXT, length=20, unique=True),
        Field("category", TEXT, length=40),
        Field("make", TEXT, length=50),
        Field("model", TEXT, length=100),
        Field("serial_number", TEXT, length=30, unique=True),
        Field("cost_center_id", ID, required=True, parent=COST_CENTERS.name),
        Field("assigned_to_employee", ID, parent=EMPLOYEES.name),
        Field("location", TEXT, length=60),
        Field("purchase_date", DATE),
        Field("purchase_price", PRICE),
        Field("current_book_value", PRICE),
        Field("end_of_life_date", DATE),
        Field(
            "condition_status",
            TEXT,
            choices=("Excellent", "Good", "Fair", "End of Life"),
        ),
        _flag_field("is_active", default=1),
        Field("warranty_expiry", DATE),
    ),
)

INVOICES = Table(
    "invoices",
    (
        _primary_key("invoice_id"),
        Field("vendor_id", ID, required=True, parent=VENDORS.name),
        Field("cost_center_id", ID, required=True, parent=COST_CENTERS.name),
        Field("contract_id", ID, parent=CONTRACTS.name),
        Field("invoice_number", TEXT, length=20, unique=True),
        Field("invoice_date", DATE),
        Field("due_date", DATE),
        Field("paid_date", DATE),
        Field("amount_net", AMOUNT),
        Field("tax_amount", AMOUNT),
        Field("amount_gross", AMOUNT),
        Field("currency", TEXT, length=3, default="PLN"),
        Field("category", TEXT, length=50),
        _flag_field("is_capex", default=0),
        Field("status", TEXT, choices=("Paid", "Pending", "Overdue", "Disputed")),
        Field("description", TEXT, length=200),
    ),
)

USAGE_LOG = Table(
    "license_usage_log",
    (
        _primary_key("log_id"),
        Field("license_id", ID, required=True, parent=LICENSES.name),
        Field("snapshot_date", DATE),
        Field("seats_active", INT, bounds=SMALLINT_RANGE),
        Field("seats_purchased", INT, bounds=SMALLINT_RANGE),
        Field("utilization_pct", DecimalType(6, 2)),
    ),
)

INBOX = Table(
    "invoice_inbox",
    (
        Field("submission_id", ID),
        Field("batch_id", ID),
        Field("submitted_at", TimestampType()),
        *INVOICES.fields,
    ),
)

COST_CENTER_CHANGES = Table(
    "cost_center_changes",
    (
        Field("change_id", ID),
        Field("changed_at", TimestampType()),
        *COST_CENTERS.fields,
    ),
)

EXPORT_LINES = Table(
    "export_lines",
    (
        Field("line_id", ID),
        Field("table_name", TEXT),
        Field("file_name", TEXT),
        Field("header_line", TEXT),
        Field("line_text", TEXT),
    ),
)

TAXONOMY_ENTRIES = Table(
    "taxonomy_entries",
    (
        Field("entry_id", ID),
        Field("invoice_category", TEXT),
        Field("it_tower", TEXT),
        Field("it_service", TEXT),
        Field("cost_type", TEXT),
    ),
)

EXCHANGE_RATES = Table(
    "exchange_rates",
    (
        Field("rate_id", ID),
        Field("currency", TEXT),
        Field("rate_date", DATE),
        Field("rate_to_pln", DecimalType(10, 6)),
    ),
)

BUDGET_OWNERS = Table(
    "budget_owners", (Field("cost_center_id", ID), Field("employee_id", ID))
)

APPROVAL_LIMITS = Table(
    "approval_limits",
    (Field("limit_id", ID), Field("job_title", TEXT), Field("limit_pln", AMOUNT)),
)


def _index_by_name(*tables: Table) -> dict[str, Table]:
    return {table.name: table for table in tables}


# The core database tables in dependency order, parents first.
STORED_TABLES = _index_by_name(
    COST_CENTERS, VENDORS, CONTRACTS, EMPLOYEES, LICENSES, ASSETS, INVOICES, USAGE_LOG
)

# The core tables, their change feeds, and the reference tables maintained by finance.
DECLARED_TABLES = (
    STORED_TABLES
    | _index_by_name(INBOX, COST_CENTER_CHANGES, EXPORT_LINES, TAXONOMY_ENTRIES)
    | _index_by_name(EXCHANGE_RATES, BUDGET_OWNERS, APPROVAL_LIMITS)
)
