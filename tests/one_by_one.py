"""What a database does row by row, in plain Python, to check the set-based jobs against."""

from collections import Counter, defaultdict

from spendlens.sources.schemas import INVOICES, STORED_TABLES, Table
from tests.plain_csv import parse_line


def find_rule_violations(row: dict, table: Table) -> list[tuple[str, str]]:
    broken = []
    for field in table.fields:
        value = row[field.name]
        if value is None:
            broken += [(field.name, "not_null")] * field.required
        elif field.choices and value.lower() not in map(str.lower, field.choices):
            broken.append((field.name, "enum"))
        elif field.length and len(value) > field.length:
            broken.append((field.name, "length"))
        elif field.bounds and not field.bounds[0] <= value <= field.bounds[1]:
            broken.append((field.name, "range"))
    return broken


def get_unique_key_values(row: dict, table: Table) -> set[tuple]:
    filled = [name for name in table.unique_columns if row[name] is not None]
    return {(name, str(row[name]).lower()) for name in filled}


def is_orphan(row: dict, table: Table, keys: dict[str, set]) -> bool:
    return any(
        row[column] is not None and row[column] not in keys[parent]
        for column, parent in table.foreign_keys.items()
    )


def deduplicate_and_sort_submissions(inbox: list[dict]) -> list[dict]:
    return [
        row for _, row in sorted({row["submission_id"]: row for row in inbox}.items())
    ]


def load_lines(lines: list[dict]) -> tuple[list[tuple], dict[str, list[dict]]]:
    """Each line's verdict, and the rows of each loaded table."""
    verdicts = [
        (line["line_id"], line["table_name"], None, "malformed")
        for line in lines
        if line["table_name"] not in STORED_TABLES
    ]
    loaded, keys = defaultdict(list), defaultdict(set)
    for name, table in STORED_TABLES.items():
        seen = set()
        for line in sorted(lines, key=lambda line: line["line_id"]):
            if line["table_name"] != name:
                continue
            row = parse_line(
                table, line["header_line"], line["line_text"], fill_defaults=True
            )
            if row is None:
                verdict = "malformed"
            elif find_rule_violations(row, table):
                verdict = "domain"
            elif seen & get_unique_key_values(row, table):
                verdict = "duplicate"
            elif is_orphan(row, table, keys):
                verdict = "orphan"
            else:
                verdict = "loaded"
                loaded[name].append(row)
                keys[name].add(row[table.key])
            if verdict not in ("malformed", "domain"):
                seen |= get_unique_key_values(row, table)
            verdicts.append((line["line_id"], name, row and row[table.key], verdict))
    return verdicts, loaded


def insert_submissions(tables: dict[str, list[dict]]) -> list[tuple]:
    """Each submission's outcome under the gate and every declared rule."""
    flags = {row["cost_center_id"]: row["is_active"] for row in tables["cost_centers"]}
    parents = INVOICES.foreign_keys.values()
    keys = {
        name: {row[STORED_TABLES[name].key] for row in tables[name]} for name in parents
    }
    taken = set().union(
        *(get_unique_key_values(row, INVOICES) for row in tables["invoices"])
    )
    outcomes = []
    for row in deduplicate_and_sort_submissions(tables["invoice_inbox"]):
        if flags.get(row["cost_center_id"]) is None:
            outcome = "no_cost_center"
        elif flags[row["cost_center_id"]] == 0:
            outcome = "inactive_cost_center"
        elif find_rule_violations(row, INVOICES):
            outcome = "domain"
        elif taken & get_unique_key_values(row, INVOICES):
            outcome = "duplicate"
        elif is_orphan(row, INVOICES, keys):
            outcome = "orphan"
        else:
            outcome = "inserted"
            taken |= get_unique_key_values(row, INVOICES)
        outcomes.append((row["submission_id"], row["invoice_id"], outcome))
    return outcomes


def insert_batches(stored: list[dict], inbox: list[dict]) -> list[tuple]:
    """Each batch's size, conflicts and whether it commits."""
    batches = defaultdict(list)
    for row in deduplicate_and_sort_submissions(inbox):
        batches[row["batch_id"]].append(row["invoice_id"])
    taken = {row["invoice_id"] for row in stored} | {None}
    verdicts = []
    for batch, ids in sorted(batches.items()):
        conflicts = sum(n for key, n in Counter(ids).items() if n > 1 or key in taken)
        if not conflicts:
            taken.update(ids)
        verdicts.append((batch, len(ids), conflicts, not conflicts))
    return verdicts
