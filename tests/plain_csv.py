"""Pure-Python reference implementation of the CSV dialect, to verify the Spark version."""

import re
from datetime import date
from decimal import Decimal

from spendlens.sources import schemas
from spendlens.sources.schemas import Field, Table


def render_field(value: object) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, Decimal):
        return f"{value:.2f}".removesuffix("0")
    if isinstance(value, str) and (value in ("", "NULL") or set(value) & set(',"\r\n')):
        return '"' + value.replace('"', '""') + '"'
    return str(value)


def parse_line(
    table: Table, header: str, line: str, *, fill_defaults: bool
) -> dict | None:
    """Parse a CSV line into a row, or return None if the line or its header is malformed."""
    fields = {field.name: field for field in table.fields}
    columns = header.split(",")
    if len(set(columns)) < len(columns) or not set(columns) <= set(fields):
        return None
    row = {
        name: field.default if fill_defaults else None for name, field in fields.items()
    }
    try:
        for name, text in zip(columns, _split_fields(line), strict=True):
            row[name] = None if text is None else _parse_field(text, fields[name])
    except ValueError:
        return None
    return row


def _split_fields(line: str) -> list[str | None]:
    fields, text, state = [], "", "start"
    for character in line + ",":
        if state == "quoted":
            state, text = (
                ("closed", text) if character == '"' else (state, text + character)
            )
        elif character == ",":
            fields.append(None if (state, text) == ("bare", "NULL") else text)
            text, state = "", "start"
        elif character == '"' and state in ("start", "closed"):
            state, text = "quoted", text + '"' * (state == "closed")
        elif character in '"\r\n' or state == "closed":
            raise ValueError("broken quoting")
        else:
            state, text = "bare", text + character
    if state != "start":
        raise ValueError("open quote")
    return fields


def _parse_field(text: str, field: Field) -> object:
    if field.data_type == schemas.TEXT:
        return text
    if field.data_type == schemas.DATE:
        return date.fromisoformat(_require_match(r"\d{4}-\d\d-\d\d", text))
    if field.data_type in (schemas.ID, schemas.INT):
        value = int(_require_match(r"-?\d+", text))
        limit = 2**63 if field.data_type == schemas.ID else 2**31
        in_range = -limit <= value < limit
    else:
        value = Decimal(_require_match(r"-?\d+(\.\d\d?)?", text))
        in_range = abs(value) < 10 ** (field.data_type.precision - 2)
    if not in_range:
        raise ValueError("out of range")
    return value


def _require_match(pattern: str, text: str) -> str:
    if not re.fullmatch(pattern, text, re.ASCII):
        raise ValueError("wrong form")
    return text
