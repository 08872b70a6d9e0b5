"""Helpers for writing small exports from test rows. All people, places and accounts are fictional."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq

from rentframe.schema import NOW, TABLES, Table

EXPORT_TABLES = [table for table in TABLES.values() if not table.mirrors]

# Maps each declared type to its Arrow type and a default for non-nullable columns that a test omits.
_TYPES = {
    "bigint": (pa.int64(), 1),
    "int": (pa.int32(), 1),
    "string": (pa.string(), "x"),
    "boolean": (pa.bool_(), True),
    "binary": (pa.binary(), b""),
    "double": (pa.float64(), 1.0),
    "timestamp_ntz": (pa.timestamp("us"), datetime(2024, 1, 1)),
    "decimal(4,2)": (pa.decimal128(4, 2), Decimal(1)),
    "decimal(5,2)": (pa.decimal128(5, 2), Decimal(1)),
    "array<string>": (pa.list_(pa.string()), []),
    "struct<x:double,y:double>": (
        pa.struct([("x", pa.float64()), ("y", pa.float64())]),
        {"x": 0.0, "y": 0.0},
    ),
}


def write_export(export_dir: Path, files: int = 1, **tables: list[dict]) -> str:
    """Write each export table as ``files`` Parquet files. Omitted tables are written empty."""
    for table in EXPORT_TABLES:
        for part in range(files):
            append_rows(export_dir, table.name, tables.get(table.name, [])[part::files])
    return str(export_dir)


def append_rows(export_dir: Path | str, table_name: str, rows: list[dict]) -> None:
    """Append rows to an export table as one Parquet file. Omitted columns get a default, or null if nullable."""
    table = TABLES[table_name]
    schema = pa.schema([(field.name, _TYPES[field.type][0]) for field in table.fields])
    table_dir = Path(export_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_path = table_dir / f".{uuid4().hex}.parquet"
    pq.write_table(
        pa.Table.from_pylist([_build_default_row(table) | row for row in rows], schema),
        temp_path,
    )
    temp_path.rename(table_dir / temp_path.name[1:])


def read_table(export_dir: str, table_name: str) -> pa.Table:
    return pq.read_table(f"{export_dir}/{table_name}.parquet")


def table(columns: str, *rows: tuple) -> list[dict]:
    """Build row dicts from whitespace-separated column names and tuples of values."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def line(line_no: int, target_table: str, **column_values: object) -> dict:
    """Build a ``load_row`` record with explicit column names."""
    field_values = [
        None if value is None else str(value) for value in column_values.values()
    ]
    return {
        "line_no": line_no,
        "target_table": target_table,
        "column_names": list(column_values),
        "field_values": field_values,
    }


def _build_default_row(table: Table) -> dict:
    return {
        field.name: (
            _TYPES[field.type][1] if field.default in (None, NOW) else field.default
        )
        for field in table.fields
        if not field.nullable
    }
