"""Validate and cast load lines, each of which inserts one row given as strings.

A line must satisfy six rules. Values are not trimmed, matching is case-sensitive, and the last four skip nulls.

``shape``     The line names a loadable table and distinct columns of it (or none, for all), with one value each.
``required``  A non-nullable column isn't null, and is omitted only if it has a default. The id is exempt.
``format``    Numbers, booleans and timestamps match their single accepted format.
``range``     An id is at least 1, an integer is in its declared range, and a decimal fits its type.
``length``    A string doesn't exceed its declared character length.
``domain``    A value, or each member of a comma-separated set, is one of the allowed values.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_intersect,
    array_join,
    array_size,
    char_length,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    from_json,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    map_keys,
    posexplode_outer,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from rentframe.functions import evaluate_once
from rentframe.functions.dates import parse_time
from rentframe.functions.domains import parse_members
from rentframe.operators.mutations import default_value
from rentframe.schema import ID, LOADABLE_TABLES, TIMESTAMP_TYPE, Field, Table

INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"
DECIMAL_PATTERN = r"\A-?[0-9]{1,18}(\.[0-9]{1,2})?\z"

# The rules are a literal in the query plan, so one small expression validates lines for all tables in a single scan.
_RULES_TYPE = """map<string, array<struct<
    name: string, kind: string, may_be_null: boolean, may_be_omitted: boolean,
    low: double, high: double, max_length: int, domain: array<string>>>>"""

_VALUE_KIND_BY_TYPE = {
    ID: "integer",
    "int": "integer",
    TIMESTAMP_TYPE: "time",
    "boolean": "boolean",
    "string": "text",
    "array<string>": "set",
}


def with_parsed_cells(lines: DataFrame) -> DataFrame:
    """Add ``cells``, a map from column name to raw value. It is null for lines that violate the ``shape`` rule."""
    schema_names = _target_table_rules()["name"]
    names = coalesce("column_names", schema_names)
    has_valid_names = isnull("column_names") | (
        array_size(array_intersect(names, schema_names)) == array_size(names)
    )
    has_valid_shape = (
        array_size(names) == array_size("field_values")
    ) & has_valid_names
    return lines.withColumn(
        "cells", when(has_valid_shape, map_from_arrays(names, "field_values"))
    )


def find_violations(lines: DataFrame) -> DataFrame:
    """Return the first violated ``rule`` and the ``bad_value`` for each invalid ``line_no`` and ``column_name``.

    ``place`` is the column's position in its table. A ``shape`` violation produces a single row, for column ``*``.
    """
    rules, raw_value = col("rules"), col("text")
    exploded_rules = posexplode_outer(
        when(isnotnull("cells"), _target_table_rules())
    ).alias("place", "rules")
    return (
        with_parsed_cells(lines)
        .select("line_no", "target_table", "cells", exploded_rules)
        .withColumn("text", col("cells")[rules["name"]])
        .select(
            "line_no",
            coalesce(rules["name"], lit("*")).alias("column_name"),
            "target_table",
            evaluate_once(
                when(rules.isNull(), "shape").otherwise(
                    _first_violated_rule(rules, raw_value)
                )
            ).alias("rule"),
            raw_value.alias("bad_value"),
            "place",
        )
        .where("rule IS NOT NULL")
        .distinct()
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines by ``line_no`` and add their ``cells`` and ``violations``.

    ``violations`` holds structs of ``place``, ``column_name``, ``rule`` and ``bad_value``, or is null for a valid line.
    """
    violation = struct("place", "column_name", "rule", "bad_value")
    # A line has at most one violation per column of its table.
    violations_by_line = (
        find_violations(lines)
        .groupBy("line_no")
        .agg(sort_array(collect_list(violation)).alias("violations"))
    )
    return with_parsed_cells(
        lines.dropDuplicates(["line_no"]).join(violations_by_line, "line_no", "left")
    )


def _target_table_rules() -> Column:
    """Return the rules for each column of a line's target table, or null if the table isn't loadable."""
    rules = {
        table.name: [_build_column_rules(table, field) for field in table.line_fields]
        for table in LOADABLE_TABLES
    }
    return from_json(lit(json.dumps(rules, default=float)), _RULES_TYPE)[
        col("target_table")
    ]


def _build_column_rules(table: Table, field: Field) -> dict:
    may_be_null = field.nullable or field.name == table.id_column
    return {
        "name": field.name,
        "kind": (
            "decimal"
            if field.type.startswith("decimal")
            else _VALUE_KIND_BY_TYPE[field.type]
        ),
        "may_be_null": may_be_null,
        "may_be_omitted": may_be_null or field.default is not None,
        "low": field.low,
        "high": field.high,
        "max_length": field.max_length,
        "domain": field.domain or None,
    }


def _first_violated_rule(rules: Column, raw_value: Column) -> Column:
    """Return the first of ``rules`` that ``raw_value`` violates, or null. A null bound or domain allows any value."""
    kind = rules["kind"]
    numeric_value = raw_value.try_cast("double")
    is_omitted = ~array_contains(map_keys("cells"), rules["name"])
    may_be_missing = rules["may_be_null"] | (rules["may_be_omitted"] & is_omitted)
    has_valid_format = (
        when(kind == "integer", raw_value.rlike(INTEGER_PATTERN))
        .when(kind == "time", parse_time(raw_value).isNotNull())
        .when(kind == "decimal", raw_value.rlike(DECIMAL_PATTERN))
        .when(kind == "boolean", raw_value.isin("0", "1"))
    )
    invalid_members = array_except(split(raw_value, ","), rules["domain"])
    return (
        when(raw_value.isNull(), when(~may_be_missing, "required"))
        .when(~has_valid_format, "format")
        .when((rules["low"] > numeric_value) | (rules["high"] < numeric_value), "range")
        .when(rules["max_length"] < char_length(raw_value), "length")
        .when((kind == "text") & ~array_contains(rules["domain"], raw_value), "domain")
        .when(
            (kind == "set") & (raw_value != "") & (array_size(invalid_members) > 0),
            "domain",
        )
    )


def format_violations() -> Column:
    """Format a validated line's violations as a string such as ``title: length, rating: domain``, or null if none."""
    messages = transform(
        "violations",
        lambda violation: concat_ws(": ", violation["column_name"], violation["rule"]),
    )
    return array_join(messages, ", ")


def typed_value(field: Field) -> Column:
    """Cast a field's value in ``cells`` to its type, using the default if omitted and null if it can't be parsed."""
    raw_expr = f"cells['{field.name}']"
    if field.type.startswith("array"):
        return parse_members(expr(raw_expr), field.domain).alias(field.name)
    value = expr(f"try_cast({raw_expr} AS {field.type})")
    if field.default is not None:
        is_omitted = expr(f"NOT map_contains_key(cells, '{field.name}')")
        value = when(is_omitted, default_value(field, col("received_at"))).otherwise(
            value
        )
    return value.alias(field.name)


def typed_columns(table: Table) -> list[Column]:
    """Return ``typed_value`` for each column of a table, or a typed null for columns that lines can't set."""
    return [
        (
            typed_value(field)
            if field.in_lines
            else lit(None).cast(field.type).alias(field.name)
        )
        for field in table.fields
    ]
