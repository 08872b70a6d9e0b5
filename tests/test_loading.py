"""Load jobs write the expected rows and are idempotent."""

import re
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rentframe import Database
from rentframe.definitions import definition
from rentframe.loading.appends import load_films, load_payments, load_rentals
from rentframe.loading.bootstrap import load_database
from rentframe.loading.intake import QUARANTINE_TABLE
from rentframe.loading.replay import replay_load_script
from rentframe.loading.upserts import MERGE_QUARANTINE_TABLE, upsert_customers
from rentframe.plans.keys import ORPHANS
from rentframe.routines.registration import VIEWS
from rentframe.schema import (
    ACTOR,
    EXPORTED_TABLES,
    LOADABLE_TABLES,
    TABLES,
    TIMESTAMP_TYPE,
    foreign_keys_from,
)
from rentframe.sources.export import SchemaMismatch, verify_export
from tests.support.compare import assert_same_rows, collect_sorted_rows, query_rows
from tests.support.exports import append_rows, line, read_table


def test_load_database_replaces_existing_database(
    spark, awkward_export, target, stop_before_commit
):
    session = spark.newSession()
    Database(session, awkward_export, target).store("leftover", session.range(1))
    stop_before_commit(lambda: load_database(session, awkward_export, target=target))
    assert "rental" not in Database(session, target)

    load_database(session, awkward_export, sort_by={"payment": "amount"}, target=target)
    db = Database(session, target)
    amounts = [
        amount
        for file in sorted(db["payment"].inputFiles())
        for amount in pq.read_table(file)["amount"]
    ]
    assert amounts == sorted(amounts, key=pa.Decimal128Scalar.as_py)
    assert "leftover" not in db
    assert_same_rows(db["rental"].collect(), query_rows(awkward_export, "FROM rental"))
    assert_same_rows(
        db[ORPHANS].collect(),
        query_rows(awkward_export, definition("check_foreign_keys")),
    )
    assert all(session.catalog.tableExists(view.__name__) for view in VIEWS)
    assert session.sql("SELECT inventory_in_stock(12345)").first()[0]
    assert all(target in file for file in session.table("film_text").inputFiles())


@pytest.mark.parametrize(
    ("columns", "message"),
    [
        ({"actor_id": [1]}, "first_name is missing"),
        ({"actor_id": ["1"]}, "actor_id is string, expected bigint"),
    ],
)
def test_verify_export_rejects_schema_mismatch(spark, tmp_path, columns, message):
    pq.write_table(pa.table(columns), tmp_path / "actor.parquet")
    with pytest.raises(SchemaMismatch, match=message):
        verify_export(spark, str(tmp_path), ACTOR)


def test_load_films_syncs_film_text_and_quarantines_rejected_lines(
    spark, export, target
):
    lines = [
        line(1, "film", title="New"),
        line(2, "film", film_id=5, title="Taken"),
        line(3, "film", film_id=9, title="Own id"),
        line(4, "film", rating="X"),
    ]
    folder = export(film=[{"film_id": 5, "title": "Old"}], load_row=lines * 2)
    load_films(spark, folder, target=target)
    append_rows(folder, "load_row", [lines[0], line(5, "film", title="Later")])
    load_films(spark, folder, target=target)

    db = Database(spark, target)
    expected = [(5, "Old"), (9, "Own id"), (10, "New"), (11, "Later")]
    assert (
        collect_sorted_rows(db["film"], "film_id", "title")
        == collect_sorted_rows(db["film_text"], "film_id", "title")
        == expected
    )
    assert collect_sorted_rows(
        db[QUARANTINE_TABLE], "line_no", "outcome", "reason"
    ) == [
        (2, "duplicate_id", "repeated film_id"),
        (4, "invalid", "title: required, rating: domain"),
    ]


@pytest.mark.parametrize(
    ("load", "table"), [(load_rentals, "rental"), (load_payments, "payment")]
)
def test_rerun_after_interrupted_load_is_idempotent(
    spark, awkward_export, target, stop_before_commit, load, table
):
    stop_before_commit(lambda: load(spark, awkward_export, target=target))
    for _ in range(2):
        result_df = load(spark, awkward_export, target=target)
    assert_same_rows(
        result_df.collect(), query_rows(awkward_export, definition(load.__name__))
    )

    db = Database(spark, target)
    ids = collect_sorted_rows(db[table], f"{table}_id")
    lines = query_rows(
        awkward_export,
        f"SELECT DISTINCT line_no FROM load_row WHERE target_table = '{table}'",
    )
    assert (
        len(ids)
        == read_table(awkward_export, table).num_rows
        + len(lines)
        - db[QUARANTINE_TABLE].count()
    )
    assert len(set(ids) - {(None,)}) == len(ids)


def test_upsert_customers_is_idempotent(spark, awkward_export, target):
    def read_target_tables():
        db = Database(spark, target)
        return collect_sorted_rows(db["renter"]), collect_sorted_rows(
            db[MERGE_QUARANTINE_TABLE], "outcome", "line_no"
        )

    upsert_customers(spark, awkward_export, target=target)
    customers, rejected_rows = read_target_tables()
    assert set(
        collect_sorted_rows(
            upsert_customers(spark, awkward_export, target=target), "action"
        )
    ) == {("kept",)}
    assert read_target_tables() == (customers, rejected_rows)
    assert {outcome for outcome, _ in rejected_rows} == {"invalid", "no_id"}


def replay_line_by_line(folder):
    """Replay the load script sequentially in Python and return each line's number, table, outcome and ID."""
    rows_by_table = {
        table.name: read_table(folder, table.name).to_pylist()
        for table in EXPORTED_TABLES
    }
    max_ids = {
        table: max([0, *(row[table.id_column] for row in rows_by_table[table.name])])
        for table in LOADABLE_TABLES
    }
    valid_lines = dict(
        query_rows(folder, f"SELECT line_no, cell FROM ({definition('valid_lines')})")
    )

    def cast_value(text, data_type):
        if text is None or data_type not in ("bigint", TIMESTAMP_TYPE):
            return text
        return (
            int(text)
            if data_type == "bigint"
            else datetime(*map(int, re.split("[- :]", text)))
        )

    def key_exists(table_name, columns, values):
        return any(
            [row[column] for column in columns] == values
            for row in rows_by_table[table_name]
        )

    def insert_row(table, raw_values):
        row = {
            field.name: cast_value(raw_values.get(field.name), field.type)
            for field in table.fields
        }
        id_column = table.id_column
        for fk in foreign_keys_from(table.name):
            if row[fk.column] is not None and not key_exists(
                fk.parent, [fk.parent_column], [row[fk.column]]
            ):
                return "orphan", None
        row[id_column] = row[id_column] or max_ids[table] + 1
        max_ids[table] = max(max_ids[table], row[id_column])
        for columns, outcome in zip(
            table.unique_keys, ["duplicate_id", "duplicate_rental"]
        ):
            if key_exists(table.name, columns, [row[column] for column in columns]):
                return outcome, None
        rows_by_table[table.name].append(row)
        return "loaded", row[id_column]

    return [
        (
            line_no,
            table_name,
            *(
                insert_row(TABLES[table_name], valid_lines[line_no])
                if line_no in valid_lines
                else ("invalid", None)
            ),
        )
        for line_no, table_name in query_rows(
            folder, "SELECT DISTINCT line_no, target_table FROM load_row ORDER BY 1"
        )
    ]


def test_replay_matches_sequential_reference(cluster, awkward_export):
    expected = replay_line_by_line(awkward_export)
    assert {row[2] for row in expected} == {
        "loaded",
        "invalid",
        "orphan",
        "duplicate_id",
        "duplicate_rental",
    }
    assert collect_sorted_rows(replay_load_script(cluster, awkward_export)) == expected


def test_replay_checks_constraints_in_line_order(spark, export, target):
    timestamp = "2025-01-02 10:00:00"
    rental_values = {
        "rental_date": timestamp,
        "inventory_id": 1,
        "customer_id": 1,
        "staff_id": 1,
    }
    lines = [
        line(1, "rental", **rental_values),
        line(
            2,
            "renter",
            store_id=1,
            first_name="JO",
            last_name="DAY",
            address_id=1,
            create_date=timestamp,
        ),
        line(3, "rental", **rental_values),
        line(4, "rental", **rental_values, rental_id=1),
        line(5, "rental", **rental_values, rental_id=7),
        line(
            6,
            "payment",
            customer_id=1,
            staff_id=1,
            rental_id=7,
            amount=1,
            payment_date=timestamp,
        ),
        line(
            7,
            "payment",
            customer_id=1,
            staff_id=1,
            rental_id=1,
            amount=1,
            payment_date=timestamp,
        ),
        line(8, "film", title="New"),
    ]
    folder = export(
        address=[{}], staff=[{"managed_store_id": 1}], inventory=[{}], load_row=lines
    )
    for _ in range(2):
        rejected_df = replay_load_script(spark, folder, target=target).where(
            "outcome != 'loaded'"
        )
        outcomes = dict(collect_sorted_rows(rejected_df, "line_no", "outcome"))
        assert outcomes == {
            1: "orphan",
            4: "duplicate_id",
            5: "duplicate_rental",
            6: "orphan",
        }
    db = Database(spark, target)
    assert [
        db[table_name].count()
        for table_name in ("film", "film_text", "renter", "rental", "payment")
    ] == [1] * 5
