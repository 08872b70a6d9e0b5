"""Insert, update and delete enforce key constraints and keep film_text in sync."""

from datetime import datetime
from decimal import Decimal

import pytest

from rentframe import Database
from rentframe.maintenance import checks, edits
from rentframe.maintenance.dml import (
    ConstraintViolationError,
    change_keys,
    delete_from,
    insert_into,
    merge_rows,
    update_table,
)
from rentframe.sources.sizes import create_literal_table
from tests.support.compare import collect_sorted_rows

THEN = datetime(2023, 1, 1)
NOW = datetime(2025, 5, 5)
KEY_MAP_SCHEMA = "old_key bigint, new_key bigint"


@pytest.fixture
def shop(export):
    """Export one store with two films, a customer with a paid rental, and an inactive duplicate account."""
    return export(
        address=[{}],
        staff=[{"managed_store_id": 1, "managed_address_id": 1}],
        film=[
            {"film_id": 1, "title": "First", "length": 130, "last_update": THEN},
            {"film_id": 2, "title": "Second", "last_update": THEN},
        ],
        inventory=[{}],
        renter=[
            {"customer_id": 1, "create_date": THEN},
            {"customer_id": 2, "active": False},
        ],
        rental=[{"return_date": THEN}],
        payment=[{"rental_id": 1}],
    )


@pytest.fixture
def db(spark, shop, target):
    return Database(spark, shop, target)


@pytest.fixture
def mirrored(db):
    db.store("film_text", db["film_text"])
    return db


def test_insert_fills_defaults_and_ids_but_keeps_explicit_nulls(spark, mirrored):
    films = [(None, "B", None), (7, "C", "R"), (None, "A", "R")]
    films_df = create_literal_table(
        spark, films, "film_id int, title string, rating string"
    )
    inserted_df = insert_into(mirrored, "film", films_df, id_order=["title"], now=NOW)
    assert collect_sorted_rows(inserted_df, "film_id", "title", "rating") == [
        (7, "C", "R"),
        (8, "A", "R"),
        (9, "B", None),
    ]
    assert set(collect_sorted_rows(inserted_df, "rental_rate", "last_update")) == {
        (Decimal("4.99"), NOW)
    }
    assert collect_sorted_rows(mirrored["film_text"]) == collect_sorted_rows(
        mirrored["film"], "film_id", "title", "description"
    )


def test_insert_by_position(spark, db):
    insert_into(
        db,
        "actor",
        create_literal_table(spark, [(4, "JO", "DAY")], "a int, b string, c string"),
        by_position=True,
    )
    assert collect_sorted_rows(db["actor"], "actor_id", "last_name") == [(4, "DAY")]


@pytest.mark.parametrize(
    ("rows", "message"),
    [
        ([(1, 1, 1)], "repeat its key"),
        ([(5, 1, 1), (5, 2, 1)], "repeat its key"),
        ([(5, 9, 1)], "no row of film"),
        ([(5, None, 1)], "column rules"),
    ],
)
def test_insert_rejects_entire_batch_on_constraint_violation(spark, db, rows, message):
    with pytest.raises(ConstraintViolationError, match=message):
        insert_into(
            db,
            "inventory",
            create_literal_table(spark, [(6, 1, 1), *rows], "a int, b int, c int"),
            by_position=True,
        )
    assert "inventory" not in db


def test_unknown_columns_are_rejected(spark, db):
    with pytest.raises(ValueError, match="no column id"):
        insert_into(db, "actor", spark.range(1))
    with pytest.raises(ValueError, match="no column colour"):
        update_table(db, "film", {"colour": "'red'"})


@pytest.mark.parametrize(
    ("assignments", "where", "expected"),
    [
        ({"length": "130"}, None, [(1, 130, 3, THEN), (2, 130, 3, NOW)]),
        ({"length": "0"}, "length > 100", [(1, 0, 3, NOW), (2, None, 3, THEN)]),
        (
            {"length": "5", "rental_duration": "length"},
            "film_id = 1",
            [(1, 5, 130, NOW), (2, None, 3, THEN)],
        ),
    ],
)
def test_update_sets_last_update_only_on_changed_rows(db, assignments, where, expected):
    original_dtypes = db["film"].dtypes
    update_table(db, "film", assignments, where, NOW)
    assert (
        collect_sorted_rows(
            db["film"], "film_id", "length", "rental_duration", "last_update"
        )
        == expected
    )
    assert db["film"].dtypes == original_dtypes


def test_key_update_cascades_to_child_tables_and_film_text(mirrored):
    update_table(mirrored, "film", {"film_id": "3 - film_id"})
    assert collect_sorted_rows(mirrored["inventory"], "film_id") == [(2,)]
    assert collect_sorted_rows(mirrored["film_text"], "film_id", "title") == [
        (1, "Second"),
        (2, "First"),
    ]


def test_film_text_ignores_case_only_changes(mirrored):
    update_table(mirrored, "film", {"title": "if(film_id = 1, upper(title), 'Other')"})
    assert collect_sorted_rows(mirrored["film_text"], "title") == [
        ("First",),
        ("Other",),
    ]


@pytest.mark.parametrize(
    ("table", "assignments", "message"),
    [
        ("film", {"film_id": "1L"}, "repeat its key"),
        ("inventory", {"inventory_id": "bigint(NULL)"}, "to null"),
        ("rental", {"customer_id": "9L"}, "no row of renter"),
    ],
)
def test_update_rejects_key_constraint_violations(db, table, assignments, message):
    with pytest.raises(ConstraintViolationError, match=message):
        update_table(db, table, assignments)
    assert table not in db


@pytest.mark.parametrize(
    ("column", "value", "rule"),
    [
        ("title", "NULL", "required"),
        ("title", "repeat('x', 129)", "length"),
        ("rating", "'XXX'", "domain"),
        ("rental_duration", "-5", "range"),
        ("rental_rate", "rental_rate * 1000", "type"),
    ],
)
def test_update_rejects_column_constraint_violations(db, column, value, rule):
    with pytest.raises(ConstraintViolationError, match=f"{column}: {rule}") as exc_info:
        update_table(db, "film", {column: value}, "film_id = 2")
    assert collect_sorted_rows(exc_info.value.findings) == [(column, rule, 1)]
    assert "film" not in db


def test_overflowing_rate_is_reported_but_not_persisted(spark, shop, target, caplog):
    overflow_assignments = {"rental_rate": "250"}
    result_df = edits.update_film_rates(
        spark,
        shop,
        assignments=overflow_assignments,
        where="film_id = 1",
        target=target,
    )
    assert collect_sorted_rows(result_df, "film_id", "rental_rate", "changed") == [
        (1, 250, True),
        (2, Decimal("4.99"), False),
    ]
    assert "film" not in Database(spark, shop, target)
    assert "No film was changed" in caplog.text


def test_persisted_update_sets_last_update_to_current_time(spark, shop, target):
    edits.update_film_rates(
        spark, shop, assignments={"rental_rate": "1"}, where=None, target=target
    )
    is_recent_df = Database(spark, target)["film"].selectExpr(
        "last_update > localtimestamp() - INTERVAL 1 HOUR"
    )
    assert collect_sorted_rows(is_recent_df) == [(True,), (True,)]


def test_deleted_ids_are_not_reused(spark, db):
    delete_from(db, "film", "film_id = 2")
    film_df = create_literal_table(spark, [("Third",)], "title string")
    assert collect_sorted_rows(
        insert_into(db, "film", film_df, id_order=["title"]), "film_id"
    ) == [(3,)]
    assert collect_sorted_rows(
        insert_into(db, "film", film_df, id_order=["title"], first_id=100), "film_id"
    ) == [(100,)]


def test_delete_is_restricted_by_child_rows(mirrored):
    with pytest.raises(ConstraintViolationError) as exc_info:
        delete_from(mirrored, "film")
    assert collect_sorted_rows(exc_info.value.findings) == [(1, "inventory", 1)]
    delete_from(mirrored, "film", "film_id = 2")
    assert (
        collect_sorted_rows(mirrored["film"], "film_id")
        == collect_sorted_rows(mirrored["film_text"], "film_id")
        == [(1,)]
    )


def test_customers_are_deleted_only_if_none_are_referenced(spark, shop, target):
    references_df = edits.delete_customers_restrict(
        spark, shop, where=None, target=target
    )
    assert collect_sorted_rows(references_df) == [(1, "payment", 1), (1, "rental", 1)]
    assert "renter" not in Database(spark, shop, target)
    assert edits.delete_customers_restrict(spark, shop, target=target).isEmpty()
    assert collect_sorted_rows(Database(spark, target)["renter"], "customer_id") == [
        (1,)
    ]


def test_unconditional_delete_preserves_schema(spark, shop, db):
    remaining_df = edits.delete_old_payments(spark, shop, where=None)
    assert (remaining_df.count(), remaining_df.dtypes) == (0, db["payment"].dtypes)


def test_purge_updates_rentals_and_payments_atomically(
    spark, shop, target, stop_before_commit
):
    def read_rental_ids():
        db = Database(spark, shop, target)
        return collect_sorted_rows(db["rental"], "rental_id"), collect_sorted_rows(
            db["payment"], "rental_id"
        )

    stop_before_commit(lambda: edits.purge_rentals_set_null(spark, shop, target=target))
    assert read_rental_ids() == ([(1,)], [(1,)])
    edits.purge_rentals_set_null(spark, shop, target=target)
    assert read_rental_ids() == ([], [(None,)])


def test_rekey_persists_parent_and_child_tables(spark, shop, target):
    edits.rekey_customers_cascade(
        spark, shop, created_before=datetime(2023, 6, 1), offset=100, target=target
    )
    db = Database(spark, target)
    actual = [
        collect_sorted_rows(db[table], "customer_id")
        for table in ("renter", "rental", "payment")
    ]
    assert actual == [[(2,), (101,)], [(101,)], [(101,)]]


def test_key_collision_leaves_all_keys_unchanged(spark, shop):
    result_df = edits.rekey_customers_cascade(
        spark, shop, key_map=create_literal_table(spark, [(1, 2)], KEY_MAP_SCHEMA)
    )
    assert collect_sorted_rows(result_df) == [
        ("payment", 1, 1),
        ("rental", 1, 1),
        ("renter", 1, 1),
        ("renter", 2, 2),
    ]


@pytest.mark.parametrize("pairs", [[(1, 5), (1, 6)], [(1, None)], [(1, 5), (2, 5)]])
def test_ambiguous_key_maps_are_rejected(spark, db, pairs):
    with pytest.raises(ConstraintViolationError):
        change_keys(db, "renter", create_literal_table(spark, pairs, KEY_MAP_SCHEMA))


def test_store_id_change_cascades_through_staff_foreign_key_cycle(spark, db):
    change_keys(
        db,
        "staff",
        create_literal_table(spark, [(1, 8)], KEY_MAP_SCHEMA),
        "managed_store_id",
    )
    assert collect_sorted_rows(db["staff"], "store_id", "managed_store_id") == [(8, 8)]
    assert collect_sorted_rows(db["inventory"], "store_id") == [(8,)]


def test_merge_rows_reassigns_child_foreign_keys(spark, db):
    with pytest.raises(ConstraintViolationError, match="missing"):
        merge_rows(
            db, "renter", create_literal_table(spark, [(1, 2), (2, 1)], KEY_MAP_SCHEMA)
        )
    merge_rows(db, "renter", create_literal_table(spark, [(1, 2)], KEY_MAP_SCHEMA))
    assert [
        collect_sorted_rows(db[table], "customer_id")
        for table in ("renter", "rental", "payment")
    ] == [[(2,)]] * 3


def test_customer_merge_preserves_active_flag_and_deduplicates_rentals(
    spark, export, target
):
    accounts = [
        {"customer_id": customer_id, "active": customer_id == 2}
        for customer_id in (1, 2, 3)
    ]
    rentals = [
        {"rental_id": rental_id, "customer_id": customer_id}
        for rental_id, customer_id in ((1, 2), (2, 1), (3, 2))
    ]
    rentals.append({"rental_id": 4, "customer_id": 3, "inventory_id": 2})
    folder = export(renter=accounts, rental=rentals, payment=[{"rental_id": 2}])
    edits.merge_duplicate_customers(spark, folder, target=target)
    db = Database(spark, target)
    assert collect_sorted_rows(db["renter"], "customer_id", "active") == [(1, True)]
    # Rentals 1 and 3 were already duplicates before the merge, so both are retained.
    assert collect_sorted_rows(db["rental"], "rental_id", "customer_id") == [
        (1, 1),
        (3, 1),
        (4, 1),
    ]
    assert collect_sorted_rows(db["payment"], "rental_id") == [(1,)]


def test_actor_merge_deduplicates_film_actor_rows(spark, export):
    roles = [
        {"actor_id": actor_id, "film_id": film_id}
        for actor_id, film_id in ((1, 1), (2, 1), (1, 2))
    ]
    db = Database(
        spark, export(actor=[{"actor_id": 1}, {"actor_id": 2}], film_actor=roles)
    )
    merge_rows(db, "actor", create_literal_table(spark, [(1, 2)], KEY_MAP_SCHEMA))
    assert collect_sorted_rows(db["film_actor"], "actor_id", "film_id") == [
        (2, 1),
        (2, 2),
    ]


def test_double_charges_are_detected_across_staff_and_net_of_prior_refunds(
    spark, export
):
    transactions = [
        (1, 1, 5, THEN),
        (1, 2, 5, THEN),
        (2, 1, 3, THEN),
        (2, 1, 3, THEN),
        (2, 3, -3, NOW),
        (3, 1, 2, THEN),
        (3, 1, 2, THEN),
        (3, 2, 2, THEN),
        (3, 1, -2, NOW),
        (3, 1, -1, NOW),
        (4, 1, 7, THEN),
        (4, 1, 7, NOW),
        (None, 1, 9, THEN),
        (None, 2, 9, THEN),
    ]
    payments = [
        {
            "payment_id": payment_id,
            "rental_id": rental_id,
            "staff_id": staff_id,
            "amount": Decimal(amount),
            "payment_date": paid_at,
        }
        for payment_id, (rental_id, staff_id, amount, paid_at) in enumerate(
            transactions, 1
        )
    ]
    refunds_df = edits.refund_double_charges(spark, export(payment=payments))
    assert collect_sorted_rows(refunds_df, "payment_id", "rental_id", "amount") == [
        (15, 1, -5),
        (16, 3, -2),
        (17, None, -9),
    ]


def test_update_film_rates_is_idempotent(spark, sample_export, target):
    assert (
        not edits.update_film_rates(spark, sample_export, target=target)
        .where("changed")
        .isEmpty()
    )
    assert (
        edits.update_film_rates(spark, sample_export, target=target)
        .where("changed")
        .isEmpty()
    )
    target_df, source_df = (
        Database(spark, folder)["film"] for folder in (target, sample_export)
    )
    assert collect_sorted_rows(
        target_df.drop("rental_rate", "last_update")
    ) == collect_sorted_rows(source_df.drop("rental_rate", "last_update"))


def test_refund_double_charges_is_idempotent(spark, awkward_export, target):
    assert not edits.refund_double_charges(
        spark, awkward_export, target=target
    ).isEmpty()
    assert edits.refund_double_charges(spark, awkward_export, target=target).isEmpty()


def test_stored_columns_are_checked_against_every_rule(spark, export):
    films = [
        {
            "film_id": 1,
            "title": "é" * 128,
            "release_year": 1901,
            "special_features": [],
        },
        {
            "film_id": 0,
            "title": "é" * 129,
            "release_year": 2156,
            "rating": "g",
            "special_features": ["Bloopers"],
        },
        {"film_id": 3, "title": None},
    ]
    violations_df = checks.check_stored_columns(spark, export(film=films)).where(
        "violations > 0"
    )
    assert collect_sorted_rows(violations_df, "column_name", "rule") == [
        ("film_id", "range"),
        ("rating", "domain"),
        ("release_year", "range"),
        ("special_features", "domain"),
        ("title", "length"),
        ("title", "required"),
    ]
    assert set(
        collect_sorted_rows(violations_df, "table_name", "row_count", "violations")
    ) == {("film", 3, 1)}
