"""Test that derived-table jobs are idempotent and that partial rebuilds touch only the affected data."""

from datetime import date, datetime
from decimal import Decimal
from posixpath import basename

import pytest

from rentframe import Database
from rentframe.definitions import definition
from rentframe.maintenance import film_feed, marts
from rentframe.maintenance.daily_sales import refresh_daily_sales
from rentframe.maintenance.dimensions import build_lookup_tables
from rentframe.maintenance.dml import delete_from, update_table
from rentframe.reports import search
from tests.support.compare import assert_same_rows, collect_sorted_rows, query_rows
from tests.support.exports import append_rows
from tests.support.plans import get_pushed_filters


@pytest.mark.parametrize(
    "job", [film_feed.film_text_sync, film_feed.film_merge_changes, refresh_daily_sales]
)
def test_rerun_after_interruption_is_idempotent(
    spark, awkward_export, target, stop_before_commit, job
):
    expected = query_rows(awkward_export, definition(job.__name__))
    job(spark, awkward_export, target=target)
    stop_before_commit(lambda: job(spark, awkward_export, target=target))
    assert_same_rows(job(spark, awkward_export, target=target).collect(), expected)


@pytest.mark.parametrize(
    ("null_safe", "description"), [(False, None), (True, "Now told")]
)
def test_update_from_null_is_synced_only_when_null_safe(
    spark, export, null_safe, description
):
    row_images = {
        "old_film_id": 1,
        "new_film_id": 1,
        "old_title": "T",
        "new_title": "T",
        "new_description": "Now told",
    }
    export_dir = export(
        film=[{"title": "T"}], film_change=[{"op": "update", **row_images}]
    )
    assert collect_sorted_rows(
        film_feed.film_text_sync(spark, export_dir, null_safe=null_safe)
    ) == [(1, "T", description)]


def test_fact_rebuild_overwrites_only_requested_month(spark, export, target):
    export_dir = export(
        rental=[
            {"rental_id": month, "rental_date": datetime(2024, month, 9)}
            for month in (1, 2)
        ]
    )
    marts.rental_fact_table(spark, export_dir, target=target)
    original_partitions = Database(spark, target).folders(marts.RENTAL_FACTS)
    assert list(map(basename, original_partitions)) == [
        "rental_month=2024-01-01",
        "rental_month=2024-02-01",
    ]

    append_rows(
        export_dir,
        "rental",
        [
            {"rental_id": 10 + month, "rental_date": datetime(2024, month, 29)}
            for month in (1, 2)
        ],
    )
    facts_df = marts.rental_fact_table(
        spark, export_dir, months=[date(2024, 2, 15)], target=target
    )
    assert collect_sorted_rows(facts_df, "rental_id") == [(1,), (2,), (12,)]
    assert original_partitions[0] in Database(spark, target).folders(marts.RENTAL_FACTS)


def test_rerunning_monthly_statements_adds_no_rows(spark, awkward_export, target):
    marts.monthly_statements(spark, awkward_export, target=target)
    july = date(2024, 7, 1)
    statements_df = marts.monthly_statements(
        spark, awkward_export, first_month=july, last_month=july, target=target
    )
    assert_same_rows(
        statements_df.collect(),
        query_rows(awkward_export, definition("monthly_statements")),
    )
    assert len(Database(spark, target).folders(marts.STATEMENTS)) == 24


def test_late_arriving_payment_revises_sales_for_payment_date(spark, export, target):
    def make_payment(payment_id, day, last_update):
        return {
            "payment_id": payment_id,
            "rental_id": 1,
            "payment_date": datetime(2024, 1, day),
            "last_update": last_update,
        }

    initial_payments = [
        make_payment(1, 1, datetime(2024, 1, 1)),
        make_payment(2, 2, None),
    ]
    export_dir = export(
        film=[{"categories": ["Noir"]}],
        inventory=[{}],
        rental=[{}],
        payment=initial_payments,
    )
    refresh_daily_sales(spark, export_dir, cutoffs=(), target=target)
    append_rows(
        export_dir,
        "payment",
        [make_payment(3, 1, datetime(2024, 2, 9)), make_payment(4, 3, None)],
    )
    sales_df = refresh_daily_sales(spark, export_dir, cutoffs=(), target=target)
    assert collect_sorted_rows(sales_df, "sales_date", "total_sales", "revised") == [
        (date(2024, 1, 1), Decimal(2), True),
        (date(2024, 1, 2), Decimal(1), False),
        (date(2024, 1, 3), Decimal(1), False),
    ]


def test_daily_sales_handles_tied_backdated_orphaned_and_modified_payments(
    spark, export, target
):
    def make_payment(payment_id, amount, last_update, rental_id=1):
        return {
            "payment_id": payment_id,
            "rental_id": rental_id,
            "amount": Decimal(amount),
            "last_update": last_update,
        }

    def refresh_and_collect():
        return collect_sorted_rows(
            refresh_daily_sales(spark, export_dir, target=target),
            "num_payments",
            "total_sales",
        )

    august = datetime(2024, 8, 1)
    export_dir = export(
        film=[{"categories": ["Noir"]}],
        inventory=[{}],
        rental=[{}],
        payment=[make_payment(1, 1, august)],
    )
    assert refresh_and_collect() == [(1, 1)]

    append_rows(
        export_dir,
        "payment",
        [
            make_payment(2, 2, august),
            make_payment(3, 4, datetime(2020, 1, 1)),
            make_payment(4, 8, None, 2),
        ],
    )
    assert refresh_and_collect() == [(3, 7)]

    append_rows(export_dir, "rental", [{"rental_id": 2}])
    assert refresh_and_collect() == [(4, 15)]

    update_table(
        Database(spark, target, target),
        "payment",
        {"amount": "amount + 16"},
        "payment_id = 1",
    )
    assert refresh_and_collect() == [(4, 31)]

    delete_from(Database(spark, target, target), "payment")
    assert refresh_and_collect() == []


def test_lookup_ids_are_stable_when_names_are_added_or_removed(spark, export, target):
    export_dir = export(
        film=[
            {"film_id": 1, "language_name": "Mirish"},
            {"film_id": 2, "language_name": "Zelan"},
        ]
    )
    build_lookup_tables(spark, export_dir, target=target)
    update_table(
        Database(spark, target, target),
        "film",
        {"language_name": "'Abrian'"},
        "film_id = 1",
    )
    lookup_df = build_lookup_tables(spark, export_dir, target=target)
    assert collect_sorted_rows(lookup_df, "entry_id", "name", "uses") == [
        (1, "Mirish", 0),
        (2, "Zelan", 1),
        (3, "Abrian", 1),
    ]


def test_fulltext_search_uses_index_unless_stale(spark, awkward_export, target):
    search.fulltext_index(spark, awkward_export, target=target)
    assert "In(word, [café,harbor,lantern])" in get_pushed_filters(
        search.fulltext_search(spark, target)
    )
    for job in (search.fulltext_search, search.fulltext_ranked):
        assert_same_rows(
            job(spark, target).collect(),
            query_rows(awkward_export, definition(job.__name__)),
        )

    update_table(
        Database(spark, target, target), "film", {"title": "'Zeppelin'"}, "film_id = 1"
    )
    assert collect_sorted_rows(
        search.fulltext_search(spark, target, terms=["ZEPPELIN"])
    ) == [(1, "Zeppelin", 1)]
