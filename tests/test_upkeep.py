"""Tests for returns, repairs, search indexing and the monthly update, in isolation and on a shared database."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from rentframe import Database
from rentframe.loading.appends import load_payments, load_rentals
from rentframe.loading.bootstrap import load_database
from rentframe.loading.replay import replay_load_script
from rentframe.loading.upserts import upsert_customers
from rentframe.maintenance import daily_sales, monthly
from rentframe.maintenance.daily_sales import refresh_daily_sales
from rentframe.maintenance.edits import refund_double_charges
from rentframe.maintenance.repair import quarantine_table_name, repair_database
from rentframe.maintenance.returns import REFUSED_RETURNS, record_returns
from rentframe.reports import accounts, revenue, search, stock
from rentframe.sources.sizes import create_literal_table
from rentframe.streaming import money
from rentframe.streaming.money import stream_customer_balance, stream_store_sales
from rentframe.streaming.shelves import stream_stock_levels
from tests.support.compare import collect_sorted_rows
from tests.support.exports import append_rows, line, table
from tests.support.plans import get_pushed_filters, written_plans

NOW = datetime(2025, 2, 1)


def day(day_of_month):
    return datetime(2024, 12, day_of_month)


@pytest.fixture
def month(export):
    """Export a store with one open, double-charged rental and a load script renting that copy to a new customer."""
    customer_fields = {
        "store_id": 1,
        "first_name": "New",
        "last_name": "Comer",
        "address_id": 1,
        "create_date": day(9),
    }
    payment_fields = {"rental_id": 1, "amount": Decimal(2), "last_update": day(1)}
    return export(
        address=[{"city": "Arlo", "country": "Zela"}],
        staff=[{"managed_store_id": 1, "managed_address_id": 1}],
        film=[{"categories": ["Noir"], "rental_rate": Decimal(2)}],
        inventory=[{}],
        renter=[{}],
        rental=[{"rental_date": day(1)}],
        payment=[
            {"payment_id": 1, **payment_fields},
            {"payment_id": 2, **payment_fields},
        ],
        load_row=[
            line(1, "renter", **customer_fields),
            line(
                2,
                "rental",
                rental_date=day(10),
                inventory_id=1,
                customer_id=2,
                staff_id=1,
            ),
            line(
                3,
                "payment",
                customer_id=2,
                staff_id=1,
                rental_id=2,
                amount="1.50",
                payment_date=day(10),
            ),
            line(4, "film", title="Lantern"),
            line(
                5,
                "payment",
                customer_id=9,
                staff_id=1,
                amount="1.00",
                payment_date=day(10),
            ),
        ],
    )


def test_infers_return_date_from_next_rental_of_same_copy(spark, export, target):
    rental_periods = [
        (1, 1, None),
        (1, 1, None),
        (1, 5, day(2)),
        (1, 7, None),
        (1, 9, None),
        (2, 3, None),
    ]
    rentals = [
        {
            "rental_id": i,
            "inventory_id": copy_id,
            "rental_date": day(start),
            "return_date": end,
            "last_update": day(9),
        }
        for i, (copy_id, start, end) in enumerate(rental_periods, 1)
    ]
    export_dir = export(rental=rentals)
    result_df = record_returns(spark, export_dir, now=NOW, target=target)
    assert collect_sorted_rows(
        result_df, "rental_id", "return_date", "last_update"
    ) == [
        (1, day(5), NOW),
        (2, day(5), NOW),
        (3, day(2), day(9)),
        (4, day(9), NOW),
        (5, None, day(9)),
        (6, None, day(9)),
    ]
    assert record_returns(spark, export_dir, target=target).where("recorded").isEmpty()


def test_explicit_returns_are_recorded_or_rejected_with_reason(spark, export, target):
    export_dir = export(
        rental=[
            {"rental_id": 1},
            {"rental_id": 2, "return_date": day(2)},
            {"rental_id": 3},
        ]
    )
    return_rows = [
        (1, day(8)),
        (1, day(6)),
        (2, day(1)),
        (3, None),
        (4, day(1)),
        (None, day(1)),
    ]
    returns_df = create_literal_table(
        spark, return_rows, "rental_id int, return_date timestamp_ntz"
    )
    result_df = record_returns(spark, export_dir, returns=returns_df, target=target)
    assert collect_sorted_rows(result_df, "rental_id", "return_date", "recorded") == [
        (1, day(6), True),
        (2, day(2), False),
        (3, None, False),
    ]
    assert collect_sorted_rows(
        Database(spark, target)[REFUSED_RETURNS], "rental_id", "reason"
    ) == [
        (None, "unknown_rental"),
        (2, "already_returned"),
        (3, "no_time"),
        (4, "unknown_rental"),
    ]


def test_repair_cascades_to_dependents_and_preserves_circular_references(
    spark, export, target
):
    # Managers 1 and 2 reference each other's stores, forming a valid cycle.
    # Manager 3 references a missing store, which cascades to 4 and then 5.
    store_by_staff = {1: 2, 2: 1, 3: 99, 4: 3, 5: 4}
    export_dir = export(
        address=[{}],
        staff=[
            {"staff_id": staff_id, "managed_store_id": staff_id, "store_id": store_id}
            for staff_id, store_id in store_by_staff.items()
        ],
        film=[{}],
        film_actor=[{"actor_id": 7}],
        inventory=[{"inventory_id": 1}, {"inventory_id": 2, "store_id": 5}],
        renter=[{}],
        rental=table(
            "rental_id inventory_id customer_id staff_id",
            (1, 1, 1, 5),
            (2, 1, 1, 1),
            (3, 1, 1, 1),
            (4, 2, 8, 1),
        ),
        payment=table(
            "payment_id rental_id staff_id", (2, 2, 1), (3, 3, 1), (6, 6, 1), (9, 3, 4)
        ),
    )
    assert collect_sorted_rows(repair_database(spark, export_dir, target=target)) == [
        ("film_actor", "7|1", "orphan"),
        ("inventory", "2", "dependent"),
        ("payment", "3", "detached"),
        ("payment", "6", "detached"),
        ("payment", "9", "dependent"),
        ("rental", "1", "dependent"),
        ("rental", "3", "duplicate"),
        ("rental", "4", "orphan"),
        ("staff", "3", "orphan"),
        ("staff", "4", "dependent"),
        ("staff", "5", "dependent"),
    ]
    repaired_db = Database(spark, target)
    assert collect_sorted_rows(repaired_db["payment"], "payment_id", "rental_id") == [
        (2, 2),
        (3, None),
        (6, None),
    ]
    assert collect_sorted_rows(
        repaired_db[quarantine_table_name("payment")], "payment_id", "rental_id"
    ) == [(3, 3), (6, 6), (9, 3)]
    assert repair_database(spark, target).isEmpty()
    with pytest.raises(ValueError, match="another target"):
        repair_database(spark, target, target=target)


def test_film_text_search_reflects_change_feed(
    spark, export, target, stop_before_commit
):
    def run_search(source="film_text"):
        return search.fulltext_search(spark, target, terms=["lantern"], source=source)

    title_change = {
        "old_film_id": 1,
        "new_film_id": 1,
        "old_title": "Harbor",
        "new_title": "Lantern lantern",
    }
    export_dir = export(
        film=[{"film_id": 1, "title": "Harbor"}, {"film_id": 2, "title": "Lantern"}],
        film_change=[
            {"seq": 1, "op": "update", **title_change},
            {"seq": 2, "op": "delete", "old_film_id": 2},
            {"seq": 3, "op": "insert", "new_film_id": 3, "new_title": "Red Lantern"},
        ],
    )
    stop_before_commit(
        lambda: search.maintain_search_index(spark, export_dir, target=target)
    )
    expected_index = [("lantern", 1, 2, 2), ("lantern", 3, 1, 2), ("red", 3, 1, 1)]
    assert (
        collect_sorted_rows(
            search.maintain_search_index(spark, export_dir, target=target)
        )
        == expected_index
    )
    assert collect_sorted_rows(run_search()) == [
        (1, "Lantern lantern", 2),
        (3, "Red Lantern", 1),
    ]
    assert "lantern" in get_pushed_filters(run_search())
    assert collect_sorted_rows(run_search("film")) == [(2, "Lantern", 1)]
    assert collect_sorted_rows(
        search.fulltext_ranked(spark, target, searches=["red"], source="film_text"),
        "film_id",
    ) == [(3,)]

    fingerprint_before = Database(spark, target).fingerprint("film_text")
    assert (
        collect_sorted_rows(
            search.maintain_search_index(spark, export_dir, target=target)
        )
        == expected_index
    )
    assert Database(spark, target).fingerprint("film_text") == fingerprint_before


def test_monthly_update_resumes_after_failure_and_refreshes_reports(
    spark, month, target, monkeypatch
):
    def simulate_failure(*_):
        raise RuntimeError("stopped after the script")

    session = spark.newSession()
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="after the script"
    ):
        patch.setattr(monthly, "store_returns", simulate_failure)
        monthly.run_monthly_update(session, month, target=target)

    # Customer 1's copy was rented again after nine days, so the inferred return is six days late.
    expected_report = [
        (1, 1, 0, -2, 8, 4, 4),
        (2, 1, 1, None, 2, Decimal("1.50"), Decimal("0.50")),
    ]
    assert (
        collect_sorted_rows(monthly.run_monthly_update(session, month, target=target))
        == expected_report
    )
    assert collect_sorted_rows(session.table(monthly.STORE_REVENUE)) == [
        ("Arlo,Zela", "x x", Decimal("5.50"))
    ]
    assert collect_sorted_rows(
        session.table(monthly.CATEGORY_REVENUE)
    ) == collect_sorted_rows(session.table("sales_by_film_category"))
    assert collect_sorted_rows(
        session.sql(
            "SELECT inventory_held_by_customer(1), (SELECT count(*) FROM film_text)"
        )
    ) == [(2, 2)]


def test_materialized_aggregates_match_reports_on_shared_database(spark, month, target):
    session = spark.newSession()

    def sum_column(df, column="total_sales"):
        return df.groupBy().sum(column).first()[0]

    def assert_aggregates_match(expected_sales):
        assert sum_column(revenue.sales_by_store(session, target)) == expected_sales
        assert (
            sum_column(refresh_daily_sales(session, month, cutoffs=(), target=target))
            == expected_sales
        )
        assert (
            sum_column(stream_store_sales(session, month, target=target))
            == expected_sales
        )
        balances = collect_sorted_rows(
            accounts.get_customer_balance(session, target, effective=NOW),
            "customer_id",
            "balance",
        )
        assert (
            collect_sorted_rows(
                stream_customer_balance(session, month, target=target),
                "customer_id",
                "balance",
            )
            == balances
        )
        copies_out = sum_column(
            stream_stock_levels(session, month, target=target), "copies_out"
        )
        assert copies_out == sum_column(
            stock.stock_counts(session, target), "copies_out"
        )

    load_database(session, month, target=target)
    assert_aggregates_match(4)

    upsert_customers(session, month, target=target)
    outcomes = collect_sorted_rows(
        replay_load_script(session, month, target=target), "line_no", "outcome"
    )
    assert outcomes == [
        (1, "loaded"),
        (2, "loaded"),
        (3, "loaded"),
        (4, "loaded"),
        (5, "orphan"),
    ]
    refund_double_charges(session, month, target=target)
    assert_aggregates_match(Decimal("3.50"))

    returns_df = create_literal_table(
        session,
        [(1, day(9)), (2, day(20))],
        "rental_id long, return_date timestamp_ntz",
    )
    record_returns(session, month, returns=returns_df, target=target)
    assert_aggregates_match(Decimal("3.50"))


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (load_payments, "GreaterThanOrEqual(rental_id,2)"),
        (load_rentals, "GreaterThanOrEqual(rental_date,2024-12-10"),
    ],
)
def test_load_pushes_down_batch_range_filter_to_rental_scans(
    cluster, month, job, pushed
):
    with written_plans() as plans:
        job(cluster, month)
    scans = [
        node
        for plan in plans[None]
        for node in plan.splitlines()
        if "FileScan" in node and "rental.parquet" in node
    ]
    assert scans and all(pushed in scan for scan in scans)


@pytest.mark.parametrize("job", [refresh_daily_sales, stream_store_sales])
def test_old_payments_are_not_reprocessed_after_compaction(
    spark, export, target, monkeypatch, job
):
    def append_payments(*amounts):
        db = Database(spark, export_dir, target)
        for amount in amounts:
            overrides = {"payment_id": lit(amount), "amount": lit(amount)}
            db.commit(
                db.append(
                    "payment",
                    Database(spark, export_dir)["payment"].withColumns(overrides),
                )
            )

    def refresh_totals():
        return collect_sorted_rows(job(spark, export_dir, target=target), "total_sales")

    def spy_on(func):
        return lambda db, payments: processed_amounts.extend(
            collect_sorted_rows(payments, "amount")
        ) or func(db, payments)

    monkeypatch.setattr("rentframe.sources.database.MAX_APPENDED_FOLDERS", 4)
    store_tables = {
        "staff": [{"managed_store_id": 1, "managed_address_id": 1}],
        "address": [{"city": "A", "country": "B"}],
    }
    export_dir = export(
        film=[{"categories": ["Drama"]}], inventory=[{}], rental=[{}], **store_tables
    )
    processed_amounts = []
    append_rows(export_dir, "payment", [{"rental_id": 1}])
    append_payments(2, 4, 8)
    assert refresh_totals() == [(15,)]

    monkeypatch.setattr(
        daily_sales, "_with_categories", spy_on(daily_sales._with_categories)
    )
    monkeypatch.setattr(money, "new_daily_sales", spy_on(money.new_daily_sales))
    append_payments(16)
    assert refresh_totals() == [(31,)] and processed_amounts == [(16,)]
    append_payments(32, 64, 128)
    assert refresh_totals() == [(255,)]
