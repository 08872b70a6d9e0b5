"""Tests for reports on small datasets with manually calculated expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from rentframe import Database
from rentframe.maintenance import checks, film_feed
from rentframe.plans.links import with_film
from rentframe.reports import (
    accounts,
    billing,
    films,
    indexes,
    people,
    places,
    purchasing,
    revenue,
    rewards,
    stock,
    usage,
)
from rentframe.routines.calls import sql_live_routines
from tests.support.compare import collect_sorted_rows
from tests.support.exports import line, table, write_export


def days_ago(days):
    return datetime(2025, 1, 1) - timedelta(days)


def payments(*rows):
    """Build payment rows with sequential IDs from (customer_id, staff_id, rental_id, amount, age_days) tuples."""
    payment_rows = (
        (payment_id, *foreign_keys, Decimal(amount), days_ago(age_days))
        for payment_id, (*foreign_keys, amount, age_days) in enumerate(rows, 1)
    )
    return table(
        "payment_id customer_id staff_id rental_id amount payment_date", *payment_rows
    )


@pytest.fixture(scope="module")
def chain(tmp_path_factory):
    """Export a dataset with two stores and two films whose three-day rental rates are 2.00 and 5.00.

    Customer 1 returned a copy yesterday, 117 days late. Customer 2 was refunded yesterday and has two open rentals.
    """
    return write_export(
        tmp_path_factory.mktemp("chain"),
        address=table(
            "address_id address city country phone",
            (1, "1 Elm", "Arlo", "Zela", "01"),
            (2, "2 Oak", None, "Zela", "02"),
        ),
        staff=table(
            "staff_id first_name last_name address_id store_id managed_store_id managed_address_id",
            (1, "Ada", "One", 1, 1, 1, 1),
            (2, "Ben", "Two", 2, 2, 2, 1),
        ),
        renter=table(
            "customer_id first_name last_name address_id active",
            (1, "Cy", "Ash", 1, True),
            (2, "Di", "Bay", 1, False),
            (3, "Ed", "Cox", 2, True),
        ),
        film=table(
            "film_id title rental_rate replacement_cost rating categories",
            (1, "Alpha", Decimal(2), Decimal(1), "NC-17", ["Noir", "Fable"]),
            (2, "Beta", Decimal(5), Decimal(9), "PG", ["Noir"]),
        ),
        actor=table(
            "actor_id first_name last_name", (1, "ANNE MARIE", "LOW"), (2, "BO", "HIGH")
        ),
        film_actor=table("actor_id film_id", (1, 1), (2, 1), (2, 2)),
        inventory=table(
            "inventory_id film_id store_id",
            (1, 1, 1),
            (2, 1, 2),
            (3, 1, 1),
            (4, 2, 1),
            (5, 1, 0),
        ),
        rental=table(
            "rental_id inventory_id customer_id rental_date return_date",
            (1, 1, 1, days_ago(121), days_ago(1)),
            (2, 4, 2, days_ago(100), days_ago(99)),
            (3, 2, 2, days_ago(40), None),
            (4, 5, 2, days_ago(40), None),
        ),
        payment=payments(
            (1, 2, 1, 1, 121),
            (2, 1, 2, 5, 100),
            (2, 2, 3, 4, 40),
            (2, 1, 2, -5, 1),
            (3, 1, None, 7, 9),
            (3, 1, 88, 3, 5),
        ),
    )


def test_ledger_posts_late_fee_on_return_date(spark, chain):
    ledger_df = accounts.customer_ledger(spark, chain).where("customer_id = 1")
    assert collect_sorted_rows(
        ledger_df, "running_balance", "kind", "entry_time", "amount"
    ) == [
        (1, "payment", days_ago(121), -1),
        (2, "rental", days_ago(121), 2),
        (118, "late_fee", days_ago(1), 117),
    ]


def test_receivables_age_from_posting_date(spark, chain):
    assert collect_sorted_rows(accounts.receivables_aging(spark, chain)) == [
        (1, 118, 117, 0, 0, 1),
        (2, 5, 5, 0, 0, 0),
    ]


def test_receivables_exclude_late_fee_before_return_date(spark, chain):
    assert collect_sorted_rows(
        accounts.receivables_aging(spark, chain, as_of=days_ago(50).date())
    ) == [(1, 1, 0, 0, 1, 0)]


def test_stock_transfers_only_target_existing_stores(spark, chain):
    assert collect_sorted_rows(purchasing.stock_transfers(spark, chain)) == [
        (1, 3, 1, 2)
    ]


def test_film_payback_occurs_when_cumulative_revenue_reaches_cost(spark, chain):
    assert collect_sorted_rows(purchasing.film_payback(spark, chain)) == [
        (1, "Alpha", 4, 4, 5, days_ago(40).date()),
        (2, "Beta", 1, 9, 0, None),
    ]


def test_store_settlement_reports_cross_store_payments(spark, chain):
    assert collect_sorted_rows(revenue.store_settlement(spark, chain)) == [(2, 1, 1, 1)]


def test_film_revenue_is_fully_attributed_to_each_category(spark, chain):
    assert collect_sorted_rows(revenue.sales_by_film_category(spark, chain)) == [
        ("Fable", 5),
        ("Noir", 5),
    ]


def test_retention_cohorts_use_each_customers_first_month(spark, chain):
    rows = collect_sorted_rows(people.customer_retention(spark, chain))
    assert [row[:3] for row in rows] == [
        (date(2024, 9, 1), 0, 2),
        (date(2024, 9, 1), 2, 1),
    ]


def test_staff_and_customer_lists_exclude_incomplete_addresses(spark, chain):
    assert collect_sorted_rows(people.staff_list(spark, chain)) == [
        (1, "Ada One", "1 Elm", None, "01", "Arlo", "Zela", 1)
    ]
    customers = collect_sorted_rows(
        people.customer_list(spark, chain), "ID", "name", "notes"
    )
    assert customers == [(1, "Cy Ash", "active"), (2, "Di Bay", "")]


def test_ratings_are_sorted_in_declared_order(spark, chain):
    assert collect_sorted_rows(films.category_ratings(spark, chain)) == [
        ("Fable", 1, "NC-17"),
        ("Noir", 2, "PG, NC-17"),
    ]


def test_concatenates_actors_and_costars_per_film(spark, chain):
    film_actors = set(
        collect_sorted_rows(films.nicer_film_list(spark, chain), "FID", "actors")
    )
    assert film_actors == {(1, "Anne marie Low, Bo High"), (2, "Bo High")}
    assert collect_sorted_rows(films.concat_others(spark, chain)) == [
        (1, 1, "2"),
        (1, 2, "1"),
        (2, 2, None),
    ]


def test_billing_errors_flag_returned_rentals_with_payment_mismatch(spark, chain):
    assert collect_sorted_rows(
        billing.rental_billing_errors(spark, chain), "rental_id", "paid"
    ) == [(1, 1), (2, 0)]


def test_orphan_payment_matches_customers_latest_prior_rental(spark, export):
    rentals = table(
        "rental_id customer_id rental_date",
        (1, 1, days_ago(9)),
        (2, 1, days_ago(6)),
        (3, 1, days_ago(2)),
        (4, 2, days_ago(5)),
    )
    export_dir = export(
        rental=rentals,
        payment=payments((1, 1, 88, 3, 4), (2, 1, 99, 3, 8), (1, 1, 1, 3, 1)),
    )
    assert [
        (row[0], row[-1])
        for row in collect_sorted_rows(billing.match_orphan_payments(spark, export_dir))
    ] == [(1, 2), (2, None)]


def test_counts_return_zero_when_no_rows_match(spark, chain):
    assert collect_sorted_rows(stock.stock_counts(spark, chain, film_id=1)) == [(2, 2)]
    assert collect_sorted_rows(
        stock.stock_counts(spark, chain, film_id=2, store_id=2)
    ) == [(0, 0)]
    assert collect_sorted_rows(rewards.rewards_count(spark, chain)) == [(0,)]


def test_stockout_lasts_while_all_copies_are_rented(spark, chain):
    periods = [
        row[:4] for row in collect_sorted_rows(usage.stockout_periods(spark, chain))
    ]
    assert periods == [
        (1, 0, days_ago(40), None),
        (1, 2, days_ago(40), None),
        (2, 1, days_ago(100), days_ago(99)),
    ]


def test_orphans_are_reported_per_foreign_key(spark, chain):
    orphans = collect_sorted_rows(checks.check_foreign_keys(spark, chain))
    assert orphans == [("inventory", "store_id", 0, 1), ("payment", "rental_id", 88, 1)]


def test_pending_load_rows_are_validated_against_column_rules_and_unique_keys(
    spark, export
):
    load_rows = [
        line(1, "film", film_id=1, title="Again"),
        line(2, "film", title="Odd", rating="X", length="long"),
    ]
    export_dir = export(film=[{}], load_row=load_rows)
    assert collect_sorted_rows(checks.check_unique_keys(spark, export_dir)) == [
        ("film", "primary", "1", 2)
    ]
    violations = collect_sorted_rows(
        checks.check_column_rules(spark, export_dir), "line_no", "column_name", "rule"
    )
    assert violations == [(2, "length", "format"), (2, "rating", "domain")]


def test_key_lineage_tracks_films_when_ids_are_reused(spark, export):
    changes = table(
        "seq op old_film_id new_film_id",
        (1, "update", 1, 5),
        (2, "update", 2, 1),
        (3, "update", 5, 6),
        (4, "delete", 1, None),
    )
    export_dir = export(film=table("film_id", (1,), (2,), (3,)), film_change=changes)
    lineage = collect_sorted_rows(film_feed.film_key_lineage(spark, export_dir))
    assert lineage == [(1, 6, 2, False), (2, None, 1, True), (3, 3, 0, False)]


def test_case_and_accent_only_update_leaves_film_text_stale(spark, export):
    changes = table(
        "op old_film_id new_film_id old_title new_title",
        ("update", 1, 1, "cafe", "CAFÉ"),
    )
    export_dir = export(film=[{"title": "cafe"}], film_change=changes)
    assert collect_sorted_rows(film_feed.film_text_drift(spark, export_dir)) == [
        (1, "CAFÉ", None, "cafe", None)
    ]


def test_film_join_schema_is_independent_of_table_size(spark, cluster, chain):
    small_db, large_db = (Database(session, chain) for session in (spark, cluster))
    assert (
        with_film(small_db, small_db["rental"], "title").dtypes
        == with_film(large_db, large_db["rental"], "title").dtypes
    )


def test_film_catalog_and_filmography_reports(spark, chain):
    assert collect_sorted_rows(films.film_list(spark, chain), "FID", "category") == [
        (1, "Fable"),
        (1, "Noir"),
        (2, "Noir"),
    ]
    assert collect_sorted_rows(
        films.films_sharing_rating(spark, chain, pattern="%ETA")
    ) == [("Beta", "PG")]
    assert collect_sorted_rows(films.costar_distance(spark, chain)) == [(1, 1), (2, 0)]
    assert collect_sorted_rows(
        films.actor_info(spark, chain), "actor_id", "film_info"
    ) == [
        (1, "Fable: Alpha; Noir: Alpha"),
        (2, "Fable: Alpha; Noir: Alpha, Beta"),
    ]


def test_revenue_reconciliation_monthly_share_and_rollup(spark, chain):
    assert collect_sorted_rows(revenue.revenue_reconciliation(spark, chain)) == [
        (6, 5, 7, 15, 7, 3, 0, 5, 5)
    ]
    assert collect_sorted_rows(revenue.monthly_revenue_share(spark, chain)) == [
        ("December", 5, Decimal("33.33")),
        ("November", 4, Decimal("26.67")),
        ("September", 6, 40),
    ]
    assert collect_sorted_rows(
        revenue.sales_rollup(spark, chain).where("NOT store_id <=> 2")
    ) == [
        ("all", None, None, None, 4, 5),
        ("month", 1, 2024, 9, 2, 6),
        ("month", 1, 2024, 12, 1, -5),
        ("store", 1, None, None, 3, 1),
        ("year", 1, 2024, None, 3, 1),
    ]


def test_copy_usage_overdue_rentals_and_daily_open_counts(spark, chain):
    usage_rows = collect_sorted_rows(
        usage.copy_usage(spark, chain), "inventory_id", "rentals", "open_rentals"
    )
    assert usage_rows == [(1, 1, 0), (2, 1, 1), (3, 0, 0), (4, 1, 0), (5, 1, 1)]
    assert collect_sorted_rows(stock.overdue_rentals(spark, chain)) == [
        (rental_id, 2, "Di Bay", "01", "Alpha", 37, 1) for rental_id in (3, 4)
    ]
    daily_df = usage.daily_rentals_out(
        spark, chain, first_day=days_ago(101).date(), last_day=days_ago(99).date()
    )
    assert [
        rentals_out
        for _, rentals_out in collect_sorted_rows(
            daily_df.where("store_id = 1"), "stock_date", "rentals_out"
        )
    ] == [1, 2, 1]


def test_live_sql_routines_reflect_returns_of_long_open_rentals(spark, chain):
    assert collect_sorted_rows(sql_live_routines(spark.newSession(), chain)) == [
        (1, 0, 0, 1, 1, 0),
        (1, 1, 2, 0, 2, 0),
        (1, 2, 0, 1, 1, 0),
        (2, 1, 1, 0, 1, 0),
    ]


def test_detects_overlapping_rentals_and_films_rented_together(spark, export):
    rental_rows = [
        (1, 1, 1, days_ago(9), days_ago(5)),
        (2, 2, 1, days_ago(9), days_ago(7)),
        (3, 1, 2, days_ago(7), None),
        (4, 2, 2, days_ago(7), None),
    ]
    rentals = table(
        "rental_id inventory_id customer_id rental_date return_date", *rental_rows
    )
    export_dir = export(
        rental=rentals, inventory=table("inventory_id film_id", (1, 1), (2, 2))
    )
    assert collect_sorted_rows(usage.overlapping_rentals(spark, export_dir)) == [
        (1, 3, 1, days_ago(7), days_ago(5))
    ]
    assert collect_sorted_rows(usage.films_rented_together(spark, export_dir)) == [
        (1, 2, 2, 1.0)
    ]


def test_duplicate_customers_are_grouped_transitively_by_email_and_name(spark, export):
    customer_rows = [
        (1, "Lée", "a@x.example", 1),
        (2, "Orr", " A@X.example", 2),
        (3, "ORR", None, 2),
        (4, "LEE", "", 3),
    ]
    export_dir = export(
        renter=table("customer_id last_name email address_id", *customer_rows),
        rental=[{}],
    )
    assert collect_sorted_rows(people.duplicate_customer_groups(spark, export_dir)) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
    ]
    assert collect_sorted_rows(people.collation_name_groups(spark, export_dir)) == [
        ("LEE", 2, 2),
        ("ORR", 2, 2),
    ]
    assert collect_sorted_rows(
        people.customers_with_rental_count(spark, export_dir), "customer_id"
    ) == [(2,), (3,), (4,)]


def test_streak_resets_after_month_without_reward(spark, export):
    export_dir = export(
        renter=[{}],
        payment=payments(
            *((1, 1, None, 4, age_days) for age_days in (10, 70, 100) * 3)
        ),
    )
    streaks = collect_sorted_rows(
        rewards.rewards_backfill(spark, export_dir), "reward_month", "streak"
    )
    assert streaks == [
        (date(2024, 9, 1), 1),
        (date(2024, 10, 1), 2),
        (date(2024, 12, 1), 1),
    ]


def test_nearest_store_and_city_name_binary_conversion(spark, export):
    address_rows = [
        (1, "AÉ", {"x": 9.0, "y": 9.0}),
        (2, "B", {"x": 1.0, "y": 1.0}),
        (3, "C", {"x": 4.0, "y": 5.0}),
    ]
    export_dir = export(
        address=table("address_id city location", *address_rows),
        staff=table(
            "staff_id managed_store_id managed_address_id", (1, 1, 1), (2, 2, 2)
        ),
        renter=[{"address_id": 3}],
    )
    assert collect_sorted_rows(places.nearest_store(spark, export_dir)) == [
        (1, 2, 5.0, False)
    ]
    assert collect_sorted_rows(places.binary_convert_lower(spark, export_dir))[0] == (
        1,
        "41C389",
        "aã\x89",
        3,
        2,
    )


def test_detects_index_drift_in_branch_schema(spark, export):
    index_columns = [
        ("head_office", "by_a", "a"),
        ("head_office", "by_b", "b"),
        ("east", "by_a", "z"),
        ("east", "by_c", "c"),
    ]
    rows = ((*index_column, "t", "BASE TABLE", 1) for index_column in index_columns)
    catalog = table(
        "table_schema index_name column_name table_name table_type seq_in_index", *rows
    )
    export_dir = export(index_catalog=catalog)
    drift = collect_sorted_rows(
        indexes.index_drift(spark, export_dir), "index_name", "problem"
    )
    assert drift == [("by_a", "other column"), ("by_b", "missing"), ("by_c", "extra")]
    assert [
        name
        for _, name in collect_sorted_rows(indexes.index_listing(spark, export_dir))
    ] == ["by_a", "by_a", "by_b", "by_c"]
