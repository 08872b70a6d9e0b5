"""Test report parameters, row ordering, predicate pushdown and column pruning."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from rentframe import Database
from rentframe.reports import (
    accounts,
    films,
    indexes,
    lookups,
    people,
    places,
    revenue,
    rewards,
    stock,
)
from rentframe.sources.sizes import create_literal_table
from tests.support.compare import collect_sorted_rows
from tests.support.plans import (
    get_physical_plan,
    get_pushed_filters,
    get_scanned_columns,
)


@pytest.mark.parametrize(
    ("job", "key"),
    [
        (revenue.payment_stats, lambda row: -row.tot_amt),
        (revenue.sales_by_film_category, lambda row: -row.total_sales),
        (
            films.rating_feature_counts,
            lambda row: (row.rating_ordinal, row.feature_ordinal),
        ),
        (indexes.index_counts, lambda row: row[:2]),
        (indexes.index_ddl_fragments, lambda row: row[:4]),
        (lookups.gather_by_keys, lambda row: row.sortby),
        (lookups.order_by_field, lambda row: row.first_position),
        (lookups.order_by_csv_list, lambda row: row.orderby),
    ],
)
def test_sorted_reports_return_rows_in_order(spark, sample_export, job, key):
    sort_keys = [key(row) for row in job(spark, sample_export).collect()]
    assert len(sort_keys) > 1
    assert sort_keys == sorted(sort_keys)


def test_stores_are_sorted_by_location_ignoring_case_and_accents(spark, export):
    locations = dict(
        enumerate([("Bel", "Zed"), ("Dun", "Île"), ("cor", "ile"), ("Ash", "Jut")])
    )
    data_dir = export(
        address=[
            {"address_id": key, "city": city, "country": country}
            for key, (city, country) in locations.items()
        ],
        staff=[
            {"staff_id": key, "managed_store_id": key, "managed_address_id": key}
            for key in locations
        ],
        inventory=[{"inventory_id": key, "store_id": key} for key in locations],
        rental=[{"rental_id": key, "inventory_id": key} for key in locations],
        payment=[{"payment_id": key, "rental_id": key} for key in locations],
    )
    stores = [row.store for row in revenue.sales_by_store(spark, data_dir).collect()]
    assert stores == ["cor,ile", "Dun,Île", "Ash,Jut", "Bel,Zed"]


def test_balance_charges_full_late_fee_for_return_after_cutoff_and_none_for_open_rental(
    spark, export
):
    data_dir = export(
        film=[{"rental_rate": Decimal("2.99")}],
        inventory=[{}],
        rental=[
            {
                "rental_id": 1,
                "rental_date": datetime(2024, 5, 1, 23),
                "return_date": datetime(2024, 5, 6, 1),
            },
            {"rental_id": 2, "rental_date": datetime(2024, 5, 3)},
            {"rental_id": 3, "rental_date": datetime(2024, 5, 3, 0, 1)},
        ],
        payment=[{"amount": Decimal("2.99")}],
    )
    balances_df = accounts.get_customer_balance(
        spark, data_dir, effective=datetime(2024, 5, 3), customer_ids=[1, 404, 1]
    )
    assert collect_sorted_rows(balances_df, "customer_id", "late_fees", "balance") == [
        (1, 2, Decimal("4.99")),
        (404, 0, 0),
    ]


@pytest.fixture
def shelf(export):
    """Export copy 1 in stock, copy 2 rented to customer 7, and copy 3 (film 2's only copy) with two open rentals."""
    return export(
        inventory=[
            {"inventory_id": 1},
            {"inventory_id": 2},
            {"inventory_id": 3, "film_id": 2},
        ],
        rental=[
            {"rental_id": key, "customer_id": key, "inventory_id": inventory_id}
            for key, inventory_id in ((7, 2), (8, 3), (9, 3))
        ],
    )


def test_stock_lookups_by_inventory_id(spark, shelf):
    assert collect_sorted_rows(
        stock.inventory_in_stock(spark, shelf, inventory_ids=[2, 404])
    ) == [(2, False), (404, True)]
    assert collect_sorted_rows(
        stock.inventory_held_by_customer(spark, shelf, inventory_ids=[2], strict=True)
    ) == [(2, 7, "held")]
    with pytest.raises(stock.MultipleHoldersError, match="copy 3"):
        stock.inventory_held_by_customer(spark, shelf, strict=True)


def test_stock_lookups_by_film_and_store(spark, shelf):
    assert collect_sorted_rows(
        stock.film_in_stock(spark, shelf, film_id=1, store_id=1)
    ) == [(1, 1, 1, 1)]
    assert collect_sorted_rows(stock.film_not_in_stock(spark, shelf, film_id=2)) == [
        (3, 2, 1, 1)
    ]
    assert stock.count_copies(Database(spark, shelf), 2, 1) == 0
    assert stock.count_copies(Database(spark, shelf), 1, 404, in_stock=False) == 0


def test_rewards_require_exceeding_both_minimums(spark, export):
    last_month = datetime.combine(
        date.today().replace(day=1) - timedelta(10), datetime.min.time()
    )
    customer_amounts = [
        (1, 4),
        (1, 4),
        (1, 4),
        (2, 50),
        (2, 50),
        (3, 4),
        (3, 3),
        (3, 3),
        (404, 5),
        (404, 5),
        (404, 5),
    ]
    payments = [
        {
            "payment_id": payment_id,
            "customer_id": customer_id,
            "amount": Decimal(amount),
            "payment_date": last_month,
        }
        for payment_id, (customer_id, amount) in enumerate(customer_amounts)
    ]
    db = Database(
        spark,
        export(
            renter=[{"customer_id": customer_id} for customer_id in (1, 2, 3)],
            payment=payments,
        ),
    )

    customers_df, qualifying_count = rewards.find_rewardees(db, 2, Decimal(10))
    assert (collect_sorted_rows(customers_df, "customer_id"), qualifying_count) == (
        [(1,)],
        2,
    )
    assert rewards.find_rewardees(db, 9, Decimal(10)).qualifying == 0


@pytest.mark.parametrize("minimum", ["min_purchases", "min_amount"])
def test_rewards_report_rejects_zero_minimum(spark, empty_export, minimum):
    with pytest.raises(ValueError, match=minimum):
        rewards.rewards_report(spark, empty_export, **{minimum: 0})


def test_multi_category_film_is_quarantined_or_raises_in_strict_mode(
    spark, export, target
):
    data_dir = export(
        film=[
            {"film_id": 1, "categories": ["ACTION"]},
            {"film_id": 2, "categories": ["Action", "Noir"]},
        ]
    )
    assert collect_sorted_rows(
        films.films_of_category(spark, data_dir, target=target), "film_id"
    ) == [(1,)]
    assert collect_sorted_rows(
        Database(spark, target)[films.MULTI_CATEGORY_FILMS], "film_id"
    ) == [(2,)]
    with pytest.raises(films.MultipleCategoriesError, match="film 2"):
        films.films_of_category(spark, data_dir, strict=True)


def test_film_id_range_is_inclusive(spark, awkward_export):
    copies_df = films.film_copies(spark, awkward_export, first_film=1, last_film=1)
    assert set(collect_sorted_rows(copies_df, "film_id")) == {(1,)}
    assert get_pushed_filters(copies_df).count("LessThanOrEqual(film_id,1)") == 2


def test_reports_accept_bands_and_boxes_as_dataframes(spark, export):
    data_dir = export(
        actor=[{}], film_actor=[{}], address=[{"location": {"x": 1.0, "y": 2.0}}]
    )
    bands_df = create_literal_table(
        spark,
        [("a", 0, 1), ("b", 1, 1), ("c", 2, 9)],
        "level string, min_roles int, max_roles int",
    )
    assert collect_sorted_rows(
        films.actor_levels(spark, data_dir, bands=bands_df), "level"
    ) == [("a",), ("b",)]

    box_schema = "zone string, min_x int, max_x int, min_y int, max_y int"
    boxes_df = create_literal_table(
        spark, [("edge", 1, 9, 0, 2), ("beside", 2, 9, 0, 2)], box_schema
    )
    assert collect_sorted_rows(
        places.spatial_box_search(spark, data_dir, boxes=boxes_df)
    ) == [("edge", 1)]


def test_above_cohort_max_is_empty_when_cohort_has_no_rentals(spark, awkward_export):
    assert people.above_cohort_max(
        spark, awkward_export, countries=["Nowhere"]
    ).isEmpty()


def test_membership_guard_masks_all_names_for_unknown_id(spark, awkward_export):
    assert set(
        collect_sorted_rows(
            lookups.membership_guard(spark, awkward_export, probe=404), "shown"
        )
    ) == {("0",)}


def test_catalog_reports_filter_by_schema_and_table(spark, export):
    index = {"table_name": "t", "table_type": "BASE TABLE", "index_name": "i"}
    data_dir = export(
        index_catalog=[
            index
            | {"table_schema": schema, "seq_in_index": position, "column_name": column}
            for schema in ("east", "west")
            for position, column in ((2, "b"), (1, "a"))
        ]
    )
    assert collect_sorted_rows(
        indexes.index_counts(spark, data_dir, schema="east")
    ) == [("east", "t", 2)]
    fragments = indexes.index_ddl_fragments(
        spark, data_dir, schema="west", table="t"
    ).collect()
    assert (
        "".join(row.index_creation_statement for row in fragments)
        == "ALTER TABLE t ADD INDEX i (a, b);"
    )


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (
            accounts.get_customer_balance,
            "LessThanOrEqual(payment_date,2024-07-01T00:00)",
        ),
        (
            accounts.get_customer_balance,
            "LessThanOrEqual(rental_date,2024-07-01T00:00)",
        ),
        (revenue.recent_sales_having, "GreaterThan(o_orderdate,2001-06-03T00:00)"),
        (stock.inventory_in_stock, "IsNull(return_date)"),
        (lookups.order_by_csv_list, "In(customer_id, [1,2,3])"),
    ],
)
def test_filters_are_pushed_down(cluster, sample_export, job, pushed):
    assert pushed in get_pushed_filters(job(cluster, sample_export))


def test_revenue_report_prunes_unused_columns(cluster, sample_export):
    scanned_columns = get_scanned_columns(
        revenue.sales_by_film_category(cluster, sample_export)
    )
    assert scanned_columns == {
        "payment_id",
        "rental_id",
        "amount",
        "inventory_id",
        "film_id",
        "categories",
    }


def test_top_films_applies_group_limit_before_shuffle(cluster, sample_export):
    assert "row_number(), 10, Partial" in get_physical_plan(
        revenue.top_films_by_category(cluster, sample_export)
    )
