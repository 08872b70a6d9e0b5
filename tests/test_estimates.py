"""Approximate aggregates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from rentframe import Database
from rentframe.reports import estimates
from tests.support.compare import collect_sorted_rows, query_rows

RENTAL_INVENTORY_FROM_CLAUSE = "FROM rental JOIN inventory USING (inventory_id)"


@pytest.fixture(params=["large_export", "awkward_export", "empty_export"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_active_customers(spark, folder, target):
    exact_sql = f"""SELECT store_id, date_trunc('month', rental_date)::DATE AS month, count(*), count(DISTINCT customer_id)
                {RENTAL_INVENTORY_FROM_CLAUSE} GROUP BY CUBE (store_id, month) HAVING count(*) > 0"""
    expected = {
        (store_id, month): counts
        for store_id, month, *counts in query_rows(folder, exact_sql)
    }
    actual = collect_sorted_rows(
        estimates.approx_active_customers(spark, folder, target=target)
    )

    assert len(actual) == len(expected)
    for level, store_id, month, rental_count, customer_count in actual:
        grouping_keys = [
            name
            for name, value in (("store", store_id), ("month", month))
            if value is not None
        ]
        assert level == ("_".join(grouping_keys) or "all")
        assert rental_count == expected[store_id, month][0]
        assert customer_count == pytest.approx(
            expected[store_id, month][1], rel=0.05, abs=2
        )
    assert (
        collect_sorted_rows(
            estimates.merge_customer_sketches(
                Database(spark, target)[estimates.CUSTOMER_SKETCHES]
            )
        )
        == actual
    )


def test_approx_rental_time_quantiles(spark, folder):
    exact_sql = f"""SELECT rental_duration, list_sort(list(date_diff('microsecond', rental_date, return_date) // 1000000))
                {RENTAL_INVENTORY_FROM_CLAUSE} JOIN film USING (film_id) WHERE return_date >= rental_date GROUP BY 1"""
    expected = dict(query_rows(folder, exact_sql))
    actual = estimates.approx_rental_time_quantiles(spark, folder).collect()

    assert len(actual) == len(expected)
    for duration, count, *quantiles in actual:
        rental_seconds = expected[duration]
        assert count == len(rental_seconds)
        for probability, quantile in zip(estimates.QUANTILES.values(), quantiles):
            assert quantile in rental_seconds
            assert (
                bisect_left(rental_seconds, quantile)
                <= (probability + 0.002) * count + 1
            )
            assert (
                bisect_right(rental_seconds, quantile)
                >= (probability - 0.002) * count - 1
            )


def test_approx_popular_films(spark, folder):
    expected = dict(
        query_rows(
            folder,
            f"SELECT film_id, count(*) {RENTAL_INVENTORY_FROM_CLAUSE} GROUP BY 1",
        )
    )
    actual = dict(estimates.approx_popular_films(spark, folder).collect())
    total = sum(expected.values())

    assert {
        film_id for film_id, count in expected.items() if count >= 0.002 * total
    } <= actual.keys()
    for film_id, count in actual.items():
        assert expected[film_id] >= 0.001 * total
        assert abs(count - expected[film_id]) <= 0.0005 * total
