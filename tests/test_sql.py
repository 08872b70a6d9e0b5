"""Test Spark SQL access to tables, views and routines, and the command-line interface."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from rentframe import Database, cli
from rentframe.definitions import definition
from rentframe.maintenance.dimensions import build_lookup_tables
from rentframe.maintenance.dml import update_table
from rentframe.routines.calls import (
    parameterized_query,
    sql_scalar_routines,
    sql_table_routines,
)
from rentframe.routines.registration import VIEWS, register_database
from rentframe.sources.views import refresh_views
from tests.support.compare import assert_same_rows, collect_sorted_rows, query_rows
from tests.support.exports import append_rows


@pytest.fixture(scope="module")
def registered(spark, awkward_export):
    session = spark.newSession()
    register_database(session, awkward_export)
    return session


@pytest.fixture(scope="module")
def with_lookups(spark, awkward_export, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("normalized"))
    build_lookup_tables(spark, awkward_export, target=target)
    return target


@pytest.mark.parametrize("name", [view.__name__ for view in VIEWS])
def test_views_are_available_by_name(registered, awkward_export, name):
    assert_same_rows(
        registered.table(name).collect(), query_rows(awkward_export, definition(name))
    )


def test_balance_routine_accepts_per_row_timestamp(registered, awkward_export):
    result_df = registered.sql(
        "SELECT payment_id, get_customer_balance(customer_id, payment_date) FROM payment"
    )
    reference_query = f"""
        SELECT payment_id,
               (SELECT coalesce(sum(rental_rate + late_days), 0) FROM ({definition("charged_rentals")})
                WHERE customer_id = own.customer_id AND rental_date <= own.payment_date)
               - sum(amount) OVER (PARTITION BY customer_id ORDER BY payment_date)
        FROM payment own"""
    assert_same_rows(result_df.collect(), query_rows(awkward_export, reference_query))


def test_routines_handle_unknown_ids(registered):
    result_df = registered.sql(
        """SELECT inventory_in_stock(404), inventory_held_by_customer(404),
                  get_customer_balance(404, TIMESTAMP_NTZ '2025-01-01'), (SELECT count(*) FROM film_in_stock(404, 1))"""
    )
    assert collect_sorted_rows(result_df) == [(True, None, 0, 0)]


def test_count_routines_return_zero_when_no_rows_match(registered):
    query = """SELECT film_in_stock_count(404, 1), film_not_in_stock_count(404, 1),
                       rewards_report_count(1, 1, DATE '1999-01-01')"""
    assert collect_sorted_rows(registered.sql(query)) == [(0, 0, 0)]


def test_rewards_count_includes_unknown_customers(registered, awkward_export):
    result_df = registered.sql("SELECT rewards_report_count(2, 10, DATE '2024-08-15')")
    assert_same_rows(
        result_df.collect(), query_rows(awkward_export, definition("rewards_count"))
    )


def test_views_and_routines_reflect_new_commits(spark, export, target):
    def run_query():
        query = """SELECT inventory_in_stock(1), get_customer_balance(1, TIMESTAMP_NTZ '2025-01-01'),
                          film_in_stock_count(1, 1), (SELECT sum(total_sales) FROM sales_by_film_category)"""
        return collect_sorted_rows(reader_session.sql(query))

    data_dir = export(
        film=[{"categories": ["Noir"]}],
        inventory=[{}],
        rental=[{}],
        payment=[{"rental_id": 1}],
    )
    db = Database(spark, data_dir, target)
    reader_session = spark.newSession()
    db.commit()
    register_database(reader_session, target)
    assert run_query() == [(False, Decimal("3.99"), 0, 1)]

    update_table(db, "rental", {"return_date": "rental_date + INTERVAL 5 DAYS"})
    assert run_query() == [(True, Decimal("5.99"), 1, 1)]

    append_rows(data_dir, "payment", [{"payment_id": 2, "rental_id": 1}])
    refresh_views(reader_session)
    assert run_query() == [(True, Decimal("4.99"), 1, 2)]


def test_offset_pair_routine(registered):
    assert collect_sorted_rows(
        registered.sql("SELECT Res1, Res2 FROM offset_pair(100)")
    ) == [(100, 105)]


@pytest.mark.parametrize("data", ["awkward_export", "empty_export"])
def test_rewards_routine_rejects_zero_minimum(request, spark, data):
    with pytest.raises(
        PySparkException, match=r"^\[USER_RAISED_EXCEPTION\] A minimum cannot be zero"
    ):
        sql_table_routines(
            spark.newSession(), request.getfixturevalue(data), min_purchases=0
        ).collect()


@pytest.mark.parametrize("job", [sql_scalar_routines, sql_table_routines])
def test_reregistering_routines_replaces_existing_definitions(
    spark, awkward_export, empty_export, job
):
    session = spark.newSession()
    job(session, awkward_export)
    assert job(session, empty_export).isEmpty()


def test_bound_parameters_prevent_sql_injection(spark, awkward_export):
    # The SQL injection payload is synthetic test data.
    session = spark.newSession()
    payload = "renter WHERE '' = ''"
    assert collect_sorted_rows(
        parameterized_query(
            session, awkward_export, text="SELECT :x", values={"x": payload}
        )
    ) == [(payload,)]
    with pytest.raises(PySparkException, match="PARSE_SYNTAX_ERROR"):
        parameterized_query(session, awkward_export, values={"table": payload})


@pytest.mark.parametrize(
    ("normalized", "folded"),
    [
        (
            """SELECT customer_id, city, country FROM customer JOIN address USING (address_id)
               JOIN city USING (city_id) LEFT JOIN country USING (country_id)""",
            "SELECT customer_id, city, country FROM renter JOIN address USING (address_id) WHERE city IS NOT NULL",
        ),
        (
            "SELECT film_id, name FROM film_category JOIN category USING (category_id)",
            definition("film_categories"),
        ),
        (
            """SELECT film_id, spoken.name, original.name FROM film LEFT JOIN language spoken USING (language_id)
               LEFT JOIN language original ON original.language_id = original_language_id""",
            "SELECT film_id, language_name, original_language_name FROM film",
        ),
        (
            "SELECT store.store_id, last_name FROM store, staff WHERE manager_staff_id = staff_id",
            "SELECT managed_store_id, last_name FROM staff WHERE managed_store_id IS NOT NULL",
        ),
    ],
    ids=["places", "categories", "languages", "stores"],
)
def test_joined_normalized_tables_match_denormalized_export(
    cluster, awkward_export, with_lookups, normalized, folded
):
    result_df = parameterized_query(
        cluster, with_lookups, text=normalized, normalized=True
    )
    assert_same_rows(result_df.collect(), query_rows(awkward_export, folded))


def test_cli_converts_options_to_parameter_types():
    def parse_options(*args):
        parsed = vars(cli.build_parser().parse_args(args))
        return {
            name: parsed[name]
            for name in parsed.keys() - {"job", "data_dir", "output", "show"}
        }

    assert parse_options("rewards_report", "x", "--min-amount", "0.10") == {
        "min_amount": Decimal("0.10")
    }
    assert parse_options("rewards_report", "x", "--as-of", "none") == {"as_of": None}
    assert parse_options("rental_fact_table", "x", "--months", "2024-02-01") == {
        "months": [date(2024, 2, 1)]
    }
    assert parse_options("update_film_rates", "x", "--assignments", "length=a=b") == {
        "assignments": {"length": "a=b"}
    }
    assert parse_options("film_text_sync", "x", "--null-safe") == {"null_safe": True}


def test_cli_reports_validation_error(spark, empty_export):
    with pytest.raises(SystemExit, match="rewards_report: min_amount can't be zero"):
        cli.main(["rewards_report", empty_export, "--min-amount", "0"])


def test_cli_defaults_to_current_date(spark, export, tmp_path):
    last_month = datetime.now(UTC).replace(day=1, tzinfo=None) - timedelta(days=5)
    data_dir = export(
        payment=[
            {"payment_id": n, "payment_date": last_month, "amount": Decimal(9)}
            for n in range(3)
        ]
    )
    cli.main(["rewards_count", data_dir, "--output", str(tmp_path / "out")])
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [(1,)]


def test_cli_runs_job_and_writes_result(spark, awkward_export, tmp_path):
    query = "SELECT inventory_in_stock(int(:copy)) AS free"
    args = [
        "--text",
        query,
        "--values",
        "copy=404",
        "--routines",
        "--output",
        str(tmp_path / "out"),
    ]
    cli.main(["parameterized_query", awkward_export, *args])
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [(True,)]
