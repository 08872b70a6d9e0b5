"""The streams give the batch result however their files arrive, and wherever they are stopped."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from rentframe import Database
from rentframe.definitions import definition
from rentframe.maintenance.dml import insert_into, update_table
from rentframe.schema import PAYMENT
from rentframe.sources import database
from rentframe.sources.export import stream_export
from rentframe.streaming.film_text import film_text_stream
from rentframe.streaming.money import (
    STORE_SALES,
    stream_customer_balance,
    stream_store_sales,
    stream_unpaid_rentals,
)
from rentframe.streaming.runner import run_stream
from rentframe.streaming.shelves import stream_stock_levels
from rentframe.streaming.staging import QUARANTINE, stream_load_rows
from tests.support.awkward import EdgeCaseExport
from tests.support.compare import assert_same_rows, collect_sorted_rows, query_rows
from tests.support.exports import append_rows, line

SOURCE_TABLES_BY_STREAM = {
    film_text_stream: ["film_change"],
    stream_load_rows: ["load_row"],
    stream_store_sales: ["payment"],
    stream_stock_levels: ["rental"],
    stream_customer_balance: ["rental", "payment"],
    stream_unpaid_rentals: ["rental", "payment"],
}


@pytest.mark.parametrize("job", SOURCE_TABLES_BY_STREAM)
def test_a_stream_is_current_after_every_batch_and_survives_stops(
    cluster, export, target, stop_before_commit, monkeypatch, job
):
    tables = EdgeCaseExport(2).tables()
    folder = export(
        **{
            name: rows
            for name, rows in tables.items()
            if name not in SOURCE_TABLES_BY_STREAM[job]
        }
    )
    publish = database.publish_manifest

    def publish_and_stop(*arguments):
        publish(*arguments)
        raise RuntimeError("stopped before the checkpoint")

    def deliver_third(number):
        for name in SOURCE_TABLES_BY_STREAM[job]:
            append_rows(folder, name, tables[name][number::3])

    def run():
        assert_same_rows(
            job(cluster, folder, target=target).collect(),
            query_rows(folder, definition(job.__name__)),
        )

    deliver_third(0)
    run()

    deliver_third(1)
    stop_before_commit(run)
    run()

    deliver_third(2)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped before the checkpoint"
    ):
        patch.setattr(database, "publish_manifest", publish_and_stop)
        run()
    run()


def test_one_file_per_batch_gives_the_same_result(spark, awkward_export):
    sales = stream_store_sales(spark, awkward_export, files_per_batch=1)
    assert_same_rows(
        sales.collect(), query_rows(awkward_export, definition("stream_store_sales"))
    )


def test_lines_are_staged_with_defaults_or_quarantined_with_their_rule(
    spark, export, target
):
    stream_load_rows(
        spark,
        export(load_row=[line(1, "film", title="New"), line(2, "film", length=-1)]),
        target=target,
    )
    db = Database(spark, target)
    assert collect_sorted_rows(
        db["staged_film"], "line_no", "film_id", "title", "rental_duration"
    ) == [(1, None, "New", 3)]
    violations = [("title", "required", None), ("length", "range", "-1")]
    assert collect_sorted_rows(db[QUARANTINE], "line_no", "violations") == [
        (2, violations)
    ]


def test_a_return_frees_its_copy_whether_it_comes_early_or_late(spark, export, target):
    def event(number, returned):
        return {
            "rental_id": number,
            "inventory_id": number,
            "return_date": datetime(2024, 2, 1) if returned else None,
        }

    copies = [{"inventory_id": number} for number in (1, 2, 3)]
    folder = export(
        inventory=copies, rental=[event(1, False), event(2, True), event(3, False)]
    )
    assert collect_sorted_rows(
        stream_stock_levels(spark, folder, target=target), "copies_out"
    ) == [(2,)]
    append_rows(folder, "rental", [event(1, True), event(2, False)])
    assert collect_sorted_rows(
        stream_stock_levels(spark, folder, target=target), "copies_out"
    ) == [(1,)]


@pytest.mark.parametrize(
    "job",
    [
        stream_customer_balance,
        stream_unpaid_rentals,
        stream_stock_levels,
        film_text_stream,
    ],
)
def test_a_small_batch_writes_a_small_share_of_the_table(spark, export, target, job):
    def rows(numbers, *keys, **values):
        return [dict.fromkeys(keys, number) | values for number in numbers]

    def feeds(numbers):
        return {
            "rental": rows(numbers, "rental_id", "inventory_id", "customer_id"),
            "film_change": rows(
                numbers, "seq", "new_film_id", op="insert", new_title="New"
            ),
        }

    def rows_written():
        job(spark, folder, target=target)
        return sum(
            pq.read_metadata(file).num_rows
            for file in Path(target, "tables").rglob("*.parquet")
        )

    folder = export(
        inventory=rows(range(10_100), "inventory_id", "film_id"), **feeds(range(10_000))
    )
    at_first = rows_written()
    for name, new in feeds(range(10_000, 10_100)).items():
        append_rows(folder, name, new)
    assert 0 < rows_written() - at_first < 0.03 * at_first
    assert_same_rows(
        job(spark, folder, target=target).collect(),
        query_rows(folder, definition(job.__name__)),
    )


def test_a_running_stream_follows_inserts_and_updates(spark, export, target):
    session = spark.newSession()
    folder = export(inventory=[{}], rental=[{}], payment=[{"rental_id": 1}])

    def await_total(total):
        deadline = time.monotonic() + 120
        while True:
            db = Database(spark, folder, target)
            if STORE_SALES in db and collect_sorted_rows(
                db[STORE_SALES], "total_sales"
            ) == [(total,)]:
                return db
            assert time.monotonic() < deadline and not running.done()
            time.sleep(0.3)

    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(
            stream_store_sales, session, folder, target=target, every="1 second"
        )
        try:
            db = await_total(1)
            insert_into(
                db,
                "payment",
                db["payment"].withColumn("payment_id", lit(2)),
                checked=False,
            )
            update_table(await_total(2), "payment", {"amount": "amount * 4"})
            await_total(8)
        finally:
            while not running.done():
                for query in session.streams.active:
                    query.stop()
                time.sleep(0.2)
    assert collect_sorted_rows(running.result(), "num_payments") == [(2,)]


def test_a_running_stream_picks_up_new_files_and_other_jobs_commits(
    spark, export, target
):
    session = spark.newSession()
    folder = export(inventory=[{}], rental=[{}], payment=[{"rental_id": 1}])

    def await_batch(number):
        deadline = time.monotonic() + 120
        while (
            Database(spark, folder, target).marks.get(STORE_SALES, {}).get("batch")
            != number
        ):
            assert time.monotonic() < deadline
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(
            stream_store_sales, session, folder, target=target, every="1 second"
        )
        try:
            await_batch(0)
            Database(spark, folder, target).store("notes", spark.range(1))
            append_rows(folder, "payment", [{"payment_id": 2, "rental_id": 1}])
            await_batch(1)
            session.streams.active[0].processAllAvailable()
        finally:
            for query in session.streams.active:
                query.stop()
    assert collect_sorted_rows(running.result(), "num_payments") == [(2,)]
    assert "notes" in Database(spark, target)


def test_a_stream_starts_over_when_its_database_is_replaced(spark, export, target):
    folder = export(inventory=[{}], rental=[{}], payment=[{"rental_id": 1}])
    stream_store_sales(spark, folder, target=target)
    Database(spark, folder, target).commit(afresh=True)
    assert collect_sorted_rows(
        stream_store_sales(spark, folder, target=target), "num_payments"
    ) == [(1,)]


def test_a_running_stream_stops_when_its_database_is_replaced(
    spark, awkward_export, target
):
    db = Database(spark, awkward_export, target)
    folded = []

    def replace_during_second_batch(batch):
        folded.append(batch)
        if len(folded) == 2:
            Database(spark, awkward_export, target).commit(afresh=True)
        return []

    payments = stream_export(spark, awkward_export, PAYMENT, files_per_batch=1)
    with pytest.raises(Exception, match="RuntimeError: totals lacks earlier batches"):
        run_stream(db, "totals", payments, replace_during_second_batch)


def test_a_table_is_not_fed_again_under_a_new_checkpoint(
    spark, export, target, tmp_path
):
    stream_store_sales(spark, export(payment=[{}]), target=target)
    with pytest.raises(Exception, match="count rows twice"):
        stream_store_sales(spark, target, target=str(tmp_path / "copy"))
