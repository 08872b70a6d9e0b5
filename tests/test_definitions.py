"""Test that every job with a SQL definition matches its results and has no query plan antipatterns."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rentframe.definitions import definition, has_sql_definition
from rentframe.jobs import discover_jobs
from tests.support.compare import assert_same_rows, run_sql
from tests.support.plans import (
    LABEL_PROPERTY,
    find_antipatterns,
    get_physical_plan,
    written_plans,
)

JOBS = {name: job for name, job in discover_jobs().items() if has_sql_definition(name)}

# For the edge-case export, disable auto-broadcast joins to simulate large tables and use a time zone with DST.
SPARK_CONF_BY_EXPORT = {
    "sample_export": {},
    "awkward_export": {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "America/New_York",
    },
    "empty_export": {},
}


@pytest.fixture(scope="module")
def runs(request, spark):
    """Submit the selected cases up front and run them concurrently, since small jobs spend most of their time waiting."""

    def run_job(name, export_dir, spark_conf):
        session = spark.newSession()
        for key, value in spark_conf.items():
            session.conf.set(key, value)
        session.conf.set(LABEL_PROPERTY, label := f"{name} {export_dir}")
        result_df = JOBS[name](session, export_dir)
        return (
            result_df.dtypes,
            result_df.collect(),
            "\n".join([*plans.pop(label, []), get_physical_plan(result_df)]),
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    with written_plans() as plans:
        yield {
            (case["name"], case["data"]): pool.submit(
                run_job,
                case["name"],
                request.getfixturevalue(case["data"]),
                SPARK_CONF_BY_EXPORT[case["data"]],
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", SPARK_CONF_BY_EXPORT)
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_definition(request, runs, name, data):
    columns, rows, plan = runs[name, data].result()
    expected_columns, expected_rows = run_sql(
        request.getfixturevalue(data), definition(name)
    )
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
    assert rows or data == "empty_export"
    assert find_antipatterns(plan) == []
