"""The film change data capture (CDC) jobs match a sequential Python reference implementation."""

import unicodedata

import pytest

from rentframe.maintenance import film_feed
from tests.support.compare import assert_same_rows
from tests.support.exports import read_table

TEXT_COLUMNS = ("film_id", "title", "description")
TEXT_AND_RATE_COLUMNS = (*TEXT_COLUMNS, "rental_rate")


@pytest.fixture(params=["awkward_export", "sample_export"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def films(folder):
    return read_table(folder, "film").to_pylist()


@pytest.fixture
def changes(folder):
    """Return the change events, deduplicated and sorted by sequence number."""
    by_seq = {
        change["seq"]: change
        for change in read_table(folder, "film_change").to_pylist()
    }
    return [by_seq[seq] for seq in sorted(by_seq)]


def get_row_image(change, prefix, columns):
    return tuple(change[f"{prefix}_{column}"] for column in columns)


def apply(table, change, new_row):
    if change["op"] in ("update", "delete"):
        table.pop(change["old_film_id"], None)
    if change["op"] in ("update", "insert") and change["new_film_id"] is not None:
        table[change["new_film_id"]] = new_row


def fold_case_and_accents(value):
    return [
        char
        for char in unicodedata.normalize("NFD", str(value).lower())
        if not unicodedata.combining(char)
    ]


def test_film_text_sync_matches_reference(spark, folder, films, changes):
    expected = {
        film["film_id"]: tuple(film[column] for column in TEXT_COLUMNS)
        for film in films
    }
    for change in changes:
        value_pairs = zip(
            get_row_image(change, "old", TEXT_COLUMNS),
            get_row_image(change, "new", TEXT_COLUMNS),
        )
        text_changed = any(
            None not in (old, new)
            and fold_case_and_accents(old) != fold_case_and_accents(new)
            for old, new in value_pairs
        )
        if text_changed or change["op"] != "update":
            apply(expected, change, get_row_image(change, "new", TEXT_COLUMNS))
    assert_same_rows(
        film_feed.film_text_sync(spark, folder).collect(), expected.values()
    )


def test_film_merge_changes_matches_reference(spark, folder, films, changes):
    expected = {
        film["film_id"]: tuple(
            film[column] for column in (*TEXT_AND_RATE_COLUMNS, "last_update")
        )
        for film in films
    }
    for change in changes:
        if change["op"] != "update" or get_row_image(
            change, "old", TEXT_AND_RATE_COLUMNS
        ) != get_row_image(change, "new", TEXT_AND_RATE_COLUMNS):
            apply(
                expected,
                change,
                (
                    *get_row_image(change, "new", TEXT_AND_RATE_COLUMNS),
                    change["changed_at"],
                ),
            )
    assert_same_rows(
        film_feed.film_merge_changes(spark, folder).collect(), expected.values()
    )


def test_film_rate_history_matches_reference(spark, folder, films, changes):
    rates = {film["film_id"]: film["rental_rate"] for film in films}
    periods = {film_id: [[rate, None, None]] for film_id, rate in rates.items()}
    for change in changes:
        old_rates = {
            film_id: rates.get(film_id)
            for film_id in (change["old_film_id"], change["new_film_id"])
        }
        apply(rates, change, change["new_rental_rate"])
        for film_id, old_rate in old_rates.items():
            if old_rate not in (None, rates.get(film_id)):
                periods[film_id][-1][2] = change["changed_at"]
            if rates.get(film_id) not in (None, old_rate):
                periods.setdefault(film_id, []).append(
                    [rates[film_id], change["changed_at"], None]
                )
    expected = [
        (film_id, version, *period)
        for film_id, history in periods.items()
        for version, period in enumerate(history, 1)
    ]
    assert_same_rows(film_feed.film_rate_history(spark, folder).collect(), expected)
