"""Entity resolution rules for detecting duplicate customer accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rentframe.functions.text import collate_ci_ai
from rentframe.operators.graph import connected_components, build_edges_by_key


def find_duplicate_accounts(renters: DataFrame) -> DataFrame:
    """Map each duplicate ``customer_id`` to the lowest id in its group (``group_id``), omitting that lowest account.

    Accounts are grouped transitively when they share an email, or both a name and an address. Matching ignores
    leading and trailing spaces, case and accents. Empty emails are treated as null.
    """
    match_keys = renters.selectExpr(
        "customer_id AS node",
        """stack(2,
                 'email', 0L, nullif(trim(email), ''), '',
                 'name', address_id, trim(first_name), trim(last_name)) AS (kind, place, first, second)""",
    )
    edges = build_edges_by_key(
        match_keys.where("first IS NOT NULL"),
        ["kind", "place", collate_ci_ai("first"), collate_ci_ai("second")],
    )
    return connected_components(edges).toDF("customer_id", "group_id")
