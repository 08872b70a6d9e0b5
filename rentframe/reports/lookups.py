"""Reports that look up customers by a list of ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rentframe.operators.lists import (
    POSITION,
    lookup_by_keys,
    build_key_list,
    order_by_first_occurrence,
    order_by_delimited_keys,
    mask_unless_member,
)
from rentframe.sources.database import Database
from rentframe.sources.scratch import pin

CUSTOMER_NAME_COLUMNS = ("customer_id", "first_name", "last_name")


def gather_by_keys(
    spark: SparkSession, data_dir: str, *, keys: Sequence[int] | DataFrame | None = None
) -> DataFrame:
    """Look up the customer for each key, preserving key order and duplicates.

    ``keys`` is a list of ids or a DataFrame with ``customer_id`` and ``position``. It defaults to the
    customer id of every payment, in chronological order.
    """
    db = Database(spark, data_dir)
    if keys is None:
        keys = pin(
            build_key_list(db["payment"], "customer_id", ["payment_date", "payment_id"])
        )
    return lookup_by_keys(db["renter"], "customer_id", keys).select(
        col(POSITION).alias("sortby"), *CUSTOMER_NAME_COLUMNS
    )


def order_by_field(
    spark: SparkSession, data_dir: str, *, keys: Sequence[int] | DataFrame | None = None
) -> DataFrame:
    """Return the distinct customers in ``keys``, ordered by first occurrence.

    ``keys`` is a list of ids or a DataFrame with ``customer_id`` and ``position``. It defaults to the
    customer id of every rental, in chronological order.
    """
    db = Database(spark, data_dir)
    if keys is None:
        keys = build_key_list(db["rental"], "customer_id", ["rental_date", "rental_id"])
    ordered_customers = order_by_first_occurrence(db["renter"], "customer_id", keys)
    return ordered_customers.select(
        *CUSTOMER_NAME_COLUMNS, col(POSITION).alias("first_position")
    )


def order_by_csv_list(
    spark: SparkSession, data_dir: str, *, ids: str = "3,1,2"
) -> DataFrame:
    """Return the customers in a comma-separated string of ids, in the order listed."""
    ordered_customers = order_by_delimited_keys(
        Database(spark, data_dir)["renter"], "customer_id", ids
    )
    return ordered_customers.select(
        *CUSTOMER_NAME_COLUMNS, col(POSITION).alias("orderby")
    )


def membership_guard(
    spark: SparkSession, data_dir: str, *, probe: int = 1
) -> DataFrame:
    """Return all customers, masking the last name as ``0`` unless the customer id equals ``probe``."""
    customers = Database(spark, data_dir)["renter"]
    masked_name = mask_unless_member(
        "last_name", "customer_id", probe, customers.select("customer_id"), mask="0"
    )
    return customers.select("customer_id", masked_name.alias("shown"))
