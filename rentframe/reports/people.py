"""Reports on customers and staff."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from rentframe.functions.dates import month_index, month_start
from rentframe.functions.text import full_name, collate_ci_ai
from rentframe.operators.groups import with_child_count
from rentframe.operators.windows import SplitWindow, group_size, skew_sample
from rentframe.plans.duplicates import find_duplicate_accounts
from rentframe.plans.links import with_address
from rentframe.sources.database import Database
from rentframe.sources.views import register_live_view


def customer_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer directory with name, full address, phone, active status and home store."""
    db = Database(spark, data_dir)
    notes = when(col("active"), "active").otherwise("").alias("notes")
    return register_live_view(
        db,
        "customer_list",
        lambda db: _build_directory(db, "renter", "customer_id", notes),
    )


def staff_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staff directory with name, full address, phone and store, including former employees."""
    return register_live_view(
        Database(spark, data_dir),
        "staff_list",
        lambda db: _build_directory(db, "staff", "staff_id"),
    )


def _build_directory(
    db: Database, table: str, key: str, *extra_columns: Column
) -> DataFrame:
    """Build a directory of the people in ``table`` whose address has a non-null city and country."""
    people = with_address(
        db, db[table], key, "address", "postal_code", "phone", "city", "country"
    )
    return people.where("city IS NOT NULL AND country IS NOT NULL").select(
        col(key).alias("ID"),
        full_name().alias("name"),
        "address",
        col("postal_code").alias("zip code"),
        "phone",
        "city",
        "country",
        *extra_columns,
        col("store_id").alias("SID"),
    )


def actor_names_not_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    first_pattern: str = "J%",
    last_pattern: str = "D%",
) -> DataFrame:
    """Return distinct actor names that match both ``LIKE`` patterns, excluding the names of matching customers.

    Names are deduplicated ignoring case and accents, keeping the spelling that sorts first by code point.
    """
    db = Database(spark, data_dir)
    name_filter = col("first_name").ilike(first_pattern) & col("last_name").ilike(
        last_pattern
    )
    name_key = [
        collate_ci_ai("first_name").alias("first"),
        collate_ci_ai("last_name").alias("last"),
    ]
    actors = (
        db["actor"]
        .where(name_filter)
        .groupBy(*name_key)
        .agg(F.min(struct("first_name", "last_name")).alias("shown"))
    )
    customers = (
        db["renter"]
        .where(name_filter)
        .select("first_name", "last_name")
        .distinct()
        .select(*name_key)
    )
    return actors.join(customers, ["first", "last"], "left_anti").select("shown.*")


def above_cohort_max(
    spark: SparkSession,
    data_dir: str,
    *,
    countries: Sequence[str] = ("United States", "Canada", "Mexico"),
) -> DataFrame:
    """Return customers whose rental count exceeds the maximum among customers in ``countries``."""
    db = Database(spark, data_dir)
    # The join below implies this filter. Applying it to both uses of the counts lets them share one scan and shuffle.
    rentals = db["rental"].where("customer_id IS NOT NULL")
    rental_counts = rentals.groupBy("customer_id").agg(count("*").alias("rental_count"))
    cohort = with_address(db, db["renter"], "customer_id", "country").where(
        collate_ci_ai("country").isin(list(countries))
    )
    cohort_max = rental_counts.join(cohort, "customer_id", "left_semi").agg(
        F.max("rental_count")
    )
    return rental_counts.where(col("rental_count") > cohort_max.scalar())


def customers_with_rental_count(
    spark: SparkSession, data_dir: str, *, counts: Sequence[int] = (0, 20)
) -> DataFrame:
    """Return customers whose rental count is in ``counts``. A count of 0 matches customers with no rentals."""
    db = Database(spark, data_dir)
    customers = with_child_count(
        db["renter"], db["rental"], ["customer_id"], "rental_count"
    )
    return customers.where(col("rental_count").isin(list(counts)))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by first rental month."""
    activity = Database(spark, data_dir)["rental"].select(
        "customer_id", month_start("rental_date").alias("month")
    )
    # Both windows see at most one row per month for each customer or cohort, so their partitions stay small.
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_size = F.max("customers").over(Window.partitionBy("first_month"))
    return (
        activity.distinct()
        .withColumn("first_month", first_month)
        .groupBy(
            "first_month",
            (month_index("month") - month_index("first_month")).alias("months_since"),
        )
        .agg(count("*").alias("customers"))
        .withColumn("retained_share", col("customers") / cohort_size)
    )


def collation_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers and distinct spellings per last name, ignoring case and accents when grouping."""
    spellings = Database(spark, data_dir)["renter"].groupBy("last_name").count()
    return (
        spellings.groupBy(collate_ci_ai("last_name").alias("surname"))
        .agg(
            F.min("last_name").alias("last_name"),
            F.sum("count").alias("customers"),
            count("*").alias("spellings"),
        )
        .drop("surname")
    )


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate accounts that are transitively linked by email, or by name and address.

    Comparisons ignore leading and trailing spaces, case and accents. The group id is its lowest customer id.
    """
    customers = Database(spark, data_dir)["renter"]
    groups = find_duplicate_accounts(customers)
    accounts = customers.join(groups, "customer_id", "left").selectExpr(
        "customer_id", "coalesce(group_id, customer_id) AS group_id"
    )
    return SplitWindow(skew_sample(groups), ["group_id"], ["customer_id"]).scan(
        accounts, group_size=group_size()
    )
