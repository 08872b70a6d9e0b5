"""Foreign key joins that enrich fact tables with columns from their parent tables.

Any foreign key can be heavily skewed, for example by the walk-in account or a best-selling film, so these joins use
``join_lookup``. With ``how="left"``, rows with no matching parent are kept, with nulls in the added columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rentframe.functions.text import full_name
from rentframe.operators.joins import join_lookup
from rentframe.sources.database import Database
from rentframe.sources.sizes import fits_broadcast


def with_inventory_id(
    payments: DataFrame, rentals: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the ``inventory_id`` of each payment's rental."""
    return join_lookup(
        payments,
        rentals.select("rental_id", "inventory_id"),
        "rental_id",
        how,
        spread_by="payment_id",
    )


def with_inventory(db: Database, rentals: DataFrame) -> DataFrame:
    """Inner join rentals to inventory to add each copy's ``film_id`` and ``store_id``."""
    return join_lookup(rentals, copies(db), "inventory_id", spread_by="rental_id")


def with_film(
    db: Database,
    rentals: DataFrame,
    *film_columns: str,
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add the ``film_id`` and ``store_id`` of each rental's copy, plus the requested ``film_columns``."""
    films = db["film"].select("film_id", *film_columns)
    if fits_broadcast(copies(db)) and fits_broadcast(films):
        # Join the two small tables separately: the planner would overestimate their size if they were joined first.
        joined = rentals.join(copies(db), "inventory_id", how).join(
            films, "film_id", how
        )
    else:
        # Join films to inventory first so that the much larger rentals table is shuffled only once.
        inventory_with_film = join_lookup(
            copies(db), films, "film_id", how, spread_by="inventory_id"
        )
        joined = join_lookup(
            rentals,
            inventory_with_film,
            "inventory_id",
            how,
            spread_by="rental_id",
            keys_like=keys_like,
        )
    return joined.select(*rentals.columns, "film_id", "store_id", *film_columns)


def with_address(
    db: Database, df: DataFrame, row_key: str, *address_columns: str, how: str = "inner"
) -> DataFrame:
    """Add the requested ``address_columns``. ``row_key`` is the column that uniquely identifies a row of ``df``."""
    return join_lookup(
        df,
        db["address"].select("address_id", *address_columns),
        "address_id",
        how,
        spread_by=row_key,
    )


def customer_contacts(db: Database, *address_columns: str) -> DataFrame:
    """Return each customer's id, ``customer_name`` and ``address_columns``, which are null if no address matches."""
    customers = with_address(
        db, db["renter"], "customer_id", *address_columns, how="left"
    )
    return customers.select(
        "customer_id", full_name().alias("customer_name"), *address_columns
    )


def copies(db: Database) -> DataFrame:
    """Return each inventory copy with its ``film_id`` and owning ``store_id``."""
    return db["inventory"].select("inventory_id", "film_id", "store_id")


def stores(db: Database) -> DataFrame:
    """Return each store with its manager and ``address_id``. The export denormalizes stores into their managers' staff rows."""
    managers = (
        db["staff"]
        .where("managed_store_id IS NOT NULL")
        .withColumn("manager", full_name())
    )
    return managers.selectExpr(
        "managed_store_id AS store_id",
        "staff_id AS manager_staff_id",
        "manager",
        "managed_address_id AS address_id",
    )


def stores_with_address(db: Database) -> DataFrame:
    """Return the ``stores`` that have a matching address, with their city, country and location."""
    return with_address(
        db, stores(db), "manager_staff_id", "city", "country", "location"
    )
