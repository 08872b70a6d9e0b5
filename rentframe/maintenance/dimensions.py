"""Lookup tables that the export denormalises into ``address`` and ``film``: country, city, language and category.

The library's own jobs read the denormalised columns and do not depend on this module. It exists for SQL queries
and tools that expect the normalised schema, in which these tables are joined by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, struct

from rentframe.functions.domains import distinct_entries
from rentframe.operators.joins import join_lookup
from rentframe.operators.windows import SplitWindow, running_count, skew_sample
from rentframe.plans.links import stores
from rentframe.sources.database import Database
from rentframe.sources.scratch import pin_counted

LOOKUP_ENTRIES_TABLE = "lookup_entries"


def build_lookup_tables(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Store and return every country, city, language and category with its surrogate key and reference count.

    Cities with the same name in different countries are distinct. Ids are never changed or reused:
    later runs assign ids only to new names and retain names that are no longer referenced.
    """
    db = Database(spark, data_dir, target)
    db.declare(
        LOOKUP_ENTRIES_TABLE,
        "lookup string, entry_id bigint, name string, country string, uses bigint",
    )
    entries, entry_count = pin_counted(
        _extract_lookup_references(db)
        .unionByName(db[LOOKUP_ENTRIES_TABLE].drop("uses"), allowMissingColumns=True)
        .groupBy("lookup", "name", "country")
        .agg(
            F.max("entry_id").alias("stored_id"),
            count_if(col("entry_id").isNull()).alias("uses"),
        )
        .withColumn("is_new", col("stored_id").isNull())
    )
    # Stored ids are contiguous and sort first, so the running count reproduces them.
    id_window = SplitWindow(
        skew_sample(entries, entry_count),
        ["lookup"],
        ["is_new", "stored_id", "name", "country"],
    )
    numbered = id_window.scan(entries, entry_id=running_count())
    return db.store(
        LOOKUP_ENTRIES_TABLE, numbered.select(*db[LOOKUP_ENTRIES_TABLE].columns)
    )


def _extract_lookup_references(db: Database) -> DataFrame:
    """Return one row per reference to a lookup value from an address or a film."""
    aliases = "(lookup, name, country)"
    locations = db["address"].selectExpr(
        f"stack(2, 'city', city, country, 'country', country, NULL) AS {aliases}"
    )
    languages = db["film"].selectExpr(
        "'language'", "explode(array(language_name, original_language_name))", "NULL"
    )
    categories = db["film"].select(
        lit("category"), explode(distinct_entries("categories")), lit(None)
    )
    return locations.union(languages).union(categories).where("name IS NOT NULL")


def normalized_tables(db: Database) -> dict[str, DataFrame]:
    """Return the normalised tables that differ from the export, keyed by table name.

    They are views over the current rows and use the ids last stored by ``build_lookup_tables``.
    """

    def get_lookup(lookup_type: str, *columns: str) -> DataFrame:
        entries = db[LOOKUP_ENTRIES_TABLE].where(col("lookup") == lookup_type)
        return entries.selectExpr(f"entry_id AS {lookup_type}_id", *columns)

    countries = get_lookup("country", "name AS country")
    # Struct equality is null-safe per field, so this join key also matches cities with a null country.
    cities = get_lookup(
        "city", "name AS city", "country", "struct(name AS city, country) AS place"
    )
    addresses = (
        db["address"]
        .withColumn("place", struct("city", "country"))
        .drop("city", "country")
    )
    addresses = join_lookup(
        addresses,
        cities.select("place", "city_id"),
        "place",
        "left",
        spread_by="address_id",
    )
    film_categories = db["film"].select(
        "film_id", explode(distinct_entries("categories")).alias("name")
    )
    films = db["film"].drop("categories")
    for role in ("language", "original_language"):
        languages = get_lookup("language", "name").toDF(f"{role}_id", f"{role}_name")
        films = join_lookup(
            films,
            languages,
            f"{role}_name",
            "left",
            spread_by="film_id",
            keys_like=db["film"],
        )

    return {
        "country": countries,
        "city": join_lookup(
            cities, countries, "country", "left", spread_by="city_id"
        ).drop("country", "place"),
        "address": addresses.drop("place"),
        "language": get_lookup("language", "name"),
        "category": get_lookup("category", "name"),
        "film": films.drop("language_name", "original_language_name"),
        "film_category": join_lookup(
            film_categories, get_lookup("category", "name"), "name", spread_by="film_id"
        ).drop("name"),
        "customer": db["renter"],
        "staff": db["staff"].drop("managed_store_id", "managed_address_id"),
        "store": stores(db).drop("manager"),
    }
