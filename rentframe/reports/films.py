"""Reports on the film catalog and actors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    lit,
    when,
)

from rentframe.functions.aggregates import group_concat
from rentframe.functions.domains import distinct_entries, members, ordinal
from rentframe.functions.text import capitalize, full_name, collate_ci_ai
from rentframe.operators.graph import compute_bfs_distances
from rentframe.operators.groups import concat_other_values
from rentframe.operators.joins import join_lookup
from rentframe.operators.ranges import RangeAxis, join_ranges
from rentframe.schema import FEATURES, RATINGS
from rentframe.sources.database import Database
from rentframe.sources.sizes import create_literal_table, localize_if_small
from rentframe.sources.views import register_live_view

MULTI_CATEGORY_FILMS = "films_with_several_categories"

# Default actor bands as (level, min_roles, max_roles).
ACTOR_LEVELS = (
    ("newcomer", 0, 19),
    ("prolific actor", 20, 29),
    ("hollywood star", 30, 99999),
)


class MultipleCategoriesError(ValueError):
    """Raised when a film has multiple categories but only one is expected."""


def film_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog with one row per film and category, including the price and a comma-separated cast list."""
    return register_live_view(
        Database(spark, data_dir),
        "film_list",
        lambda db: _build_film_catalog(db, full_name()),
    )


def nicer_film_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog for display, with each actor's first and last name capitalized."""
    actor_name = full_name(capitalize("first_name"), capitalize("last_name"))
    return register_live_view(
        Database(spark, data_dir),
        "nicer_film_list",
        lambda db: _build_film_catalog(db, actor_name),
    )


def _build_film_catalog(db: Database, actor_name: Column) -> DataFrame:
    actor_names = db["actor"].select("actor_id", actor_name.alias("name"))
    cast_lists = (
        join_lookup(db["film_actor"], actor_names, "actor_id", spread_by="film_id")
        .groupBy("film_id")
        .agg(group_concat("name", ", ").alias("actors"))
    )
    films = db["film"].join(cast_lists, "film_id", "left")
    return films.select(
        col("film_id").alias("FID"),
        "title",
        "description",
        explode_outer(distinct_entries("categories")).alias("category"),
        col("rental_rate").alias("price"),
        "length",
        "rating",
        "actors",
    )


def actor_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actor's filmography as an alphabetically sorted string, such as ``Fable: T1, T2; Noir: T3``."""
    return register_live_view(
        Database(spark, data_dir), "actor_info", _build_filmographies
    )


def _build_filmographies(db: Database) -> DataFrame:
    films = db["film"].select("film_id", "title", "categories")
    titles_by_category = (
        join_lookup(db["film_actor"], films, "film_id", spread_by="actor_id")
        .select(
            "actor_id",
            "title",
            explode(distinct_entries("categories")).alias("category"),
        )
        .groupBy("actor_id", "category")
        .agg(
            group_concat("title", ", ", order_by=[collate_ci_ai("title")]).alias(
                "titles"
            )
        )
    )
    category_entry = concat("category", lit(": "), "titles")
    filmographies = titles_by_category.groupBy("actor_id").agg(
        group_concat(
            category_entry, "; ", order_by=[collate_ci_ai("category"), "category"]
        ).alias("film_info")
    )
    actors = db["actor"].select("actor_id", "first_name", "last_name")
    return actors.join(filmographies, "actor_id", "left")


def actor_levels(
    spark: SparkSession, data_dir: str, *, bands: DataFrame | None = None
) -> DataFrame:
    """Assign each actor with at least one role to every band that contains their role count.

    ``bands`` has columns ``level``, ``min_roles`` and ``max_roles``. Gaps drop actors and overlaps duplicate them.
    """
    db = Database(spark, data_dir)
    if bands is None:
        bands = create_literal_table(
            spark, ACTOR_LEVELS, "level string, min_roles bigint, max_roles bigint"
        )
    role_counts = (
        db["film_actor"]
        .groupBy("actor_id")
        .agg(count("*").alias("cnt"))
        .join(db["actor"], "actor_id")
    )
    banded_actors = join_ranges(
        role_counts,
        bands,
        RangeAxis("cnt", "min_roles", "max_roles"),
        point_id="actor_id",
    )
    return banded_actors.select("first_name", "last_name", "level", "cnt")


def concat_others(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each film and actor, return the ids of the film's other actors as a comma-separated string."""
    return concat_other_values(
        Database(spark, data_dir)["film_actor"], "actor_id", ["film_id"], "other_ids"
    )


def costar_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's distance in the co-star graph from the actor with the most roles, or null if unreachable."""
    db = Database(spark, data_dir)
    actors = db["actor"].select("actor_id")
    role_counts = db["film_actor"].groupBy("actor_id").count().join(actors, "actor_id")
    source_actor = (
        role_counts.orderBy(desc("count"), "actor_id")
        .limit(1)
        .selectExpr("actor_id AS member")
    )
    roles = join_lookup(
        db["film_actor"], actors, "actor_id", "left_semi", spread_by="film_id"
    )
    distances = compute_bfs_distances(
        roles.selectExpr("actor_id AS member", "film_id AS group"), source_actor
    )
    return actors.join(
        distances.withColumnRenamed("member", "actor_id"), "actor_id", "left"
    )


def films_sharing_rating(
    spark: SparkSession, data_dir: str, *, pattern: str = "%PET%"
) -> DataFrame:
    """Return films that share a rating with any film whose title matches a case-insensitive ``LIKE`` pattern."""
    films = Database(spark, data_dir)["film"]
    ratings = localize_if_small(
        films.where(col("title").ilike(pattern)).select("rating").distinct()
    )
    return join_lookup(
        films, ratings, "rating", "left_semi", spread_by="film_id"
    ).select("title", "rating")


def films_of_category(
    spark: SparkSession,
    data_dir: str,
    *,
    category: str = "Action",
    strict: bool = False,
    target: str | None = None,
) -> DataFrame:
    """Return films whose only category is ``category``, ignoring case and accents.

    Films with multiple categories are ambiguous. They are quarantined in the ``films_with_several_categories``
    table, or raise ``MultipleCategoriesError`` if ``strict`` is set.
    """
    db = Database(spark, data_dir, target)
    films = db["film"].withColumn("categories", distinct_entries("categories"))
    multi_category_films = films.where("size(categories) > 1").select(
        "film_id", "title", "categories"
    )
    if strict and (film := multi_category_films.first()):
        raise MultipleCategoriesError(
            f"film {film.film_id} is in {', '.join(film.categories)}"
        )
    db.commit(db.replace(MULTI_CATEGORY_FILMS, multi_category_films))
    single_category = expr("if(size(categories) = 1, categories[0], NULL)")
    return films.where(collate_ci_ai(single_category) == category).drop("categories")


def film_copies(
    spark: SparkSession,
    data_dir: str,
    *,
    first_film: int | None = None,
    last_film: int | None = None,
) -> DataFrame:
    """Return each physical copy with its film title, optionally filtered to an inclusive range of film ids."""
    db = Database(spark, data_dir)
    copies = db["inventory"]
    if first_film is not None:
        copies = copies.where(col("film_id") >= first_film)
    if last_film is not None:
        copies = copies.where(col("film_id") <= last_film)
    titles = db["film"].select("film_id", "title")
    return join_lookup(copies, titles, "film_id", spread_by="inventory_id").select(
        "film_id", "title", "inventory_id"
    )


def rating_feature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count films for every combination of declared rating and special feature, in declaration order."""
    zero_counts = [(rating, feature, 0) for rating in RATINGS for feature in FEATURES]
    films = Database(spark, data_dir)["film"].where(col("rating").isin(*RATINGS))
    feature = explode(members("special_features", FEATURES))
    return (
        films.select("rating", feature.alias("feature"), lit(1).alias("films"))
        .union(
            create_literal_table(
                spark, zero_counts, "rating string, feature string, films int"
            )
        )
        .groupBy(
            "rating",
            ordinal("rating", RATINGS).alias("rating_ordinal"),
            "feature",
            ordinal("feature", FEATURES).alias("feature_ordinal"),
        )
        .agg(F.sum("films").alias("films"))
        .orderBy("rating_ordinal", "feature_ordinal")
    )


def category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's film count and a string of its distinct declared ratings, least restrictive first."""
    films = Database(spark, data_dir)["film"].select(
        explode(distinct_entries("categories")).alias("category"),
        when(col("rating").isin(*RATINGS), col("rating")).alias("rating"),
    )
    ratings = group_concat(
        "rating", ", ", order_by=[ordinal("rating", RATINGS)], distinct=True
    )
    rating_counts = films.groupBy("category", "rating").count()
    return rating_counts.groupBy("category").agg(
        F.sum("count").alias("films"), ratings.alias("ratings")
    )


def offset_pair(spark: SparkSession, data_dir: str, *, offset: int = 5) -> DataFrame:
    """Return each film's length and its length plus ``offset``."""
    length = col("length").cast("bigint")
    return Database(spark, data_dir)["film"].select(
        "film_id", length.alias("Res1"), (length + offset).alias("Res2")
    )
