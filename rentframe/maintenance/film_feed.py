"""Jobs that process the film change feed (CDC). Results are unaffected by row order and duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, max_by, struct

from rentframe.operators.changes import (
    apply_events,
    differs,
    to_key_events,
    get_latest_key_events,
    is_effective_change,
)
from rentframe.operators.graph import resolve_chains
from rentframe.operators.windows import (
    SplitWindow,
    next_value,
    previous_value,
    running_count,
    running_min,
    skew_sample,
)
from rentframe.plans.mirror import (
    TEXT_COLUMNS,
    get_latest_mirror_events,
    should_sync_to_mirror,
)
from rentframe.sources.database import Database
from rentframe.sources.scratch import pin_counted

PRICE_LIST_TABLE = "film_price_list"
RATE_HISTORY = "film_rate_history"


def film_text_sync(
    spark: SparkSession,
    data_dir: str,
    *,
    null_safe: bool = False,
    target: str | None = None,
) -> DataFrame:
    """Apply film inserts, updates and deletes to the ``film_text`` search table and return it.

    Updates that only change case or accents are skipped. Updates that only change a value to or from null are
    also skipped unless ``null_safe`` is set.
    """
    db = Database(spark, data_dir, target)
    return db.store(
        "film_text",
        apply_events(
            db["film_text"],
            get_latest_mirror_events(db["film_change"], null_safe),
            "film_id",
        ),
    )


def film_text_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the films whose search text is stale because ``film_text_sync`` skips some updates."""
    db = Database(spark, data_dir)
    events = to_key_events(
        db["film_change"].withColumn("copied", should_sync_to_mirror()),
        "film_id",
        TEXT_COLUMNS,
        ["copied"],
    )
    state = struct("present", *TEXT_COLUMNS)
    exported = db["film"].selectExpr(
        "film_id", "struct(true AS present, title, description) AS exported"
    )
    return (
        events.groupBy("film_id")
        .agg(
            max_by(state, "seq").alias("truth"),
            max_by(state, expr("if(copied, seq, NULL)")).alias("mirror"),
        )
        .where("truth.present AND NOT truth <=> mirror")
        .join(exported, "film_id", "left")
        .withColumn("mirror", coalesce("mirror", "exported"))
        .where("mirror.present AND truth != mirror")
        .selectExpr(
            "film_id",
            "truth.title",
            "truth.description",
            "mirror.title AS mirror_title",
            "mirror.description AS mirror_description",
        )
    )


def film_merge_changes(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Merge the change feed into the stored price list and return it. No-op updates are ignored."""
    db = Database(spark, data_dir, target)
    columns = [*TEXT_COLUMNS, "rental_rate"]
    changes = db["film_change"].where(
        is_effective_change(map(differs, ["film_id", *columns]))
    )
    events = get_latest_key_events(
        changes.withColumnRenamed("changed_at", "last_update"),
        "film_id",
        columns,
        ["last_update"],
    )
    prices = (
        db[PRICE_LIST_TABLE]
        if PRICE_LIST_TABLE in db
        else db["film"].select("film_id", *columns, "last_update")
    )
    return db.store(PRICE_LIST_TABLE, apply_events(prices, events, "film_id"))


def film_rate_history(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Store and return the versioned rental rate history (SCD Type 2) of each film id.

    ``valid_from`` is null for the rate in the export, and ``valid_to`` is null for the current rate.
    """
    db = Database(spark, data_dir, target)
    events = to_key_events(
        db["film_change"], "film_id", ["rental_rate"], ["changed_at"]
    ).drop("present")
    film_window = SplitWindow(skew_sample(events), ["film_id"], ["seq"])
    # The exported rate has a null seq, which sorts first.
    rates = events.distinct().unionByName(
        db["film"].select("film_id", "rental_rate"), allowMissingColumns=True
    )
    rate_changes = film_window.scan(rates, earlier=previous_value("rental_rate")).where(
        "NOT rental_rate <=> earlier"
    )
    has_rate = col("rental_rate").isNotNull()
    periods = film_window.scan(
        rate_changes, version=running_count(has_rate), valid_to=next_value("changed_at")
    ).where(has_rate)
    history = periods.selectExpr(
        "film_id", "int(version)", "rental_rate", "changed_at AS valid_from", "valid_to"
    )
    return db.store(RATE_HISTORY, history)


def film_key_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every exported film through its id changes to its current id or its deletion.

    Ids can be reused, so the chains link change events rather than ids: the event that assigns an id
    links to the next event that changes or deletes that id.
    """
    db = Database(spark, data_dir)
    key_changes = db["film_change"].where(
        "op = 'delete' AND old_film_id IS NOT NULL OR op = 'update' AND old_film_id != new_film_id"
    )
    key_changes = key_changes.selectExpr(
        "seq",
        "old_film_id AS film_id",
        "if(op = 'update', new_film_id, NULL) AS moved_to",
    )
    distinct_changes, change_count = pin_counted(key_changes.distinct())

    # An id change releases one id and assigns another. Scan in reverse to find each assigned id's next release.
    key_events = distinct_changes.selectExpr(
        "seq",
        "~seq AS backwards",
        "stack(2, film_id, seq, moved_to, NULL) AS (film_id, departure)",
    ).where("film_id IS NOT NULL")
    reverse_window = SplitWindow(
        skew_sample(key_events, 2 * change_count), ["film_id"], ["backwards"]
    )
    linked_events = reverse_window.scan(key_events, next=running_min("departure"))
    chains = resolve_chains(
        linked_events.where("departure IS NULL AND next IS NOT NULL").selectExpr(
            "seq AS node", "next"
        )
    )

    final_changes = (
        distinct_changes.groupBy("film_id")
        .agg(F.min("seq").alias("node"))
        .join(chains, "node", "left")
        .selectExpr(
            "film_id", "coalesce(ends, node) AS seq", "coalesce(steps, 0) AS steps"
        )
        .join(distinct_changes.select("seq", "moved_to"), "seq")
    )
    return (
        db["film"]
        .join(final_changes, "film_id", "left")
        .selectExpr(
            "film_id",
            "if(seq IS NULL, film_id, moved_to) AS final_film_id",
            "coalesce(steps, 0) + int(moved_to IS NOT NULL) AS id_changes",
            "seq IS NOT NULL AND moved_to IS NULL AS deleted",
        )
    )
