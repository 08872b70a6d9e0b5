"""Full-text search over film titles and descriptions. Matching is case-insensitive but accent-sensitive.

A search's ``source`` is ``film`` or its mirror table ``film_text``. It uses that table's inverted index if the index
is up to date, and otherwise falls back to a full scan, so results are never stale.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    expr,
    lit,
    log10,
    sort_array,
    struct,
    when,
)

from rentframe.functions import evaluate_once
from rentframe.functions.text import words
from rentframe.operators.groups import top_n_per_group
from rentframe.operators.joins import join_lookup
from rentframe.operators.windows import SplitWindow, group_size, skew_sample
from rentframe.plans.mirror import TEXT_COLUMNS, get_latest_mirror_events
from rentframe.sources.database import Database
from rentframe.sources.scratch import pin, pin_counted
from rentframe.sources.sizes import create_literal_table

WORD_INDEX = "film_word_index"
# The mirror's index stores document frequencies separately, so updating one film doesn't rewrite other films' postings.
MIRROR_POSTINGS = "film_text_postings"
MIRROR_WORDS = "film_text_words"

_INDEX_TABLE_BY_SOURCE = {"film": WORD_INDEX, "film_text": MIRROR_POSTINGS}


def fulltext_index(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Build and store the inverted index: one row per word and film, with its term and document frequencies.

    Each file is sorted by word, so a lookup reads only the pages that contain its terms.
    """
    db = Database(spark, data_dir, target)
    postings, posting_count = pin_counted(
        _build_postings(db["film"], words(*TEXT_COLUMNS))
    )
    index = SplitWindow(
        skew_sample(postings, posting_count), ["word"], ["film_id"]
    ).scan(postings, film_count=group_size())
    db.commit(
        db.replace(WORD_INDEX, index.sortWithinPartitions("word")),
        matching={WORD_INDEX: "film"},
    )
    return db[WORD_INDEX]


def maintain_search_index(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Apply the film change feed to ``film_text`` and its inverted index in one commit, and return the index.

    Changes follow the same rules as in ``film_text_sync``. Only films whose text has changed are reindexed, so
    applying a feed is idempotent. A missing or stale index is rebuilt first.
    """
    db = Database(spark, data_dir, target)
    if not _index_is_current(db, "film_text"):
        postings = pin(_build_postings(db["film_text"], words(*TEXT_COLUMNS)))
        db.commit(
            *([] if "film_text" in db else [db.replace("film_text", db["film_text"])]),
            db.replace(MIRROR_POSTINGS, postings.sortWithinPartitions("word")),
            db.replace(
                MIRROR_WORDS,
                postings.groupBy("word").agg(count("*").alias("film_count")),
            ),
            matching={MIRROR_POSTINGS: "film_text"},
        )

    events = pin(get_latest_mirror_events(db["film_change"]))
    text = struct(*TEXT_COLUMNS)
    existing = (
        db["film_text"]
        .join(events, "film_id", "left_semi")
        .select("film_id", text.alias("old"))
    )
    incoming = events.select("film_id", when(col("present"), text).alias("new"))
    changes, change_count = pin_counted(
        incoming.join(existing, "film_id", "left").where("NOT old <=> new")
    )
    if change_count:
        old, new = (
            changes.where(f"{side} IS NOT NULL").select("film_id", f"{side}.*")
            for side in ("old", "new")
        )
        old_postings = _build_postings(old, words(*TEXT_COLUMNS))
        new_postings = pin(_build_postings(new, words(*TEXT_COLUMNS)))
        deltas = new_postings.selectExpr("word", "1L AS film_count").union(
            old_postings.selectExpr("word", "-1L")
        )
        db.commit(
            db.patch("film_text", changes.select("film_id"), new),
            db.patch(MIRROR_POSTINGS, changes.select("film_id"), new_postings),
            db.add_to(
                MIRROR_WORDS,
                ["word"],
                deltas.groupBy("word").agg(F.sum("film_count").alias("film_count")),
            ),
            matching={MIRROR_POSTINGS: "film_text"},
        )
    return join_lookup(
        db[MIRROR_POSTINGS], db[MIRROR_WORDS], "word", spread_by="film_id"
    )


def fulltext_search(
    spark: SparkSession,
    data_dir: str,
    *,
    terms: Sequence[str] = ("lantern", "Harbor", "café"),
    source: str = "film",
) -> DataFrame:
    """Return the films that contain any of the terms as a whole word, with their hit counts."""
    db = Database(spark, data_dir)
    if _index_is_current(db, source):
        hits = (
            _get_term_postings(db, source, terms)
            .groupBy("film_id")
            .agg(F.sum("hits").alias("hits"))
        )
        return db[source].select("film_id", "title").join(hits, "film_id")
    hits = evaluate_once(F.size(_matching_words(terms)).cast("bigint"))
    return db[source].select("film_id", "title", hits.alias("hits")).where("hits > 0")


def fulltext_ranked(
    spark: SparkSession,
    data_dir: str,
    *,
    searches: Sequence[str] = (
        "lantern harbor",
        "winter courier secret",
        "café violin",
    ),
    size: int = 20,
    source: str = "film",
) -> DataFrame:
    """Return the ``size`` most relevant films for each search, given as whitespace-separated terms.

    Each hit scores its term's squared IDF, where IDF is log10(total films / films containing the term), so rare
    terms carry the most weight.
    """
    db = Database(spark, data_dir)
    search_terms = sorted(
        {(text, term) for text in searches for term in text.lower().split()}
    )
    postings = pin(_get_term_postings(db, source, [term for _, term in search_terms]))
    idf = log10(lit(db[source].count()) / count("*"))
    weights = postings.groupBy("word").agg((idf * idf).alias("weight"))
    # Small enough to broadcast: at most one row per term per search.
    weights = broadcast(
        create_literal_table(
            spark, search_terms, "search_text string, word string"
        ).join(weights, "word")
    )
    scores = (
        postings.join(weights, "word")
        .groupBy("search_text", "film_id")
        .agg(expr("sum(hits * weight) AS score"))
    )
    # Round the scores so that floating-point summation order can't break ties.
    ranked = top_n_per_group(
        scores,
        ["search_text"],
        [F.round("score", 9).desc(), asc("film_id")],
        size,
        "search_rank",
    )
    return ranked.select("search_text", "search_rank", "film_id", "score")


def _index_is_current(db: Database, source: str) -> bool:
    if source not in _INDEX_TABLE_BY_SOURCE:
        raise ValueError(
            f"A search reads {' or '.join(_INDEX_TABLE_BY_SOURCE)}, not {source}."
        )
    return _INDEX_TABLE_BY_SOURCE[source] in db and db.marks.get(
        _INDEX_TABLE_BY_SOURCE[source]
    ) == db.fingerprint(source)


def _matches_any_term(word: Column, terms: Sequence[str]) -> Column:
    return word.isin(sorted({term.lower() for term in terms}))


def _matching_words(terms: Sequence[str]) -> Column:
    return F.filter(words(*TEXT_COLUMNS), lambda word: _matches_any_term(word, terms))


def _get_term_postings(db: Database, source: str, terms: Sequence[str]) -> DataFrame:
    """Return each term's frequency (``hits``) in every film that contains it."""
    if _index_is_current(db, source):
        return (
            db[_INDEX_TABLE_BY_SOURCE[source]]
            .where(_matches_any_term(col("word"), terms))
            .drop("film_count")
        )
    return _build_postings(db[source], _matching_words(terms))


def _build_postings(films: DataFrame, film_words: Column) -> DataFrame:
    """Compute term frequencies without a shuffle by run-length encoding each film's sorted word array."""
    # The start offset of each run, followed by the end offset of the array.
    run_starts_expr = "filter(sequence(0, size(sorted)), at -> NOT get(sorted, at - 1) <=> get(sorted, at))"
    run_lengths_expr = "transform(starts, (at, run) -> (get(sorted, at) AS word, bigint(get(starts, run + 1) - at) AS hits))"
    return (
        films.select("film_id", sort_array(film_words).alias("sorted"))
        .selectExpr("*", f"{run_starts_expr} AS starts")
        .selectExpr("film_id", f"inline({run_lengths_expr})")
        .where("word IS NOT NULL")
        .select("word", "film_id", "hits")
    )
