"""Pseudonymize PII with realistic surrogate values, using only built-in Spark functions.

The mapping is one-to-one across the corpus: all mentions of an entity share a surrogate that no other entity uses.
Surrogates never match a real value in the corpus, except for given names, which are permuted within their name lists.
Email addresses reuse the surrogates of the names they contain, unless one was regenerated after a collision.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    row_number,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from rentframe.llm.corpus import wrap_with_row_key
from rentframe.llm.personal_data import (
    extract_given_name,
    has_gendered_title,
    classify_name_word,
    build_mention_pattern,
    build_name_pattern,
    parse_mention,
    extract_person_names,
)
from rentframe.llm.surrogate_values import (
    generate_surrogate,
    normalize_entity,
    derive_seed,
    match_mention_format,
)
from rentframe.operators.joins import join_lookup
from rentframe.sources.scratch import pin, pin_counted


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text`` and add the replacement count as ``n_replaced``, preserving all rows and columns.

    Detects names, email and network addresses, phone, card, account and national ID numbers, and secrets in texts of
    any length. All other content is unchanged, as are null and empty texts. Duplicate rows and rows with null IDs are
    preserved, empty input returns no rows, and an existing ``n_replaced`` column is overwritten.

    Anyone with ``key`` can test guesses of the original values. The key can be derived from Spark query plans, so
    restrict access to their logs. Also protect the shared directory, which holds the original texts until the
    application ends.
    """
    scanned = pin(_scan_documents(docs))
    mentions = pin(_explode_mentions(scanned))
    surrogates = assign_surrogates(_extract_entities(scanned, mentions), key)
    resolved = join_lookup(
        mentions, surrogates, ["kind", "entity"], spread_by=struct("row_key", "place")
    )
    replacement = concat(
        "lead", match_mention_format(col("kind"), col("value"), col("surrogate"))
    )
    # collect_set deduplicates the mentions from duplicate rows. Its size is bounded by a single document.
    sorted_replacements = sort_array(
        collect_set(struct("place", replacement.alias("spelled")))
    )["spelled"]
    edits = pin(
        resolved.groupBy("row_key").agg(sorted_replacements.alias("replacements"))
    )

    text_parts = split("row.text", build_mention_pattern(col("names")))
    rewritten = array_join(
        zip_with(
            text_parts, "replacements", lambda part, repl: concat_ws("", part, repl)
        ),
        "",
    )
    output_row = col("row").withField("n_replaced", col("n_mentions"))
    # Join only the documents that contain PII to avoid shuffling the rest.
    changed = (
        scanned.where("n_mentions > 0")
        .join(edits, "row_key")
        .select(output_row.withField("text", rewritten))
    )
    return (
        scanned.where("n_mentions = 0")
        .select(output_row.alias("row"))
        .union(changed)
        .select("row.*")
    )


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return the ``doc_id``, zero-based ``place``, ``kind`` and ``value`` of each PII mention, for auditing."""
    return _explode_mentions(_scan_documents(docs)).select(
        "row_key.doc_id", "place", "kind", "value"
    )


def _scan_documents(docs: DataFrame) -> DataFrame:
    """Add a row key, the detected ``persons``, their ``names`` regex and the PII ``mentions`` to each document."""
    text = col("row.text")
    return (
        wrap_with_row_key(docs, "text")
        .withColumn("persons", extract_person_names(text))
        .withColumn("names", build_name_pattern(col("persons")))
        .withColumn(
            "mentions", regexp_extract_all(text, build_mention_pattern(col("names")), 0)
        )
        .withColumn("n_mentions", coalesce(array_size("mentions"), lit(0)))
    )


def _explode_mentions(scanned: DataFrame) -> DataFrame:
    return (
        scanned.select("row_key", posexplode("mentions").alias("place", "mention"))
        .select("row_key", "place", parse_mention(col("mention")).alias("parts"))
        .select("row_key", "place", "parts.*")
        .withColumn("entity", normalize_entity(col("kind"), col("value")))
    )


def _extract_entities(scanned: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return distinct (``kind``, ``entity``) pairs. A given name's ``gender`` is a majority vote of any titles."""
    person = col("person")
    given_name = col("given")
    vote = when(has_gendered_title(person, "female"), 1).when(
        has_gendered_title(person, "male"), -1
    )
    votes = (
        scanned.select(explode("persons").alias("person"))
        .select(extract_given_name(person).alias("given"), vote.alias("vote"))
        .dropna()
        .select(
            classify_name_word(given_name).alias("kind"),
            lower(given_name).alias("entity"),
            "vote",
        )
    )
    gender = when(F.sum("vote") > 0, "female").when(F.sum("vote") < 0, "male")
    entity_votes = mentions.select("kind", "entity").unionByName(
        votes, allowMissingColumns=True
    )
    return entity_votes.groupBy("kind", "entity").agg(gender.alias("gender"))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign each distinct (``kind``, ``entity``) pair a collision-free ``surrogate`` that matches its ``gender``.

    A candidate is rejected if it matches a real entity or an assigned surrogate of the same kind, or if an entity that
    sorts earlier generated it too. Only rejected entities are retried, so passes shrink quickly and one usually suffices.
    """
    kind = col("kind")
    entity = col("entity")
    collision_keys = ["kind", "surrogate"]
    pending = entities = pin(entities)
    real_values = entities.where(kind != "given_name").select(
        "kind", entity.alias("surrogate")
    )
    assigned_dfs = []
    for attempt in count():
        surrogate = generate_surrogate(
            key, kind, entity, col("gender"), col("seed"), attempt
        )
        candidates = pending.withColumn(
            "seed", derive_seed(key, kind, entity, attempt)
        ).select(*pending.columns, surrogate.alias("surrogate"))
        reserved = reduce(
            DataFrame.union,
            (df.select(*collision_keys) for df in assigned_dfs),
            real_values,
        )
        if assigned_dfs:
            candidates = pin(candidates)
            reserved = reserved.join(candidates, collision_keys, "left_semi")
        # Reserved values have a null entity, so they rank ahead of any colliding candidate.
        is_first = (
            row_number().over(Window.partitionBy(*collision_keys).orderBy("entity"))
            == 1
        )
        ranked = candidates.unionByName(reserved, allowMissingColumns=True).withColumn(
            "granted", is_first
        )
        ranked, n_rejected = pin_counted(
            ranked.where(entity.isNotNull()), ~col("granted")
        )
        assigned_dfs.append(ranked.where("granted").drop("granted", "gender"))
        if not n_rejected:
            return reduce(DataFrame.union, assigned_dfs)
        pending = ranked.where("NOT granted").select(*pending.columns)
