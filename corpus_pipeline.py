"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` is the
directory containing the ``documents`` and ``labels`` tables. Every stage except the last preserves its input columns,
regardless of their names, and every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from rentframe.llm.corpus import read_documents
from rentframe.llm.host_quality import drop_low_quality
from rentframe.llm.jobs import packed_pieces, get_surrogate_key, toxicity_model
from rentframe.llm.simhash import drop_near_duplicates
from rentframe.llm.surrogates import replace_personal_data
from rentframe.llm.toxic_passages import drop_toxic
from rentframe.sources.scratch import materialize_with_cleanup, drop_scratch_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored 0.5 or higher by a model trained on ``labels``. Null and empty texts carry no signal."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a base rule (including null and empty texts) or the source-level quality check."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each SimHash cluster. Identical rows are also deduplicated."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and recompute ``n_chars`` for modified texts. No rows are dropped."""
    row_without_text = struct("*").withField("text", lit(""))
    masked_df = replace_personal_data(
        docs.select("doc_id", "text", row_without_text.alias("old")),
        get_surrogate_key(spark),
    )
    updated_row = col("old").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", expr("if(n_replaced > 0, length(text), old.n_chars)")
        )
    return masked_df.select(updated_row.alias("new")).select("new.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's chunks into 2048-token sequences. A null or empty text yields only its end-of-text token."""
    return packed_pieces(spark, sf_dir, docs=docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", hide_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each stage's output is materialized as Parquet in the shared directory and deleted once the next stage has read it.
    """
    docs = source_df = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        previous_df = docs
        docs = materialize_with_cleanup(partial(stage, spark, docs, sf_dir))
        if previous_df is not source_df:
            drop_scratch_table(previous_df)
    return docs
