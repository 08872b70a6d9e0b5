"""Jobs that run each operator on its full input table in ``data_dir``: ``documents``, ``labels`` or ``embeddings``.

Tokenizers are specified by path, or by a file name relative to ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, size

from rentframe.llm.corpus import read_documents, read_table
from rentframe.llm.host_quality import HostPolicy, evaluate_documents
from rentframe.llm.licenses import scan_licenses
from rentframe.llm.merge_dropout import encode_with_dropout
from rentframe.llm.packing import split_into_pieces, pack_pieces
from rentframe.llm.simhash import group_near_duplicates
from rentframe.llm.surrogates import replace_personal_data
from rentframe.llm.token_counts import count_tokens
from rentframe.llm.token_shards import write_token_shards
from rentframe.llm.tokenizing import TOKEN_ID_DTYPE
from rentframe.llm.toxic_passages import ToxicityModel, score_toxicity
from rentframe.llm.toxicity_training import fit_toxicity_model
from rentframe.llm.vector_search import quantize, top_inner_products
from rentframe.sources.scratch import new_scratch_path

SURROGATE_KEY_CONF = "spark.rentframe.surrogates.secret"
INSECURE_DEMO_KEY = "a key for trials, which protects nothing"

log = logging.getLogger(__name__)


def token_shard_digests(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    tokenizer: str = "byte_bpe_50k.json",
    end_id: int = 2,
) -> DataFrame:
    """Write all documents' token ids as wavelet matrix shards, and compute per-document digests from those files.

    Returns ``doc_id``, ``start`` (the token offset in the corpus), ``n_tokens`` including the end token, and
    ``ids_crc32``, the checksum of the ids as little-endian uint32. ``target`` defaults to a scratch directory.
    """
    output_dir = target or new_scratch_path(spark, "token-shards")
    shards = write_token_shards(
        read_table(spark, data_dir, "documents"), output_dir, tokenizer, end_id
    )
    digests = shards.documents().selectExpr(
        "doc_id",
        "shard",
        "offset",
        f"length(ids) div {TOKEN_ID_DTYPE.itemsize} AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )
    return shards.with_start(digests).select("doc_id", "start", "n_tokens", "ids_crc32")


def simhash_groups(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Cluster near-duplicate documents by linking SimHash fingerprints within Hamming distance ``max_distance``.

    Returns ``doc_id``, the ``fingerprint`` as 16 hex digits, and the cluster's smallest id as ``component_id``.
    """
    groups = group_near_duplicates(
        read_documents(spark, data_dir), shingle_words, max_distance
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    *,
    docs: DataFrame | None = None,
    tokenizer: str = "word_bpe_49k.json",
    end_id: int = 0,
    capacity: int = 2048,
) -> DataFrame:
    """Plan how to pack the ``documents`` table, or ``docs`` if given, into as few training sequences as possible.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` (the checksum of the ids as
    little-endian uint32), ``sequence_id`` and ``offset``.
    """
    pieces = split_into_pieces(
        read_documents(spark, data_dir) if docs is None else docs,
        tokenizer,
        end_id,
        capacity,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, *, max_training_rows: int = 50_000
) -> DataFrame:
    """Train a toxicity model on an 80% split of the labels, and score every document by its toxic passages.

    Returns ``doc_id``, ``held_out`` (whether it is in the holdout set), ``score``, ``predicted`` (1 if the score is at
    least 0.5) and ``passages``. Training uses at most ``max_training_rows`` labelled documents.
    """
    scores = score_toxicity(
        read_documents(spark, data_dir),
        toxicity_model(spark, data_dir, max_training_rows),
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "passages",
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, *, k: int = 5, query_step: int = 50
) -> DataFrame:
    """Find the top ``k`` other embeddings by inner product for each one whose id is divisible by ``query_step``.

    Components are quantized to floor(256 x). Returns ``query_id``, ``rank``, ``vec_id`` and ``score``.
    """
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return top_inner_products(
        vectors.where(col("vec_id") % query_step == 0), vectors, k
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str = "byte_bpe_50k.json",
    limit: int = 512,
) -> DataFrame:
    """Count tokens per document. Returns ``doc_id``, ``n_bytes``, ``n_tokens`` and an ``over_limit`` flag."""
    return count_tokens(read_documents(spark, data_dir), tokenizer).withColumn(
        "over_limit", col("n_tokens") > limit
    )


def license_findings(
    spark: SparkSession, data_dir: str, *, min_coverage: float = 0.8
) -> DataFrame:
    """Detect license texts and notices in every document. Returns ``doc_id``, ``licenses`` and ``matches``."""
    return scan_licenses(read_documents(spark, data_dir), min_coverage=min_coverage)


def dropout_segmentations(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = "piece_bpe_32k.model",
    dropout: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Encode every document using SentencePiece with BPE dropout, then decode it to check the round trip.

    Returns ``doc_id``, ``ids``, a ``lossless`` round-trip flag and ``n_tokens``.
    """
    encoded = encode_with_dropout(read_documents(spark, data_dir), model, dropout, seed)
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


def quality_verdicts(
    spark: SparkSession,
    data_dir: str,
    *,
    watch_above: float = 0.05,
    block_above: float = 0.5,
) -> DataFrame:
    """Compute document quality metrics, classify hosts by failure rate, and flag the documents to keep.

    If a host's smoothed failure rate exceeds ``block_above``, all its documents are rejected. Above ``watch_above``,
    those that fail any rule are rejected. Documents that are too short or too repetitive (``base_failed``) are always
    rejected.
    """
    policy = HostPolicy("source", watch_above, block_above)
    return evaluate_documents(read_documents(spark, data_dir), policy).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "host",
        F.round("host_failure_rate", 6).alias("host_failure_rate"),
        "host_verdict",
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in every document with surrogate values. Returns ``doc_id``, ``text`` and ``n_replaced``.

    The secret key is read from the Spark config ``spark.rentframe.surrogates.secret``.
    """
    return replace_personal_data(
        read_documents(spark, data_dir).select("doc_id", "text"),
        get_surrogate_key(spark),
    )


def toxicity_model(
    spark: SparkSession, data_dir: str, max_rows: int = 50_000
) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in ``data_dir``, excluding the 20% held out for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").where(~_is_held_out())
    return fit_toxicity_model(
        read_table(spark, data_dir, "documents"), train_labels, max_rows
    )


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's secret key for PII surrogates. If unset, log a warning and use the public demo key."""
    key = spark.conf.get(SURROGATE_KEY_CONF, None)
    if not key:
        log.warning(
            "%s isn't set, so surrogates are drawn with a public key.",
            SURROGATE_KEY_CONF,
        )
    return key or INSECURE_DEMO_KEY


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
