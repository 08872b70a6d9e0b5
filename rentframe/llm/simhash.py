"""SimHash near-duplicate detection using a range join on a grid of popcounts.

Each fingerprint is split into segments whose popcounts are its grid coordinates. Flipping a bit moves a point by one
step, so the Manhattan distance between two points never exceeds the Hamming distance between their fingerprints. Two
points are within a given distance if and only if their neighborhoods of half that radius share a cell. This turns the
range join into an equi-join on cells, followed by an exact Hamming distance check.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import islice, repeat
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    lit,
    shiftleft,
    shiftrightunsigned,
    to_json,
    try_subtract,
)
from xxhash import xxh64_intdigest

from rentframe.llm.batches import map_texts
from rentframe.llm.corpus import wrap_with_row_key, row_key
from rentframe.operators.graph import connected_components
from rentframe.operators.joins import join_lookup
from rentframe.sources.scratch import pin

HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, its ``fingerprint`` as a long, and the ``component_id`` of its group.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. A group is a connected
    component, identified by its smallest ``doc_id``. Null, empty and whitespace-only texts have fingerprint 0 and are
    linked like any other. Every row is returned, including duplicates. ``component_id`` is null only if all ids in
    the group are null. Empty input returns no rows.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    # Avoid a broadcast join: both sides grow with the corpus and use far more memory than their file sizes suggest.
    representatives = _find_group_representatives(fingerprints, max_distance).hint(
        "merge"
    )
    return join_lookup(
        fingerprints, representatives, "fingerprint", spread_by="row_key"
    ).selectExpr("row_key.doc_id", "fingerprint", "leader.doc_id AS component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id from each ``group_near_duplicates`` group, preserving all columns.

    Ties on id are broken by the lowest text hash, and exactly one row is kept per group.
    """
    groups = _find_group_representatives(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    representatives = groups.where("first = leader").select("leader")
    # Most documents are their group's representative, so these keys grow with the corpus and aren't broadcast.
    candidates = wrap_with_row_key(docs, "text").join(
        representatives.hint("merge"), col("row_key") == col("leader")
    )
    # The join output is already partitioned by ``leader``, so the window doesn't shuffle the texts again.
    row_number = F.row_number().over(
        Window.partitionBy("leader").orderBy(to_json(col("row").dropFields("text")))
    )
    return candidates.withColumn("place", row_number).where("place = 1").select("row.*")


def fingerprint(shingle_words: int, text: str) -> int:
    """Compute a text's signed 64-bit SimHash: the bits that are set in more than half of its shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle.
    """
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int, segment_bits: int = 2
) -> DataFrame:
    """Return each pair (``a``, ``b``) of distinct ``fingerprint`` values within ``max_distance`` bits, once.

    ``segment_bits`` only affects performance. With 2, a point expands to about 49 cells for a distance of 2, and
    collides with about one in thirty billion unrelated points. Longer segments give fewer cells but more collisions,
    which suits larger distances.
    """
    grid = _PopcountGrid(segment_bits)
    radius = (max_distance + 1) // 2
    points = fingerprints.select(
        "fingerprint", grid.cell(col("fingerprint")).alias("cell")
    )
    left = grid.walk(points, radius).withColumnRenamed("fingerprint", "a")
    right = grid.walk(points, max_distance - radius).withColumnRenamed(
        "fingerprint", "b"
    )

    a, b = col("a"), col("b")
    # A pair can match in several cells. Deduplicate by keeping the cell reached by flipping its lowest differing bits.
    remaining_diff = reduce(
        lambda bits, _: _clear_lowest_set_bit(bits), range(radius), a.bitwiseXOR(b)
    )
    # The planner doesn't account for the row fan-out of ``walk``, and would otherwise broadcast millions of cells.
    return (
        left.join(right.hint("merge"), "cell")
        .where((a < b) & (bit_count(a.bitwiseXOR(b)) <= max_distance))
        .where(col("cell") == grid.cell(b.bitwiseXOR(remaining_diff)))
        .select("a", "b")
    )


class _PopcountGrid:
    """A grid of unit cells. A cell is encoded as a long in which each segment's bits hold that segment's popcount."""

    def __init__(self, segment_bits: int):
        if segment_bits not in (2, 4, 8, 16, 32):
            raise ValueError(
                f"A segment has 2, 4, 8, 16 or 32 bits, not {segment_bits}."
            )
        self._bits = segment_bits

    def cell(self, fingerprint: Column) -> Column:
        """Compute the cell by parallel popcount: count each bit pair, then sum adjacent counts up to segment width."""
        low, high = _split_bit_halves(fingerprint, 1)
        counts = low.bitwiseXOR(high).bitwiseOR(shiftleft(low.bitwiseAND(high), 1))
        width = 2
        while width < self._bits:
            counts = add(*_split_bit_halves(counts, width))
            width = 2 * width
        return counts

    def walk(self, points: DataFrame, radius: int) -> DataFrame:
        """Expand each ``fingerprint`` to one row per ``cell`` within Manhattan distance ``radius`` of its own."""
        moves = [
            (0, 0),
            *(
                (shift, delta)
                for shift in range(0, 64, self._bits)
                for delta in (-1, 1)
            ),
        ]
        moves_sql = ", ".join(
            f"({shift} AS shift, {delta} AS change)" for shift, delta in moves
        )
        count_sql = f"(shiftrightunsigned(cell, shift) & {2**self._bits - 1})"
        for step in range(radius):
            points = (
                points.selectExpr("*", f"inline(array({moves_sql}))")
                .where(f"{count_sql} + change BETWEEN 0 AND {self._bits}")
                .selectExpr(
                    "fingerprint",
                    f"cell ^ shiftleft({count_sql} ^ ({count_sql} + change), shift) AS cell",
                )
            )
            if step:
                points = points.distinct()
        return points


def _split_bit_halves(bits: Column, width: int) -> tuple[Column, Column]:
    """Return the low and high halves of every ``2 * width``-bit block, both aligned to the low half."""
    mask = (2**64 - 1) // (2**width + 1)
    return bits.bitwiseAND(mask), shiftrightunsigned(bits, width).bitwiseAND(mask)


def _clear_lowest_set_bit(bits: Column) -> Column:
    return coalesce(bits.bitwiseAND(try_subtract(bits, lit(1))), lit(0))


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint_col = map_texts(
        docs.sparkSession, partial(fingerprint, shingle_words), "long"
    )
    return pin(
        docs.select(
            row_key("text").alias("row_key"), fingerprint_col.alias("fingerprint")
        )
    )


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum row key (``first``) and its group's minimum (``leader``).

    Fingerprints are deduplicated before the search, so a million exact duplicates cost no more than one document.
    Near duplicates spread across the grid, since a cell only holds fingerprints whose popcounts match in nearly all
    segments.
    """
    deduped = pin(
        fingerprints.groupBy("fingerprint").agg(F.min("row_key").alias("first"))
    )
    components = connected_components(find_hamming_pairs(deduped, max_distance)).toDF(
        "fingerprint", "component"
    )

    roots = components.selectExpr("component AS fingerprint", "component").distinct()
    members = pin(components.union(roots).join(deduped, "fingerprint"))
    min_keys = members.groupBy("component").agg(F.min("first").alias("leader"))
    representatives = join_lookup(
        members, min_keys, "component", spread_by="fingerprint"
    ).select("fingerprint", "leader")
    return deduped.join(representatives, "fingerprint", "left").withColumn(
        "leader", coalesce("leader", "first")
    )
