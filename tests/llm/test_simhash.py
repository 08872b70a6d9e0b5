import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from rentframe.llm.simhash import (
    find_hamming_pairs,
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
)
from rentframe.sources.scratch import pin
from rentframe.sources.sizes import create_literal_table
from tests.llm.samples import (
    sorted_rows,
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support.plans import get_physical_plan


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def reference_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = {fp: {fp} for fp in fingerprints}
    for a, b in combinations(components, 2):
        if distance(a, b) <= 2 and components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    doc_fingerprints = [
        (doc_id, fp) for (doc_id, _), fp in zip(rows, fingerprints, strict=True)
    ]
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in doc_fingerprints
                    if other_fp in components[fp] and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, fp in doc_fingerprints
    ]


def get_final_join_strategy(df):
    return re.search(r"\w+Join", get_physical_plan(df))[0]


@pytest.fixture(scope="module")
def rows():
    """Return edge-case rows plus a chain of texts that each differ from the previous one by a single word."""
    rng = random.Random(3)
    words = generate_text(rng, 1200).split()
    chain = []
    for i in range(40):
        words[rng.randrange(len(words))] = f"edit{i}"
        chain.append((1000 - i, " ".join(words)))
    return [
        *make_edge_case_rows(),
        *chain,
        *((2000 + i, chain[5][1].upper()) for i in range(20)),
    ]


def test_fingerprint_counters_do_not_overflow_on_long_text():
    assert fingerprint(3, "a b c " * 30_000) == reference_fingerprint("a b c " * 30_000)


@pytest.mark.parametrize(
    "max_distance, segment_bits", [(0, 2), (1, 2), (2, 2), (2, 8), (3, 4), (4, 16)]
)
def test_finds_each_pair_within_hamming_distance_once(
    cluster, max_distance, segment_bits
):
    rng, fingerprints = random.Random(4), set()
    for base_fp in (0, 2**64 - 1, 2**63, rng.getrandbits(64)):
        bit_flips = (
            rng.sample([0, 1, 2, 3, 8, 31, 32, 60, 62, 63], rng.randrange(5))
            for _ in range(80)
        )
        fingerprints |= {
            to_signed_int64(base_fp ^ sum(1 << bit for bit in bits))
            for bits in bit_flips
        }
    df = create_literal_table(
        cluster, [(fp,) for fp in fingerprints], "fingerprint long"
    )
    expected = [
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if distance(*pair) <= max_distance
    ]
    assert sorted_rows(
        find_hamming_pairs(df, max_distance, segment_bits).collect()
    ) == sorted_rows(expected)


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_hamming_join_does_not_broadcast_small_input(spark, max_distance):
    df = pin(create_literal_table(spark, [(0,), (1,), (-1,)], "fingerprint long"))
    pairs = find_hamming_pairs(df, max_distance)
    assert sorted_rows(pairs.collect()) == [(0, 1)]
    assert "Broadcast" not in get_physical_plan(pairs)


def test_groups_match_brute_force_reference(spark, rows):
    expected = reference_groups(rows)
    assert any(
        a[2] == b[2] and distance(a[1], b[1]) > 2 for a, b in combinations(expected, 2)
    )
    assert sorted_rows(
        group_near_duplicates(make_corpus_df(spark, rows)).collect()
    ) == sorted_rows(expected)


def test_group_assignment_uses_sort_merge_join(spark):
    rows = [(1, "one text"), (2, "ONE TEXT"), (3, "another")]
    groups = group_near_duplicates(make_corpus_df(spark, rows))
    assert sorted_rows(groups.collect()) == sorted_rows(reference_groups(rows))
    assert get_final_join_strategy(groups) == "SortMergeJoin"


def test_deduplication_keeps_one_row_per_group(cluster):
    rng = random.Random(5)
    text_a, text_b, text_c = (generate_text(rng, 50) for _ in range(3))
    rows = [
        (5, text_a),
        (3, text_a.upper()),
        (None, text_a),
        (7, text_b),
        (7, text_b),
        (7, text_c),
        (9, None),
        (8, " "),
    ]
    docs = pin(make_corpus_df(cluster, [*rows, (None, "no id at all")]))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert (
        "Exchange"
        not in get_physical_plan(deduplicated_df).partition("SortMergeJoin")[0]
    )
    expected = [
        (3, text_a.upper()),
        (7, text_b),
        (7, text_c),
        (8, " "),
        (None, "no id at all"),
    ]
    assert sorted_rows(
        deduplicated_df.select("doc_id", "text").collect()
    ) == sorted_rows(expected)


def test_deduplication_uses_sort_merge_join(spark):
    deduplicated_df = drop_near_duplicates(
        pin(make_corpus_df(spark, [(1, "one text"), (2, "ONE TEXT"), (3, "another")]))
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 3]
    assert get_final_join_strategy(deduplicated_df) == "SortMergeJoin"


def test_empty_input_produces_no_groups(spark):
    assert group_near_duplicates(make_corpus_df(spark, [])).collect() == []
