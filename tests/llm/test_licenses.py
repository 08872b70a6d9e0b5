import random
import re
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rentframe.llm.license_templates import TEMPLATES
from rentframe.llm.licenses import (
    LicenseScanner,
    patience_align,
    longest_increasing_subsequence,
    scan_licenses,
)
from tests.llm.samples import (
    sorted_rows,
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
)

scan = LicenseScanner(TEMPLATES, 0.8)


def get_template_text(template):
    return re.sub(r"[\[\]]", "", template.text)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.permutations(range(8)))
def test_finds_longest_increasing_subsequence(numbers):
    subsequence = [
        value for _, value in longest_increasing_subsequence(list(enumerate(numbers)))
    ]
    assert subsequence == sorted(subsequence) and tuple(subsequence) in combinations(
        numbers, len(subsequence)
    )
    assert not any(
        list(candidate) == sorted(candidate)
        for candidate in combinations(numbers, len(subsequence) + 1)
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.text("abcdefg", max_size=25), st.text("abcdefg", max_size=25))
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = patience_align(text, template)
    assert all(
        text[text_pos] == template[template_pos] for text_pos, template_pos in pairs
    )
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(pairs))
    assert patience_align(text, text) == [(pos, pos) for pos in range(len(text))]


def test_aligns_repeated_words_between_anchors():
    assert patience_align(
        "x the y cat z the w dog".split(), "the cat the dog".split()
    ) == [(1, 0), (3, 1), (5, 2), (7, 3)]


def test_each_template_matches_only_its_own_license():
    rng = random.Random(11)
    for template in TEMPLATES:
        prefix = f"the {generate_text(rng, 30)} of the\n"
        ((license, _, start, _, coverage),) = scan(
            f"{prefix}{get_template_text(template)}\n{generate_text(rng, 30)} the"
        )
        assert (license, start, coverage) == (template.license, len(prefix), 1)


def test_detects_edited_license_in_code_comments():
    words = get_template_text(TEMPLATES[0]).upper().split()
    words[10:13], words[40:40] = ["SOMEONE"], ["(SEE", "THE", "FILE", "NOTES)"]
    ((license, terms, _, _, coverage),) = scan(" \n# ".join(words))
    assert (license, terms) == ("MIT", "permissive") and 0.9 < coverage < 1


def test_detects_all_notices_including_duplicates():
    notices = [
        "Licensed under CC BY-NC 4.0",
        "All rights reserved",
        "All rights reserved",
        "Licensed under CC BY 4.0",
    ]
    text = f"İ🙂 {generate_text(random.Random(12), 50_000)} {'. '.join(notices)}"
    assert [text[start:end] for _, _, start, end, _ in scan(text)] == notices


@pytest.mark.parametrize(
    "text",
    [
        "Released under the Frobnitz License.",
        "Er kam mit dem Zug, released under the weather.",
        "Reserved rights, all of them.",
        "All the fishing rights were reserved.",
        "Licensed under the GNU Library General Public License, version 2.",
        " ".join(sorted(get_template_text(TEMPLATES[0]).split())),
        " ".join(get_template_text(TEMPLATES[0]).split()[:30]),
    ],
)
def test_no_false_positives_on_similar_text(text):
    assert scan(text) == []


def test_scan_licenses_handles_edge_case_rows(spark):
    licensed_row = (
        1,
        "Released under the MIT License. All rights reserved. Licensed under the MIT License.",
    )
    result = scan_licenses(
        make_corpus_df(spark, [*make_edge_case_rows(), licensed_row])
    ).selectExpr("doc_id", "licenses", "size(matches)")
    expected_unlicensed = [(doc_id, [], 0) for doc_id, _ in make_edge_case_rows()]
    assert sorted_rows(result.collect()) == sorted_rows(
        [*expected_unlicensed, (1, ["All-Rights-Reserved", "MIT"], 3)]
    )
    assert scan_licenses(make_corpus_df(spark, [])).collect() == []
