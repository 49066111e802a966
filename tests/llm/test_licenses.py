"""Test patience alignment and detection of license notices embedded in synthetic documents."""

import random
from itertools import combinations, pairwise

import pytest

from ledgerdock.llm import queries
from ledgerdock.llm.license_templates import TEMPLATES, LicenseTemplate
from ledgerdock.llm.licenses import (
    find_notices,
    longest_increasing_subsequence,
    patience_alignment,
    scan_licenses,
    find_strictest_index,
)
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text
from tests.rows import assert_same_rows, collect_rows, table_rows

STATEMENTS = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "All-Rights-Reserved",
}


def detect_license_ids(text: str) -> list[str]:
    return [notice.license for notice in find_notices(text, TEMPLATES, 0.8)]


def test_longest_increasing_subsequence_matches_brute_force():
    rng = random.Random(1)
    for size in list(range(9)) * 15:
        pairs = list(enumerate(rng.sample(range(size), size)))
        subsequences = (
            subseq
            for length in range(size + 1)
            for subseq in combinations(pairs, length)
        )
        increasing = [
            subseq
            for subseq in subsequences
            if all(a[1] < b[1] for a, b in pairwise(subseq))
        ]
        actual = tuple(longest_increasing_subsequence(pairs))
        assert actual in increasing and len(actual) == len(increasing[-1])


def test_alignments_pair_equal_words_in_order():
    rng = random.Random(2)
    for _ in range(500):
        text, template = (
            rng.choices("abcdefg", k=rng.randint(0, 20)) for _ in range(2)
        )
        aligned = patience_alignment(text, template)
        assert all(text[i] == template[j] for i, j in aligned)
        assert all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(aligned))
        assert patience_alignment(text, text) == [
            (index, index) for index in range(len(text))
        ]


def test_aligns_repeated_words_that_are_unique_within_a_gap():
    text = "x the cat y of z the dog of".split()
    template = "the cat of the dog".split()
    assert patience_alignment(text, template) == [
        (1, 0),
        (2, 1),
        (4, 2),
        (6, 3),
        (7, 4),
    ]


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.license)
def test_distinguishes_similar_templates_in_reflowed_comment(template):
    comment = template.text.upper().replace(" ", "\n * ", 3)
    prefix = f"{generate_text(1, 300)} the under of license "
    [notice] = find_notices(
        f"{prefix}{comment} {generate_text(2, 300)}", TEMPLATES, 0.8
    )
    assert (notice.license, notice.coverage, notice.start) == (
        template.license,
        1.0,
        len(prefix),
    )


def test_changed_words_reduce_coverage():
    [notice] = find_notices(
        "It is distributed under the terms of the MIT license.", TEMPLATES, 0.8
    )
    assert (notice.license, notice.coverage) == ("MIT", 0.8)
    assert (
        find_notices("It is distributed under the MIT license.", TEMPLATES, 0.9) == []
    )


@pytest.mark.parametrize(
    "text",
    [
        "Released under the Artistic License.",
        "Licensed under the Apache License, Version 1.1",
        "License MIT the under released",
        "All of them had rights to the seats that were reserved.",
        "Wir kommen mit der license.",
        "This chapter discusses the GNU Lesser General Public License, Version 2.1.",
        "SPDX-License-Identifier: BSD-4-Clause",
    ],
)
def test_similar_text_produces_no_false_positives(text):
    assert detect_license_ids(text) == []


def test_detects_all_adjacent_and_repeated_notices():
    assert (
        detect_license_ids("\n".join([*STATEMENTS] * 2)) == [*STATEMENTS.values()] * 2
    )
    assert (
        detect_license_ids("All rights reserved. " * 500)
        == ["All-Rights-Reserved"] * 500
    )


def test_selects_strictest_license_regardless_of_position(spark):
    multi_license_text = f"Released under the MIT License. {generate_text(1, 200_000)} Licensed under CC BY-NC 4.0."
    rows = [
        (None, multi_license_text),
        (None, multi_license_text),
        *enumerate(EDGE_CASE_TEXTS),
    ]

    scanned_df = scan_licenses(documents(spark, rows)).selectExpr(
        "license", "category", "coverage", "size(notices) AS n"
    )

    matched_row = {
        "license": "CC-BY-NC-4.0",
        "category": "noncommercial",
        "coverage": 1.0,
        "n": 2,
    }
    unmatched_row = {"license": None, "category": None, "coverage": 0.0, "n": 0}
    assert_same_rows(
        scanned_df, [matched_row] * 2 + [unmatched_row] * len(EDGE_CASE_TEXTS)
    )


@pytest.mark.parametrize(
    "text, license",
    [
        ("// SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0"),
        ("# SPDX-License-Identifier: CC-BY-NC-SA-4.0", "CC-BY-NC-SA-4.0"),
        (
            "    GNU LESSER GENERAL PUBLIC LICENSE\n       Version 3, 29 June 2007",
            "LGPL-3.0",
        ),
        (
            "It is released under the GNU Library General Public License, version 2.",
            "LGPL-2.0",
        ),
    ],
)
def test_detects_license_from_spdx_tags_and_titles(text, license):
    assert detect_license_ids(text) == [license]


@pytest.mark.parametrize(
    "text, license",
    [
        (
            "Copyright 2020 Kalo Teron. All rights reserved.\nSPDX-License-Identifier: BSD-3-Clause",
            "BSD-3-Clause",
        ),
        (
            "Released under the MIT License.\nCopyright 2020 Kalo Teron. All rights reserved.",
            "MIT",
        ),
        (
            "Released under the MIT License. All rights reserved. Licensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
        ),
        (
            f"All rights reserved. {generate_text(1, 400)} Released under the MIT License.",
            "All-Rights-Reserved",
        ),
        ("All rights reserved. All rights reserved.", "All-Rights-Reserved"),
    ],
    ids=["before", "after", "between", "far away", "alone"],
)
def test_all_rights_reserved_does_not_override_nearby_license(text, license):
    notices = find_notices(text, TEMPLATES, 0.8)
    assert "All-Rights-Reserved" in detect_license_ids(text)
    assert notices[find_strictest_index(notices)].license == license


def test_custom_templates_are_applied_and_validated(spark):
    docs_df = documents(spark, [(1, "For EVALUATION use only!")])
    custom_template = LicenseTemplate(
        "Trial", "proprietary", ("evaluation",), "for evaluation use only"
    )
    assert scan_licenses(docs_df, [custom_template]).first().license == "Trial"
    with pytest.raises(ValueError, match="Trial"):
        scan_licenses(docs_df, [custom_template._replace(key_words=("absent",))])


def test_query_detects_sample_notices_and_ignores_unrelated_text(spark, sample_dir):
    notices = {
        row["doc_id"]: row["notices"]
        for row in collect_rows(queries.license_notices(spark, sample_dir))
    }
    assert any(notices.values())
    for row in table_rows(sample_dir, "documents"):
        detected_licenses = {notice["license"] for notice in notices[row["doc_id"]]}
        assert detected_licenses >= {
            license
            for statement, license in STATEMENTS.items()
            if statement in row["text"]
        }
        assert (
            not detected_licenses
            or "licen" in row["text"].lower()
            or "reserved" in row["text"].lower()
        )
