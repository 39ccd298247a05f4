"""Tests for license signature matching and overlap resolution."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duecast.llm.license_scan import (
    BASE_PHRASES,
    NO_LICENSE,
    Detection,
    Rule,
    read_rules,
    resolve_overlaps,
    scan_licenses,
)
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, create_documents_df

STATEMENTS = {
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2-or-later"],
    "# SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception": ["apache-2-llvm"],
    "Released under the MIT License.": ["mit"],
    "Dieses Werk kommt mit Lizenz und mit Anleitung.": [],
    ' * Licensed under the Apache License,\n * Version 2.0 (the "License");': [
        "apache-2"
    ],
    "See http://www.apache.org/licenses/LICENSE-2.0": ["apache-2"],
    "The Apache web server is popular.": [],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "under the GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "GNU Affero General Public License version 3": ["agpl-3"],
    "GPLv2 or later, or the 3-clause BSD license": ["gpl-2-or-later", "bsd-3-clause"],
    "This is not licensed under the MIT license. All rights reserved.": [
        "all-rights-reserved"
    ],
    "Our terms are incompatible with the GPL v3.": [],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": ["cc-by-nc-nd"],
    "https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa"],
    "She was put in CC by mistake.": [],
    "Mozilla Public License, v. 2.0": ["mpl-2"],
    "Eclipse Public License - v 1.0": ["epl-1"],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "Copyright (c) 2019 Someone. Tous droits réservés.": [
        "copyright-notice",
        "all-rights-reserved",
    ],
    "Unauthorized copying of this file, via any medium, is strictly prohibited": [
        "proprietary"
    ],
    "submit license forms by noon": [],
}


def test_statements_get_their_most_specific_label(spark):
    actual = collect_by_id(
        scan_licenses(create_documents_df(spark, dict(enumerate(STATEMENTS))))
    )
    assert {
        text: [hit["label"] for hit in actual[doc_id]["detections"]]
        for doc_id, text in enumerate(STATEMENTS)
    } == STATEMENTS


def test_reports_all_phrase_matches_in_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *STATEMENTS,
        "cc by nc_CC-BY-NC;cc\nby\x7fnc, écc by nc, cc by ncé, cc by nc, under the MİT license",
        "filler " * 60_000 + "apache license version 2",
    ]
    actual = collect_by_id(
        scan_licenses(create_documents_df(spark, dict(enumerate(texts))))
    )
    for doc_id, text in enumerate(texts):
        matches = sorted(map(tuple, actual[doc_id]["phrases"]))
        assert (actual[doc_id]["n_words"], matches) == brute_force.find_phrase_matches(
            text, BASE_PHRASES
        )
    assert tuple(actual[len(texts) - 1]["detections"][0])[:3] == (
        "apache-2",
        60_000,
        60_004,
    )


def test_handles_custom_rules_duplicate_rows_and_empty_input(spark):
    rules = read_rules("# a comment\n\n70 house <house|home> rules? apply")
    rows = [
        (1, "Our HOME rule apply."),
        (1, "Our HOME rule apply."),
        (None, "house rules apply"),
    ]
    actual = scan_licenses(create_documents_df(spark, rows), rules).collect()
    assert [list(map(tuple, row["detections"])) for row in actual] == [
        [("house", 1, 4, 70, 0)]
    ] * 2
    assert scan_licenses(create_documents_df(spark, {})).collect() == []


@pytest.mark.parametrize(
    ("detections", "kept"),
    [
        ([("inner", 1, 3, 90, 0), ("outer", 0, 4, 10, 1)], ["outer"]),
        ([("low", 0, 4, 10, 0), ("high", 0, 4, 20, 1)], ["high"]),
        (
            [("long", 0, 9, 10, 0), ("high", 8, 10, 20, 1), ("next", 10, 11, 5, 2)],
            ["high", "next"],
        ),
        ([("short", 0, 2, 10, 0), ("long", 1, 5, 10, 1)], ["long"]),
        ([("later", 0, 2, 10, 7), ("earlier", 1, 3, 10, 3)], ["earlier"]),
        ([("-", 0, 5, 95, 0), ("denied", 2, 5, 80, 1)], []),
    ],
)
def test_resolves_overlaps_by_containment_then_priority_length_and_rule_order(
    detections, kept
):
    assert [
        detection.label
        for detection in resolve_overlaps(Detection(*fields) for fields in detections)
    ] == kept


@pytest.mark.parametrize(
    "signature", ["no keyword", "a (b <c> d)? e", "<a> b|c", "a <b>s", "pre<fix>"]
)
def test_rejects_rule_whose_keyword_filter_could_miss_matches(signature):
    with pytest.raises(ValueError, match="keyword"):
        Rule.of("label", 50, signature)


def test_default_rules_have_hundreds_of_distinct_patterns():
    rules = read_rules()
    assert len({rule.pattern for rule in rules}) == len(rules) > 250


def generate_matching_statements(rule):
    """Generate sample statements that fully match the rule's regex."""
    statements = set()

    @settings(max_examples=8, derandomize=True, deadline=None)
    @given(
        st.from_regex(
            rule.pattern.pattern.removeprefix(b" (?=").removesuffix(b" )"),
            fullmatch=True,
        )
    )
    def collect_example(statement):
        statements.add(statement.decode(errors="replace"))

    collect_example()
    return sorted(statements)


def test_no_rule_is_unreachable_or_always_shadowed(spark):
    rules = read_rules()
    rows = [
        (rule_id, statement)
        for rule_id, rule in enumerate(rules)
        for statement in generate_matching_statements(rule)
    ]
    actual = (
        scan_licenses(create_documents_df(spark, rows))
        .select("doc_id", "detections.label")
        .collect()
    )
    matched_ids = {
        rule_id
        for rule_id, labels in actual
        if (labels or [NO_LICENSE]) == [rules[rule_id].label]
    }
    assert [
        rule.pattern.pattern
        for rule_id, rule in enumerate(rules)
        if rule_id not in matched_ids
    ] == []
