"""Tests for word-level sliding-window deduplication."""

import pytest

from duecast.llm.window_dedup import remove_repeated_windows
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    mixed_corpus,
    create_documents_df,
    with_edge_case_rows,
)


@pytest.mark.parametrize(
    "options",
    [
        {"window": 20},
        {"window": 20, "block_bytes": 9000},
        {"window": 3, "block_bytes": 40_000, "depth": 1, "counters_per_key": 0.001},
        {"window": 1, "block_bytes": 40_000, "depth": 3},
    ],
)
def test_matches_brute_force_across_block_and_sketch_settings(spark, options):
    texts = mixed_corpus()
    actual = collect_by_id(
        remove_repeated_windows(
            create_documents_df(spark, with_edge_case_rows(texts)), **options
        )
    )
    expected = brute_force.without_repeated_windows(texts, options["window"])
    assert actual.keys() == expected.keys()
    for doc_id, (retained_words, spans) in expected.items():
        row = actual[doc_id]
        assert (row["text"], list(map(tuple, row["spans"]))) == (
            " ".join(retained_words),
            spans,
        )
        assert (
            row["n_words"]
            == len(brute_force.split_words(texts[doc_id]))
            == len(retained_words) + row["n_removed"]
        )


def test_windows_are_matched_on_original_text_within_document_boundaries(spark):
    texts = {1: "a b c", 2: "d e a b c d", 3: "b c d E a b", 4: "x x x x x", 5: "c d e"}
    actual = collect_by_id(
        remove_repeated_windows(create_documents_df(spark, texts), window=3)
    )
    assert [actual[doc_id]["text"] for doc_id in texts] == [
        "a b c",
        "d e d",
        "E a b",
        "x",
        "c d e",
    ]


@pytest.mark.parametrize("texts", [{}, {1: None, 2: ""}])
def test_handles_empty_table_and_null_or_empty_text(spark, texts):
    actual = sorted(
        map(tuple, remove_repeated_windows(create_documents_df(spark, texts)).collect())
    )
    assert actual == [(doc_id, 0, 0, [], "") for doc_id in texts]
