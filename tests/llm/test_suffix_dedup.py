"""Tests for suffix array construction and byte-level substring deduplication across documents."""

import random

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from duecast.llm.suffix_dedup import remove_repeated_bytes
from duecast.llm.suffix_sort import suffix_arrays
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    mixed_corpus,
    create_documents_df,
    with_edge_case_rows,
)

REPETITIVE_BYTES = st.text("ab", min_size=1, max_size=50).map(str.encode)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        REPETITIVE_BYTES | st.binary(min_size=1, max_size=30), min_size=1, max_size=5
    )
)
@example(
    [
        b"graindraining",
        b"mississippi",
        b"\x00\xff\x00\xff\x00",
        b"a" * 40,
        b"abaababaabaababaababa",
    ]
)
def test_suffix_arrays_match_sorted_suffixes(texts):
    expected, offset = [], 0
    for text in texts:
        expected += [
            offset + start
            for _, start in sorted((text[start:], start) for start in range(len(text)))
        ]
        offset += len(text)
    actual = suffix_arrays(
        np.frombuffer(b"".join(texts), np.uint8),
        np.array([len(text) for text in texts]),
    )
    assert actual.tolist() == expected


def assert_equals_brute_force(spark, rows, texts, **options):
    actual = collect_by_id(
        remove_repeated_bytes(create_documents_df(spark, rows), **options)
    )
    expected = brute_force.without_repeated_bytes(texts, options["min_bytes"])
    assert actual.keys() == expected.keys()
    for doc_id, (retained_bytes, spans) in expected.items():
        row = actual[doc_id]
        assert (bytes(row["kept"]), list(map(tuple, row["spans"]))) == (
            retained_bytes,
            spans,
        )
        assert (
            row["n_bytes"]
            == len((texts[doc_id] or "").encode())
            == len(retained_bytes) + row["n_removed"]
        )


@pytest.mark.parametrize(
    "options",
    [
        {"min_bytes": 50},
        {"min_bytes": 50, "block_bytes": 20_000, "hot_anchor": 8, "max_partition": 3},
        {"min_bytes": 9, "block_bytes": 60_000},
        {"min_bytes": 1},
    ],
)
def test_matches_brute_force_regardless_of_partitioning(spark, options):
    texts = mixed_corpus(seed=2)
    assert_equals_brute_force(spark, with_edge_case_rows(texts), texts, **options)


def test_matches_brute_force_on_two_letter_alphabet(spark):
    rng = random.Random(5)
    texts = {
        doc_id: "".join(rng.choices("ab", [6, 1], k=rng.randrange(400)))
        for doc_id in range(60)
    }
    assert_equals_brute_force(spark, texts, texts, min_bytes=30, block_bytes=3000)


def test_matches_brute_force_on_long_periodic_runs(spark):
    texts = {
        1: "x" * 49 + "-" * 50,
        2: "x" * 300_000 + "ab " * 9000,
        3: f"<{'-' * 300_000}>",
        4: "b ab a" * 9000,
    }
    assert_equals_brute_force(spark, texts, texts, min_bytes=50, block_bytes=200_000)


def test_removal_requires_min_length_match_in_another_document(spark):
    shared_text = "The quick brown fox jumps over the lazy dog again!"
    texts = {
        1: f"{shared_text} {shared_text}",
        2: f"<{shared_text}>",
        3: f"[{shared_text[:-1]}]",
        4: shared_text[:25],
        5: shared_text[25:],
    }
    actual = collect_by_id(remove_repeated_bytes(create_documents_df(spark, texts)))
    assert len(shared_text) == 50
    assert [actual[doc_id]["n_removed"] for doc_id in texts] == [0, 50, 0, 0, 0]
    assert actual[2]["kept"] == b"<>"


@pytest.mark.parametrize("texts", [{}, {1: None, 2: ""}])
def test_handles_empty_table_and_null_or_empty_text(spark, texts):
    actual = sorted(
        map(tuple, remove_repeated_bytes(create_documents_df(spark, texts)).collect())
    )
    assert actual == [(doc_id, 0, 0, [], b"") for doc_id in texts]
