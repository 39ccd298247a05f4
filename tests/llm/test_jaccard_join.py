"""Tests for the Jaccard similarity self-join."""

import random

import pytest

from duecast.llm.jaccard_join import cluster_by_similarity
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    apply_random_edits,
    mixed_corpus,
    generate_text,
    create_documents_df,
    with_edge_case_rows,
)


def collect_similarity_clusters(spark, rows, *args, **kwargs):
    rows_by_id = collect_by_id(
        cluster_by_similarity(create_documents_df(spark, rows), *args, **kwargs)
    )
    return {doc_id: tuple(row)[1:] for doc_id, row in rows_by_id.items()}


@pytest.mark.parametrize(
    ("words", "threshold", "options"),
    [
        (4, 0.85, {}),
        (5, 0.8, {"block_bytes": 20_000, "orders": 5}),
        (2, 0.3, {"orders": 1, "tile_shingles": 2500}),
    ],
)
def test_matches_all_pairs_comparison(spark, words, threshold, options):
    texts = mixed_corpus(seed=3)
    expected = brute_force.similarity_clusters(texts, words, threshold)
    assert (
        collect_similarity_clusters(
            spark,
            with_edge_case_rows(texts),
            words,
            threshold,
            count_links=True,
            **options,
        )
        == expected
    )
    assert (
        10 < len({component for _, component, _ in expected.values()}) < len(texts) - 25
    )


def test_tiling_large_group_preserves_edges_near_threshold(spark):
    rng = random.Random(4)
    texts = [generate_text(rng, 70, 5000)]
    while len(texts) < 250:
        texts.append(
            apply_random_edits(rng, rng.choice(texts[:12]), rng.randrange(1, 5))
        )
    texts = dict(zip(rng.sample(range(1000), len(texts)), texts))
    expected = brute_force.similarity_clusters(texts, 4, 0.85)
    assert (
        collect_similarity_clusters(
            spark, texts, 4, 0.85, count_links=True, tile_shingles=12_000
        )
        == expected
    )
    assert 20 < len({component for _, component, _ in expected.values()}) < 200


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    words = [f"w{index}" for index in range(30)]
    texts = {4: words[:17], 3: words[:20], 2: words[:23], 1: words[:28]}
    actual = collect_similarity_clusters(
        spark, {doc_id: " ".join(text) for doc_id, text in texts.items()}, 1, 0.85
    )
    assert actual == {4: (17, 2), 3: (20, 2), 2: (23, 2), 1: (28, 1)}


@pytest.mark.parametrize("texts", [{}, {1: None, 2: "", 3: " "}])
def test_blank_texts_form_singleton_clusters(spark, texts):
    assert collect_similarity_clusters(spark, texts) == {
        doc_id: (0, doc_id) for doc_id in texts
    }
