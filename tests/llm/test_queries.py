"""Tests that compare query results on the sample documents with SQL definitions or brute-force references."""

import hashlib
import zlib
from collections import defaultdict

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from duecast.llm import definitions, queries
from duecast.llm.license_scan import BASE_PHRASES
from duecast.llm.tokens import tokenizer_file
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, read_document_texts
from tests.llm.test_tokens import reference_token_ids
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def texts(small_dir):
    return read_document_texts(small_dir)


def checksum(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.near_duplicate_classes,
            definitions.NEAR_DUPLICATE_CLASSES,
            id="near duplicates",
        ),
        pytest.param(
            queries.repeated_windows,
            definitions.REPEATED_WINDOWS,
            id="repeated windows",
        ),
    ],
)
def test_query_matches_sql_definition(spark, small_dir, query, statement):
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.read_parquet(f"{small_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_same_rows(
            query(spark, small_dir).toArrow(),
            connection.sql(statement).to_arrow_table(),
        )


def test_near_duplicate_classes_include_link_counts(spark, small_dir, texts):
    expected = {
        doc_id: n_links
        for doc_id, (_, _, n_links) in brute_force.similarity_clusters(
            texts, 4, 0.85
        ).items()
    }
    actual = collect_by_id(queries.near_duplicate_classes(spark, small_dir))
    assert (
        any(expected.values())
        and {doc_id: row["n_links"] for doc_id, row in actual.items()} == expected
    )


def test_packed_sequences(spark, small_dir, texts):
    token_ids = {
        doc_id: reference_token_ids(tokenizer_file("word_bpe_49k.json"), text, 1)
        for doc_id, text in texts.items()
    }
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    chunks = sorted(queries.packed_sequences(spark, small_dir).collect())
    for doc_id, start, length, crc, doc_tokens, sequence_id, *_ in chunks:
        assert (start, crc, doc_tokens) == (
            doc_offsets[doc_id],
            checksum(token_ids[doc_id][start:][:length]),
            len(token_ids[doc_id]),
        )
        doc_offsets[doc_id] += length
        sequence_lengths[sequence_id] += length
    assert doc_offsets == {doc_id: len(tokens) for doc_id, tokens in token_ids.items()}
    assert set(sorted(sequence_lengths.values())[1:]) == {2048}


def test_stored_tokens(spark, small_dir, texts):
    expected, start = [], 0
    for doc_id in sorted(texts):
        token_ids = reference_token_ids(
            tokenizer_file("byte_bpe_50k.json"), texts[doc_id], 2
        )
        expected.append((doc_id, start, len(token_ids), checksum(token_ids)))
        start += len(token_ids)
    assert (
        sorted(map(tuple, queries.stored_tokens(spark, small_dir).collect()))
        == expected
    )


def test_license_labels(spark, small_dir, texts):
    actual = collect_by_id(queries.license_labels(spark, small_dir))
    for doc_id, text in texts.items():
        n_words, matches = brute_force.find_phrase_matches(text, BASE_PHRASES)
        starts = [start for _, start in matches]
        labels = sorted({label for label, _ in matches})
        expected = (
            doc_id,
            n_words,
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(labels),
        )
        assert tuple(actual[doc_id])[:6] == expected
        assert set(labels) <= set(actual[doc_id]["labels"].split(","))
        assert (0 < actual[doc_id]["score"] <= 1) == bool(actual[doc_id]["labels"])
    assert any(row["labels"] != row["base_labels"] for row in actual.values())


def test_repeated_bytes(spark, small_dir, texts):
    expected = [
        (
            doc_id,
            len(texts[doc_id].encode()),
            sum(n for _, n in spans),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (kept_bytes, spans) in brute_force.without_repeated_bytes(
            texts, 50
        ).items()
    ]
    assert (
        sorted(map(tuple, queries.repeated_bytes(spark, small_dir).collect()))
        == expected
    )


def test_benchmark_leaks_flags_documents_that_quote_an_item(spark, small_dir, texts):
    def extract_ngrams(text):
        normalized_words = (word.strip(".,!|#*$%&") for word in text.lower().split())
        return set(
            brute_force.sliding_windows([word for word in normalized_words if word], 13)
        )

    benchmark_ngrams = set().union(
        *map(
            extract_ngrams,
            pq.read_table(f"{small_dir}/benchmark.parquet")["text"].to_pylist(),
        )
    )
    expected = {
        doc_id: not benchmark_ngrams.isdisjoint(extract_ngrams(text))
        for doc_id, text in texts.items()
    }
    actual = collect_by_id(queries.benchmark_leaks(spark, small_dir))
    assert (
        any(expected.values())
        and {doc_id: row["contaminated"] for doc_id, row in actual.items()} == expected
    )


@pytest.mark.parametrize("query", [queries.quality_verdicts, queries.template_lines])
def test_line_queries_cover_every_document_without_python_udfs(
    spark, small_dir, texts, capsys, query
):
    result_df = query(spark, small_dir)
    assert collect_by_id(result_df).keys() == texts.keys()
    result_df.explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Pandas", "Arrow"))
