"""Tests for array utilities, block messages, the Count-Min sketch and connected components."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duecast.llm.arrays import slice_by_size, mix64, window_hashes
from duecast.llm.blocks import pack_messages, unpack_messages
from duecast.llm.components import EDGE_SCHEMA, local_components, connected_components
from duecast.llm.corpus import select_texts
from duecast.llm.count_min import CountMin
from duecast.llm.words import Words
from duecast.sources.literals import create_small_df
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 21))
def test_window_hashes_match_iff_windows_are_equal(values, width):
    hashes = window_hashes(mix64(np.array(values, np.uint64)), width).tolist()
    windows = brute_force.sliding_windows(values, width)
    assert len(hashes) == len(windows)
    assert len(set(zip(hashes, windows))) == len(set(hashes)) == len(set(windows))


def test_window_hashes_are_independent_of_slice_offset():
    values = mix64(np.arange(50_000, dtype=np.uint64))
    assert np.array_equal(
        window_hashes(values, 20)[777:], window_hashes(values[777:], 20)
    )


def test_words_are_split_on_ascii_whitespace_only():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    words = Words.split(pa.array(["skipped", *texts])[1:])
    actual = pa.ListArray.from_arrays(
        words.offsets, words.vocabulary.take(words.codes)
    ).to_pylist()
    assert actual == [brute_force.split_words(text) for text in texts]


def test_slices_are_bounded_and_cover_all_rows():
    sizes = np.array([3, 0, 4, 50, 1, 1, 9, 0])
    parts = [sizes[rows] for rows in slice_by_size(sizes, 10)]
    assert np.array_equal(np.concatenate(parts), sizes)
    assert all(part[:-1].sum() < 10 for part in parts)


def filter_by_receiver(messages, receiver):
    return messages.filter(pc.equal(messages["receiver"], receiver))


def test_messages_deliver_records_to_receiver_in_order():
    record_dtype = np.dtype([("number", "<i8"), ("flag", "?")])
    records = np.array([(-5, True), (7, False), (2**40, True)], record_dtype)
    messages = pa.concat_tables(
        [
            pack_messages(9, np.array([1, 0, 1]), records),
            pack_messages(4, np.array([1]), records[1:2]),
        ]
    )
    received, senders = unpack_messages(filter_by_receiver(messages, 1), record_dtype)
    assert received.tolist() == [(7, False), (-5, True), (2**40, True)]
    assert senders.tolist() == [4, 9, 9]
    assert (
        len(
            unpack_messages(
                pack_messages(0, np.empty(0, int), records[:0]), record_dtype
            )[0]
        )
        == 0
    )


@pytest.mark.parametrize(
    ("sketch", "most_overestimated"),
    [(CountMin(2, 5, 10_000), 0.03), (CountMin(3, 2, 7), 1.0)],
)
def test_merged_sketches_never_underestimate(sketch, most_overestimated):
    rng = np.random.default_rng(0)
    blocks = [
        mix64(rng.integers(0, 20_000, size).astype(np.uint64))
        for size in (3000, 0, 2000)
    ]
    blocks.append(np.repeat(blocks[0][:1], 70_000))
    messages = pa.concat_tables(
        sketch.sketch(block_id, keys) for block_id, keys in enumerate(blocks)
    )
    slice_ids = set(messages["receiver"].to_pylist())
    responses = pa.concat_tables(
        sketch.merge(slice_id, filter_by_receiver(messages, slice_id))
        for slice_id in slice_ids
    )
    estimates = np.concatenate(
        [
            sketch.magnitudes(keys, filter_by_receiver(responses, n))
            for n, keys in enumerate(blocks)
        ]
    )
    counts = Counter(np.concatenate(blocks).tolist())
    exact = np.array(
        [counts[key].bit_length() for key in np.concatenate(blocks).tolist()]
    )
    assert (estimates >= exact).all()
    assert np.mean(estimates[exact == 1] > 1) <= most_overestimated


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(-9, 30), st.integers(-9, 30)), max_size=40))
def test_local_components_map_nodes_to_smallest_reachable_id(edges):
    star_edges = local_components(*np.array(edges, np.int64).reshape(-1, 2).T)
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert dict(zip(*star_edges.to_pydict().values())) == {
        node: root for node, root in expected.items() if node != root
    }


def test_connected_components_span_multiple_tasks(spark):
    chain = random.Random(3).sample(range(1000), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1950, 2030)),
        (5000, 5001),
        (5001, 5000),
    ]
    edges_df = create_small_df(
        spark, ({"doc_id": src, "component_id": dst} for src, dst in edges), EDGE_SCHEMA
    )
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    actual = sorted(
        map(tuple, connected_components(edges_df, links_per_task=45).collect())
    )
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_texts_are_never_null_or_malformed(spark):
    docs = spark.sql(
        "SELECT * FROM VALUES (1, string(x'61FF62')), (2, NULL), (NULL, 'no id') AS t (doc_id, text)"
    )
    assert sorted(map(tuple, select_texts(docs).collect())) == [(1, "a�b"), (2, "")]
