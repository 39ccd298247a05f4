"""Tests for tokenization, perfect hashing and the token store."""

import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from duecast.llm import tokens
from duecast.llm.perfect_hash import bucket_indices, find_pilots, slot_indices
from duecast.llm.token_store import TokenStore, write_token_store
from duecast.llm.tokens import Vocabulary, tokenizer_file
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    mixed_corpus,
    create_documents_df,
    with_edge_case_rows,
)

FRAGMENTS = [
    *"aZ7 \n\t\r.,!'\"$)é  　\u0085́\x1cΣ日🙂",
    "'s",
    "'ll",
    "  ",
    "word",
    "<|endoftext|>",
]


@cache
def tokenizer_at(path):
    return Tokenizer.from_file(path)


def reference_token_ids(path, text, end_id):
    return [
        *tokenizer_at(path).encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


def assert_matches_reference_tokenizer(vocabulary, path, texts):
    ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [reference_token_ids(path, text, 2) for text in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_matches_reference_tokenizer(spark, name, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_CACHED_PIECES", 50)
    vocabulary = Vocabulary(spark, tokenizer_file(name), end_id=2)

    @settings(deadline=None, max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
            max_size=4,
        )
    )
    def check_encoding(texts):
        assert_matches_reference_tokenizer(vocabulary, tokenizer_file(name), texts)

    check_encoding()
    assert_matches_reference_tokenizer(
        vocabulary, tokenizer_file(name), [text or "" for text in EDGE_CASE_TEXTS]
    )


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    config = json.loads(
        Path(tokenizer_file("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixed.json"
    path.write_text(json.dumps(config), encoding="utf-8")
    assert_matches_reference_tokenizer(
        Vocabulary(spark, str(path), 2), str(path), ["Hello, world.\nBye.", ""]
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_plain_words_use_fast_path(name, monkeypatch):
    encoder = tokens._CachingEncoder(
        Path(tokenizer_file(name)).read_text(encoding="utf-8")
    )
    for fallback_method in ("_tokenize_together", "_tokenize_apart"):
        monkeypatch.setattr(
            encoder,
            fallback_method,
            lambda texts: pytest.fail(f"normalized one by one: {texts}"),
        )
    text = " Größere Wörter ΟΔΟΣ слово déjà" + "".join(
        f" {'x' * length}{suffix}" for length in range(45) for suffix in "ab"
    )
    assert (
        encoder.encode(pa.array([text]))[0].tolist()
        == reference_token_ids(tokenizer_file(name), text, 2)[:-1]
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("slots", [3, 5000])
def test_encodes_varied_characters_and_word_lengths_with_cold_and_warm_cache(
    name, slots, monkeypatch
):
    monkeypatch.setattr(tokens, "MAX_CACHED_PIECES", slots)
    monkeypatch.setattr(tokens, "_SLICE_BYTES", 500)
    encoder = tokens._CachingEncoder(
        Path(tokenizer_file(name)).read_text(encoding="utf-8")
    )
    texts = [f" {char} J{char}\n{char}a {char * 3}" for char in map(chr, range(0x600))]
    texts += [
        f" {'x' * length}{suffix}"
        for length in range(45)
        for suffix in ("", "\0", "a", "é")
    ]
    for _ in range(2):
        ids, offsets = encoder.encode(pa.array(texts))
        actual = [
            [*ids[start:end].tolist(), 2] for start, end in zip(offsets, offsets[1:])
        ]
        assert actual == [
            reference_token_ids(tokenizer_file(name), text, 2) for text in texts
        ]


def test_multi_character_normalizer_is_applied_to_every_word(spark, tmp_path):
    config = json.loads(
        Path(tokenizer_file("word_bpe_49k.json")).read_text(encoding="utf-8")
    )
    config["normalizer"]["normalizers"].append(
        {"type": "Replace", "pattern": {"String": "ph"}, "content": "f"}
    )
    path = tmp_path / "respelling.json"
    path.write_text(json.dumps(config), encoding="utf-8")
    assert_matches_reference_tokenizer(
        Vocabulary(spark, str(path), 2), str(path), ["A phone photograph"]
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 50_000])
def test_hash_function_is_minimal_and_perfect(size):
    keys = np.arange(size, dtype=np.uint64) * 3
    pilots = find_pilots(keys)
    assert sorted(
        slot_indices(keys, pilots[bucket_indices(keys, size)], size).tolist()
    ) == list(range(size))


def test_hash_function_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        find_pilots(np.array([4, 9, 4], np.uint64))


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    texts = mixed_corpus(seed=6)
    path = tokenizer_file("byte_bpe_50k.json")
    store_dir = tmp_path_factory.mktemp("store") / "with a space"
    write_token_store(
        create_documents_df(spark, with_edge_case_rows(texts)),
        str(store_dir),
        path,
        2,
        shard_bytes=50_000,
        keys_per_part=2,
    )
    expected = {
        doc_id: reference_token_ids(path, texts[doc_id], 2) for doc_id in sorted(texts)
    }
    return TokenStore.open(spark, str(store_dir)), store_dir, expected


def test_shards_contain_only_token_ids_in_document_order(stored):
    _, store_dir, expected = stored
    shards = [np.fromfile(path, "<u2") for path in sorted(store_dir.glob("tokens-*"))]
    assert len(shards) > 2
    assert np.concatenate(shards).tolist() == [
        token for ids in expected.values() for token in ids
    ]


def test_store_round_trips_all_documents(spark, stored):
    store, _, expected = stored
    actual = collect_by_id(store.read(spark))
    start = 0
    assert actual.keys() == expected.keys()
    for doc_id, ids in expected.items():
        row = actual[doc_id]
        assert (
            row["start"],
            row["n_tokens"],
            np.frombuffer(row["ids"], "<u4").tolist(),
        ) == (start, len(ids), ids)
        start += len(ids)


def test_get_returns_tokens_for_existing_keys_and_none_for_missing_keys(stored):
    store, _, expected = stored
    assert {doc_id: store.get(doc_id).tolist() for doc_id in expected} == expected
    assert all(store.get(doc_id) is None for doc_id in range(10_000, 10_500))


def test_read_filters_by_requested_keys(spark, stored):
    store, _, expected = stored
    sample_ids = list(expected)[::7]
    keys_df = create_documents_df(
        spark,
        [
            (doc_id, "")
            for doc_id in [*sample_ids, sample_ids[0], None, *range(9000, 9200)]
        ],
    )
    actual = collect_by_id(store.read(spark, keys_df))
    assert {
        doc_id: np.frombuffer(row["ids"], "<u4").tolist()
        for doc_id, row in actual.items()
    } == {doc_id: expected[doc_id] for doc_id in sample_ids}


def test_write_rejects_non_empty_directory(spark, stored):
    with pytest.raises(FileExistsError):
        write_token_store(
            create_documents_df(spark, {}),
            str(stored[1]),
            tokenizer_file("byte_bpe_50k.json"),
            2,
        )


@pytest.mark.parametrize("texts", [{}, {5: None}])
def test_store_handles_empty_input_and_32_bit_token_ids(spark, tmp_path, texts):
    store = write_token_store(
        create_documents_df(spark, texts),
        str(tmp_path),
        tokenizer_file("byte_bpe_50k.json"),
        end_id=70_000,
    )
    actual = [tuple(row) for row in store.read(spark).collect()]
    assert actual == [(5, 0, 1, (70_000).to_bytes(4, "little"))] * len(texts)
    assert store.get(6) is None
