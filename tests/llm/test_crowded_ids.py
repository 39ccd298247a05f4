"""Tests for key skew, using a synthetic corpus where two ids account for most rows, as after a faulty export."""

import random
from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from duecast.llm.blocks import Blocks
from duecast.llm.jaccard_join import cluster_by_similarity
from duecast.llm.retrieval_packing import pack_by_retrieval
from duecast.llm.suffix_dedup import remove_repeated_bytes
from duecast.llm.token_store import write_token_store
from duecast.llm.tokens import tokenizer_file
from duecast.llm.window_dedup import remove_repeated_windows
from duecast.storage.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, generate_text, create_documents_df
from tests.llm.test_tokens import reference_token_ids

COPIES, BLANKS = 12_000, 80_000
ARTICLE = generate_text(random.Random(1), 60, 10_000)
TEXTS = {
    1: generate_text(random.Random(2), 60, 10_000),
    2: ARTICLE,
    3: f"{ARTICLE} end",
    4: None,
}


@pytest.fixture(scope="module")
def docs(spark):
    duplicates_df = spark.range(COPIES).selectExpr(
        "2L", f"concat('{ARTICLE}', if(id % 2 = 0, '', ' again'))"
    )
    null_texts_df = spark.range(BLANKS).selectExpr("4L", "string(NULL)")
    return materialize(
        create_documents_df(spark, TEXTS)
        .select("doc_id", "text")
        .union(duplicates_df)
        .union(null_texts_df)
    )


def test_skewed_ids_are_deduplicated_before_reaching_a_block(docs):
    groups = Blocks.deal(docs).rows.groupBy("block")
    sizes_df = groups.applyInArrow(
        lambda rows: pa.table({"rows": [len(rows)]}), "rows long"
    )
    assert [row["rows"] for row in sizes_df.collect()] == [len(TEXTS)]


def test_deduplication_uses_min_text_per_id(docs):
    kept_words = {
        doc_id: row["text"].split()
        for doc_id, row in collect_by_id(remove_repeated_windows(docs)).items()
    }
    assert kept_words == {
        doc_id: kept
        for doc_id, (kept, _) in brute_force.without_repeated_windows(TEXTS, 20).items()
    }
    kept_bytes = {
        doc_id: row["kept"]
        for doc_id, row in collect_by_id(
            remove_repeated_bytes(docs, min_bytes=50)
        ).items()
    }
    assert kept_bytes == {
        doc_id: kept
        for doc_id, (kept, _) in brute_force.without_repeated_bytes(TEXTS, 50).items()
    }
    assert dict(
        cluster_by_similarity(docs).select("doc_id", "component_id").collect()
    ) == {1: 1, 2: 2, 3: 2, 4: 4}


def test_token_store_contains_min_text_per_id(docs, tmp_path):
    tokenizer_path = tokenizer_file("byte_bpe_50k.json")
    store = write_token_store(docs, str(tmp_path), tokenizer_path, end_id=2)
    assert all(
        store.get(doc_id).tolist() == reference_token_ids(tokenizer_path, text, 2)
        for doc_id, text in TEXTS.items()
    )


def test_packing_distributes_skewed_ids_across_shards_without_losing_rows(docs):
    tokenizer_path = tokenizer_file("word_bpe_49k.json")
    shard_tokens = 100_000
    chunks_df = pack_by_retrieval(
        docs, tokenizer_path, end_id=1, shard_tokens=shard_tokens
    )
    sharded_df = chunks_df.selectExpr(
        "shiftright(sequence_id, 32) AS shard",
        "doc_id",
        "length",
        "int(start = 0) AS rows",
    )
    tokens_per_shard = Counter()
    rows_per_id = Counter()
    for shard, doc_id, length, count in (
        sharded_df.groupBy("shard", "doc_id").sum("length", "rows").collect()
    ):
        tokens_per_shard[shard] += length
        rows_per_id[doc_id] += count
    assert rows_per_id == {1: 1, 2: COPIES + 1, 3: 1, 4: BLANKS + 1}
    assert max(tokens_per_shard.values()) <= shard_tokens


def test_pipeline_keeps_one_row_per_skewed_id(spark, docs):
    deduplicated = collect_by_id(corpus_pipeline.drop_near_duplicates(spark, docs, ""))
    assert {doc_id: row["text"] for doc_id, row in deduplicated.items()} == {
        1: TEXTS[1],
        2: ARTICLE,
        4: None,
    }
