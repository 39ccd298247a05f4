"""Tests for BM25 retrieval and retrieval-based sequence packing."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from duecast.llm import retrieval_packing
from duecast.llm.arrays import lengths_to_offsets
from duecast.llm.retrieval_packing import (
    K1,
    B,
    Bm25Index,
    CorpusStatistics,
    pack_by_retrieval,
)
from duecast.llm.tokens import tokenizer_file
from tests.llm.corpora import mixed_corpus, generate_text, create_documents_df
from tests.llm.test_tokens import reference_token_ids
from tests.test_query_plans import count_operator_output_rows


def collect_packed_pieces(spark, rows, window, partitions=3, **options):
    docs_df = create_documents_df(spark, rows, partitions)
    pieces_df = pack_by_retrieval(
        docs_df, tokenizer_file("word_bpe_49k.json"), 1, window, **options
    )
    return sorted(
        pieces_df.collect(), key=lambda piece: (piece["sequence_id"], piece["offset"])
    )


def encode_text(text):
    return reference_token_ids(tokenizer_file("word_bpe_49k.json"), text, 1)


def bm25_scores(docs, seed, query_terms):
    doc_frequencies = Counter(term for doc in docs for term in set(doc))
    mean_length = sum(map(len, docs)) / len(docs)

    def term_weight(term, doc):
        idf = math.log1p(
            (len(docs) - doc_frequencies[term] + 0.5) / (doc_frequencies[term] + 0.5)
        )
        return (
            idf
            * doc.count(term)
            * (K1 + 1)
            / (doc.count(term) + K1 * (1 - B + B * len(doc) / mean_length))
        )

    query = sorted(
        set(docs[seed]), key=lambda term: (-term_weight(term, docs[seed]), term)
    )[:query_terms]
    return [sum(term_weight(term, doc) for term in query) for doc in docs]


def test_index_scores_match_bm25_formula():
    rng = random.Random(0)
    docs = [
        [int(60 ** rng.random()) for _ in range(rng.randrange(1, 40))]
        for _ in range(30)
    ]
    ids = np.concatenate(docs).astype(np.uint16)
    doc_frequencies = np.bincount([term for doc in docs for term in set(doc)])
    index = Bm25Index(
        ids,
        lengths_to_offsets(list(map(len, docs))),
        CorpusStatistics.of(doc_frequencies, len(docs), len(ids)),
    )
    for seed in range(len(docs)):
        assert index.scores(seed, 6) == pytest.approx(bm25_scores(docs, seed, 6))


@pytest.mark.parametrize(("window", "shard_tokens"), [(2048, 1 << 21), (100, 9000)])
def test_packs_every_token_exactly_once_and_fills_sequences(
    spark, window, shard_tokens
):
    texts = mixed_corpus(seed=7)
    pieces = collect_packed_pieces(
        spark, [*texts.items(), (None, "no id")], window, shard_tokens=shard_tokens
    )
    sequence_lengths = Counter()
    tokens_by_doc = defaultdict(list)
    for piece in pieces:
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        assert (piece["start"], 4 * piece["length"]) == (
            len(tokens_by_doc[piece["doc_id"]]),
            len(piece["ids"]),
        )
        tokens_by_doc[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
    assert tokens_by_doc == {
        doc_id: encode_text(text) for doc_id, text in texts.items()
    }
    assert all(
        piece["doc_tokens"] == len(tokens_by_doc[piece["doc_id"]]) for piece in pieces
    )
    assert max(sequence_lengths.values()) == window
    assert all(
        length == window or sequence_id + 1 not in sequence_lengths
        for sequence_id, length in sequence_lengths.items()
    )
    assert pieces == collect_packed_pieces(
        spark,
        dict(reversed(texts.items())),
        window,
        partitions=1,
        shard_tokens=shard_tokens,
    )


def test_sequences_use_top_scoring_unused_neighbours_of_seed(spark):
    rng = random.Random(8)
    texts = {
        doc_id: generate_text(rng, rng.randrange(3, 30), 300) for doc_id in range(50)
    }
    docs = [encode_text(text) for text in texts.values()]
    unused_ids = set(texts)
    for piece in collect_packed_pieces(spark, texts, 128, query_terms=8):
        if piece["offset"] == 0:
            scores = bm25_scores(docs, piece["doc_id"], 8)
        else:
            assert (
                piece["score"]
                == pytest.approx(scores[piece["doc_id"]])
                == max(scores[doc_id] for doc_id in unused_ids)
            )
        unused_ids.discard(piece["doc_id"])


@pytest.mark.parametrize(
    "options", [{}, {"pass_neighbours": 2500}], ids=["one pass", "several passes"]
)
def test_finds_top_neighbours_across_shards(spark, many_tasks, options):
    rng = random.Random(9)
    texts = {
        doc_id: generate_text(rng, rng.randrange(3, 30), 300) for doc_id in range(150)
    }
    docs = [encode_text(text) for text in texts.values()]
    unused_ids = set(texts)
    for piece in collect_packed_pieces(
        spark, texts, 128, query_terms=8, shard_tokens=1000, **options
    ):
        if piece["offset"] == 0:
            scores = bm25_scores(docs, piece["doc_id"], 8)
        else:
            assert (
                piece["score"]
                == pytest.approx(scores[piece["doc_id"]])
                == max(scores[doc_id] for doc_id in unused_ids)
            )
        if piece["start"] + piece["length"] == piece["doc_tokens"]:
            unused_ids.remove(piece["doc_id"])
    assert not unused_ids


def test_breaks_ties_by_lowest_id_and_packs_duplicate_rows(spark):
    rows = [
        (4, "red fox"),
        (3, "blue whale"),
        (2, "red fox"),
        (1, "blue whale"),
        (1, "blue whale"),
        (5, None),
    ]
    assert [piece["doc_id"] for piece in collect_packed_pieces(spark, rows, 9)] == [
        1,
        1,
        3,
        2,
        4,
        5,
    ]


def test_empty_input_returns_no_pieces(spark):
    assert collect_packed_pieces(spark, {}, 2048) == []


@pytest.mark.parametrize(
    ("query_terms", "depth"), [(1, 3), (7, 5), (24, 64), (24, 900)]
)
def test_score_bound_pruning_preserves_exact_top_k(query_terms, depth):
    rng = random.Random(3)
    docs = [
        [int(3000 ** rng.random()) for _ in range(rng.randrange(1, 80))]
        for _ in range(1200)
    ]
    docs += [docs[0]] * 300 + [[1] * 255, [2] * 70_000 + [2999] * 300]
    rng.shuffle(docs)
    term_counts = np.array([np.bincount(doc, minlength=3000) for doc in docs])
    lengths = term_counts.sum(axis=1)
    statistics = CorpusStatistics.of(
        (term_counts > 0).sum(axis=0), len(docs), lengths.sum()
    )
    length_norm = K1 * (1 - B + B * lengths / statistics.mean_length)
    weights = np.pad(
        statistics.idf * term_counts * (K1 + 1) / (term_counts + length_norm[:, None]),
        [(0, 0), (0, 1)],
    )
    queries = np.argsort(-weights, kind="stable")[:, :query_terms]
    queries[np.take_along_axis(weights, queries, axis=1) == 0] = -1

    rankings = retrieval_packing._Rankings.vacant(len(queries), depth)
    for shard in np.split(np.arange(len(docs)), [1, 700])[::-1]:
        ids = np.concatenate([docs[doc_id] for doc_id in shard]).astype(np.uint16)
        rankings.search(
            Bm25Index(ids, lengths_to_offsets(lengths[shard]), statistics),
            queries,
            shard,
            lengths[shard],
        )
    scores = sum(weights.T[terms] for terms in queries.T)
    assert (
        np.sort(rankings.keys) == np.sort(np.arange(len(docs)) * 1j - scores)[:, :depth]
    ).all()
    assert (rankings.unplaced == lengths[rankings.keys.imag.astype(int)]).all()


def generate_multilingual_docs(size):
    """Generate synthetic documents as term ID arrays, in four languages with disjoint vocabularies."""
    rng = np.random.default_rng(6)
    return [
        doc_id % 4 * 200 + (200 ** rng.random(rng.integers(20, 400))).astype(int)
        for doc_id in range(size)
    ]


def assert_ranked_as_by_brute_force(docs, seeds, depth, query_terms=24):
    term_counts = np.array([np.bincount(doc, minlength=800) for doc in docs])
    lengths = term_counts.sum(axis=1)
    statistics = CorpusStatistics.of(
        (term_counts > 0).sum(axis=0), len(docs), lengths.sum()
    )
    length_norm = K1 * (1 - B + B * lengths / statistics.mean_length)
    weights = (
        statistics.idf * term_counts * (K1 + 1) / (term_counts + length_norm[:, None])
    )
    queries = np.argsort(-weights[:seeds], kind="stable")[:, :query_terms]
    index = Bm25Index(
        np.concatenate(docs).astype(np.uint16), lengths_to_offsets(lengths), statistics
    )
    rankings = retrieval_packing._Rankings.vacant(seeds, depth)
    rankings.search(index, queries, np.arange(len(docs)), lengths)
    scores = sum(weights.T[terms] for terms in queries.T)
    assert (
        np.sort(rankings.keys) == np.sort(np.arange(len(docs)) * 1j - scores)[:, :depth]
    ).all()


def test_search_scores_few_documents_beyond_top_k(monkeypatch):
    score_pairs = Bm25Index.score_pairs
    pair_counts = []
    monkeypatch.setattr(
        Bm25Index,
        "score_pairs",
        lambda *args: pair_counts.append(len(args[-1])) or score_pairs(*args),
    )
    assert_ranked_as_by_brute_force(
        generate_multilingual_docs(12_000), seeds=200, depth=20
    )
    assert sum(pair_counts) < 1.25 * 200 * 20


def test_query_skips_most_documents_in_other_languages(monkeypatch):
    offer = retrieval_packing._TopKCandidates.offer
    candidate_counts = []
    monkeypatch.setattr(
        retrieval_packing._TopKCandidates,
        "offer",
        lambda *args: candidate_counts.append(args[-1].size) or offer(*args),
    )
    assert_ranked_as_by_brute_force(
        generate_multilingual_docs(12_000), seeds=200, depth=20
    )
    assert sum(candidate_counts) < 200 * 12_000 / 2


@pytest.mark.parametrize("query_terms", [24, 100])
def test_many_duplicate_candidates_are_ranked_by_id(query_terms):
    docs = generate_multilingual_docs(1000)
    assert_ranked_as_by_brute_force(
        docs + docs[:4] * 1500, seeds=1000, depth=300, query_terms=query_terms
    )


def test_multi_pass_packing_joins_corpus_only_once(spark, monkeypatch):
    rng = random.Random(4)
    texts = {
        doc_id: generate_text(rng, rng.randrange(3, 30), 300) for doc_id in range(90)
    }
    dataframe_cls = type(spark.range(0))
    join_calls = []
    join = dataframe_cls.join
    monkeypatch.setattr(
        dataframe_cls, "join", lambda *args: join_calls.append(args) or join(*args)
    )
    lengths = Counter()
    for piece in collect_packed_pieces(spark, texts, 64, pass_neighbours=1500):
        lengths[piece["doc_id"]] += piece["length"]
    assert lengths == {doc_id: len(encode_text(text)) for doc_id, text in texts.items()}
    assert len(join_calls) == 1


def test_seed_selection_does_not_list_all_documents_in_every_pass(spark):
    rng = random.Random(5)
    texts = {
        doc_id: generate_text(rng, rng.randrange(3, 30), 300) for doc_id in range(90)
    }
    row_count = count_operator_output_rows(
        spark,
        lambda: collect_packed_pieces(spark, texts, 64, pass_neighbours=1500),
        "MapInArrow.*query",
    )
    assert len(texts) <= row_count < 2 * len(texts)


def run_sharded_search(docs, num_queries, partitions, share, depth):
    """Search each partition separately and return the merged rankings row and the brute-force ranking keys."""
    term_counts = np.array([np.bincount(doc, minlength=800) for doc in docs])
    lengths = term_counts.sum(axis=1)
    statistics = CorpusStatistics.of(
        (term_counts > 0).sum(axis=0), len(docs), lengths.sum()
    )
    length_norm = K1 * (1 - B + B * lengths / statistics.mean_length)
    weights = (
        statistics.idf * term_counts * (K1 + 1) / (term_counts + length_norm[:, None])
    )
    queries = np.argsort(-weights[:num_queries], kind="stable")[:, :24]
    rows = []
    for partition in partitions:
        rankings = retrieval_packing._Rankings.vacant(num_queries, depth)
        for shard in np.array_split(partition, 2):
            ids = np.concatenate([docs[doc_id] for doc_id in shard]).astype(np.uint16)
            rankings.search(
                Bm25Index(ids, lengths_to_offsets(lengths[shard]), statistics),
                queries,
                shard,
                lengths[shard],
                share,
            )
        rows.append(pa.table(rankings.leading(share).as_row(0)))
    keys = np.arange(len(docs)) * 1j - sum(weights.T[terms] for terms in queries.T)
    return (
        retrieval_packing._merge_rankings(pa.concat_tables(rows), share, depth),
        np.sort(keys)[:, :depth],
    )


def test_half_depth_per_task_is_sufficient_with_duplicates_in_one_partition():
    docs = generate_multilingual_docs(1200)
    partitions = [*np.array_split(np.arange(1200), 6), np.arange(1200, 1400)[::-1]]
    merged, expected = run_sharded_search(
        docs + docs[:2] * 100, 40, partitions, share=32, depth=64
    )
    assert all(merged["is_whole"][0].as_py())
    assert (retrieval_packing._Rankings.read(merged).keys == expected).all()


def test_rankings_flagged_complete_match_brute_force():
    merged, expected = run_sharded_search(
        generate_multilingual_docs(1200),
        200,
        np.array_split(np.arange(1200), 6),
        15,
        64,
    )
    is_complete = np.frombuffer(merged["is_whole"][0].as_py(), bool)
    is_correct = (retrieval_packing._Rankings.read(merged).keys == expected).all(axis=1)
    assert is_complete.any() and is_correct[is_complete].all() and not is_correct.all()


def test_underestimated_per_task_limit_does_not_change_output(
    spark, many_tasks, monkeypatch
):
    rng = random.Random(2)
    texts = {
        doc_id: generate_text(rng, rng.randrange(3, 30), 300) for doc_id in range(60)
    }
    expected = collect_packed_pieces(spark, texts, 128)
    monkeypatch.setattr(retrieval_packing, "_likely_share", lambda depth, num_tasks: 2)
    assert collect_packed_pieces(spark, texts, 128) == expected


def test_term_frequencies_above_255_are_not_truncated(spark):
    texts = {
        doc_id: "fox " * count + "red"
        for doc_id, count in enumerate([1, 254, 255, 256, 70_000])
    }
    seed, *neighbours = collect_packed_pieces(spark, texts, 100_000)
    scores = bm25_scores(
        [encode_text(text) for text in texts.values()], seed["doc_id"], 24
    )
    assert len(neighbours) == 4
    assert [piece["score"] for piece in neighbours] == pytest.approx(
        [scores[piece["doc_id"]] for piece in neighbours], 1e-12
    )


def test_input_with_enough_files_is_scanned_once_without_shuffle(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(1)
    parallelism = spark.sparkContext.defaultParallelism
    texts = {
        doc_id: generate_text(rng, rng.randrange(3, 30), 300)
        for doc_id in range(4 * parallelism)
    }
    create_documents_df(spark, texts).write.option("maxRecordsPerFile", 2).parquet(
        str(tmp_path / "docs")
    )
    expected = collect_packed_pieces(spark, texts, 64)
    stage = retrieval_packing.stage
    staged_dfs = []
    monkeypatch.setattr(
        retrieval_packing, "stage", lambda rows: staged_dfs.append(rows) or stage(rows)
    )
    docs_df = spark.read.parquet(str(tmp_path / "docs"))
    pieces = pack_by_retrieval(
        docs_df, tokenizer_file("word_bpe_49k.json"), 1, 64
    ).collect()
    assert (
        sorted(pieces, key=lambda piece: (piece["sequence_id"], piece["offset"]))
        == expected
    )
    (scan_df,) = (
        df for df in staged_dfs if set(df.inputFiles()) & set(docs_df.inputFiles())
    )
    assert "Exchange" not in scan_df._jdf.queryExecution().executedPlan().toString()
