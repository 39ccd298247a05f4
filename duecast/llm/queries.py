"""Queries that run each operator with its production settings on the ``documents`` table in a data directory.

Texts and token ids are reported as checksums to keep the results small enough to compare across runs.
"""

from pyspark.sql import DataFrame, SparkSession

from duecast.llm.corpus import read_corpus_table
from duecast.llm.decontamination import find_benchmark_leaks
from duecast.llm.jaccard_join import cluster_by_similarity
from duecast.llm.license_scan import scan_licenses
from duecast.llm.line_frequency import apply_quality_rules
from duecast.llm.line_templates import drop_template_lines
from duecast.llm.retrieval_packing import pack_by_retrieval
from duecast.llm.suffix_dedup import remove_repeated_bytes
from duecast.llm.text_statistics import MEASURES
from duecast.llm.token_store import write_token_store
from duecast.llm.tokens import tokenizer_file
from duecast.llm.window_dedup import remove_repeated_windows
from duecast.storage.scratch import create_scratch_folder


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each document chunk."""
    return packing_layout(read_corpus_table(spark, data_dir), tokenizer_dir)


def packing_layout(docs_df: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the :func:`packed_sequences` layout for any DataFrame of documents."""
    chunks_df = pack_by_retrieval(
        docs_df,
        tokenizer_file("word_bpe_49k.json", tokenizer_dir),
        end_id=1,
        window=2048,
    )
    return chunks_df.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "score",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document. ``score`` is the highest detection priority, scaled to [0, 1]."""
    return scan_licenses(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(phrases) AS BIGINT) AS n_base",
        "array_min(phrases.start) AS first_word",
        "array_max(phrases.start) AS last_word",
        "array_join(array_sort(array_distinct(phrases.label)), ',') AS base_labels",
        "array_join(array_sort(array_union(phrases.label, detections.label)), ',') AS labels",
        "coalesce(array_max(detections.priority), 0) / 100 AS score",
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write a token store, read it back through its index, and return a summary of each document."""
    docs_df = read_corpus_table(spark, data_dir)
    tokenizer_path = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    store = write_token_store(
        docs_df,
        output_dir or create_scratch_folder(spark).path,
        tokenizer_path,
        end_id=2,
    )
    return store.read(spark).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, using a Jaccard threshold of 0.85 on four-word shingles."""
    return cluster_by_similarity(
        read_corpus_table(spark, data_dir),
        shingle_words=4,
        threshold=0.85,
        count_links=True,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, filter result, and stats on lines removed as frequent in its source."""
    quality_df = apply_quality_rules(
        read_corpus_table(spark, data_dir), spare_originals=True
    )
    return quality_df.select(
        "doc_id",
        *MEASURES,
        "base_failed",
        "kept",
        "n_removed_lines",
        "removed_share",
        "depleted"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and return per-document deduplication stats."""
    deduped_df = remove_repeated_bytes(read_corpus_table(spark, data_dir), min_bytes=50)
    return deduped_df.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "CAST(size(spans) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word windows and return per-document deduplication stats."""
    deduped_df = remove_repeated_windows(read_corpus_table(spark, data_dir), window=20)
    return deduped_df.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items from the directory's ``benchmark`` table that have leaked into each document."""
    return find_benchmark_leaks(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def template_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines matching recurring templates and return each document's cleaned text and matched templates."""
    return drop_template_lines(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
