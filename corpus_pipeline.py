"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the input columns and recompute ``n_chars`` from the text. Null handling
follows :mod:`duecast.llm`: rows with a null id are dropped, and null text is treated as empty.

Run it with ``spark-submit corpus_pipeline.py DATA_DIR RESULT_DIR``.
"""

import sys

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duecast.llm.corpus import read_corpus_table, stage
from duecast.llm.decontamination import find_benchmark_leaks
from duecast.llm.jaccard_join import cluster_by_similarity
from duecast.llm.line_frequency import apply_quality_rules
from duecast.llm.line_templates import drop_template_lines
from duecast.llm.queries import packing_layout
from duecast.llm.text_sql import has_word, quote_identifier
from duecast.operators.joins import join_lookup
from duecast.session import build_session
from duecast.storage.scratch import scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Strip each source's frequent lines, then drop documents that are short, repetitive or lost too much text.

    The first copy of a heavily duplicated text is preserved; otherwise every copy would be removed.
    """
    return _restore_columns(
        apply_quality_rules(
            _nest_passthrough_columns(docs, "source"), spare_originals=True
        ).filter("kept")
    )


def drop_recurring_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove lines that match recurring templates, and drop documents left with no words as a result.

    Each template is kept in its first document; otherwise heavily duplicated text would be lost entirely.
    """
    cleaned = drop_template_lines(_nest_passthrough_columns(docs), keep_first=True)
    return _restore_columns(
        cleaned.filter(f"n_removed_lines = 0 OR {has_word('text')}")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster: the lowest id, with ties broken by text in ascending order."""
    clusters = cluster_by_similarity(docs, shingle_words=5, threshold=0.8)
    canonical_docs = join_lookup(
        _nest_passthrough_columns(docs),
        clusters.filter("doc_id = component_id").select("doc_id"),
        ["doc_id"],
        "left_semi",
    )
    row_num = F.row_number().over(
        Window.partitionBy("doc_id").orderBy("text", F.col("others").cast("string"))
    )
    return _restore_columns(
        canonical_docs.withColumn("turn", row_num).filter("turn = 1")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop all rows of documents contaminated by an item in the data directory's ``benchmark`` table.

    Contamination is rare, so the ids can usually be broadcast, which avoids shuffling the text.
    """
    leaks = find_benchmark_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    contaminated_ids = stage(leaks.filter("contaminated").select("doc_id"))
    return _restore_columns(
        join_lookup(
            _nest_passthrough_columns(docs).filter("doc_id IS NOT NULL"),
            contaminated_ids,
            ["doc_id"],
            "left_anti",
        )
    )


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all rows into sequences of 2,048 tokens, keeping related documents adjacent."""
    return packing_layout(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", drop_recurring_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    with scratch_scope() as scope:
        for _, stage_fn in filter_stages:
            docs = stage(stage_fn(spark, docs, sf_dir))
        return scope.keep(final_stage(spark, docs, sf_dir))


def _nest_passthrough_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Copy all columns into the ``others`` struct, with ``text`` blanked, so operators cannot overwrite them."""
    passthrough_cols = (
        F.lit("").alias(name) if name == "text" else F.col(quote_identifier(name))
        for name in docs.columns
    )
    return docs.select(
        "doc_id", "text", *required_cols, F.struct(*passthrough_cols).alias("others")
    )


def _restore_columns(nested_df: DataFrame) -> DataFrame:
    updated_cols = {"text": F.col("text"), "n_chars": F.length("text")}
    fields = nested_df.schema["others"].dataType
    columns = (
        (
            updated_cols[f.name].cast(f.dataType)
            if f.name in updated_cols
            else F.col("others")[f.name]
        )
        for f in fields
    )
    return nested_df.select(
        *(column.alias(name) for column, name in zip(columns, fields.names))
    )


if __name__ == "__main__":
    data_folder, result_folder = sys.argv[1:]
    run(build_session(), data_folder).write.parquet(result_folder)
