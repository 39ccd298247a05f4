"""Document loading, preprocessing and worker setup shared by all operators."""

import io
import math
import zipfile
from collections.abc import Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from duecast.functions.expressions import union_by_name, aggregate_by
from duecast.operators.joins import join_lookup
from duecast.storage.files import Location
from duecast.storage.scratch import materialize, create_scratch_folder

DOC_ID = "CAST(doc_id AS BIGINT)"
TEXT = "make_valid_utf8(coalesce(CAST(text AS STRING), ''))"

# An id is skewed if its rows, excluding the largest, exceed this many bytes. Row size is text plus a fixed overhead.
MAX_DUPLICATE_BYTES = 1 << 20
_ROW_BYTES = "16L + coalesce(octet_length(CAST(text AS STRING)), 0)"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PACKAGE_NAME = __name__.partition(".")[0]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet((Location(spark, data_dir) / f"{name}.parquet").path)


def select_texts(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_exprs``, dropping null ids and treating null text as empty."""
    return docs.filter("doc_id IS NOT NULL").selectExpr(
        f"{DOC_ID} AS doc_id", f"{TEXT} AS text", *extra_exprs
    )


def measure_id_skew(
    rows: DataFrame, weight_expr: str, skew_threshold: int
) -> DataFrame:
    """Return the ``total`` and ``largest`` row weight per ``doc_id``, flagging skewed ids as ``crowded``."""
    weights = rows.filter("doc_id IS NOT NULL").selectExpr(
        f"{DOC_ID} AS doc_id", f"{weight_expr} AS weight"
    )
    is_skewed = f"sum(weight) - max(weight) > {skew_threshold}"
    return aggregate_by(
        weights,
        ["doc_id"],
        total="sum(weight)",
        largest="max(weight)",
        crowded=is_skewed,
    )


def deduplicate_skewed_ids(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return the output of :func:`select_texts` with skewed ids deduplicated, and its size in bytes.

    Intended for operators that shuffle by id and keep each id's minimum text. Skewed ids are reduced
    to that text by partial aggregation, so they can't overload a task. The few duplicates of other
    ids are left for the downstream task to drop, which avoids a shuffle of the corpus.
    """
    texts = select_texts(docs)
    id_stats = measure_id_skew(docs, _ROW_BYTES, MAX_DUPLICATE_BYTES)
    total_bytes, has_skew = aggregate_by(
        id_stats,
        size="sum(if(crowded, largest, total))",
        any_crowded="bool_or(crowded)",
    ).first()
    if has_skew:
        skewed_ids = stage(id_stats.filter("crowded").select("doc_id"))
        min_texts = aggregate_by(
            join_lookup(texts, skewed_ids, ["doc_id"], "left_semi"),
            ["doc_id"],
            text="min(text)",
        )
        texts = union_by_name(
            [join_lookup(texts, skewed_ids, ["doc_id"], "left_anti"), stage(min_texts)]
        )
    return texts, total_bytes or 0


def num_partitions_for(total_size: float, partition_size: int) -> int:
    """Return the number of partitions needed to hold ``total_size``, with a minimum of one."""
    return max(1, math.ceil(total_size / partition_size))


def stage(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` in the shared scratch folder and clean up the resulting shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def ship_package_to_workers(spark: SparkSession) -> None:
    """Make this library importable in the Python workers, once per application."""
    if spark.sparkContext in _shipped_contexts:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_source_files(files(_PACKAGE_NAME), _PACKAGE_NAME):
            archive.writestr(name, source)
    file_system, path = (
        create_scratch_folder(spark) / f"{_PACKAGE_NAME}-workers.zip"
    ).resolve()
    stream = file_system.create(path, False)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(file_system.makeQualified(path).toUri().toString())
    _shipped_contexts.add(spark.sparkContext)


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
