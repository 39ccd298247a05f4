"""Read text files with line numbers, without forcing each file into a single task."""

from pyspark.sql import DataFrame, SparkSession

from duecast.functions.expressions import with_columns, aggregate_by
from duecast.operators.joins import join_lookup
from duecast.operators.ordering import with_row_number
from duecast.storage.scratch import materialize


def read_numbered_lines(
    spark: SparkSession,
    path: str,
    manifest: DataFrame | None = None,
    id_offset: int = 0,
) -> DataFrame:
    """Read a file, directory tree or glob as ``file_id``, ``line_no``, ``line_text`` and ``file_path``.

    Large files are split into blocks and read in parallel. Lines are numbered within their block,
    then offset by the number of lines in the file's preceding blocks.

    A file whose path ends in a ``file_name`` from ``manifest`` takes that entry's ``file_id``. Other
    files are numbered in path order, above both ``id_offset`` and the highest manifest id.
    """
    text = spark.read.text(path, recursiveFileLookup=True)
    lines = materialize(
        text.selectExpr(
            "_metadata.file_path AS file_path",
            "_metadata.file_block_start AS block_start",
            "monotonically_increasing_id() AS read_order",
            "value AS line_text",
        )
    )
    blocks = materialize(
        aggregate_by(
            lines,
            ["file_path", "block_start"],
            first_read="min(read_order)",
            size="count(*)",
        )
    )
    offsets = with_columns(
        blocks,
        lines_before="sum(size) OVER (PARTITION BY file_path ORDER BY block_start) - size",
    )
    files = _assign_file_ids(
        blocks.selectExpr("file_path").distinct(), manifest, id_offset
    )
    lines_with_offsets = join_lookup(
        lines,
        materialize(offsets.join(files, "file_path")),
        ["file_path", "block_start"],
    )
    line_no_expr = "lines_before + read_order - first_read + 1 AS line_no"
    return lines_with_offsets.selectExpr(
        "file_id", line_no_expr, "line_text", "file_path"
    )


def _assign_file_ids(
    files: DataFrame, manifest: DataFrame | None, id_offset: int
) -> DataFrame:
    numbered = with_row_number(files, [], ["file_path"], "position")
    if manifest is None:
        return numbered.selectExpr("file_path", f"{id_offset} + position AS file_id")
    id_offset = max(
        id_offset,
        aggregate_by(manifest, highest="max(file_id)").first()["highest"] or 0,
    )
    joined = numbered.join(_match_manifest_ids(files, manifest), "file_path", "left")
    return joined.selectExpr(
        "file_path", f"coalesce(file_id, {id_offset} + position) AS file_id"
    )


def _match_manifest_ids(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Match files to manifest entries one-to-one, preferring the longest matching path suffix."""
    path_parts = with_columns(
        files, parts="split(url_decode(replace(file_path, '+', '%2B')), '/')"
    )
    suffixes = "transform(parts, (part, at) -> array_join(slice(parts, at + 1, size(parts)), '/'))"
    matches = path_parts.selectExpr(
        "file_path", f"explode({suffixes}) AS file_name"
    ).join(manifest, "file_name")
    longest_matches = aggregate_by(
        matches,
        ["file_path"],
        file_id="max(struct(length(file_name), file_id)).file_id",
    )
    return aggregate_by(longest_matches, ["file_id"], file_path="min(file_path)")
