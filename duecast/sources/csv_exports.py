"""Parse numbered CSV lines into typed records, rejected lines and a parse report."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from duecast.functions import csv_text
from duecast.functions.expressions import (
    with_columns,
    literal,
    inline_structs,
    union_by_name,
    named_struct,
    aggregate_by,
)
from duecast.operators.joins import join_lookup
from duecast.sources.schemas import Schema
from duecast.storage.scratch import materialize

LINE_KEY = ("file_id", "line_no")

_REJECTION_REASON_EXPR = """CASE
    WHEN header_size IS NULL THEN 'no_header'
    WHEN fields IS NULL THEN 'broken_quoting'
    WHEN array_size(fields) <> header_size THEN 'field_count'
END"""


@dataclass(frozen=True)
class CsvExport:
    """The parsed CSV files of one export type.

    Attributes:
        parsed: Every non-empty data line, as either a typed record or a rejected line.
        schema: The declared column names and types.
        file_ids: The file id of every input line, including those of header-only files.
    """

    parsed: DataFrame
    schema: Schema
    file_ids: DataFrame

    @classmethod
    def parse(cls, lines: DataFrame, schema: Schema) -> "CsvExport":
        """Parse ``lines`` (``file_id``, ``line_no``, ``line_text``) using each file's own header.

        Headers are converted to column positions and joined to the lines, so a large file
        stays distributed across multiple tasks.
        """
        non_empty = lines.filter("line_text <> ''")
        headers = materialize(_header_positions(non_empty, schema))
        data_lines = join_lookup(
            non_empty.filter("line_no > 1"), headers, ["file_id"], "left"
        )
        tokenized = with_columns(
            data_lines,
            fields=csv_text.split_fields("line_text"),
            reason=_REJECTION_REASON_EXPR,
        )
        extracted = with_columns(
            tokenized,
            **{
                name: f"if(reason IS NULL, get(fields, at_{name}), NULL)"
                for name in schema
            },
        )
        unquoted = with_columns(
            extracted, **{name: csv_text.unquote(name) for name in schema}
        )
        normalized = with_columns(
            unquoted,
            **{f"text_{name}": csv_text.null_if_missing(name) for name in schema},
        )
        typed = with_columns(
            normalized,
            **{
                name: csv_text.parse_typed_value(f"text_{name}", dtype)
                for name, dtype in schema.items()
            },
        )
        parsed = typed.selectExpr(
            *LINE_KEY,
            *_file_path_columns(lines),
            *schema,
            *(
                f"text_{name} IS NOT NULL AND {name} IS NULL AS unreadable_{name}"
                for name in _non_string_columns(schema)
            ),
            "reason",
            "if(reason IS NULL, NULL, line_text) AS line_text",
        )
        return cls(
            parsed, schema, lines.selectExpr("file_id", *_file_path_columns(lines))
        )

    def stored(self) -> "CsvExport":
        """Return a copy with ``parsed`` materialized, to avoid reparsing for each output."""
        return replace(self, parsed=materialize(self.parsed))

    def records(self) -> DataFrame:
        """Return the typed records with their source file id and line number."""
        return self.parsed.filter("reason IS NULL").selectExpr(*LINE_KEY, *self.schema)

    def rejected_lines(self) -> DataFrame:
        """Return rejected lines with their raw text, rejection reason and ``file_path``, if available."""
        rejected = self.parsed.filter("reason IS NOT NULL")
        return rejected.selectExpr(
            *LINE_KEY, *_file_path_columns(rejected), "reason", "line_text"
        )

    def unreadable_values(self) -> DataFrame:
        """Count the non-null values that failed to parse in each date and numeric column."""
        count_exprs = {
            name: f"count_if(unreadable_{name})"
            for name in _non_string_columns(self.schema)
        }
        unpivot_expr = inline_structs(
            named_struct(column_name=literal(name), unreadable=name)
            for name in count_exprs
        )
        return aggregate_by(
            self.parsed, records="count_if(reason IS NULL)", **count_exprs
        ).selectExpr(unpivot_expr, "records")


def flag_duplicates(records: DataFrame, key: str) -> DataFrame:
    """Add ``is_repeat``, which is true if an earlier record, by file and line, has the same non-null key."""
    first_occurrence = f"min(struct({', '.join(LINE_KEY)}))"
    key_counts = aggregate_by(
        records.filter(f"{key} IS NOT NULL"),
        [key],
        first=first_occurrence,
        size="count(*)",
    )
    duplicate_keys = key_counts.filter("size > 1").selectExpr(
        key, "first.file_id AS first_file", "first.line_no AS first_line"
    )
    return join_lookup(records, materialize(duplicate_keys), [key], "left").selectExpr(
        *records.columns,
        "(file_id <> first_file OR line_no <> first_line) IS TRUE AS is_repeat",
    )


def reconcile_manifest(
    manifest: DataFrame, invoices: CsvExport, payments: CsvExport
) -> DataFrame:
    """Validate the exports against the manifest, returning one row per expected or received file."""
    sources = [
        manifest.selectExpr("file_id", "expected_rows"),
        invoices.parsed.selectExpr(
            "file_id", "reason IS NULL AS is_record", "cleared_date IS NULL AS undated"
        ),
        payments.parsed.selectExpr("file_id", "reason IS NULL AS is_record"),
        invoices.file_ids,
        payments.file_ids,
    ]
    file_stats = aggregate_by(
        union_by_name(sources, fill=True),
        ["file_id"],
        expected_rows="max(expected_rows)",
        found_rows="count_if(is_record)",
        rejected_lines="count_if(NOT is_record)",
        null_cleared_dates="count_if(is_record AND undated)",
        **{name: f"max({name})" for name in _file_path_columns(invoices.file_ids)},
    )
    return with_columns(
        file_stats,
        passed="found_rows <=> expected_rows AND rejected_lines = 0 AND null_cleared_dates = 0",
    )


def _header_positions(lines: DataFrame, schema: Schema) -> DataFrame:
    """Return each file's column count and the header index of each schema column (-1 if missing)."""
    fields = csv_text.split_fields(csv_text.strip_byte_order_mark("line_text"))
    headers = with_columns(
        lines.filter("line_no = 1"),
        names=f"transform({fields}, field -> {csv_text.unquote('field')})",
    )
    return headers.selectExpr(
        "file_id",
        "array_size(names) AS header_size",
        *(
            f"int(array_position(names, {literal(name)})) - 1 AS at_{name}"
            for name in schema
        ),
    )


def _file_path_columns(lines: DataFrame) -> list[str]:
    """Return ``["file_path"]`` if the column exists, else ``[]``. Only lines read from files have it."""
    return [name for name in lines.columns if name == "file_path"]


def _non_string_columns(schema: Schema) -> list[str]:
    return [name for name, dtype in schema.items() if dtype != "string"]
