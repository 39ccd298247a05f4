"""Readers for the input tables in a data directory.

Each table is stored as ``<table_name>.parquet``, either a file or a directory. Invoices and payments may
instead be provided as ``invoices.csv`` and ``invoice_payments.csv``, in which case their ids are strings.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from duecast.functions.expressions import (
    with_columns,
    literal,
    union_by_name,
    aggregate_by,
)
from duecast.functions.numeric import null_non_finite
from duecast.operators.rules import require_invariants
from duecast.sources import schemas
from duecast.sources.csv_exports import CsvExport
from duecast.sources.text_files import read_numbered_lines
from duecast.storage.files import Location

_CSV_TABLES = ("invoices", "invoice_payments")

# A CSV payment's sequence number packs the line number into this many low bits, with the file id above them.
_LINE_BITS = 40


def has_table(spark: SparkSession, data_dir: str, table_name: str) -> bool:
    """Return whether the table exists in ``data_dir``."""
    return _resolve_table_location(spark, data_dir, table_name).exists()


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table, replacing NaN and infinite values with null."""
    return null_non_finite(scan_table(spark, data_dir, table_name))


def scan_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table using its declared schema, without cleaning any values."""
    path = _resolve_table_location(spark, data_dir, table_name).path
    if path.endswith(".csv"):
        return _read_csv(spark, path, schemas.TABLES[table_name])
    return spark.read.schema(schemas.to_ddl(schemas.TABLES[table_name])).parquet(path)


def read_files_since(
    spark: SparkSession, data_dir: str, table_name: str, files: DataFrame
) -> DataFrame:
    """Like :func:`read_table`, but skip Parquet files older than the table's oldest entry in ``files``.

    ``files`` contains rows from :func:`list_input_files`.
    """
    table_files = files.filter(f"table_name = {literal(table_name)}")
    min_mtime_micros = aggregate_by(
        table_files, micros="unix_micros(min(modified_at))"
    ).first()["micros"]
    df = scan_table(spark, data_dir, table_name)
    if _resolve_table_location(spark, data_dir, table_name).path.endswith(".parquet"):
        df = df.filter(
            f"_metadata.file_modification_time >= timestamp_micros(bigint({literal(min_mtime_micros)}))"
        )
    return null_non_finite(df)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet input table as a streaming DataFrame that picks up new files."""
    location = Location(spark, data_dir) / f"{table_name}.parquet"
    # The streaming file source rejects a single file path, but accepts a glob matching only that file.
    path = (
        (Location(spark, data_dir) / f"{{{table_name}}}.parquet").path
        if location.is_file()
        else location.path
    )
    reader = spark.readStream.schema(schemas.to_ddl(schemas.TABLES[table_name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return null_non_finite(reader.parquet(path))


def read_export_lines(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    path: str | None = None,
    id_offset: int = 0,
) -> DataFrame:
    """Read one export type's numbered lines from ``path`` if given, otherwise from ``table_name``.

    Files listed in the directory's optional ``export_files`` manifest take their ids from it.
    """
    if path is None:
        return read_table(spark, data_dir, table_name)
    manifest = (
        read_table(spark, data_dir, "export_files")
        if has_table(spark, data_dir, "export_files")
        else None
    )
    return read_numbered_lines(spark, path, manifest, id_offset)


def read_both_exports(
    spark: SparkSession,
    data_dir: str,
    invoice_files: str | None = None,
    payment_files: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Read invoice and payment lines with :func:`read_export_lines`. File ids are unique across both."""
    if (invoice_files is None) != (payment_files is None):
        raise ValueError("give both invoice_files and payment_files, or neither")
    invoice_lines = read_export_lines(
        spark, data_dir, "invoice_csv_lines", invoice_files
    )
    max_file_id = (
        aggregate_by(invoice_lines, highest="coalesce(max(file_id), 0)").first()[
            "highest"
        ]
        if invoice_files
        else 0
    )
    return invoice_lines, read_export_lines(
        spark, data_dir, "payment_csv_lines", payment_files, max_file_id
    )


def list_input_files(
    spark: SparkSession, data_dir: str, *table_names: str
) -> DataFrame:
    """List the path, size and modification time of every file in the given tables, without reading contents."""
    return union_by_name(
        spark.read.load(
            _resolve_table_location(spark, data_dir, name).path,
            "binaryFile",
            recursiveFileLookup=True,
        ).selectExpr(
            f"{literal(name)} AS table_name",
            "path",
            "length AS bytes",
            "modificationTime AS modified_at",
        )
        for name in table_names
    )


def fingerprint(files: DataFrame, *settings: object) -> str:
    """Return a short hash of the :func:`list_input_files` output and ``settings``, for change detection."""
    summary = aggregate_by(
        files, files="count(*)", digest="bit_xor(xxhash64(path, bytes, modified_at))"
    ).first()
    return hashlib.sha256(repr((tuple(summary), settings)).encode()).hexdigest()[:16]


def _resolve_table_location(
    spark: SparkSession, data_dir: str, table_name: str
) -> Location:
    directory = Location(spark, data_dir)
    parquet = directory / f"{table_name}.parquet"
    csv = directory / f"{table_name}.csv"
    return (
        csv
        if table_name in _CSV_TABLES and not parquet.exists() and csv.exists()
        else parquet
    )


def _read_csv(spark: SparkSession, path: str, schema: schemas.Schema) -> DataFrame:
    """Read a table directly from CSV. Malformed lines fail the read, since there is no quarantine table."""
    export = CsvExport.parse(
        read_numbered_lines(spark, path), schemas.to_export_schema(schema)
    ).stored()
    require_invariants(export.parsed, path, every_line_is_a_record="count(reason) = 0")
    loaded = with_columns(
        export.records(),
        payment_seq=f"shiftleft(file_id - 1, {_LINE_BITS}) + line_no - 1",
        received_at="CAST(NULL AS TIMESTAMP_NTZ)",
    )
    return loaded.selectExpr(*schema)
