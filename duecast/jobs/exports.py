"""Jobs that ingest raw CSV exports.

Exports are read from the data directory's tables of numbered lines, or from CSV files if a path is
given. A path may be a file, a directory or a glob. For CSV files, ids are looked up in the data
directory's ``export_files``, and rejected lines and failed checks include the ``file_path``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from duecast.errors import FailedFilesError
from duecast.functions.expressions import with_columns
from duecast.models.registry import read_versions
from duecast.models.scoring import score_with_best
from duecast.operators.rules import get_excluded_rows, require_unique
from duecast.plans.daily import DailyPlan
from duecast.receivables.invoices import INVOICE_CHECKS
from duecast.session import run_concurrently
from duecast.settings import DEFAULT_SETTINGS, Settings
from duecast.sources.csv_exports import (
    LINE_KEY,
    CsvExport,
    reconcile_manifest,
    flag_duplicates,
)
from duecast.sources.inputs import read_both_exports, read_export_lines, read_table
from duecast.sources.schemas import INVOICE_EXPORT, PAYMENT_EXPORT
from duecast.storage.output import Output
from duecast.storage.scratch import materialize, scratch_scope
from duecast.storage.tables import Table

# Above this limit, the error message omits the file ids for readability and only points to the stored list.
_MAX_IDS_IN_MESSAGE = 1000


@scratch_scope()
def load_invoice_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Load invoice exports into a typed table, and quarantine malformed lines.

    Writes ``invoices``, ``rejected_invoice_lines`` and ``unreadable_invoice_values``.
    """
    lines = read_export_lines(spark, data_dir, "invoice_csv_lines", files)
    return _publish_export(
        CsvExport.parse(lines, INVOICE_EXPORT).stored(),
        "invoice",
        Output(spark, output_dir),
    )


@scratch_scope()
def load_payment_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Load payment exports into a typed table that preserves source order, and quarantine malformed lines.

    Writes ``payments``, ``rejected_payment_lines`` and ``unreadable_payment_values``.
    """
    lines = read_export_lines(spark, data_dir, "payment_csv_lines", files)
    return _publish_export(
        CsvExport.parse(lines, PAYMENT_EXPORT).stored(),
        "payment",
        Output(spark, output_dir),
    )


def check_export_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    invoice_files: str | None = None,
    payment_files: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Check that each file's records match the manifest and that every invoice has a cleared date.

    With ``strict``, writes ``failed_files`` and, if any failed, raises a ``FailedFilesError`` containing them all.
    """
    exports = _parse_exports(spark, data_dir, invoice_files, payment_files)
    report = reconcile_manifest(read_table(spark, data_dir, "export_files"), *exports)
    if strict:
        report = materialize(report)
        _raise_on_failed_files(
            report.filter("NOT passed"), Output(spark, output_dir).table("failed_files")
        )
    return report


@scratch_scope()
def forecast_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    registry_dir: str | None = None,
    invoice_files: str | None = None,
    payment_files: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Predict the collection month of every open invoice from raw CSV exports.

    Invoices are deduplicated by id, keeping the first row. Files that fail the snapshot check are
    reported but still used. Writes ``snapshot_check``, the rejected lines and quarantined rows for
    invoices and payments, ``ledger``, ``filter_audit`` and finally ``predictions``.
    """
    parsed_exports = _parse_exports(spark, data_dir, invoice_files, payment_files)
    invoice_export, payment_export = run_concurrently(
        spark, (export.stored for export in parsed_exports)
    )
    invoices = flag_duplicates(invoice_export.records(), "id")
    payments = with_columns(
        payment_export.records(), payment_seq=f"struct({', '.join(LINE_KEY)})"
    )
    plan = DailyPlan(invoices.filter("NOT is_repeat"), payments, settings)
    manifest = read_table(spark, data_dir, "export_files")
    output = Output(spark, output_dir)
    output.publish(
        ledger=lambda: plan.ledger,
        filter_audit=lambda: plan.audit,
        snapshot_check=lambda: reconcile_manifest(
            manifest, invoice_export, payment_export
        ),
        rejected_invoice_lines=invoice_export.rejected_lines,
        rejected_payment_lines=payment_export.rejected_lines,
        quarantined_invoices=lambda: get_excluded_rows(
            invoices, {**INVOICE_CHECKS, "repeated_id": "is_repeat"}
        ),
        quarantined_payments=lambda: plan.invalid_payments,
    )
    scored = score_with_best(
        plan.open_features(), read_versions(spark, data_dir, registry_dir)
    )
    predictions = scored.filter("version_id IS NOT NULL").selectExpr(
        "invoice_id",
        "company_id",
        "forecast_date",
        "remaining_inv_pct",
        "version_id",
        "prediction",
        "predicted_month",
    )
    return output.table("predictions").replace(
        predictions, check=require_unique("invoice_id")
    )


def _raise_on_failed_files(failed_files: DataFrame, table: Table) -> None:
    failed_files, path = table.replace(failed_files), table.location.path
    if count := failed_files.count():
        message = (
            f"{count} export files failed the snapshot check, all listed in {path}"
        )
        if count <= _MAX_IDS_IN_MESSAGE:
            message += ": " + ", ".join(
                str(row["file_id"])
                for row in sorted(failed_files.select("file_id").collect())
            )
        raise FailedFilesError(message, failed_files, path)


def _parse_exports(
    spark: SparkSession,
    data_dir: str,
    invoice_files: str | None,
    payment_files: str | None,
) -> list[CsvExport]:
    lines_and_schemas = zip(
        read_both_exports(spark, data_dir, invoice_files, payment_files),
        (INVOICE_EXPORT, PAYMENT_EXPORT),
    )
    return run_concurrently(
        spark,
        (
            partial(CsvExport.parse, lines, schema)
            for lines, schema in lines_and_schemas
        ),
    )


def _publish_export(export: CsvExport, kind: str, output: Output) -> DataFrame:
    tables = {
        f"{kind}s": export.records,
        f"rejected_{kind}_lines": export.rejected_lines,
        f"unreadable_{kind}_values": export.unreadable_values,
    }
    return output.publish(**tables)[f"{kind}s"]
