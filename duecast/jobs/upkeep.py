"""Incremental table maintenance jobs. Rerunning a job with the same ``output_dir`` resumes from its stored state.

The streaming jobs process all available files and then return. Given an ``interval`` such as
``5 minutes``, they keep polling for new files until they are stopped.
"""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from duecast.functions.expressions import literal
from duecast.models.registry import read_versions
from duecast.settings import DEFAULT_SETTINGS, Settings
from duecast.sources.inputs import (
    fingerprint,
    list_input_files,
    read_files_since,
    read_table,
    stream_table,
)
from duecast.storage.output import Output
from duecast.storage.scratch import scratch_scope
from duecast.streaming.forecasts import OpenForecast, union_change_streams
from duecast.streaming.invoices import OpenReceivables
from duecast.streaming.payments import InvoiceBalances, MonthlyCash, PaymentValidation
from duecast.streaming.stores import InvoiceStore, LedgerStore

DELIVERY_STARTS = (date(2021, 4, 1), date(2021, 5, 1))


def upsert_invoices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert invoice updates into ``current_invoices``; an older extract never overwrites a newer one."""
    store = InvoiceStore(Output(spark, output_dir).location / "current_invoices")
    store.start_from(read_table(spark, data_dir, "invoices"))
    store.merge(read_table(spark, data_dir, "invoice_updates"))
    return store.read()


@scratch_scope()
def incremental_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    delivery_starts: Sequence[date] = DELIVERY_STARTS,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Update the stored ledger in incremental batches and return it.

    The ledger is initialised from the payments received before the earliest of ``delivery_starts``.
    Each of those dates starts a batch that ends at the next. The final batch contains the invoice
    updates and every payment not yet stored, regardless of when it was received. If the input files
    have changed, a later run applies its own final batch, reading only the new payment files.
    """
    output = Output(spark, output_dir)
    store = LedgerStore(output.location / "current_ledger", settings)
    processed_files = output.table("ledger_files")
    payments = read_table(spark, data_dir, "invoice_payments")
    start_dates = sorted(delivery_starts)
    store.start_from(
        read_table(spark, data_dir, "invoices"),
        payments.filter(
            f"received_at IS NULL OR received_at < {literal(start_dates[0])}"
        ),
    )
    for start, end in pairwise(start_dates):
        payment_batch = payments.filter(
            f"received_at >= {literal(start)} AND received_at < {literal(end)}"
        )
        store.apply(f"{start} until {end}", payment_batch)
    files = list_input_files(spark, data_dir, "invoice_payments", "invoice_updates")
    new_files = (
        files.subtract(processed_files.read()) if processed_files.exists() else files
    )
    if not new_files.isEmpty():
        payment_batch = read_files_since(spark, data_dir, "invoice_payments", new_files)
        store.apply(
            f"rest of files {fingerprint(files)}",
            payment_batch,
            read_table(spark, data_dir, "invoice_updates"),
        )
        processed_files.replace(files)
    return store.read()


def stream_payment_screening(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Validate incoming payments, route them to the accepted or quarantine table, and return all results."""
    location = Output(spark, output_dir).location / "payment_screening"
    validation = PaymentValidation(location, read_table(spark, data_dir, "invoices"))
    validation.run(
        stream_table(spark, data_dir, "invoice_payments", files_per_batch), interval
    )
    return validation.verdicts()


def stream_invoice_balances(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Update each invoice's paid fraction and collection date from payments that may arrive out of order."""
    location = Output(spark, output_dir).location / "invoice_balances"
    stream = InvoiceBalances(
        location, read_table(spark, data_dir, "invoices"), settings
    )
    stream.run(
        stream_table(spark, data_dir, "invoice_payments", files_per_batch), interval
    )
    return stream.balances.read()


def stream_monthly_cash(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each company's monthly cash and invoices paid, with no cutoff for late-arriving payments."""
    stream = MonthlyCash(Output(spark, output_dir).location / "monthly_cash")
    stream.run(
        stream_table(spark, data_dir, "invoice_payments", files_per_batch), interval
    )
    return stream.months.read()


def stream_open_receivables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Update each company's open invoice count and face value from the invoice change stream."""
    stream = OpenReceivables(
        Output(spark, output_dir).location / "open_receivables", settings
    )
    stream.start_from(read_table(spark, data_dir, "invoices"))
    stream.run(
        stream_table(spark, data_dir, "invoice_updates", files_per_batch), interval
    )
    return stream.totals.read()


def stream_open_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    registry_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Update each open invoice's predicted collection month as payments and invoice updates arrive."""
    location = Output(spark, output_dir).location / "open_forecast"
    stream = OpenForecast(
        location, read_versions(spark, data_dir, registry_dir), settings
    )
    stream.start_from(read_table(spark, data_dir, "invoices"))
    sources = (
        stream_table(spark, data_dir, name, files_per_batch)
        for name in ("invoice_payments", "invoice_updates")
    )
    stream.run(union_change_streams(*sources), interval)
    return stream.predictions.read()
