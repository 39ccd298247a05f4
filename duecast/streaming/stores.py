"""Idempotent invoice, payment and ledger stores that tolerate duplicate and out-of-order deliveries."""

from pyspark.sql import DataFrame

from duecast.functions.expressions import with_columns, union_by_name, aggregate_by
from duecast.operators.joins import filter_by_keys_null_safe, prefilter_by_keys
from duecast.receivables import ledger
from duecast.receivables.invoices import clean_invoices
from duecast.receivables.payments import hot_invoices
from duecast.session import run_concurrently
from duecast.settings import DEFAULT_SETTINGS, Settings
from duecast.storage.files import Location
from duecast.storage.scratch import materialize, scratch_scope
from duecast.storage.tables import KeyedTable, CommitMetadata, Table


class InvoiceStore:
    """Stores the latest row per invoice. Initial rows have a null ``pulled_at``, so any update supersedes them."""

    def __init__(self, location: Location):
        self.table = KeyedTable(location, ["id"])

    def start_from(self, invoices: DataFrame) -> None:
        """Load the initial invoices, unless the table already exists."""
        if not self.table.exists():
            self.table.replace(
                with_columns(invoices, pulled_at="CAST(NULL AS TIMESTAMP_NTZ)")
            )

    def read(self) -> DataFrame:
        """Return the latest row for each invoice."""
        return self.table.read()

    def lookup(self, ids: DataFrame) -> DataFrame:
        """Return the stored rows whose ``id`` appears in ``ids``."""
        return filter_by_keys_null_safe(self.read(), ids, ["id"])

    def news_in(self, updates: DataFrame) -> DataFrame:
        """Return each invoice's latest update, if it is newer than the stored row."""
        latest_updates = aggregate_by(
            updates, ["id"], latest="max_by(struct(*), pulled_at)"
        ).selectExpr("latest.*")
        stored_timestamps = (
            self.lookup(updates)
            .filter("pulled_at IS NOT NULL")
            .selectExpr("id", "pulled_at AS stored_at")
        )
        return (
            latest_updates.join(stored_timestamps, "id", "left")
            .filter("stored_at IS NULL OR pulled_at > stored_at")
            .drop("stored_at")
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert invoices, ignoring duplicate and stale updates."""
        self.table.merge(self.news_in(updates))


class PaymentStore:
    """Stores deduplicated payments with their load's ``arrival`` sequence number (0 for the initial load)."""

    def __init__(self, location: Location):
        self.table = Table(location)

    @property
    def last_arrival(self) -> int:
        """The sequence number of the latest load."""
        return self.table.notes.get("arrival", 0)

    def start_from(self, payments: DataFrame) -> None:
        """Load the initial payments, unless the table already exists."""
        if not self.table.exists():
            self.table.replace(with_columns(payments, arrival="0"))

    def read(self, after_arrival: int = -1) -> DataFrame:
        """Return the payments whose arrival number is greater than ``after_arrival``."""
        return self.table.read().filter(f"arrival > {after_arrival}").drop("arrival")

    def add(self, payments: DataFrame) -> None:
        """Append new payments, deduplicating on ``payment_seq``."""
        existing_keys = prefilter_by_keys(
            self.read().select("payment_seq"), payments.select("payment_seq")
        )
        new_payments = payments.join(
            existing_keys, "payment_seq", "left_anti"
        ).dropDuplicates(["payment_seq"])
        arrival = self.last_arrival + 1
        self.table.append(
            with_columns(new_payments, arrival=str(arrival)), notes={"arrival": arrival}
        )


class LedgerStore:
    """An incrementally updated payment ledger. Each delivery recomputes only the affected invoices.

    Contains the invoices matching the SQL predicate ``scope``. The horizon is computed at read time
    rather than stored. Otherwise, every delivery that changes it would have to rewrite all open
    and unpaid invoices.
    """

    def __init__(
        self,
        location: Location,
        settings: Settings = DEFAULT_SETTINGS,
        scope: str = "true",
    ):
        self.spark = location.spark
        self.settings = settings
        self.scope = scope
        self.invoices = InvoiceStore(location / "invoices")
        self.payments = PaymentStore(location / "payments")
        self.history = KeyedTable(location / "history", ["invoice_id"])

    @property
    def deliveries(self) -> list[str]:
        """The names of the fully applied deliveries."""
        return self.history.notes.get("deliveries", [])

    def start_from(self, invoices: DataFrame, payments: DataFrame) -> None:
        """Load the initial invoices, payments and ledger, skipping tables that already exist."""
        steps = [
            lambda: self.payments.start_from(payments),
            lambda: self.invoices.start_from(invoices),
        ]
        run_concurrently(self.spark, steps)
        if not self.history.exists():
            self.history.replace(
                self._history_of(self.invoices.read(), self.payments.read())
            )

    def apply(
        self,
        delivery_name: str,
        payments: DataFrame,
        invoice_updates: DataFrame | None = None,
    ) -> None:
        """Call :meth:`merge` for a named delivery, unless it has already been applied."""
        if delivery_name not in self.deliveries:
            self.merge(
                payments,
                invoice_updates,
                {"deliveries": [*self.deliveries, delivery_name]},
            )

    @scratch_scope()
    def merge(
        self,
        payments: DataFrame,
        invoice_updates: DataFrame | None,
        notes: CommitMetadata,
    ) -> None:
        """Merge payments and invoice updates idempotently.

        The ledger is committed last, with ``notes`` and the last payment arrival number it includes.
        This high-water mark lets it catch up on payments stored by an interrupted run.
        """
        steps = [lambda: self.payments.add(payments)]
        if invoice_updates is not None:
            steps.append(lambda: self.invoices.merge(invoice_updates))
        run_concurrently(self.spark, steps)
        invoice_id_dfs = [
            self.payments.read(self.history.notes.get("arrival", 0)).select(
                "invoice_id"
            )
        ]
        if invoice_updates is not None:
            invoice_id_dfs.append(invoice_updates.selectExpr("id AS invoice_id"))
        affected_ids = materialize(union_by_name(invoice_id_dfs).dropna().distinct())
        affected_invoices = materialize(
            self.invoices.lookup(affected_ids.selectExpr("invoice_id AS id")).filter(
                self.scope
            )
        )
        invoice_payments = materialize(
            prefilter_by_keys(
                self.payments.read(), affected_invoices.selectExpr("id AS invoice_id")
            )
        )
        stale_ids = filter_by_keys_null_safe(
            self.history.read().select("invoice_id"), affected_ids, ["invoice_id"]
        )
        notes = self.history.notes | notes | {"arrival": self.payments.last_arrival}
        self.history.merge(
            self._history_of(affected_invoices, invoice_payments),
            replacing=stale_ids,
            notes=notes,
        )

    def read_history(self) -> DataFrame:
        """Return the payment history as of the last completed delivery, with a ``horizon`` column."""
        history = self.history.read()
        return history.withColumn(
            "horizon", aggregate_by(history, horizon="max(last_payment_date)").scalar()
        )

    def read(self) -> DataFrame:
        """Return the ledger as of the last completed delivery."""
        return ledger.ledger_rows(self.read_history())

    def _history_of(self, invoices: DataFrame, payments: DataFrame) -> DataFrame:
        hot_keys = hot_invoices(payments, self.settings)
        return ledger.payment_history(
            clean_invoices(invoices.filter(self.scope), self.settings),
            payments,
            hot_keys,
        )
