"""Tables that follow the stream of payments. None uses a watermark: no payment is ever too late."""

from pyspark.sql import DataFrame

from duecast.functions.expressions import with_columns, union_by_name, aggregate_by
from duecast.functions.months import month_start
from duecast.operators.joins import prefilter_by_keys
from duecast.receivables.balances import invoice_balances
from duecast.receivables.invoices import clean_invoices
from duecast.receivables.ledger import payment_history
from duecast.receivables.payments import (
    ACCEPTED,
    IS_ACCEPTED,
    hot_invoices,
    invoice_terms,
    validate_payments,
    filter_valid_payments,
)
from duecast.settings import DEFAULT_SETTINGS, Settings
from duecast.storage.files import Location
from duecast.storage.scratch import materialize
from duecast.storage.tables import KeyedTable, Table
from duecast.streaming.base import TableStream, batch_metadata, is_batch_pending


class PaymentValidation(TableStream):
    """Routes each payment to the ``accepted`` table or, with its verdict, to the ``quarantine``."""

    def __init__(self, location: Location, invoices: DataFrame):
        super().__init__(location)
        self.invoices = invoices
        self.accepted = Table(location / "accepted")
        self.quarantine = Table(location / "quarantine")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Screen the batch. Only the invoices that it names are joined."""
        terms = prefilter_by_keys(
            invoice_terms(self.invoices),
            materialize(batch.selectExpr("invoice_id").distinct()),
        )
        screened = materialize(validate_payments(batch, terms, hot_invoices(batch)))
        if is_batch_pending(self.accepted, batch_id):
            self.accepted.append(
                screened.filter(IS_ACCEPTED).drop("verdict", "reasons"),
                notes=batch_metadata(batch_id),
            )
        if is_batch_pending(self.quarantine, batch_id):
            self.quarantine.append(
                screened.filter(f"NOT {IS_ACCEPTED}"), notes=batch_metadata(batch_id)
            )

    def has_output(self) -> bool:
        return self.quarantine.exists()

    def verdicts(self) -> DataFrame:
        """One row per payment seen so far."""
        both = [
            with_columns(self.accepted.read(), verdict=f"'{ACCEPTED}'"),
            self.quarantine.read(),
        ]
        return union_by_name(
            rows.selectExpr("payment_seq", "invoice_id", "verdict") for rows in both
        )


class InvoiceBalances(TableStream):
    """Keeps each paid invoice's level, collection date and remaining dollars in ``balances``.

    A backdated payment can undo a collection, so an invoice's balance is recomputed from all its
    payments. They are kept in a table rather than in streaming state, where a heavily paid
    invoice would be one unbounded value in one task.
    """

    def __init__(
        self,
        location: Location,
        invoices: DataFrame,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        super().__init__(location)
        self.invoices = clean_invoices(invoices, settings)
        self.settings = settings
        self.payments = Table(location / "payments")
        self.balances = KeyedTable(location / "balances", ["invoice_id"])

    def prepare(self, source: DataFrame) -> DataFrame:
        return filter_valid_payments(source)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store the payments, then recompute and merge the balances of the invoices that they name."""
        if is_batch_pending(self.payments, batch_id):
            self.payments.append(batch, notes=batch_metadata(batch_id))
        if is_batch_pending(self.balances, batch_id):
            touched = materialize(batch.selectExpr("invoice_id").distinct())
            payments = prefilter_by_keys(self.payments.read(), touched)
            invoices = self.invoices.join(touched, "invoice_id", "left_semi")
            history = payment_history(
                invoices, payments, hot_invoices(payments, self.settings)
            )
            self.balances.merge(
                invoice_balances(history), notes=batch_metadata(batch_id)
            )

    def has_output(self) -> bool:
        return self.balances.exists()


class MonthlyCash(TableStream):
    """Keeps each company's payments, distinct invoices paid and dollars per month in ``months``."""

    output_mode = "update"
    key = ("company_id", "transaction_month")

    def __init__(self, location: Location):
        super().__init__(location)
        self.months = KeyedTable(location / "months", self.key)

    def prepare(self, source: DataFrame) -> DataFrame:
        """Count an invoice when it is first seen in a month.

        That state is keyed by invoice too, so a large company's is spread over all tasks. The
        totals hold three numbers per company and month.
        """
        dated = with_columns(
            source.filter("transaction_date IS NOT NULL"),
            transaction_month=month_start("transaction_date"),
        )
        amounts = dated.selectExpr(
            *self.key, "1 AS payments", "0 AS invoices", "converted_amount AS dollars"
        )
        first_seen = (
            dated.filter("invoice_id IS NOT NULL")
            .selectExpr(*self.key, "invoice_id")
            .dropDuplicates()
        )
        invoices = first_seen.selectExpr(
            *self.key, "0 AS payments", "1 AS invoices", "0D AS dollars"
        )
        return aggregate_by(
            union_by_name([amounts, invoices]),
            self.key,
            payments="sum(payments)",
            invoices_paid="sum(invoices)",
            paid_usd="coalesce(sum(dollars), 0)",
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Merge the changed totals. A replay is merged again, since running it is what saves the state."""
        self.months.merge(batch, notes=batch_metadata(batch_id))

    def has_output(self) -> bool:
        return self.months.exists()
