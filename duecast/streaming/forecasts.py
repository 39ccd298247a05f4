"""Predictions for open invoices, updated from the payment and invoice change streams."""

from datetime import date

from pyspark.sql import DataFrame

from duecast.functions.expressions import (
    date_literal,
    with_columns,
    union_by_name,
    aggregate_by,
)
from duecast.models.scoring import score_with_best
from duecast.receivables.features import REMAINING_USD, with_features
from duecast.receivables.payments import filter_valid_payments
from duecast.settings import DEFAULT_SETTINGS, Settings
from duecast.sources import schemas
from duecast.sources.literals import create_small_df
from duecast.storage.files import Location
from duecast.storage.tables import Table
from duecast.streaming.base import TableStream, batch_metadata, is_batch_pending
from duecast.streaming.stores import LedgerStore


def union_change_streams(payments: DataFrame, invoice_updates: DataFrame) -> DataFrame:
    """Union both streams so they share one checkpoint. Each row has either a ``payment`` or an ``invoice`` struct."""
    streams = [
        payments.selectExpr("struct(*) AS payment"),
        invoice_updates.selectExpr("struct(*) AS invoice"),
    ]
    return union_by_name(streams, fill=True)


class OpenForecast(TableStream):
    """Maintains the best registered model's forecast for every open invoice in ``predictions``.

    Each batch recomputes the payment history of the affected invoices. All open invoices are then
    rescored, without a shuffle, because their ages change when the forecast date advances.
    """

    def __init__(
        self,
        location: Location,
        versions: DataFrame,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        super().__init__(location)
        self.versions = versions
        self.settings = settings
        self.ledger = LedgerStore(location, settings, scope="status = 'OPEN'")
        self.predictions = Table(location / "predictions")

    @property
    def forecast_date(self) -> date | None:
        """The latest payment date or invoice ``pulled_at`` date seen so far, including invalid records."""
        iso_date = self.ledger.history.notes.get("forecast_date")
        return date.fromisoformat(iso_date) if iso_date else None

    def start_from(self, invoices: DataFrame) -> None:
        """Load the initial invoices, unless already initialized."""
        self.ledger.start_from(
            invoices,
            create_small_df(
                self.spark, [], schemas.to_ddl(schemas.TABLES["invoice_payments"])
            ),
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a batch from :func:`union_change_streams` into the ledger, then overwrite the predictions."""
        if is_batch_pending(self.ledger.history, batch_id):
            payments, updates = (
                batch.filter(f"{column} IS NOT NULL").select(f"{column}.*")
                for column in batch.columns
            )
            date_exprs = f"max(payment.transaction_date), date(max(invoice.pulled_at)), {date_literal(self.forecast_date)}"
            latest_date = aggregate_by(batch, day=f"greatest({date_exprs})").first()[
                "day"
            ]
            metadata = {
                "forecast_date": latest_date and latest_date.isoformat(),
                **batch_metadata(batch_id),
            }
            self.ledger.merge(filter_valid_payments(payments), updates, metadata)
        if is_batch_pending(self.predictions, batch_id):
            self.predictions.replace(self._score(), notes=batch_metadata(batch_id))

    def has_output(self) -> bool:
        return self.predictions.exists()

    def _score(self) -> DataFrame:
        history = with_columns(
            self.ledger.read_history(), forecast_date=date_literal(self.forecast_date)
        )
        features = with_features(
            history.filter("invoice_date <= forecast_date"), self.settings
        )
        return (
            score_with_best(features, self.versions)
            .filter("version_id IS NOT NULL")
            .selectExpr(
                "invoice_id",
                "company_id",
                "forecast_date",
                "months_open",
                "month_due",
                "remaining_inv_pct",
                f"{REMAINING_USD} AS remaining_usd",
                "version_id",
                "prediction",
                "predicted_month",
            )
        )
