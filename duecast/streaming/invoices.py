"""Per-company totals, updated from the invoice change stream."""

from pyspark.sql import DataFrame

from duecast.functions.expressions import union_by_name, aggregate_by
from duecast.operators.joins import filter_by_keys_null_safe, prefilter_by_keys
from duecast.receivables.invoices import clean_invoices
from duecast.settings import DEFAULT_SETTINGS, Settings
from duecast.storage.files import Location
from duecast.storage.scratch import materialize
from duecast.storage.tables import KeyedTable
from duecast.streaming.base import TableStream, batch_metadata, is_batch_pending
from duecast.streaming.stores import InvoiceStore


class OpenReceivables(TableStream):
    """Maintains the count, face value and earliest due date of each company's open invoices in ``totals``."""

    def __init__(self, location: Location, settings: Settings = DEFAULT_SETTINGS):
        super().__init__(location)
        self.settings = settings
        self.invoices = InvoiceStore(location / "invoices")
        self.totals = KeyedTable(location / "totals", ["company_id"])

    def start_from(self, invoices: DataFrame) -> None:
        """Load the initial invoices and their totals, skipping tables that already exist."""
        self.invoices.start_from(invoices)
        if not self.totals.exists():
            self.totals.replace(self._totals_of(invoices))

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Recompute totals for the current and previous company of each changed invoice.

        Recomputation is needed because a minimum due date can't be retracted. Totals are committed
        before invoices, since the old invoice rows are the only record of the previous company.
        """
        if not is_batch_pending(self.invoices.table, batch_id):
            return
        changed_invoices = materialize(self.invoices.news_in(batch))
        if is_batch_pending(self.totals, batch_id):
            affected_companies = materialize(
                union_by_name(
                    [changed_invoices, self.invoices.lookup(changed_invoices)]
                )
                .selectExpr("company_id")
                .distinct()
            )
            current_invoices = union_by_name(
                [
                    filter_by_keys_null_safe(
                        self.invoices.read(), changed_invoices, ["id"], "left_anti"
                    ),
                    changed_invoices,
                ]
            )
            totals = self._totals_of(
                prefilter_by_keys(current_invoices, affected_companies)
            )
            self.totals.merge(
                totals, replacing=affected_companies, notes=batch_metadata(batch_id)
            )
        self.invoices.table.merge(changed_invoices, notes=batch_metadata(batch_id))

    def has_output(self) -> bool:
        return self.totals.exists()

    def _totals_of(self, invoices: DataFrame) -> DataFrame:
        return aggregate_by(
            clean_invoices(invoices.filter("status = 'OPEN'"), self.settings),
            ["company_id"],
            open_invoices="count(*)",
            face_usd="sum(converted_amount_inv)",
            earliest_due_date="min(due_date)",
        )
