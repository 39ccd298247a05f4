"""Build the monthly tables used by the collection reports from the raw tables."""

from datetime import date

from pyspark.sql import DataFrame

from duecast.functions.expressions import (
    date_literal,
    with_columns,
    literal,
    aggregate_by,
)
from duecast.functions.months import month_start
from duecast.operators.joins import prefilter_by_keys
from duecast.plans.base import Plan, stage
from duecast.receivables import ledger, monthly, weighting
from duecast.receivables.payments import clean_payments, filter_valid_payments
from duecast.session import run_concurrently
from duecast.storage.scratch import materialize

INPUT_COLUMNS = (
    *monthly.INVOICE_COLUMNS,
    "inv_pct_of_company_total",
    *monthly.FEATURE_COLUMNS,
)


class MonthlyPlan(Plan):
    """Monthly ledger and model inputs. Assumes a single consumer, so the history is not materialized."""

    @stage
    def coverage(self) -> monthly.PaymentCoverage:
        """The range of months with complete payment data, derived from :attr:`cash` if already built.

        Otherwise, only payments in the earliest and latest months are validated against their
        invoices, and both ranges are widened until they contain clean payments.
        """
        if self.has_built("cash"):
            return monthly.PaymentCoverage.of(
                _collect_distinct_months(self.cash, "transaction_month")
            )
        scans = [
            lambda: _collect_distinct_months(filter_valid_payments(self.payments)),
            lambda: self.hot_invoices,
        ]
        candidate_months = run_concurrently(self.spark, scans)[0]
        offset = 1
        while 3 * offset < len(candidate_months):
            inner_start = candidate_months[offset]
            inner_end = candidate_months[-2 * offset]
            boundary_filter = f"transaction_date < {literal(inner_start)} OR transaction_date >= {literal(inner_end)}"
            months = _collect_distinct_months(
                clean_payments(
                    self.payments.filter(boundary_filter),
                    self.invoice_terms,
                    self.hot_invoices,
                )
            )
            if len(months) > 2 and months[0] < inner_start and months[-2] >= inner_end:
                return monthly.PaymentCoverage.of(months)
            offset *= 4
        return monthly.PaymentCoverage.of(_collect_distinct_months(self.clean_payments))

    @stage
    def cash(self) -> DataFrame:
        """Monthly USD totals of clean payments, including the incomplete last month."""
        return materialize(monthly.monthly_cash(self.clean_payments))

    @stage
    def clean_invoices(self) -> DataFrame:
        """Invoices eligible for the monthly ledger."""
        return monthly.clean_invoices(self.invoices, self.coverage, self.settings)

    @stage
    def entries(self) -> DataFrame:
        """Clean invoices joined to their clean payments from complete months."""
        return ledger.ledger_entries(
            self.clean_invoices, self._complete_payments, self.hot_invoices, "month"
        )

    @stage
    def history(self) -> DataFrame:
        """One row per invoice with its monthly payment steps."""
        return self._history_of(self.clean_invoices, self._complete_payments)

    @stage
    def ledger(self) -> DataFrame:
        """One row per invoice and month in which its cumulative paid fraction increased."""
        return monthly.ledger_rows(self.history)

    @stage
    def end_states(self) -> DataFrame:
        """One row per invoice with its final cumulative paid fraction."""
        return monthly.with_end_state(self.history)

    @stage
    def labelled(self) -> DataFrame:
        """Features and labels at a sampled month, without company shares, which need a second pass."""
        return monthly.labelled_sample(self.history, self.settings)

    @stage
    def stored_labelled(self) -> DataFrame:
        """:attr:`labelled`, materialized for consumers that scan it more than once."""
        return materialize(self.labelled)

    @stage
    def model_inputs(self) -> DataFrame:
        """:attr:`labelled` with each invoice's share of its company's USD total."""
        return weighting.with_company_weights(self.stored_labelled)

    @stage
    def folded_inputs(self) -> DataFrame:
        """Model inputs with fold and split, excluding invoices due in the erratic early period."""
        due_filter = f"due_month >= {literal(self.settings.earliest_due_date)}"
        folds = weighting.time_folds(
            self.stored_labelled.filter(due_filter), "forecast_month", self.settings
        )
        return weighting.with_time_folds(self.model_inputs.filter(due_filter), folds)

    def open_inputs(self, forecast_month: date | None = None) -> DataFrame:
        """Return features and company shares for open invoices, by default as of the last complete month."""
        month = (
            forecast_month.replace(day=1)
            if forecast_month
            else self.coverage.last_month
        )
        open_invoices = self.clean_invoices.filter("status = 'OPEN'")
        history = self._history_of(
            open_invoices,
            prefilter_by_keys(
                self._complete_payments, open_invoices.select("invoice_id")
            ),
        )
        features = monthly.with_features(
            with_columns(history, forecast_month=date_literal(month))
        )
        return weighting.with_company_weights(materialize(features.drop("steps")))

    @property
    def _complete_payments(self) -> DataFrame:
        return self.payments.filter(self.coverage.is_complete("transaction_date"))

    def _history_of(self, invoices: DataFrame, payments: DataFrame) -> DataFrame:
        history = ledger.payment_history(invoices, payments, self.hot_invoices, "month")
        return monthly.drop_implausible_collections(history)


class SharedMonthlyPlan(MonthlyPlan):
    """A :class:`MonthlyPlan` that materializes the history once for multiple consumers."""

    def _history_of(self, invoices: DataFrame, payments: DataFrame) -> DataFrame:
        return materialize(super()._history_of(invoices, payments))


def _collect_distinct_months(
    df: DataFrame, date_col: str = "transaction_date"
) -> list[date]:
    """Return the sorted distinct months of ``date_col``. Safe to collect: one value per calendar month."""
    return aggregate_by(
        df, months=f"sort_array(collect_set({month_start(date_col)}))"
    ).first()["months"]
