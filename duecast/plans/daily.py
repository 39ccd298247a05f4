"""Build the daily ledger and open invoice features from the raw tables."""

from datetime import date

from pyspark.sql import DataFrame, Row

from duecast.functions.expressions import (
    date_literal,
    with_columns,
    literal,
    union_by_name,
    aggregate_by,
)
from duecast.operators import rules
from duecast.operators.joins import (
    HotKeys,
    prefilter_by_keys,
    repartition_for_shuffle_reuse,
)
from duecast.plans.base import Plan, stage
from duecast.receivables import invoices, ledger, payments
from duecast.receivables.features import with_features
from duecast.session import run_concurrently
from duecast.storage.output import Builder
from duecast.storage.scratch import materialize


def label_audit(audit_df: DataFrame, step_type: str, dataset: str) -> DataFrame:
    """Prepend ``step_type`` and ``dataset`` columns identifying where the audited rules were applied."""
    return audit_df.selectExpr(
        f"{literal(step_type)} AS step_type", f"{literal(dataset)} AS dataset", "*"
    )


class DailyPlan(Plan):
    """Validation, cleaning and ledger stages, with their quarantine and audit outputs."""

    @stage
    def clean_invoices(self) -> DataFrame:
        """The cleaned invoices included in the ledger."""
        return invoices.clean_invoices(self.invoices, self.settings)

    @stage
    def invalid_invoices(self) -> DataFrame:
        """Invoices that fail validation, with their ``reasons``."""
        return rules.get_excluded_rows(self.invoices, invoices.INVOICE_CHECKS)

    @stage
    def invalid_payments(self) -> DataFrame:
        """Payments that are malformed, orphaned or inconsistent with their invoice."""
        return self._refused_payments.filter(payments.IS_INVALID)

    @property
    def quarantine(self) -> dict[str, Builder]:
        """Builders for the invalid invoices and payments, keyed by output table name."""
        return {
            "quarantined_invoices": lambda: self.invalid_invoices,
            "quarantined_payments": lambda: self.invalid_payments,
        }

    @stage
    def history(self) -> DataFrame:
        """The materialized payment history of every clean invoice, with a ``horizon`` column."""
        return with_columns(
            self._stored_history, horizon=date_literal(self.landmarks["horizon"])
        )

    @stage
    def landmarks(self) -> Row:
        """The ledger's date bounds: ``horizon``, ``first_collection`` and ``last_collection``."""
        return aggregate_by(
            self._stored_history,
            horizon="max(last_payment_date)",
            first_collection="min(collected_date)",
            last_collection="max(collected_date)",
        ).first()

    @stage
    def ledger(self) -> DataFrame:
        """The ledger, with one row per invoice and payment level reached."""
        return ledger.ledger_rows(self.history)

    @stage
    def audit(self) -> DataFrame:
        """Filter statistics for each exclusion rule applied to the valid payments and invoices."""
        payments_audit_df = rules.audit(
            self._valid_payment_tally(),
            {"no amount": "lacks_amount"},
            weight="payments",
        )
        invoices_audit_df = rules.audit(
            invoices.normalised_invoices(self.invoices),
            invoices.exclusion_rules(self.settings),
        )
        audits = {"payments": payments_audit_df, "invoices": invoices_audit_df}
        return union_by_name(
            label_audit(audit_df, "Pre-processing", dataset)
            for dataset, audit_df in audits.items()
        )

    def open_features(self, forecast_date: date | None = None) -> DataFrame:
        """Build features for open invoices issued on or before ``forecast_date`` (default: the last payment date).

        Unless the full history is already built, history is computed only for open invoices, so only
        their payments are shuffled. The horizon depends on all invoices, but it is a scalar subquery
        that only runs if the caller selects the one column that uses it.
        """
        tasks = [
            lambda: forecast_date or self._last_payment_day(),
            lambda: self._open_history(forecast_date),
        ]
        as_of_date, history_df = run_concurrently(self.spark, tasks)
        dated_history_df = with_columns(
            history_df, forecast_date=date_literal(as_of_date)
        )
        return with_features(
            dated_history_df.filter("invoice_date <= forecast_date"), self.settings
        )

    def _last_payment_day(self) -> date | None:
        return aggregate_by(self.payments, day="max(transaction_date)").first()["day"]

    def _open_history(self, cutoff_date: date | None) -> DataFrame:
        open_condition = f"status = 'OPEN' AND invoice_date <= {date_literal(cutoff_date or date.max)}"
        if self.has_built("history"):
            return self.history.filter(open_condition)
        open_invoices_df = self.clean_invoices.filter(open_condition)
        scans = [
            lambda: prefilter_by_keys(
                self.payments, open_invoices_df.select("invoice_id")
            ),
            lambda: self.hot_invoices,
        ]
        history_df = ledger.payment_history(
            open_invoices_df, *run_concurrently(self.spark, scans)
        )
        horizon_df = ledger.payment_horizon(
            self.clean_invoices, self.payments, self.hot_invoices
        )
        return history_df.withColumn("horizon", horizon_df.scalar())

    @stage
    def _stored_history(self) -> DataFrame:
        return materialize(
            ledger.payment_history(
                self.clean_invoices, self.payments, self.hot_invoices
            )
        )

    @stage
    def _refused_payments(self) -> DataFrame:
        return materialize(
            _get_rejected_payments(self.payments, self.invoice_terms, self.hot_invoices)
        )

    def _valid_payment_tally(self) -> DataFrame:
        """Count valid payments as total minus rejected, to avoid repeating the join."""
        rejected_df = self._refused_payments
        missing_amount_df = rejected_df.filter(f"verdict = '{payments.MISSING_AMOUNT}'")
        return union_by_name(
            [
                aggregate_by(self.payments, lacks_amount="false", payments="count(*)"),
                aggregate_by(rejected_df, lacks_amount="false", payments="-count(*)"),
                aggregate_by(
                    missing_amount_df, lacks_amount="true", payments="count(*)"
                ),
            ]
        )


class AuditedDailyPlan(DailyPlan):
    """A :class:`DailyPlan` for jobs that need both the ledger and its quarantine or audit outputs.

    One query computes the payment history and the rejected payments, shuffling the payments only once.
    """

    @stage
    def _stored_history(self) -> DataFrame:
        return self._findings.filter("NOT is_refusal").drop("is_refusal", "payment")

    @stage
    def _refused_payments(self) -> DataFrame:
        return self._findings.filter("is_refusal").select("payment.*")

    @stage
    def _findings(self) -> DataFrame:
        hot_keys = self.hot_invoices
        no_hot_keys = HotKeys(self.hot_invoices.keys)
        terms_df = self.invoice_terms
        non_skewed_df = repartition_for_shuffle_reuse(
            hot_keys.without(self.payments), "invoice_id"
        )
        history_dfs = [
            ledger.payment_history(
                hot_keys.without(self.clean_invoices), non_skewed_df, no_hot_keys
            )
        ]
        rejected_dfs = [
            _get_rejected_payments(non_skewed_df, terms_df, no_hot_keys),
            _get_rejected_payments(
                hot_keys.without(self.payments).filter("invoice_id IS NULL"),
                terms_df.filter("false"),
                no_hot_keys,
            ),
        ]
        if hot_keys:
            history_dfs.append(
                ledger.payment_history(
                    hot_keys.only(self.clean_invoices),
                    hot_keys.only(self.payments),
                    hot_keys,
                )
            )
            rejected_dfs.append(
                _get_rejected_payments(
                    hot_keys.only(self.payments), hot_keys.only(terms_df), hot_keys
                )
            )
        payment_struct = (
            f"struct({', '.join(self.payments.columns)}, verdict, reasons) AS payment"
        )
        tagged_dfs = [
            with_columns(union_by_name(history_dfs), is_refusal="false"),
            union_by_name(rejected_dfs).selectExpr(
                "true AS is_refusal", payment_struct
            ),
        ]
        return materialize(union_by_name(tagged_dfs, fill=True))


def _get_rejected_payments(
    payments_df: DataFrame, terms_df: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    return payments.validate_payments(payments_df, terms_df, hot_keys).filter(
        f"NOT {payments.IS_ACCEPTED}"
    )
