"""Build a labelled, weighted training set with time-based splits from the raw tables."""

from pyspark.sql import DataFrame

from duecast.functions.expressions import literal, union_by_name, aggregate_by
from duecast.operators import rules
from duecast.plans.base import Plan, stage
from duecast.plans.daily import AuditedDailyPlan, DailyPlan, label_audit
from duecast.receivables import outcomes, weighting
from duecast.receivables.features import with_features

TRAINING_COLUMNS = (
    "invoice_id",
    "company_id",
    "customer_id",
    "currency",
    "forecast_date",
    "collected_date",
    "amount_inv",
    "converted_amount_inv",
    "months_allowed",
    "months_open",
    "month_due",
    "due_per_month",
    "remaining_inv_pct",
    "final_remaining_inv_pct",
    "inv_pct_of_company_total",
    "inv_company_weight",
    "month_collected",
    "collected_per_month",
    "forecast_date_fold",
    "split",
)

# Maps each invariant to the names of its (observed, expected) totals.
_INVARIANTS = {
    "one_row_per_invoice": ("invoices", "size"),
    "none_lost": ("size", "outcomes"),
    "forecast_in_range": ("in_range", "size"),
    "labelled": ("labelled", "size"),
    "shares_sum": ("shares", "companies"),
    "weights_sum": ("weights", "size"),
    "open_uncollected": ("open_uncollected", "still_open"),
    "one_collected_date": ("full_steps", "collected"),
    "first_draw": ("first_collected", "first_uncollected"),
    "last_draw": ("last_collected", "last_uncollected"),
}

# The collected and uncollected forecast dates usually span the same months, but can differ on valid data.
ADVISORY_INVARIANTS = ("first_draw", "last_draw")


class TrainingPlan(Plan):
    """Stages that compute outcomes, point-in-time features, labels, weights and splits."""

    daily_plan = DailyPlan

    @stage
    def daily(self) -> DailyPlan:
        """The daily ledger plan, excluding payments from the incomplete last month."""
        return self.daily_plan(
            self.invoices,
            rules.exclude(self.payments, self._cutoff_rule),
            self.settings,
        )

    @stage
    def sample(self) -> DataFrame:
        """Every invoice in the ledger with its end state and sampled forecast date."""
        return outcomes.with_outcomes(self.daily.history, self.settings)

    @stage
    def outcomes(self) -> DataFrame:
        """Sampled invoices that match no outcome exclusion rule."""
        return rules.exclude(self.sample, self._outcome_rules)

    @stage
    def features(self) -> DataFrame:
        """Valid outcomes that have a forecast date, with features as of that date."""
        return with_features(self.outcomes.filter("was_open"), self.settings)

    @stage
    def training_set(self) -> DataFrame:
        """One labelled row per invoice, with its weight, fold and split."""
        return self._weighted.selectExpr(*TRAINING_COLUMNS)

    @stage
    def outcome_audit(self) -> DataFrame:
        """Audit of the rows excluded by each outcome rule."""
        return label_audit(
            rules.audit(self.sample, self._outcome_rules),
            "Filtering",
            "preprocessed invoices",
        )

    @stage
    def audit(self) -> DataFrame:
        """Audit of the rows excluded by each rule between the raw tables and the training set."""
        cutoff_audit = label_audit(
            rules.audit(self.payments, self._cutoff_rule), "Filtering", "payments"
        )
        return union_by_name([cutoff_audit, self.daily.audit, self.outcome_audit])

    @stage
    def invariants(self) -> DataFrame:
        """One row per training data invariant, with its observed and expected values and whether it passed."""
        return rules.compare_totals(
            _invariant_totals(self.sample, self.outcomes, self._weighted), _INVARIANTS
        )

    @stage
    def _weighted(self) -> DataFrame:
        folds = weighting.time_folds(self.features, "forecast_date", self.settings)
        return weighting.with_time_folds(
            weighting.with_company_weights(outcomes.with_labels(self.features)), folds
        )

    @property
    def _cutoff_rule(self) -> rules.Rules:
        cutoff = self.settings.payment_cutoff
        return {f"paid on or after {cutoff}": f"transaction_date >= {literal(cutoff)}"}

    @property
    def _outcome_rules(self) -> rules.Rules:
        date_bounds = self.daily.landmarks
        return outcomes.exclusion_rules(
            date_bounds["first_collection"],
            date_bounds["last_collection"],
            self.settings,
        )


class AuditedTrainingPlan(TrainingPlan):
    """A :class:`TrainingPlan` for jobs that also need the full audit or the quarantined rows."""

    daily_plan = AuditedDailyPlan


def require_sound_training_set(rows: DataFrame) -> None:
    """Raise unless invoices are unique, all rows have labels, and each company's shares sum to 1."""
    rules.require_invariants(
        rows,
        "training set",
        one_row_per_invoice="count(DISTINCT invoice_id) = count(*)",
        labelled="count(collected_per_month) = count(*) AND count(month_collected) = count(*)",
    )
    share_totals = aggregate_by(
        rows, ["company_id"], total="sum(inv_pct_of_company_total)"
    )
    rules.require_invariants(
        share_totals,
        "training set",
        shares_sum_to_one="count_if(abs(total - 1) < 1e-6) = count(*)",
    )


def _invariant_totals(
    sample_df: DataFrame, valid_outcomes: DataFrame, weighted_df: DataFrame
) -> list[DataFrame]:
    agg_exprs = {
        "size": "count(*)",
        "in_range": "count_if(forecast_date >= invoice_month)",
        "labelled": "count(collected_per_month)",
        "shares": "sum(inv_pct_of_company_total)",
        "weights": "sum(inv_company_weight)",
    }
    company_totals = aggregate_by(weighted_df, ["company_id"], **agg_exprs)
    return [
        aggregate_by(
            company_totals,
            companies="count(*)",
            **{name: f"coalesce(sum({name}), 0)" for name in agg_exprs},
        ),
        aggregate_by(weighted_df, invoices="count(DISTINCT invoice_id)"),
        aggregate_by(
            valid_outcomes,
            outcomes="count(*)",
            still_open="count_if(status = 'OPEN')",
            open_uncollected="count_if(status = 'OPEN' AND collected_date IS NULL)",
        ),
        aggregate_by(
            sample_df,
            full_steps="coalesce(sum(size(filter(steps, step -> step.level = 1))), 0)",
            collected="count(collected_date)",
            first_collected="unix_date(min(forecast_date_collected))",
            first_uncollected="unix_date(min(forecast_date_uncollected))",
            last_collected="unix_date(max(forecast_date_collected))",
            last_uncollected="unix_date(max(forecast_date_uncollected))",
        ),
    ]
