"""Business thresholds shared by the jobs."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Settings:
    """Dates, thresholds and codes that control row filtering and modelling.

    Attributes:
        earliest_due_date: Due date cutoff; earlier invoices come from a period of erratic data.
        max_months_allowed: Maximum payment term to keep, in calendar months.
        max_months_to_clear: Maximum time from issue to clearing to keep, in calendar months.
        usd_rate_band: Minimum and maximum plausible exchange rate for a USD invoice.
        payment_cutoff: Training excludes payments on or after this date; their month is incomplete.
        excluded_currencies: Currencies too rare to train on.
        sample_seed: Random seed for sampling each training invoice's forecast date.
        forecast_period: Granularity of forecast date sampling, either ``month`` or ``day``.
        earliest_forecast_date: Sampling starts no earlier than the period containing this date.
        max_month_number: Month-number features are clipped to 1 through this value.
        time_folds: Training rows are assigned to folds 0 through this value, by forecast date.
        last_train_fold: Last fold of the train split, inclusive.
        last_test_fold: Last fold of the test split, inclusive; later folds form the validation split.
        payments_per_task: Skew threshold; an invoice with more payments is split across multiple tasks.
        max_categories: Maximum cardinality of a string predictor. Models reject predictors above
            this limit, since every executor holds all the categories.
    """

    earliest_due_date: date = date(2011, 10, 1)
    max_months_allowed: int = 3
    max_months_to_clear: int = 12
    usd_rate_band: tuple[float, float] = (0.7, 1.3)
    payment_cutoff: date = date(2021, 5, 1)
    excluded_currencies: tuple[str, ...] = ("NZD",)
    sample_seed: int = 42
    forecast_period: str = "month"
    earliest_forecast_date: date | None = None
    max_month_number: int = 13
    time_folds: int = 6
    last_train_fold: int = 3
    last_test_fold: int = 4
    payments_per_task: int = 100_000
    max_categories: int = 100_000


DEFAULT_SETTINGS = Settings()
