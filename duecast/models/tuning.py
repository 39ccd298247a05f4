"""Resumable tuning of model search settings. All trial state is stored in the model registry."""

import hashlib
from collections import Counter
from collections.abc import Collection, Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame

from duecast.functions.expressions import with_columns, union_by_name
from duecast.models.learners import GBTLearner, RandomForestLearner, LinearLearner
from duecast.models.registry import Registry
from duecast.models.scoring import DEFAULT_SORT_COLUMN, ERROR_COLUMNS
from duecast.models.selection import THOROUGH_ROUNDS, SearchConfig, SearchRounds
from duecast.models.task import RATE_TASK, Task

# The search space: fold counts and time budgets in seconds, each with and without blending.
FOLD_COUNTS = range(4, 8)
BUDGETS_SECS = range(180, 421)

# Every candidate is fitted once per fold, so trials start with cheap learners and run until early stopping or timeout.
TRIAL_ROUNDS: SearchRounds = (
    (LinearLearner(),),
    (RandomForestLearner(), GBTLearner(trees=4, step_size=0.35)),
    *THOROUGH_ROUNDS[1:],
)

# MLlib's tree models don't support Poisson loss.
POISSON_ROUNDS: SearchRounds = (
    (LinearLearner(), LinearLearner(0.1)),
    (LinearLearner(0.01), LinearLearner(1.0)),
)

# Sorts trials from best to worst.
_TRIAL_SORT_ORDER = f"{DEFAULT_SORT_COLUMN} NULLS LAST, test_r2 DESC NULLS LAST"


class TrialSettings(NamedTuple):
    """One point in the search space."""

    use_ensemble: bool
    nfolds: int
    budget_secs: int


def suggest_trial_settings(tried: Collection[TrialSettings]) -> TrialSettings:
    """Return untried settings, preferring the least explored choices, then fewer folds, with a pseudo-random budget."""
    untried = {
        TrialSettings(*point)
        for point in product((False, True), FOLD_COUNTS, BUDGETS_SECS)
    } - set(tried)
    if not untried:
        raise ValueError("the study has tried every combination of settings")
    ensemble_counts = Counter(settings.use_ensemble for settings in tried)
    ensemble_fold_counts = Counter(
        (settings.use_ensemble, settings.nfolds) for settings in tried
    )

    def sort_key(settings: TrialSettings) -> tuple[int, int, int, bytes]:
        tiebreak_hash = hashlib.sha256(repr(settings).encode()).digest()
        return (
            ensemble_counts[settings.use_ensemble],
            ensemble_fold_counts[settings.use_ensemble, settings.nfolds],
            settings.nfolds,
            tiebreak_hash,
        )

    return min(untried, key=sort_key)


class Study:
    """The tuning trials registered under one run key. The trial count is bounded by the search space."""

    def __init__(
        self,
        registry: Registry,
        key: str,
        training_set: DataFrame,
        task: Task = RATE_TASK,
    ):
        self.registry = registry
        self.key = key
        self.training_set = training_set
        self.task = task

    def add_trial(self) -> None:
        """Train and register a model with settings that this study hasn't tried."""
        tried_df = self.registry.versions_of(self.key).selectExpr(
            "use_ensemble", "nfolds", "max_runtime_secs"
        )
        settings = suggest_trial_settings(
            [TrialSettings(*row) for row in tried_df.collect()]
        )
        rounds = POISSON_ROUNDS if self.task.loss == "poisson" else TRIAL_ROUNDS
        self.registry.train(
            self.training_set,
            self.task,
            SearchConfig(**settings._asdict(), waves=rounds),
            self.key,
        )

    def size(self) -> int:
        """Return the number of completed trials."""
        return self.registry.versions_of(self.key).count()

    def trials(self) -> DataFrame:
        """Return one row per trial, with its number, target, loss, settings and metrics."""
        train_row_count = self.training_set.filter("split = 'train'").count()
        return self.registry.versions_of(self.key).selectExpr(
            "row_number() OVER (PARTITION BY run_key ORDER BY version_id) AS trial",
            "response_column",
            "response_distribution",
            f"bigint({train_row_count}) AS train_rows",
            "use_ensemble",
            "nfolds",
            "max_runtime_secs",
            *ERROR_COLUMNS.values(),
            "test_metric.r2 AS test_r2",
            "test_metric.mae AS test_mae",
        )


def compare_trials(studies: Sequence[Study]) -> DataFrame:
    """Union the trials of all studies. ``is_best`` flags the lowest test cash error, with ties broken by highest test r2."""
    is_best_expr = (
        f"row_number() OVER (ORDER BY {_TRIAL_SORT_ORDER}, response_column, trial) = 1"
    )
    return with_columns(
        union_by_name(study.trials() for study in studies), is_best=is_best_expr
    ).orderBy("trial", "response_column")
