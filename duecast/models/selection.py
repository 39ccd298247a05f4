"""Model selection by holdout or cross-validation error, with optional time budgets and blending."""

import time
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain
from typing import ClassVar

from pyspark.sql import DataFrame

from duecast.errors import DataQualityError
from duecast.functions.expressions import with_columns, union_by_name
from duecast.functions.sampling import assign_fold
from duecast.models.fitted import BlendedModel, Model, to_log_scale, predict_all
from duecast.models.learners import (
    GBTLearner,
    RandomForestLearner,
    Learner,
    LinearLearner,
)
from duecast.models.metrics import (
    METRICS,
    Scores,
    metric_as_loss,
    get_split_metric,
    score_predictions,
)
from duecast.models.task import Task
from duecast.session import run_concurrently, run_within
from duecast.sources.literals import create_small_df

SearchRounds = tuple[tuple[Learner, ...], ...]

CANDIDATES: tuple[Learner, ...] = (LinearLearner(), RandomForestLearner(), GBTLearner())

# Increasingly expensive rounds of learners, for searches with a larger time budget.
THOROUGH_ROUNDS: SearchRounds = (
    CANDIDATES,
    (
        LinearLearner(0.01),
        RandomForestLearner(20, 8, min_leaf_share=0.002),
        GBTLearner(8, 5, min_leaf_share=0.002),
    ),
    (LinearLearner(0.1), RandomForestLearner(40, 3), GBTLearner(16, 2, step_size=0.35)),
    (
        RandomForestLearner(50, 11, min_leaf_share=0.0005),
        GBTLearner(24, 4, step_size=0.15, min_leaf_share=0.002),
    ),
    (
        RandomForestLearner(100, 14, min_leaf_share=0.0001),
        GBTLearner(50, 6, step_size=0.1, min_leaf_share=0.0005),
    ),
)

_LEADERBOARD_COLUMNS = (
    "position int, model_name string, family string, train_rows bigint, test_rows bigint, "
    "train_{metric} double, test_{metric} double"
)
_ATTEMPT_COLUMNS = "model_name string, family string, loss string, settings string, seconds double, cancelled boolean"

_FALLBACK_LEARNER = LinearLearner(loss="gaussian", label="least_squares")


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for a model search.

    Attributes:
        metric: The metric used to rank candidates.
        exclude: Model families to exclude.
        nfolds: Rank by cross-validation on the train split with this many folds; 0 ranks on test.
        use_ensemble: Blend the best two candidates instead of keeping the best one.
        rank_blends: After each round, blend the best of each family and rank that as a candidate too.
        budget_secs: Time budget in seconds, after which running fits are cancelled. None means no limit.
        tolerance: Stop early unless a round improves the best error by more than this fraction.
        waves: The search rounds, each a group of learners fitted concurrently. Only the first round's
            least-squares fits, which take a single pass, are exempt from the time budget.
    """

    metric: str = "mae"
    exclude: tuple[str, ...] = ()
    nfolds: int = 0
    use_ensemble: bool = False
    rank_blends: bool = False
    budget_secs: int | None = None
    tolerance: float = 0.01
    waves: SearchRounds = (CANDIDATES,)

    def __post_init__(self) -> None:
        if self.metric not in METRICS:
            raise ValueError(
                f"metric must be one of {', '.join(METRICS)}, not {self.metric!r}"
            )
        if self.nfolds < 2 and self.nfolds != 0:
            raise ValueError(
                "cross-validation needs at least 2 folds, or 0 to turn it off"
            )
        if self.rank_blends and self.nfolds:
            raise ValueError(
                "blends are weighted on the test split, so they can't be ranked by cross-validation"
            )
        if not self.included_waves:
            raise ValueError("every model family is excluded")

    @property
    def included_waves(self) -> list[list[Learner]]:
        """The non-empty search rounds after removing excluded families."""
        rounds = (
            [learner for learner in learners if learner.family not in self.exclude]
            for learners in self.waves
        )
        return [learners for learners in rounds if learners]


@dataclass(frozen=True)
class LeaderboardEntry:
    """A candidate fitted on the train split, with its per-split metrics and the error used for ranking."""

    name: str
    loss: str
    model: Model
    scores: Scores
    error: float


@dataclass(frozen=True)
class FitAttempt:
    """The runtime and leaderboard entry of a started fit. ``entry`` is None if the fit was cancelled."""

    learner: Learner
    seconds: float
    entry: LeaderboardEntry | None


@dataclass(frozen=True)
class BlendLearner:
    """A learner that blends fitted models, learning weights from ``rows`` rather than from the train split."""

    bases: tuple[LeaderboardEntry, ...]
    rows: DataFrame
    family: ClassVar[str] = BlendedModel.family

    def __repr__(self) -> str:
        return f"Blend({', '.join(base.name for base in self.bases)})"

    @property
    def name(self) -> str:
        """The display name used in reports, built from the family and base model names."""
        return "ensemble_of_" + "_and_".join(sorted(base.name for base in self.bases))

    def loss_on(self, task: Task) -> str:
        """Return the loss that the blend weights minimise."""
        return _blending_loss(task)

    def fit(self, train: DataFrame, task: Task) -> BlendedModel:
        """Blend the base models with :func:`fit_blended_model`."""
        return fit_blended_model([base.model for base in self.bases], self.rows, task)


@dataclass(frozen=True)
class Leaderboard:
    """All fit attempts of a search, and the pre-aggregated data that it used."""

    attempts: Sequence[FitAttempt]
    rows: DataFrame
    task: Task
    search: SearchConfig

    @property
    def entries(self) -> list[LeaderboardEntry]:
        """The completed candidates, ranked from best to worst."""
        return _rank_entries(self.attempts)

    @property
    def best_loss(self) -> str:
        """The loss used to fit :meth:`best_model`, which may differ from the task's loss."""
        return (
            _blending_loss(self.task)
            if self.search.use_ensemble
            else self.entries[0].loss
        )

    def attempt_table(self) -> DataFrame:
        """Return one row per fit attempt, with its settings and runtime."""
        records = (
            {
                "model_name": attempt.learner.name,
                "family": attempt.learner.family,
                "loss": attempt.learner.loss_on(self.task),
                "settings": repr(attempt.learner),
                "seconds": attempt.seconds,
                "cancelled": attempt.entry is None,
            }
            for attempt in self.attempts
        )
        return create_small_df(self.rows.sparkSession, records, _ATTEMPT_COLUMNS)

    def best_model(self) -> Model:
        """Return the top-ranked model, or a blend of the top two if ``use_ensemble`` is set."""
        top_models = [entry.model for entry in self.entries[:2]]
        return (
            fit_blended_model(top_models, self.rows, self.task)
            if self.search.use_ensemble
            else top_models[0]
        )

    def table(self) -> DataFrame:
        """Return one row per entry, with the ranking metric on the train and test splits."""
        metric = self.search.metric
        records = (
            {
                "position": position,
                "model_name": entry.name,
                "family": entry.model.family,
                **{
                    f"{split}_rows": get_split_metric(entry.scores, split, "row_count")
                    or 0
                    for split in ("train", "test")
                },
                **{
                    f"{split}_{metric}": get_split_metric(entry.scores, split, metric)
                    for split in ("train", "test")
                },
            }
            for position, entry in enumerate(self.entries, start=1)
        )
        return create_small_df(
            self.rows.sparkSession, records, _LEADERBOARD_COLUMNS.format(metric=metric)
        )


def run_search(
    training_set: DataFrame, task: Task, search: SearchConfig
) -> Leaderboard:
    """Fit and rank candidates in rounds, stopping early on timeout or when the best error stops improving.

    Falls back to a least-squares fit if no candidate finishes within the time budget.
    """
    selection_df = prepare_selection_data(training_set, task, search.nfolds)
    deadline = (
        None if search.budget_secs is None else time.monotonic() + search.budget_secs
    )
    run_attempts = partial(_run_fit_attempts, selection_df, task, search)
    base_attempts: list[FitAttempt] = []
    blend_attempts: dict[str, list[FitAttempt]] = {}
    for learners in search.included_waves:
        previous_ranking = _rank_entries(base_attempts)
        base_attempts += run_attempts(
            learners, deadline, spare_least_squares=not base_attempts
        )
        ranking = _rank_entries(base_attempts)
        blend_learner = BlendLearner(
            tuple({entry.model.family: entry for entry in reversed(ranking)}.values()),
            selection_df,
        )
        if (
            search.rank_blends
            and len(blend_learner.bases) > 1
            and blend_learner.name not in blend_attempts
        ):
            blend_attempts[blend_learner.name] = run_attempts([blend_learner], deadline)
        if (
            not ranking
            or previous_ranking
            and not ranking[0].error
            < previous_ranking[0].error
            - search.tolerance * abs(previous_ranking[0].error)
        ):
            break
    if not _rank_entries(base_attempts):
        if _FALLBACK_LEARNER.family in search.exclude:
            raise TimeoutError(
                f"no candidate finished within {search.budget_secs} seconds"
            )
        base_attempts += run_attempts([_FALLBACK_LEARNER], None)
    return Leaderboard(
        [*base_attempts, *chain.from_iterable(blend_attempts.values())],
        selection_df,
        task,
        search,
    )


def prepare_selection_data(
    training_set: DataFrame, task: Task, nfolds: int = 0
) -> DataFrame:
    """Pre-aggregate the train and test splits. Validation rows are excluded so they can't leak into selection."""
    with_folds_df = with_columns(
        training_set, cv_fold=assign_fold("invoice_id", nfolds) if nfolds else "0"
    )
    selection_df = task.condense(
        with_folds_df.filter("split IN ('train', 'test')"), ["split", "cv_fold"]
    )
    if _filter_train_split(selection_df).isEmpty():
        raise DataQualityError("the train split is empty")
    return selection_df


def fit_all(learners: Sequence[Learner], rows: DataFrame, task: Task) -> list[Model]:
    """Fit all learners concurrently on the train split."""
    return run_concurrently(
        rows.sparkSession,
        (partial(learner.fit, _filter_train_split(rows), task) for learner in learners),
    )


def fit_blended_model(
    base_models: Sequence[Model], rows: DataFrame, task: Task
) -> BlendedModel:
    """Fit blend weights for the base models on the test split, or on train if test is empty.

    Weights are fitted by least squares, or by Poisson regression on the log scale for a Poisson task.
    """
    holdout_df = rows.filter("split = 'test'")
    loss = _blending_loss(task)
    predictions_df, prediction_cols = predict_all(
        base_models, _filter_train_split(rows) if holdout_df.isEmpty() else holdout_df
    )
    features_df = (
        to_log_scale(predictions_df, prediction_cols)
        if loss == "poisson"
        else predictions_df
    )
    meta_model = LinearLearner().fit(
        features_df, replace(task, predictors=prediction_cols, category=None, loss=loss)
    )
    return BlendedModel(task.target, tuple(base_models), meta_model)


def _blending_loss(task: Task) -> str:
    return "poisson" if task.loss == "poisson" else "gaussian"


def _rank_entries(attempts: Sequence[FitAttempt]) -> list[LeaderboardEntry]:
    return sorted(
        (attempt.entry for attempt in attempts if attempt.entry),
        key=lambda entry: (entry.error, entry.name),
    )


def _run_fit_attempts(
    rows: DataFrame,
    task: Task,
    search: SearchConfig,
    learners: Sequence[Learner],
    deadline: float | None,
    spare_least_squares: bool = False,
) -> list[FitAttempt]:
    """Fit learners concurrently. Once the deadline has passed, only learners exempt from it are started."""
    spark = rows.sparkSession
    start_time = time.monotonic()

    def run_timed_fit(learner: Learner) -> FitAttempt:
        entry = _fit_candidate(learner, rows, task, search)
        return FitAttempt(learner, time.monotonic() - start_time, entry)

    def is_deadline_exempt(learner: Learner) -> bool:
        return (
            spare_least_squares
            and learner.family == LinearLearner.family
            and learner.loss_on(task) == "gaussian"
        )

    if deadline is None:
        return run_concurrently(
            spark, (partial(run_timed_fit, learner) for learner in learners)
        )
    budgeted_learners = [
        learner
        for learner in learners
        if not is_deadline_exempt(learner) and start_time < deadline
    ]
    run_budgeted_fits = partial(
        run_within,
        spark,
        [partial(run_timed_fit, learner) for learner in budgeted_learners],
        deadline - start_time,
    )
    exempt_fits = [
        partial(run_timed_fit, learner)
        for learner in learners
        if is_deadline_exempt(learner)
    ]
    completed_attempts, *exempt_attempts = run_concurrently(
        spark, [run_budgeted_fits, *exempt_fits]
    )
    completed_names = {attempt.learner.name for attempt in completed_attempts}
    cancelled_attempts = (
        FitAttempt(learner, deadline - start_time, None)
        for learner in budgeted_learners
        if learner.name not in completed_names
    )
    return [*exempt_attempts, *completed_attempts, *cancelled_attempts]


def _fit_candidate(
    learner: Learner, rows: DataFrame, task: Task, search: SearchConfig
) -> LeaderboardEntry:
    def fit_and_score() -> tuple[Model, Scores]:
        fitted_model = learner.fit(_filter_train_split(rows), task)
        return fitted_model, _compute_scores(
            fitted_model.predict(rows, "_predicted"), task
        )

    if search.nfolds:
        jobs = [
            fit_and_score,
            partial(_out_of_fold_scores, learner, _filter_train_split(rows), task),
        ]
        (model, scores), cv_scores = run_concurrently(rows.sparkSession, jobs)
        error = metric_as_loss(cv_scores, "train", search.metric)
    else:
        model, scores = fit_and_score()
        error = metric_as_loss(scores, "test", search.metric)
    return LeaderboardEntry(learner.name, learner.loss_on(task), model, scores, error)


def _out_of_fold_scores(learner: Learner, train: DataFrame, task: Task) -> Scores:
    """Compute out-of-fold metrics using ``cv_fold``. The result is empty with fewer than two folds."""
    folds = sorted(
        row["cv_fold"] for row in train.selectExpr("cv_fold").distinct().collect()
    )
    if len(folds) < 2:
        return {}

    def predict_held_out(fold: int) -> DataFrame:
        model = learner.fit(train.filter(f"cv_fold <> {fold}"), task)
        return model.predict(train.filter(f"cv_fold = {fold}"), "_predicted")

    return _compute_scores(
        union_by_name(
            run_concurrently(
                train.sparkSession, (partial(predict_held_out, fold) for fold in folds)
            )
        ),
        task,
    )


def _compute_scores(predictions_df: DataFrame, task: Task) -> Scores:
    return score_predictions(predictions_df, ["_predicted"], task)[0]


def _filter_train_split(rows: DataFrame) -> DataFrame:
    return rows.filter("split = 'train'")
