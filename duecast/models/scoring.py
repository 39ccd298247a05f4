"""Select model versions from a registry table and score data with them."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from duecast.functions.expressions import (
    with_columns,
    literal,
    inline_structs,
    union_by_name,
    named_struct,
    aggregate_by,
)
from duecast.functions.numeric import finite
from duecast.models.cash_error import SHARE, cash_errors, predicted_month
from duecast.models.encoding import Encoding
from duecast.models.fitted import LinearModel, Model, load_model
from duecast.models.task import MONTH_TARGET, RATE_TARGET
from duecast.receivables.weighting import with_company_weights
from duecast.sources.schemas import LINEAR_TERMS
from duecast.storage.files import Location
from duecast.storage.scratch import materialize

# The registry column that records each split's cash error.
ERROR_COLUMNS = {
    "train": "monthly_mape_train",
    "test": "monthly_mape_test",
    "validation": "monthly_mape_valid",
}
DEFAULT_SORT_COLUMN = ERROR_COLUMNS["test"]

VERSIONS_PER_PASS = 1_000

_MODEL_FIELDS = ("intercept", *LINEAR_TERMS)


def select_best_versions(
    versions_df: DataFrame, sort_columns: Sequence[str] = tuple(ERROR_COLUMNS.values())
) -> DataFrame:
    """Return the version with the lowest value in each sort column, among those with a saved model.

    Ties are broken by highest test r2, then lowest id. The result has all registry columns plus
    ``sort_column``, ``sort_value`` and ``test_r2``.
    """
    if "model_path" not in versions_df.columns:
        versions_df = with_columns(versions_df, model_path="string(NULL)")
    unpivot_expr = inline_structs(
        named_struct(sort_column=literal(name), sort_value=finite(name))
        for name in sort_columns
    )
    saved_df = versions_df.filter("linear_model IS NOT NULL OR model_path IS NOT NULL")
    candidates_df = saved_df.selectExpr(
        "*", f"{finite('test_metric.r2')} AS test_r2", unpivot_expr
    ).filter("sort_value IS NOT NULL")
    sort_key = "struct(sort_value, test_r2 IS NULL, -test_r2, version_id)"
    return aggregate_by(
        candidates_df, ["sort_column"], best=f"min_by(struct(*), {sort_key})"
    ).selectExpr("best.*")


def load_version_model(spark: SparkSession, version: Row) -> Model:
    """Load a version's model from ``model_path`` if set, otherwise from the coefficients in its registry row."""
    if version["model_path"]:
        return load_model(Location(spark, version["model_path"]))
    stored_values = (version["linear_model"][name] for name in _MODEL_FIELDS)
    intercept, *coefficients = (
        value if value is not None and math.isfinite(value) else 0.0
        for value in stored_values
    )
    target = MONTH_TARGET if version["response_column"] == MONTH_TARGET else RATE_TARGET
    return LinearModel(
        target,
        Encoding(LINEAR_TERMS),
        intercept,
        tuple(coefficients),
        log_link=target == MONTH_TARGET,
    )


def score(df: DataFrame, model: Model, prediction_col: str = "prediction") -> DataFrame:
    """Add the model's prediction and the ``predicted_month`` derived from it."""
    return with_columns(
        model.predict(df, prediction_col),
        predicted_month=predicted_month(prediction_col, model.target),
    )


def score_with_best(
    df: DataFrame, versions_df: DataFrame, sort_column: str = DEFAULT_SORT_COLUMN
) -> DataFrame:
    """Apply :func:`score` with the best version, adding its ``version_id`` and ``target`` name.

    All four columns are null if the registry has no candidate. If the model needs company shares and
    ``df`` lacks them, they are computed within each forecast date.
    """
    version = select_best_versions(versions_df, [sort_column]).first()
    if version is None:
        output_types = {
            "prediction": "double",
            "predicted_month": "bigint",
            "version_id": "bigint",
            "target": "string",
        }
        return with_columns(
            df,
            **{name: f"{data_type}(NULL)" for name, data_type in output_types.items()},
        )
    model = load_version_model(df.sparkSession, version)
    if SHARE in model.inputs and SHARE not in df.columns:
        df = with_company_weights(materialize(df), "forecast_date")
    return with_columns(
        score(df, model),
        version_id=f"bigint({version['version_id']})",
        target=literal(model.target),
    )


def rescore_versions(
    labelled_df: DataFrame, versions_df: DataFrame, per_pass: int = VERSIONS_PER_PASS
) -> DataFrame:
    """Return the recorded cash error and the error on ``labelled_df`` for each version with a model.

    For versions with coefficients, invoices are read once and aggregated by distinct feature and
    target values, then scored in batches of about ``per_pass`` versions. Other saved models are
    loaded and applied sequentially.
    """
    aggregated_df = materialize(
        aggregate_by(
            labelled_df,
            [*LINEAR_TERMS, MONTH_TARGET],
            **{SHARE: f"sum({SHARE})"},
            size="count(*)",
        )
    )
    saved_df = versions_df.filter("linear_model IS NOT NULL")
    num_batches = max(math.ceil(saved_df.count() / per_pass), 1)
    batch_dfs = [
        _forecast_with_coefficients(
            aggregated_df,
            (
                saved_df.filter(f"pmod(xxhash64(version_id), {num_batches}) = {batch}")
                if num_batches > 1
                else saved_df
            ),
        )
        for batch in range(num_batches)
    ]
    if "model_path" in versions_df.columns:
        file_backed_df = versions_df.filter(
            "linear_model IS NULL AND model_path IS NOT NULL"
        )
        batch_dfs += [
            _forecast_with_saved_model(labelled_df, version)
            for version in file_backed_df.toLocalIterator()
        ]
        saved_df = union_by_name([saved_df, file_backed_df])
    forecasts_df = union_by_name(
        df.select("version_id", "predicted_month", MONTH_TARGET, SHARE, "size")
        for df in batch_dfs
    )
    undated_counts_df = aggregate_by(
        forecasts_df.filter("predicted_month IS NULL"),
        ["version_id"],
        undated_rows="sum(size)",
    )
    metrics_df = (
        saved_df.join(
            cash_errors(forecasts_df, ["version_id"], "predicted_month"),
            "version_id",
            "left",
        )
        .join(undated_counts_df, "version_id", "left")
        .withColumn(
            "test_rows",
            aggregate_by(aggregated_df, size="coalesce(sum(size), 0)").scalar(),
        )
    )
    return metrics_df.selectExpr(
        "version_id",
        f"{finite(DEFAULT_SORT_COLUMN)} AS recorded_error",
        "left_error AS current_error",
        "test_rows",
        "coalesce(undated_rows, 0) AS undated_rows",
    )


def _forecast_with_saved_model(labelled_df: DataFrame, version: Row) -> DataFrame:
    """Score with a saved model and materialize the totals, so only one model is in memory at a time."""
    scored_df = score(
        labelled_df, load_version_model(labelled_df.sparkSession, version)
    )
    group_cols = [
        f"bigint({version['version_id']}) AS version_id",
        "predicted_month",
        MONTH_TARGET,
    ]
    return materialize(
        aggregate_by(scored_df, group_cols, **{SHARE: f"sum({SHARE})"}, size="count(*)")
    )


def _forecast_with_coefficients(
    aggregated_df: DataFrame, versions_df: DataFrame
) -> DataFrame:
    coefficients = {
        f"of_{name}": f"coalesce({finite(f'linear_model.{name}')}, 0)"
        for name in _MODEL_FIELDS
    }
    model_struct = named_struct(
        version_id="version_id",
        predicts_month=f"response_column <=> '{MONTH_TARGET}'",
        **coefficients,
    )
    models_subquery = aggregate_by(
        versions_df, models=f"collect_list({model_struct})"
    ).scalar()
    return with_columns(
        aggregated_df.withColumn("models", models_subquery).selectExpr(
            *aggregated_df.columns, "inline(models)"
        ),
        z=" + ".join(
            ["of_intercept", *(f"of_{name} * {name}" for name in LINEAR_TERMS)]
        ),
        predicted_month=f"if(predicts_month, {predicted_month('exp(z)', MONTH_TARGET)}, {predicted_month('z', RATE_TARGET)})",
    )
