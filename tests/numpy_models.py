"""NumPy and pandas reference implementations of model fits and error metrics, used to verify Spark results."""

import numpy as np

from duecast.models.task import RATE_TARGET, RATE_TASK

WEIGHT = RATE_TASK.weight


def build_design_matrix(df, predictors=RATE_TASK.predictors):
    """Return the predictor matrix with a leading intercept column of ones."""
    return np.column_stack([np.ones(len(df)), df[list(predictors)].to_numpy(float)])


def solve_weighted_least_squares(design_matrix, df):
    """Return the weighted least-squares coefficients for the collection rate."""
    sqrt_weights = np.sqrt(df[WEIGHT].to_numpy())
    return np.linalg.lstsq(
        design_matrix * sqrt_weights[:, None], df[RATE_TARGET].to_numpy() * sqrt_weights
    )[0]


def least_squares(train_df, df, predictors=RATE_TASK.predictors):
    """Fit weighted least squares on ``train_df`` and return predictions for ``df``."""
    return build_design_matrix(df, predictors) @ solve_weighted_least_squares(
        build_design_matrix(train_df, predictors), train_df
    )


def compute_regression_errors(df, predictions):
    """Compute weighted regression metrics for the predicted rates."""
    predictions = np.asarray(predictions, float)
    labels = df[RATE_TARGET].to_numpy()

    def weighted_mean(values):
        return np.average(values, weights=df[WEIGHT])

    mse = weighted_mean((predictions - labels) ** 2)
    return {
        "mae": weighted_mean(abs(predictions - labels)),
        "mse": mse,
        "rmse": np.sqrt(mse),
        "r2": 1 - mse / weighted_mean((labels - weighted_mean(labels)) ** 2),
        "rmsle": (
            np.sqrt(weighted_mean((np.log1p(predictions) - np.log1p(labels)) ** 2))
            if predictions.min() > -1
            else None
        ),
    }


def decode(rates):
    """Convert collection rates to collection months, returning NaN for missing or non-positive rates."""
    return np.maximum(np.round(1 / rates.where(rates > 0)), 1)


def cash_error(df, predicted_months, actual_months, matched_only=False):
    """Return the sum of absolute monthly cash errors as a fraction of forecast cash.

    Errors are summed over months that have both forecast and actual cash. The denominator
    covers all forecast months, or only the matched months if ``matched_only`` is set.
    """
    shares = df["inv_pct_of_company_total"]
    forecast = shares.groupby(predicted_months).sum()
    abs_errors = (shares.groupby(actual_months).sum() - forecast).abs().dropna()
    return (
        abs_errors.sum()
        / (forecast[abs_errors.index] if matched_only else forecast).sum()
    )


def split(df, name):
    """Return the rows in the named dataset split."""
    return df[df["split"] == name]
