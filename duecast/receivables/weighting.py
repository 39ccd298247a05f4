"""Company weights and time-ordered splits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecast.functions.expressions import with_columns, aggregate_by
from duecast.functions.numeric import round_half_even
from duecast.operators.joins import join_lookup
from duecast.settings import DEFAULT_SETTINGS, Settings
from duecast.storage.scratch import materialize

SPLITS = ("train", "test", "validation")


def with_company_weights(df: DataFrame, *group_cols: str) -> DataFrame:
    """Add weights that give every company equal total weight per ``group_cols`` group, regardless of turnover.

    ``inv_pct_of_company_total`` sums to 1 per company, and ``inv_company_weight`` rescales it to
    sum to the row count. Totals are aggregated and joined back to avoid skew: a window partitioned
    by company would send all of the largest company's invoices to a single task.
    """
    keys = ["company_id", *group_cols]
    totals = materialize(
        aggregate_by(
            df, keys, company_total="sum(converted_amount_inv)", size="count(*)"
        )
    )
    joined = join_lookup(df, totals.drop("size"), keys)
    return with_columns(
        joined.withColumn(
            "mean_company_size", aggregate_by(totals, mean="avg(size)").scalar()
        ),
        inv_pct_of_company_total="try_divide(converted_amount_inv, company_total)",
        inv_company_weight="inv_pct_of_company_total * mean_company_size",
    ).drop("company_total", "mean_company_size")


def time_folds(
    df: DataFrame, date_col: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per distinct ``date_col`` value, with its ``forecast_date_fold`` and ``split``.

    The fold is the mean rank of the date's rows divided by the total row count, scaled and rounded.
    Ranks are derived from daily counts, so the unpartitioned window processes only one row per date.
    """
    mean_rank = f"(sum(size) OVER (ORDER BY {date_col}) - (size - 1) / 2)"
    fold = round_half_even(f"{mean_rank} / sum(size) OVER () * {settings.time_folds}")
    folds = aggregate_by(df, [date_col], size="count(*)").selectExpr(
        date_col, f"int({fold}) AS forecast_date_fold"
    )
    return with_columns(
        folds,
        split=f"""CASE
            WHEN forecast_date_fold <= {settings.last_train_fold} THEN 'train'
            WHEN forecast_date_fold <= {settings.last_test_fold} THEN 'test'
            ELSE 'validation'
        END""",
    )


def with_time_folds(df: DataFrame, folds: DataFrame) -> DataFrame:
    """Join the output of :func:`time_folds` to ``df``. It has one row per date, so it is always broadcast.

    The join is null-safe: plain equality would make Spark add a null filter that samples every forecast date again.
    """
    date_col = folds.columns[0]
    fold_lookup = F.broadcast(folds.withColumnRenamed(date_col, "fold_day"))
    return df.join(fold_lookup, F.expr(f"{date_col} <=> fold_day")).drop("fold_day")
