"""Tests for sample weights, folds, published splits and their data quality checks."""

import pytest

from duecast.errors import DataQualityError
from duecast.functions.expressions import with_columns
from duecast.jobs import preparation, quality, training_data
from duecast.models.encoding import Encoding
from duecast.plans.training import TrainingPlan, require_sound_training_set
from duecast.receivables import weighting
from duecast.settings import Settings
from duecast.sources.literals import create_small_df
from duecast.storage.output import Output, read_output
from tests.support import (
    assert_same_rows,
    collect_by_key,
    day,
    run_reference_query,
    invoice,
    make_payment,
    values,
    write_tables,
)


def test_folds_are_assigned_by_mean_rank(spark):
    days = [{"day": day(f"0{month}-01")} for month in (1, 1, 2, 3, 3, 4)]
    df = create_small_df(spark, days, "day date")
    folds_df = weighting.with_time_folds(df, weighting.time_folds(df, "day"))
    expected = [
        (2, "train"),
        (2, "train"),
        (3, "train"),
        (4, "test"),
        (4, "test"),
        (6, "validation"),
    ]
    assert values(folds_df, "forecast_date_fold", "split") == expected


def test_companies_have_equal_total_weight(spark):
    amounts = [(1, 10.0), (1, 30.0), (1, 60.0), (2, 5000.0)]
    columns = {"company_id": "int", "converted_amount_inv": "double"}
    df = create_small_df(
        spark,
        (dict(zip(columns, row)) for row in amounts),
        ", ".join(map(" ".join, columns.items())),
    )
    actual = values(
        weighting.with_company_weights(df),
        "inv_pct_of_company_total",
        "inv_company_weight",
    )
    assert actual == [(0.1, 0.2), (0.3, 0.6), (0.6, 1.2), (1.0, 2.0)]


def test_sampling_respects_seed_cutoff_and_period(spark, odd_dir):
    def collect_sample(**overrides):
        return collect_by_key(
            training_data.forecast_month_sample(
                spark, odd_dir, settings=Settings(**overrides)
            ),
            "invoice_id",
        )

    default_sample = collect_sample()
    reseeded_sample = collect_sample(sample_seed=1)
    assert any(
        row["forecast_date"] != reseeded_sample[key]["forecast_date"]
        for key, row in default_sample.items()
    )
    daily_sample = collect_sample(
        payment_cutoff=day("10-01"),
        forecast_period="day",
        earliest_forecast_date=day("03-10"),
    ).values()
    sampled_dates = [
        row["forecast_date"] for row in daily_sample if row["forecast_date"]
    ]
    assert day("03-10") <= min(sampled_dates) and max(sampled_dates) < day("10-01")
    assert len({forecast_date.day for forecast_date in sampled_dates}) > 20


@pytest.mark.parametrize(
    ("damage", "check"),
    [
        ({"invoice_id": "invoice_id DIV 2"}, "one_row_per_invoice"),
        ({"collected_per_month": "nullif(collected_per_month, 1)"}, "labelled"),
        (
            {"inv_pct_of_company_total": "inv_pct_of_company_total * 1.001"},
            "shares_sum_to_one",
        ),
    ],
)
def test_invalid_training_set_is_rejected(spark, odd_dir, damage, check):
    df = spark.createDataFrame(run_reference_query(odd_dir, "training_set"))
    with pytest.raises(DataQualityError, match=check):
        require_sound_training_set(with_columns(df, **damage))


def test_training_set_does_not_depend_on_partitioning(spark, odd_dir, many_tasks):
    plan = TrainingPlan.read(spark, odd_dir)
    repartitioned_plan = TrainingPlan(
        plan.invoices.repartition(7), plan.payments.repartition(5)
    )
    assert_same_rows(
        repartitioned_plan.training_set.toArrow(),
        run_reference_query(odd_dir, "training_set"),
    )


def test_publishing_splits_also_writes_reports(spark, odd_dir, output_dir):
    assert (
        training_data.publish_training_splits(
            spark, odd_dir, output_dir, splits=[]
        ).count()
        == 0
    )
    validation_df = training_data.publish_training_splits(
        spark, odd_dir, output_dir, splits=["validation"]
    )
    assert set(values(validation_df, "split")) == {"validation"}
    reference_queries = {
        "splits": "training_set",
        "filter_audit": "filter_audit",
        "split_profiles": "profile_splits",
    }
    for table_name, query_name in reference_queries.items():
        assert_same_rows(
            read_output(spark, output_dir, table_name).toArrow(),
            run_reference_query(odd_dir, query_name),
        )
    assert values(read_output(spark, output_dir, "input_files"), "table_name") == [
        "invoice_payments",
        "invoices",
    ]


def test_saved_encoding_handles_known_and_unseen_categories(spark, odd_dir, output_dir):
    training_data.encode_features(spark, odd_dir, output_dir)
    encoding = Encoding.load(Output(spark, output_dir).table("encoding"))
    df = with_columns(
        spark.range(2),
        **dict.fromkeys(encoding.numeric, "0"),
        currency="if(id = 0, 'EUR', 'unseen')",
    )
    (_, known_features), (_, unseen_features) = values(
        encoding.with_array(df), "id", "features"
    )
    assert [
        name
        for name, value in zip(encoding.names, known_features, strict=True)
        if value
    ] == ["currency.EUR"]
    assert unseen_features == [0] * len(encoding.names)


def test_monthly_open_inputs_respects_forecast_month(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        invoices=[invoice(1, None, cleared_date=None)],
        invoice_payments=[
            make_payment(seq, 1, 10.0, f"0{seq}-20") for seq in range(1, 6)
        ],
    )
    inputs_df = preparation.monthly_open_inputs(
        spark, data_dir, forecast_month=day("03-25")
    )
    assert values(
        inputs_df, "forecast_month", "prior_remaining_inv_pct", "month_due"
    ) == [(day("03-01"), 0.8, 0)]


@pytest.mark.parametrize(
    ("job", "check"),
    [
        (quality.validate_invoices, "missing_currency"),
        (quality.validate_payments, "converted_mismatch"),
        (quality.validate_joined, "company_mismatch"),
    ],
)
def test_strict_validation_reports_failed_checks(spark, odd_dir, empty_dir, job, check):
    assert set(values(job(spark, empty_dir, strict=True), "violations")) == {0}
    with pytest.raises(DataQualityError, match=check):
        job(spark, odd_dir, strict=True)


def test_strict_invariants_ignore_advisory_checks(spark, empty_dir, tmp_path):
    report_df = quality.check_training_invariants(spark, empty_dir, strict=True)
    assert values(report_df.filter("NOT passed"), "check_name") == [
        "first_draw",
        "last_draw",
    ]
    no_payments_dir = write_tables(tmp_path, invoices=[invoice(1, None)])
    with pytest.raises(DataQualityError, match="failed: none_lost$"):
        quality.check_training_invariants(spark, no_payments_dir, strict=True)
