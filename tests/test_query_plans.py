"""Tests for the physical plan properties that determine job scalability."""

import re
import uuid

import pytest

from duecast.jobs.catalogue import JOBS
from duecast.plans.daily import DailyPlan
from duecast.plans.training import TrainingPlan
from duecast.receivables import ledger
from duecast.receivables.payments import join_with_invoices
from duecast.settings import Settings
from tests.support import invoice, make_payment, table, values, write_tables

# The JVM interprets longer methods instead of JIT-compiling them.
JIT_METHOD_LIMIT = 8000


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture(scope="module")
def training(spark, small_dir):
    return TrainingPlan.read(spark, small_dir)


def test_payment_history_shuffles_each_input_once(spark, small_dir, explain):
    daily_plan = DailyPlan.read(spark, small_dir)
    physical_plan = explain(
        ledger.payment_history(
            daily_plan.clean_invoices, daily_plan.payments, daily_plan.hot_invoices
        )
    )
    assert (physical_plan.count("Exchange"), physical_plan.count("Window [")) == (2, 2)


def test_outcomes_and_features_need_no_shuffle(training, explain):
    assert "Exchange" not in explain(training.features)


def test_weights_and_folds_shuffle_only_aggregates(training, explain):
    lines = explain(training.training_set).splitlines()
    shuffle_inputs = [
        next_line
        for line, next_line in zip(lines, lines[1:])
        if re.search(r"[-+] Exchange", line)
    ]
    assert shuffle_inputs and all("HashAggregate" in line for line in shuffle_inputs)


def test_training_codegen_stays_below_jit_method_limit(training, explain):
    train_df = training.training_set.where("split = 'train'")
    train_df.collect()
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(train_df, "codegen"))
    assert 0 < max(map(int, method_sizes)) < JIT_METHOD_LIMIT


def test_open_cash_pushes_down_status_filter_and_skips_horizon_subquery(
    spark, small_dir, explain
):
    physical_plan = explain(
        JOBS["open_cash_by_due_month"](spark, small_dir), "formatted"
    )
    assert "EqualTo(status,OPEN)" in physical_plan
    assert "Subquery" not in physical_plan and "received_at" not in physical_plan


@pytest.mark.parametrize(
    "name",
    [
        "check_export_snapshot",
        "open_invoice_features",
        "profile_inputs",
        "fx_outliers",
        "payment_histograms",
        "rescore_model_versions",
        "rolling_cash_backtest",
    ],
)
def test_plans_have_no_python_udfs_or_cartesian_products(
    spark, small_dir, explain, name
):
    assert not re.search(
        "Python|InPandas|Cartesian|NestedLoop", explain(JOBS[name](spark, small_dir))
    )


def test_hot_invoice_payments_are_spread_across_partitions(spark, many_tasks):
    payments_df = spark.range(4000).selectExpr(
        "id AS payment_seq",
        "1L AS invoice_id",
        "1L AS company_id",
        "DATE '2020-02-01' AS transaction_date",
        "0.01D AS amount",
        "0.01D AS converted_amount",
        "1D AS root_exchange_rate_value",
    )
    plan = DailyPlan(
        table(spark, "invoices", [invoice(1)]),
        payments_df,
        Settings(payments_per_task=100),
    )
    entries_df = ledger.ledger_entries(
        plan.clean_invoices, plan.payments, plan.hot_invoices
    )
    partition_sizes = values(
        entries_df.selectExpr("spark_partition_id() AS task").groupBy("task").count(),
        "count",
    )
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 2000


PAYMENT_COUNT = 24_000


@pytest.fixture(scope="module")
def mostly_payments_dir(tmp_path_factory):
    """Dataset with 40 invoices (one open) and many payments spread over five years."""
    days = [
        f"{year}-{month:02d}-05" for year in range(2016, 2021) for month in range(1, 13)
    ]
    payments = (
        make_payment(seq, seq % 40, 0.000001, days[seq * len(days) // PAYMENT_COUNT])
        for seq in range(PAYMENT_COUNT)
    )
    invoices = [invoice(0, None, cleared_date=None), *map(invoice, range(1, 40))]
    return write_tables(
        tmp_path_factory.mktemp("payments"),
        invoices=invoices,
        invoice_payments=payments,
    )


def count_shuffled_rows(spark, action):
    """Run ``action`` and return the sum of Spark's shuffle write records metric across its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "counted")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    tracked_stage_ids = (
        stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id)
    )
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in tracked_stage_ids
    )


def count_operator_output_rows(spark, action, operator_pattern):
    """Run ``action`` and return the total output rows of operators whose description matches ``operator_pattern``."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_execution_ids():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return {
            execution.executionId()
            for execution in as_java(status_store.executionsList())
        }

    previous_ids, row_count = get_execution_ids(), 0
    action()
    for execution_id in get_execution_ids() - previous_ids:
        metric_values = {
            entry.getKey(): entry.getValue()
            for entry in as_java(status_store.executionMetrics(execution_id)).entrySet()
        }
        nodes = (
            node
            for node in as_java(status_store.planGraph(execution_id).allNodes())
            if re.match(operator_pattern, node.desc())
        )
        for metric in (metric for node in nodes for metric in as_java(node.metrics())):
            if metric.name() == "number of output rows":
                row_count += int(
                    metric_values.get(metric.accumulatorId(), "0").replace(",", "")
                )
    return row_count


@pytest.mark.parametrize(
    "name", ["clean_payments", "payment_ledger", "training_set", "monthly_model_inputs"]
)
def test_payments_are_shuffled_once(
    spark, mostly_payments_dir, no_automatic_broadcast, name
):
    shuffled_count = count_shuffled_rows(
        spark, lambda: JOBS[name](spark, mostly_payments_dir).collect()
    )
    assert PAYMENT_COUNT * 0.95 <= shuffled_count < PAYMENT_COUNT * 1.1


@pytest.mark.parametrize("name", ["open_cash_by_due_month", "monthly_open_inputs"])
def test_cleared_invoice_payments_are_not_shuffled(
    spark, mostly_payments_dir, no_automatic_broadcast, name
):
    shuffled_count = count_shuffled_rows(
        spark, lambda: JOBS[name](spark, mostly_payments_dir).collect()
    )
    assert PAYMENT_COUNT / 41 <= shuffled_count < PAYMENT_COUNT / 10


def test_join_with_invoices_uses_single_join_with_bounded_partitions(
    spark, monkeypatch, explain
):
    monkeypatch.setattr("duecast.receivables.payments.PAIRED_ROWS_PER_TASK", 100)
    payments_df = table(
        spark,
        "invoice_payments",
        [make_payment(seq, seq // 2, 1.0, "02-01") for seq in range(2000)],
    )
    plan = DailyPlan(table(spark, "invoices", map(invoice, range(1200))), payments_df)
    joined_df = join_with_invoices(plan.payments, plan.invoice_terms, plan.hot_invoices)
    assert re.findall(r"\w+Join", explain(joined_df)) == ["SortMergeJoin"]
    partition_sizes = values(
        joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count(),
        "count",
    )
    assert sum(partition_sizes) == 2200 and max(partition_sizes) < 150


def test_join_with_invoices_preserves_hot_invoice_payments_and_unpaid_invoices(spark):
    invoice_ids = [1] * 30 + [2] + [9] * 30 + [None] * 30
    payments_df = table(
        spark,
        "invoice_payments",
        [
            make_payment(seq, invoice_id, 1.0, "02-01")
            for seq, invoice_id in enumerate(invoice_ids)
        ],
    )
    plan = DailyPlan(
        table(spark, "invoices", map(invoice, [1, 1, 2, 3, None])),
        payments_df,
        Settings(payments_per_task=10),
    )
    joined_df = join_with_invoices(plan.payments, plan.invoice_terms, plan.hot_invoices)
    expected = sorted([(1, seq) for seq in range(30)] * 2) + [
        (2, 30),
        (3, None),
        (None, None),
    ]
    assert values(joined_df, "invoice_id", "payment_seq") == expected
