"""Tests for the command-line interface."""

from duecast.cli import build_parser, main
from duecast.jobs.catalogue import JOBS
from duecast.storage.output import read_output
from tests.support import day, invoice, values, write_tables


def test_every_job_has_a_subcommand():
    parser = build_parser()
    assert [parser.parse_args([name, "data"]).job for name in JOBS] == list(JOBS)


def test_options_are_parsed_to_job_parameter_types():
    parse_args = build_parser().parse_args
    assert parse_args(
        ["open_invoice_features", "data", "--forecast-date", "2020-02-01"]
    ).forecast_date == day("02-01")
    risk_args = parse_args(
        [
            "customer_risk",
            "data",
            "--min-invoices",
            "5",
            "--major-currencies",
            "USD",
            "CHF",
        ]
    )
    assert (risk_args.min_invoices, risk_args.major_currencies) == (5, ["USD", "CHF"])


def test_job_applies_options_and_writes_result(spark, tmp_path, output_dir):
    invoices = [
        invoice(1),
        invoice(2, root_exchange_rate_value=1.2),
        invoice(3, status=None),
    ]
    data_dir = write_tables(tmp_path / "data", invoices=invoices)
    result_path = str(tmp_path / "result")
    options = [
        "--output-dir",
        output_dir,
        "--usd-rate-band",
        "0.9",
        "1.1",
        "--result",
        result_path,
    ]
    assert main(["clean_invoices", data_dir, *options]) == 0
    assert values(spark.read.parquet(result_path), "invoice_id") == [1]
    assert values(read_output(spark, output_dir, "quarantined_invoices"), "id") == [3]


def test_failed_validation_exits_with_code_one_in_strict_mode(spark, odd_dir, capsys):
    assert main(["validate_invoices", odd_dir]) == 0
    assert "missing_status" in capsys.readouterr().out
    assert main(["validate_invoices", odd_dir, "--strict"]) == 1
    assert "missing_status" in capsys.readouterr().err
