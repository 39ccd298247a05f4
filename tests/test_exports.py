"""Tests for loading CSV exports. The malformed lines are synthetic test data."""

import csv
import io

import pytest

from duecast.errors import DataQualityError, FailedFilesError
from duecast.jobs import exports, forecasting, training_data
from duecast.sources import schemas
from duecast.sources.csv_exports import CsvExport
from duecast.sources.text_files import read_numbered_lines
from duecast.storage.output import read_output
from tests.support import (
    assert_same_rows,
    csv_lines,
    day,
    run_reference_query,
    run_sql,
    table,
    values,
    write_tables,
)


def parse(spark, lines):
    return CsvExport.parse(
        table(spark, "invoice_csv_lines", lines), schemas.INVOICE_EXPORT
    )


def test_each_file_is_parsed_with_its_own_header(spark):
    lines = csv_lines(1, "\ufeffid,amount_inv,status", "007,1.5,OPEN", '8,"inf",""')
    lines += csv_lines(2, '\ufeff"status","memo","id"', 'x,"a,b"," 9"')
    actual = values(
        parse(spark, lines).records(),
        "file_id",
        "line_no",
        "id",
        "amount_inv",
        "status",
    )
    assert actual == [
        (1, 2, "007", 1.5, "OPEN"),
        (1, 3, "8", None, None),
        (2, 2, " 9", None, "x"),
    ]


def test_fields_round_trip_through_csv(spark):
    texts = [
        'say "hi"',
        '"',
        '""',
        ",",
        '","',
        " padded ",
        "back\\slash\\",
        "入金 💶",
        'long, "memo" ' * 20_000,
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [["status", "id"], *([text, index] for index, text in enumerate(texts))]
    )
    actual = values(
        parse(spark, csv_lines(1, *buffer.getvalue().splitlines())).records(),
        "line_no",
        "status",
    )
    assert [status for _, status in actual] == texts


def test_malformed_lines_are_rejected_with_a_reason(spark):
    lines = csv_lines(
        1, "id,status", '1,"cut', '2,"a"b', '3,a"b', "4", "5,a,b", "", None, "6,fine"
    )
    lines += csv_lines(2, "lost header", "7,a")[1:] + csv_lines(3, '"id,status', "8,a")
    export = parse(spark, lines)
    assert values(export.records(), "id") == ["6"]
    assert values(export.rejected_lines(), "file_id", "line_no", "reason") == [
        (1, 2, "broken_quoting"),
        (1, 3, "broken_quoting"),
        (1, 4, "broken_quoting"),
        (1, 5, "field_count"),
        (1, 6, "field_count"),
        (2, 2, "no_header"),
        (3, 2, "no_header"),
    ]


def test_directory_load_reports_unparseable_values_and_is_idempotent(
    spark, tmp_path, output_dir
):
    inbox = tmp_path / "inbox"
    (inbox / "b").mkdir(parents=True)
    (inbox / "a.csv").write_bytes(
        b"\xef\xbb\xbfinvoice_id,amount\r\n1,ten\r\n\r\n1,ten\r\n2\r\n"
    )
    (inbox / "b" / "c.csv").write_text(
        "transaction_date,invoice_id\n2020-02-30,3\n2020-02-03 10:00,4\n,5"
    )
    for _ in range(2):
        loaded_df = exports.load_payment_files(
            spark, str(tmp_path), output_dir, files=str(inbox)
        )
    assert values(
        loaded_df, "file_id", "line_no", "invoice_id", "transaction_date"
    ) == [
        (1, 2, "1", None),
        (1, 4, "1", None),
        (2, 2, "3", None),
        (2, 3, "4", day("02-03")),
        (2, 4, "5", None),
    ]
    unreadable_df = read_output(spark, output_dir, "unreadable_payment_values").filter(
        "unreadable > 0"
    )
    assert values(unreadable_df, "column_name", "unreadable") == [
        ("amount", 2),
        ("transaction_date", 1),
    ]
    assert values(
        read_output(spark, output_dir, "rejected_payment_lines"), "line_no", "line_text"
    ) == [(5, "2")]


def test_line_numbers_are_preserved_across_input_partitions(spark, tmp_path):
    (tmp_path / "long.csv").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 3001))
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        lines_df = read_numbered_lines(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert values(lines_df, "line_no", "line_text") == [
        (line_no, str(line_no)) for line_no in range(1, 3001)
    ]


def test_strict_snapshot_check_lists_failed_file_ids(spark, tmp_path):
    tables = {
        "invoice_csv_lines": csv_lines(11, "id,cleared_date", "1,2020-01-01"),
        "export_files": [{"file_id": 11, "expected_rows": 1}],
    }
    assert (
        exports.check_export_snapshot(
            spark, write_tables(tmp_path / "good", **tables), strict=True
        ).count()
        == 1
    )
    invalid_dir = write_tables(
        tmp_path / "bad", **tables, payment_csv_lines=csv_lines(22, "amount")
    )
    with pytest.raises(DataQualityError, match=": 22$"):
        exports.check_export_snapshot(spark, invalid_dir, strict=True)


@pytest.mark.parametrize("files", [150, 1500])
def test_strict_snapshot_check_reports_every_failed_file(
    spark, tmp_path, output_dir, files
):
    manifest = [{"file_id": file_id, "expected_rows": 1} for file_id in range(files)]
    data_dir = write_tables(tmp_path / "data", export_files=manifest)
    with pytest.raises(FailedFilesError, match=f"^{files} export files") as exc_info:
        exports.check_export_snapshot(spark, data_dir, output_dir, strict=True)
    assert values(exc_info.value.files, "file_id") == list(range(files))
    assert values(read_output(spark, output_dir, "failed_files"), "file_id") == list(
        range(files)
    )
    file_ids_suffix = ": " + ", ".join(map(str, range(files))) if files == 150 else ""
    assert str(exc_info.value).endswith(exc_info.value.path + file_ids_suffix)


def test_rejected_lines_and_snapshot_check_use_the_same_file_ids(
    spark, tmp_path, output_dir
):
    file_contents = {
        "invoices/a.csv": "id,status\n1,OPEN",
        "invoices/b.csv": "id,status\n2",
        "payments/c.csv": "amount,x\n5",
    }
    for name, text in file_contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    manifest = [
        {"file_id": 70 - index, "file_name": name, "expected_rows": 1}
        for index, name in enumerate(file_contents)
    ]
    data_dir = write_tables(tmp_path / "data", export_files=manifest)
    paths = {f"{kind}_files": f"{tmp_path}/{kind}s" for kind in ("invoice", "payment")}
    exports.load_invoice_files(
        spark, data_dir, output_dir, files=paths["invoice_files"]
    )
    exports.load_payment_files(
        spark, data_dir, output_dir, files=paths["payment_files"]
    )
    rejected_rows = [
        read_output(spark, output_dir, f"rejected_{kind}_lines").first()
        for kind in ("payment", "invoice")
    ]
    source_files = [(row["file_id"], row["file_path"]) for row in rejected_rows]
    assert [(file_id, path[-14:]) for file_id, path in source_files] == [
        (68, "payments/c.csv"),
        (69, "invoices/b.csv"),
    ]
    snapshot_df = exports.check_export_snapshot(spark, data_dir, **paths)
    assert (
        values(snapshot_df.filter("rejected_lines > 0"), "file_id", "file_path")
        == source_files
    )


def test_forecast_from_csv_files_matches_forecast_from_line_tables(
    spark, small_dir, tmp_path, output_dir
):
    line_tables, manifest = {}, []
    for kind in ("invoice", "payment"):
        query = f"SELECT file_id, list(coalesce(line_text, '') ORDER BY line_no) AS texts FROM {kind}_csv_lines"
        files = run_sql(small_dir, f"{query} GROUP BY file_id").to_pylist()
        line_tables[f"{kind}_csv_lines"] = [
            line
            for file in files
            for line in csv_lines(file["file_id"], *file["texts"])
        ]
        for file in files:
            name = f"sender {file['file_id']}/{kind}s.csv"
            manifest.append(
                {
                    "file_id": file["file_id"],
                    "file_name": name,
                    "expected_rows": len(file["texts"]) - 1,
                }
            )
            (tmp_path / "inbox" / name).parent.mkdir(parents=True)
            (tmp_path / "inbox" / name).write_text(
                "\n".join(file["texts"]), encoding="utf-8"
            )
    versions = run_sql(small_dir, "FROM model_versions").to_pylist()
    data_dir = write_tables(
        tmp_path / "data", **line_tables, export_files=manifest, model_versions=versions
    )
    paths = {
        f"{kind}_files": f"{tmp_path}/inbox/*/{kind}s.csv"
        for kind in ("invoice", "payment")
    }
    actual = exports.forecast_from_files(spark, data_dir, output_dir, **paths).toArrow()
    assert len(actual) > 0
    assert_same_rows(actual, run_reference_query(data_dir, "forecast_from_files"))
    snapshot = (
        read_output(spark, output_dir, "snapshot_check").drop("file_path").toArrow()
    )
    assert_same_rows(snapshot, run_reference_query(data_dir, "check_export_snapshot"))


def test_forecast_recovers_after_an_interrupted_commit(
    spark, odd_dir, output_dir, stop_at_commit
):
    with stop_at_commit("ledger"):
        exports.forecast_from_files(spark, odd_dir, output_dir)
    with pytest.raises(FileNotFoundError):
        read_output(spark, output_dir, "predictions")
    actual_df = exports.forecast_from_files(spark, odd_dir, output_dir)
    assert_same_rows(
        actual_df.toArrow(), run_reference_query(odd_dir, "forecast_from_files")
    )
    assert ["repeated_id"] in values(
        read_output(spark, output_dir, "quarantined_invoices"), "reasons"
    )


def write_csv_tables(csv_dir, data_dir):
    queries = {
        "invoices": "FROM invoices",
        "invoice_payments": "SELECT * EXCLUDE (payment_seq, received_at) FROM invoice_payments ORDER BY payment_seq",
    }
    for name, query in queries.items():
        arrow_table = run_sql(data_dir, query)
        with open(csv_dir / f"{name}.csv", "w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows(
                [
                    arrow_table.column_names,
                    *(row.values() for row in arrow_table.to_pylist()),
                ]
            )
    return str(csv_dir)


def test_jobs_run_on_a_directory_of_two_csv_files(spark, small_dir, tmp_path):
    # CSV can't distinguish an empty string from null.
    tables = {
        "invoices": run_sql(
            small_dir, "FROM invoices WHERE status <> '' AND currency <> ''"
        ).to_pylist(),
        "invoice_payments": run_sql(small_dir, "FROM invoice_payments").to_pylist(),
    }
    data_dir = write_tables(tmp_path / "parquet", **tables)
    actual_df = training_data.publish_training_splits(
        spark, write_csv_tables(tmp_path, data_dir)
    )
    assert_same_rows(
        actual_df.toArrow(), run_reference_query(data_dir, "publish_training_splits")
    )


def test_malformed_line_in_a_csv_table_fails_the_job(spark, tmp_path):
    (tmp_path / "invoices.csv").write_text("id,status\n1,OPEN\n2\n")
    with pytest.raises(DataQualityError, match="invoices.csv"):
        forecasting.open_cash_by_due_month(spark, str(tmp_path))
