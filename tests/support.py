"""Test helpers for building small input tables and comparing results."""

from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow
import pyarrow.parquet
import pytest

from duecast.jobs.definitions import sql_definition
from duecast.sources import schemas
from duecast.sources.literals import create_small_df

_ARROW_TYPES = {
    "bigint": pyarrow.int64(),
    "int": pyarrow.int32(),
    "double": pyarrow.float64(),
    "string": pyarrow.string(),
    "date": pyarrow.date32(),
    "timestamp_ntz": pyarrow.timestamp("us"),
    "array<string>": pyarrow.list_(pyarrow.string()),
}


def day(text):
    """Parse a ``yyyy-MM-dd`` or ``MM-dd`` date, defaulting the year to 2020."""
    return text and date.fromisoformat(text if len(text) == 10 else f"2020-{text}")


def invoice(invoice_id, cleared="04-30", **changes):
    """Build a 100 USD invoice issued on 15 January 2020. It is open if ``cleared`` is None."""
    return {
        "id": invoice_id,
        "invoice_date": day("01-15"),
        "due_date": day("02-14"),
        "status": "CLEARED" if cleared else "OPEN",
        "cleared_date": day(cleared or "2022-01-01"),
        "amount_inv": 100.0,
        "currency": "USD",
        "root_exchange_rate_value": 1.0,
        "company_id": 1,
        "customer_id": 1,
        "account_id": 1,
        **changes,
    }


def update(invoice_id, pull_day, cleared="04-30", **changes):
    """Build an invoice update pulled on day ``pull_day`` of June 2021."""
    return {
        **invoice(invoice_id, cleared, **changes),
        "pulled_at": datetime(2021, 6, pull_day),
    }


def make_payment(seq, invoice_id, amount, payment_date, **changes):
    """Build a payment record in USD."""
    return {
        "payment_seq": seq,
        "invoice_id": invoice_id,
        "company_id": 1,
        "amount": amount,
        "converted_amount": amount,
        "root_exchange_rate_value": 1.0,
        "transaction_date": day(payment_date),
        **changes,
    }


def version(version_id, mape, r2=0.0, target="collected_per_month", **coefficients):
    """Build a model registry row. Its linear model is null if no ``coefficients`` are given."""
    return {
        "version_id": version_id,
        "response_column": target,
        "monthly_mape_test": mape,
        "test_metric": {"r2": r2},
        "linear_model": coefficients or None,
    }


def csv_lines(file_id, *lines):
    """Build one record per line of a CSV file, numbered from 1."""
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, start=1)
    ]


def table(spark, name, records):
    """Create a DataFrame from ``records`` using the named input table's schema."""
    return create_small_df(spark, records, schemas.to_ddl(schemas.TABLES[name]))


def add_file(data_dir, name, records):
    """Add a Parquet file of ``records`` to an input table.

    The file is written under a hidden name and then renamed, so streaming readers never see a partial file.
    """
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pyarrow.schema(
        [
            (column, _get_arrow_type(spark_type))
            for column, spark_type in schemas.TABLES[name].items()
        ]
    )
    path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    temp_path = path.with_name(f".{path.name}")
    pyarrow.parquet.write_table(
        pyarrow.Table.from_pylist(list(records), schema), temp_path
    )
    temp_path.rename(path)


def write_tables(data_dir, **tables):
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name in schemas.TABLES:
        add_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def records(df):
    """Collect a DataFrame's rows as dictionaries."""
    return df.toArrow().to_pylist()


def collect_by_key(df, *key_columns):
    """Collect rows into a dictionary keyed by ``key_columns``, asserting that the keys are unique."""
    rows = records(df)
    rows_by_key = {
        (
            row[key_columns[0]]
            if len(key_columns) == 1
            else tuple(row[name] for name in key_columns)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def values(df, *columns):
    """Return the sorted values of one column, or sorted tuples for multiple columns."""
    column_values = [
        row[columns[0]] if len(columns) == 1 else tuple(row[name] for name in columns)
        for row in records(df)
    ]
    return sorted(column_values, key=_null_safe_sort_key)


def run_sql(data_dir, statement):
    """Run a SQL statement in DuckDB against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in schemas.TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def run_reference_query(data_dir, name):
    """Run a job's SQL definition in DuckDB and return the result."""
    return run_sql(data_dir, sql_definition(name))


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables match, ignoring row order and tolerating floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types or any(
        map(pyarrow.types.is_list, actual.schema.types)
    )
    assert len(actual) == len(expected)
    approx_type_checks = (pyarrow.types.is_floating, pyarrow.types.is_list)
    exact_columns = [
        field.name
        for field in actual.schema
        if not any(check(field.type) for check in approx_type_checks)
    ]

    def sort_rows(arrow_table):
        return sorted(
            arrow_table.to_pylist(),
            key=lambda row: _null_safe_sort_key(
                tuple(row[name] for name in exact_columns)
            ),
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        if actual_row != expected_row:
            inexact_values = {
                name: value
                for name, value in expected_row.items()
                if name not in exact_columns and value is not None
            }
            approx_values = {
                name: pytest.approx(value, rel=1e-9, abs=1e-11)
                for name, value in inexact_values.items()
            }
            assert actual_row == expected_row | approx_values


def _null_safe_sort_key(value):
    return (
        tuple(map(_null_safe_sort_key, value))
        if isinstance(value, tuple)
        else (value is None, value)
    )


def _get_arrow_type(spark_type):
    if spark_type.startswith("struct<"):
        return pyarrow.struct(
            [
                (field.split(":")[0], pyarrow.float64())
                for field in spark_type[7:-1].split(", ")
            ]
        )
    return _ARROW_TYPES[spark_type]
