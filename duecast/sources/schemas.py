"""Declared schemas of the input tables, as column names mapped to Spark SQL types."""

from collections.abc import Mapping

Schema = Mapping[str, str]

ID_COLUMNS = ("id", "invoice_id", "company_id", "customer_id", "account_id")

# Metadata columns that the loader adds to payments; they are not in the source exports.
LOAD_COLUMNS = ("payment_seq", "received_at")

INVOICES = {
    "id": "bigint",
    "due_date": "date",
    "invoice_date": "date",
    "status": "string",
    "amount_inv": "double",
    "currency": "string",
    "company_id": "bigint",
    "customer_id": "bigint",
    "account_id": "bigint",
    "cleared_date": "date",
    "root_exchange_rate_value": "double",
}

PAYMENTS = {
    "payment_seq": "bigint",
    "amount": "double",
    "root_exchange_rate_value": "double",
    "transaction_date": "date",
    "invoice_id": "bigint",
    "company_id": "bigint",
    "converted_amount": "double",
    "received_at": "timestamp_ntz",
}

INVOICE_UPDATES = {**INVOICES, "pulled_at": "timestamp_ntz"}

CSV_LINES = {"file_id": "bigint", "line_no": "bigint", "line_text": "string"}

EXPORT_FILES = {"file_id": "bigint", "file_name": "string", "expected_rows": "bigint"}

# Features whose coefficients the model registry can store, and the fit metrics it records.
LINEAR_TERMS = (
    "months_allowed",
    "months_open",
    "remaining_inv_pct",
    "due_per_month",
    "month_due",
)
RECORDED_METRICS = ("r2", "mae", "rmsle")


def _struct_of_doubles(*names: str) -> str:
    return f"struct<{', '.join(f'{name}: double' for name in names)}>"


MODEL_VERSIONS = {
    "version_id": "bigint",
    "created_at": "timestamp_ntz",
    "predictors": "array<string>",
    "response_column": "string",
    "response_distribution": "string",
    "max_runtime_secs": "int",
    "ml_sort_metric": "string",
    "nfolds": "int",
    "algo": "string",
    "weights_column": "string",
    "monthly_mape_train": "double",
    "monthly_mape_test": "double",
    "monthly_mape_valid": "double",
    "train_metric": _struct_of_doubles(*RECORDED_METRICS),
    "test_metric": _struct_of_doubles(*RECORDED_METRICS),
    "linear_model": _struct_of_doubles("intercept", *LINEAR_TERMS),
}

TABLES = {
    "invoices": INVOICES,
    "invoice_payments": PAYMENTS,
    "invoice_updates": INVOICE_UPDATES,
    "invoice_csv_lines": CSV_LINES,
    "payment_csv_lines": CSV_LINES,
    "export_files": EXPORT_FILES,
    "model_versions": MODEL_VERSIONS,
}


def to_export_schema(schema: Schema) -> Schema:
    """Return the schema of a table's CSV export. Ids are strings to preserve leading zeros."""
    return {
        name: "string" if name in ID_COLUMNS else dtype
        for name, dtype in schema.items()
        if name not in LOAD_COLUMNS
    }


INVOICE_EXPORT = to_export_schema(INVOICES)
PAYMENT_EXPORT = to_export_schema(PAYMENTS)


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
