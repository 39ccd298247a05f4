"""Small synthetic receivables datasets with deliberate data quality issues, for use in tests."""

import csv
import io
import random
from datetime import date, datetime, timedelta

from duecast.sources import schemas
from tests.support import csv_lines, invoice, make_payment, version

NAN, INF = float("nan"), float("inf")

_DIRTY_INVOICE_VALUES = {
    "status": [None, "", "open", "CLEARED ", "OPEN", "VOID"],
    "currency": [None, "", "usd", "USD ", "NZD", "ＵＳＤ", "💶", "it's \\ ${odd}"],
    "amount_inv": [None, 0.0, -0.0, -5.0, NAN, INF, 0.01],
    "root_exchange_rate_value": [None, 0.0, -1.0, NAN, -INF, 0.69, 0.7, 1.3, 1.31],
    "invoice_date": [None, date(1, 1, 1), date(2021, 8, 1), date(9999, 12, 31)],
    "due_date": [None, date(2011, 9, 30), date(2030, 1, 1)],
    "cleared_date": [None, date(2005, 5, 5), date(2022, 1, 1), date(9999, 12, 31)],
    "company_id": [None, 0, -7],
    "customer_id": [None, 0],
    "account_id": [None, 99],
}

_DIRTY_PAYMENT_VALUES = {
    "amount": [None, 0.0, -3.0, NAN, INF, 1e9, 1e-9],
    "converted_amount": [None, NAN, -2.0],
    "root_exchange_rate_value": [None, 0.0, INF],
    "transaction_date": [None, date(2019, 12, 31), date(2021, 5, 1), date(2021, 5, 21)],
    "invoice_id": [None, 10**15],
    "company_id": [None, 77],
    "received_at": [
        None,
        datetime(2021, 4, 1),
        datetime(2021, 5, 1),
        datetime(2021, 7, 7),
    ],
}

# Each pattern lists instalments as fractions of the invoice amount, in payment order.
_PAYMENT_PATTERNS = [
    *[[1.0]] * 6,
    [],
    [0.5, 0.5],
    [0.25, 0.25, 0.5],
    [0.75, 0.5, 0.25],
    [1.0, 1.0],
    [0.3],
    [0.99996, 0.00004],
    [0.00001, 0.00001, 0.6],
    [0.00005, 0.0001, 0.0001],
    [0.1] * 12,
]


def generate_edge_case_tables(size=500, seed=7):
    """Generate all input tables as lists of records, keyed by table name."""
    rng = random.Random(seed)
    invoices, payments = _generate_invoices_and_payments(rng, range(-3, size))
    invoices += [
        invoice(10**12 + i) | override
        for i, override in enumerate(_enumerate_dirty_overrides(_DIRTY_INVOICE_VALUES))
    ]
    payments += [
        make_payment(10**12 + i, 10**12, 1.0, "02-01") | override
        for i, override in enumerate(_enumerate_dirty_overrides(_DIRTY_PAYMENT_VALUES))
    ]
    exported_invoices, exported_payments = _generate_invoices_and_payments(
        rng, [*range(120), *range(15)]
    )
    updates = [
        {**row, "pulled_at": datetime(2021, 6, pull_day)}
        for pull_day in (3, 1, 2)
        for row in _generate_invoices_and_payments(
            rng, rng.sample(range(size + 30), 60)
        )[0]
    ]
    return {
        "invoices": invoices,
        "invoice_payments": payments,
        "invoice_updates": updates + updates[:25],
        "invoice_csv_lines": _files(
            rng, exported_invoices, schemas.INVOICE_EXPORT, first_id=1
        ),
        "payment_csv_lines": _files(
            rng, exported_payments, schemas.PAYMENT_EXPORT, first_id=3
        ),
        "export_files": [
            {"file_id": file_id, "expected_rows": row_count}
            for file_id, row_count in [(1, 45), (2, None), (9, 0)]
        ],
        "model_versions": [
            version(1, 0.1),
            version(2, 0.2, NAN, intercept=0.5),
            version(
                3,
                0.2,
                0.3,
                intercept=0.4,
                months_open=-0.2,
                due_per_month=0.5,
                month_due=NAN,
            ),
            version(4, NAN, 0.9, "month_collected", intercept=0.2, month_due=0.3),
            version(5, 0.6, None, "month_collected", intercept=800.0),
            version(6, -INF, 0.1, None, intercept=-1.0),
            version(7, None, 0.1, intercept=1e-30),
        ],
    }


def _generate_invoices_and_payments(rng, invoice_ids):
    invoices, payments = [], []
    for invoice_id in invoice_ids:
        invoice_date = date(2020, 1, 1) + timedelta(rng.randrange(520))
        amount = rng.choice([100.0, 200.0, 1234.56, 0.3])
        company_id = rng.choice([1, 1, 1, 2, 3])
        payment_date = invoice_date + timedelta(rng.choice([-40, 0, 0, 0, 0, 0, 0, 0]))
        for fraction in rng.choice(_PAYMENT_PATTERNS):
            payment_date += timedelta(rng.choice([0, 0, 3, 20, 45]))
            received_at = datetime.combine(
                payment_date, datetime.min.time()
            ) + timedelta(rng.choice([1, 1, 90]))
            row = make_payment(
                None,
                invoice_id,
                amount * fraction,
                str(payment_date),
                company_id=company_id,
                received_at=received_at,
            )
            if payment_date <= date(2021, 5, 21):
                null_overrides = (
                    {"amount": None, "converted_amount": None}
                    if rng.random() < 0.02
                    else {}
                )
                payments.append(
                    _inject_dirty_values(
                        rng, row | null_overrides, _DIRTY_PAYMENT_VALUES
                    )
                )
        row = invoice(
            invoice_id,
            (
                None
                if rng.random() < 0.25
                else str(payment_date + timedelta(rng.choice([-1, 0, 0, 0, 0, 5, 40])))
            ),
            invoice_date=invoice_date,
            due_date=invoice_date
            + timedelta(rng.choice([-1, 0, 14, 30, 30, 30, 60, 90, 125])),
            amount_inv=amount,
            currency=rng.choice(["USD", "USD", "EUR", "JPY"]),
            root_exchange_rate_value=rng.choice([1.0, 1.0, 0.875, 1.125]),
            company_id=company_id,
            customer_id=rng.randrange(6),
        )
        invoices.append(_inject_dirty_values(rng, row, _DIRTY_INVOICE_VALUES))
    rng.shuffle(payments)
    return invoices, [
        {**row, "payment_seq": 3 * seq - 10} for seq, row in enumerate(payments)
    ]


def _enumerate_dirty_overrides(dirty_values):
    return [
        {column: choice}
        for column, choices in dirty_values.items()
        for choice in choices
    ]


def _inject_dirty_values(rng, row, dirty_values):
    return row | {
        column: rng.choice(choices)
        for column, choices in dirty_values.items()
        if rng.random() < 0.03
    }


def _files(rng, rows, schema, first_id):
    lines = []
    for file_index in range(3):
        columns = rng.sample([*schema, "memo"], len(schema) + 1)
        buffer = io.StringIO()
        quoting = csv.QUOTE_ALL if file_index else csv.QUOTE_MINIMAL
        writer = csv.DictWriter(buffer, columns, extrasaction="ignore", quoting=quoting)
        writer.writeheader()
        writer.writerows(
            {**row, "memo": 'a, "quoted" naïve memo'} for row in rows[file_index::3]
        )
        header, *body = buffer.getvalue().splitlines()
        lines += csv_lines(
            first_id + file_index,
            "\ufeff" + header,
            *body,
            "",
            None,
            body[0][:-9],
            body[1] + ",stray"
        )
    return (
        lines + csv_lines(first_id + 10, None, "1,2,3") + csv_lines(first_id + 20, "")
    )
