"""Deterministic sampling based on a hash of the row key, stable across retries and repartitioning."""

from duecast.functions.expressions import literal
from duecast.functions.months import month_number, month_start


def sampling_hash(key: str, seed: int) -> str:
    """Derive a uniformly distributed 60-bit integer from the MD5 of ``seed:key``."""
    digest = f"md5(concat({literal(f'{seed}:')}, CAST({key} AS STRING)))"
    return f"CAST(conv(substr({digest}, 1, 15), 16, 10) AS BIGINT)"


def period_start(day: str, period: str) -> str:
    """Truncate a date to the start of its period, either ``month`` or ``day``."""
    if period not in ("month", "day"):
        raise ValueError(f"period must be 'month' or 'day', not {period!r}")
    return month_start(day) if period == "month" else day


def sample_period(hash_value: str, start: str, end: str, period: str = "month") -> str:
    """Sample a month or day from ``start`` to ``end``, inclusive, using a :func:`sampling_hash` value.

    Months, including ``start``, are represented by their first day. An empty range or null ``end`` gives null.
    """
    if period == "month":
        sampled_date = (
            f"add_months({start}, int({hash_value} % {month_number(start, end)}))"
        )
    else:
        sampled_date = (
            f"date_add({start}, int({hash_value} % (datediff({end}, {start}) + 1)))"
        )
    return f"if({end} >= {start}, {sampled_date}, NULL)"


def assign_fold(key: str, num_folds: int) -> str:
    """Assign a fold from 1 to ``num_folds``. The numeric and string forms of an id get the same fold."""
    return f"CAST(pmod(xxhash64(CAST({key} AS STRING)), {num_folds}) + 1 AS INT)"
