"""What all plans have in common."""

import threading
from collections import defaultdict
from collections.abc import Callable
from functools import wraps
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from duecast.functions.numeric import null_non_finite
from duecast.operators.joins import HotKeys
from duecast.receivables.payments import clean_payments, hot_invoices, invoice_terms
from duecast.settings import DEFAULT_SETTINGS, Settings
from duecast.sources.inputs import scan_table


def stage(build: Callable[[Any], Any]) -> property:
    """A property of a plan that is built once, even when concurrent actions ask for it."""
    name = build.__name__

    @wraps(build)
    def built(plan: "Plan") -> Any:
        with plan._stage_locks[name]:
            if name not in plan._stages:
                plan._stages[name] = build(plan)
            return plan._stages[name]

    return property(built)


class Plan:
    """Raw invoices and payments, and the stages derived from them so far."""

    def __init__(
        self,
        invoices: DataFrame,
        payments: DataFrame,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        self.spark = invoices.sparkSession
        self.invoices = null_non_finite(invoices)
        self.payments = null_non_finite(payments)
        self.settings = settings
        self._stages: dict[str, Any] = {}
        self._stage_locks: dict[str, threading.Lock] = defaultdict(threading.Lock)

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
    ) -> Self:
        """The plan over the invoices and payments of a data folder."""
        return cls(
            scan_table(spark, data_dir, "invoices"),
            scan_table(spark, data_dir, "invoice_payments"),
            settings,
        )

    @classmethod
    def over(cls, other: "Plan") -> Self:
        """The plan over the same tables and settings as another one."""
        return cls(other.invoices, other.payments, other.settings)

    def has_built(self, name: str) -> bool:
        """Whether the named stage exists already, so that using it costs nothing more."""
        return name in self._stages

    @stage
    def hot_invoices(self) -> HotKeys:
        """The invoices whose payments must be spread over many tasks."""
        return hot_invoices(self.payments, self.settings)

    @stage
    def invoice_terms(self) -> DataFrame:
        """What payments are checked against, for every raw invoice."""
        return invoice_terms(self.invoices)

    @stage
    def clean_payments(self) -> DataFrame:
        """The valid payments that have an amount."""
        return clean_payments(self.payments, self.invoice_terms, self.hot_invoices)
