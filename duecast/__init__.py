"""Receivables analytics and collection forecasting on Spark."""

from duecast.errors import DataQualityError
from duecast.settings import Settings

__all__ = ["DataQualityError", "Settings"]
