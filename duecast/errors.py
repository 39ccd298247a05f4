"""Errors that callers are expected to handle."""

from pyspark.sql import DataFrame


class DataQualityError(ValueError):
    """Raised when data fails a check that is mandatory or configured to be fatal."""


class FailedFilesError(DataQualityError):
    """Raised when files fail validation. ``files`` has one row per failed file and is stored at ``path``."""

    def __init__(self, message: str, files: DataFrame, path: str):
        super().__init__(message)
        self.files = files
        self.path = path
