"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from duecast.jobs import (
    analysis,
    evaluation,
    exports,
    forecasting,
    lifecycle,
    modelling,
    preparation,
    profiling,
    quality,
    training_data,
    upkeep,
)

_MODULES = (
    exports,
    quality,
    preparation,
    training_data,
    profiling,
    analysis,
    forecasting,
    evaluation,
    modelling,
    lifecycle,
    upkeep,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
