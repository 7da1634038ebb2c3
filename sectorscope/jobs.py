"""Registry of runnable jobs, keyed by name, for the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from sectorscope.plans import (
    competition,
    ingestion,
    modelling,
    predictions,
    quality,
    streams,
    turnover,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        ingestion,
        modelling,
        quality,
        competition,
        turnover,
        predictions,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
