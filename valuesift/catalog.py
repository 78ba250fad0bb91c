"""Registry of batch and streaming jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from valuesift.plans import (
    daily,
    fiscal,
    landing,
    learning,
    maintenance,
    prices,
    quality,
    research,
    schedule,
)
from valuesift.streaming import filings, monitors, pages, screens

_BATCH_MODULES = (
    daily,
    schedule,
    landing,
    maintenance,
    quality,
    fiscal,
    prices,
    research,
    learning,
)
_STREAMING_MODULES = (pages, filings, screens, monitors)

# Every public function defined in these modules is registered as a job.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _BATCH_MODULES + _STREAMING_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
