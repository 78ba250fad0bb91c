"""Screen an equity market for undervalued, profitable, growing companies with Apache Spark."""

from valuesift.config import DigestLabels, Periods, Thresholds
from valuesift.errors import (
    BrokenFileError,
    ChangedSettingsError,
    ConcurrentCommitError,
    MissingInputError,
    SchemaError,
)

__all__ = [
    "BrokenFileError",
    "ChangedSettingsError",
    "ConcurrentCommitError",
    "DigestLabels",
    "MissingInputError",
    "Periods",
    "SchemaError",
    "Thresholds",
]
