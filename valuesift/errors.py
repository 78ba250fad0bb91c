"""Exceptions that jobs raise explicitly before publishing any output."""


class SchemaError(ValueError):
    """An input table is missing or lacks a required column."""


class BrokenFileError(SchemaError):
    """An input file has a line that is not valid JSON."""


class ChangedSettingsError(ValueError):
    """A stream was restarted with settings that differ from those used to build its stored state."""


class MissingInputError(RuntimeError):
    """A run has no filings or no prices, which is not the same as finding no matches."""

    def __init__(self, status: str, detail: str):
        super().__init__(f"{status}: {detail}")
        self.status = status


class ConcurrentCommitError(RuntimeError):
    """Another writer modified the store while this transaction was preparing to commit."""
