"""Exceptions that abort a job before it writes any output."""

from pyspark.sql import DataFrame


class RefineryError(Exception):
    """Base class for the exceptions this package raises explicitly."""


class InputError(RefineryError):
    """An input is missing, unreadable or contains values that cannot be cast to the expected type."""


class FaultyFilesError(InputError):
    """Input files are missing or unreadable. `files` lists the `nome` and `error` of each one."""

    def __init__(self, message: str, files: DataFrame):
        super().__init__(message)
        self.files = files


class SetupError(RefineryError):
    """The session, catalog or storage is not configured as the job requires."""
