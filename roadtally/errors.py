"""Exceptions and required-column validation shared by all jobs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class InvalidInputError(ValueError):
    """Raised when input data fails validation."""


class MissingInputError(FileNotFoundError):
    """Raised when the output folder of an upstream step does not exist."""


def require_columns(df: DataFrame, columns: Iterable[str], context: str) -> None:
    """Raise ``InvalidInputError`` if ``df`` is missing any of ``columns``. Only the schema is read."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise InvalidInputError(
            f"{context} needs columns that are missing: {', '.join(missing)}"
        )
