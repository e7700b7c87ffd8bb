"""Guards that stop a job before it writes anything."""

from __future__ import annotations

from pyspark.sql import DataFrame


class EmptyInputError(RuntimeError):
    """A required input of a run has no rows."""


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Raise :class:`EmptyInputError` when ``df`` has no row.

    ``isEmpty`` stops at the first row found, so the check costs at most one
    partition scan on a non-empty input.
    """
    if df.isEmpty():
        raise EmptyInputError(f"no {what}: the run stops before writing anything")
    return df
