"""Input validation errors raised before a job starts processing."""

from collections.abc import Sequence

from rampwise.columns import PUBLISHED_NAMES


class InputError(Exception):
    """An input is absent, half-written or ambiguous."""


class MissingColumnsError(InputError):
    """Raised when a table is missing required columns."""

    def __init__(self, table: str, missing: Sequence[str], available: Sequence[str]):
        super().__init__(
            f"{table} lacks the columns {list(missing)}; it has {list(available)}"
        )
        self.table = table
        self.missing = list(missing)


def require_columns(table: str, available: Sequence[str], *required: str) -> None:
    """Raise ``MissingColumnsError`` if any ``required`` column is not in ``available``."""
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(
            table, [PUBLISHED_NAMES.get(name, name) for name in missing], available
        )
