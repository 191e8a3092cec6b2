"""Exception types that let callers distinguish between load failures."""

from collections.abc import Sequence


class LoadError(Exception):
    """Base class for all exceptions explicitly raised by the library."""


class InvalidRequestError(LoadError, ValueError):
    """The load arguments are invalid; no data was read."""


class UnreadableFileError(LoadError):
    """A source file exists but is not valid Parquet."""

    def __init__(self, url: str):
        super().__init__(f"{url} is not a readable Parquet file")
        self.url = url


class SchemaConflictError(LoadError):
    """Two columns have colliding names or types that cannot be widened to a common type."""


class NullKeyError(LoadError):
    """A strict merge found rows with a null in a primary key column."""

    def __init__(
        self, table: str, columns: Sequence[str], null_key_rows: int, rows_read: int
    ):
        super().__init__(
            f"{null_key_rows} of {rows_read} rows for {table} have a null in the key "
            f"({', '.join(columns)})"
        )
        self.columns = tuple(columns)
        self.null_key_rows = null_key_rows
        self.rows_read = rows_read


class TableNotFoundError(LoadError):
    """No load has published the table yet."""


class ConcurrentWriteError(LoadError):
    """A concurrent writer modified the dataset first."""
