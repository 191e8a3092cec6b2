"""Snake-case normalisation of column names, in schemas or as column values, and SQL quoting."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, trim

# Applied in order, replacing each match with an underscore. Behaves the same in Python and Java.
_WORD_BOUNDARY_PATTERNS = (
    "[^A-Za-z0-9]+",
    "(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])|^(?=[0-9])",
)


def snake_case(name: str) -> str:
    """Convert a source column name to snake case: `PULocationID` becomes `pu_location_id`."""
    name = name.strip(" ")
    for pattern in _WORD_BOUNDARY_PATTERNS:
        name = re.sub(pattern, "_", name)
    return name.lower()


def snake_case_values(name: Column) -> Column:
    """Apply the `snake_case` conversion to the values of a string column."""
    name = trim(name)
    for pattern in _WORD_BOUNDARY_PATTERNS:
        name = regexp_replace(name, pattern, "_")
    return lower(name)


def quoted(name: str) -> str:
    """Quote `name` as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_sql_string(text: str) -> str:
    """Quote `text` as a Spark SQL string literal, escaping special characters."""
    return "'" + re.sub(r"([\\'{])", r"\\\1", text) + "'"
