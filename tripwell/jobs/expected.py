"""DuckDB reference queries that define each job's expected output independently of Spark.

The queries in `sql/` run against views named after the archive's tables. Tests compare each job
with its query, and the queries also serve as a precise specification of the results.
"""

from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def with_shared_definitions(query: str) -> str:
    """Wrap `query` so that it can reference the relations in `shared_definitions.sql`."""
    return f"{(SQL_FOLDER / 'shared_definitions.sql').read_text()}SELECT * FROM (\n{query})"


def load_expected_sql(job_name: str, folder: Path = SQL_FOLDER) -> str:
    return with_shared_definitions((folder / f"{job_name}.sql").read_text())
