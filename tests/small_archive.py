"""Build per-test synthetic archives small enough to compute expected results by hand."""

from datetime import date
from pathlib import Path

from tests.odd_archive import REQUEST_COLUMNS, write_table
from tripwell.feed import TAXI_FEED, YELLOW
from tripwell.sources.archive import raw_columns

JANUARY, FEBRUARY, MARCH = (date(2023, month, 1) for month in (1, 2, 3))


def write_small_archive(folder: Path, **tables: list[dict]) -> str:
    """Write an archive from tables keyed by category name, `reissues` or `requests`.

    IDs start at 1 in input order, and `file_month` defaults to January 2023. Every monthly file
    that has trip rows is listed with HTTP status 200.
    """

    def build_trip_rows(name: str) -> list[dict]:
        rows = enumerate(tables.get(name, []), start=1)
        return [{"row_id": row_id, "file_month": JANUARY} | row for row_id, row in rows]

    file_names = set()
    for category in TAXI_FEED.categories:
        rows = build_trip_rows(category.name)
        write_table(folder, f"{category.name}_trips", raw_columns(category), rows)
        file_names |= {
            TAXI_FEED.file_name(category.name, row["file_month"]) for row in rows
        }
    write_table(
        folder, "yellow_reissues", raw_columns(YELLOW), build_trip_rows("reissues")
    )
    feed_files = [
        {"file_name": name, "url": name, "http_status": 200} for name in file_names
    ]
    columns = {"file_name": "string", "url": "string", "http_status": "int"}
    write_table(folder, "feed_files", columns, feed_files)
    requests = [
        {"request_id": n} | row for n, row in enumerate(tables.get("requests", []), 1)
    ]
    write_table(folder, "load_requests", REQUEST_COLUMNS, requests)
    return str(folder)
