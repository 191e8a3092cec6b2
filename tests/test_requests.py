from datetime import UTC, date, datetime

import pytest

from tripwell import TAXI_FEED, LoadRequest
from tripwell.errors import InvalidRequestError
from tripwell.sources.manifest import build_partition_manifest

NOW = datetime(2023, 2, 10, tzinfo=UTC)


@pytest.mark.parametrize(
    ("start", "end", "end_inclusive", "months"),
    [
        ("2023-01-01", "2023-03-01", True, "2023-01 2023-02 2023-03"),
        ("2023-01-01", "2023-03-01", False, "2023-01 2023-02"),
        ("2023-01-15", "2023-03-01", True, "2023-01 2023-02"),
        ("2023-01-31", "2023-03-31", True, "2023-01 2023-02 2023-03"),
        ("2023-01-31", "2023-03-30", True, "2023-01 2023-02"),
        (date(2023, 1, 1), datetime(2023, 1, 1), True, "2023-01"),
        ("2023-12", "2024-02", True, "2023-12 2024-01 2024-02"),
        ("2023-01-01", None, True, "2023-01 2023-02"),
        ("2023-01-01T00:00+02:00", "2023-01-31T22:00Z", True, "2023-01 2023-02"),
    ],
)
def test_manifest_steps_monthly_from_start_date(
    spark, start, end, end_inclusive, months
):
    period = LoadRequest(start, end).period(NOW)
    manifest = build_partition_manifest(
        spark, ["fhv"], *period, end_inclusive=end_inclusive
    )
    assert [(row.resource_key, row.file_name) for row in manifest.collect()] == [
        (f"fhv:{month}", f"fhv_tripdata_{month}.parquet") for month in months.split()
    ]


def test_categories_default_to_all_and_are_deduplicated():
    def get_table_names(*categories: str) -> list[str]:
        return [
            table.name
            for table in LoadRequest("2023-01", None, categories).tables(TAXI_FEED)
        ]

    assert get_table_names() == ["yellow", "green", "fhv", "fhvhv"]
    assert get_table_names("fhv", "green", "fhv") == ["fhv", "green"]
    with pytest.raises(InvalidRequestError, match="Yellow"):
        get_table_names("Yellow")


@pytest.mark.parametrize(
    "options",
    [
        {"mode": "upsert"},
        {"max_items": -1},
        {"chunk_size": 0},
        {"mode": "reload", "max_items": 1},
    ],
)
def test_invalid_options_are_rejected(options):
    with pytest.raises(InvalidRequestError):
        LoadRequest("2023-01", **options)


@pytest.mark.parametrize(
    "period", [("2023-03", "2023-01"), ("2023-02-02", None), ("soon", None)]
)
def test_invalid_periods_are_rejected(period):
    with pytest.raises(InvalidRequestError):
        LoadRequest(*period).period(NOW)


def test_row_limit_is_max_items_times_chunk_size():
    assert LoadRequest("2023-01", max_items=2).row_limit == 200_000
    assert LoadRequest("2023-01", max_items=0).row_limit is None
    assert LoadRequest("2023-01").row_limit is None
