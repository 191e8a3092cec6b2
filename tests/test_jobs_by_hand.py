"""Test jobs on small synthetic inputs against manually calculated results."""

from datetime import date, datetime

import pytest

from tests.small_archive import FEBRUARY, JANUARY, MARCH, write_small_archive
from tests.support import collect_sorted_rows
from tripwell.jobs.registry import JOBS


def make_timestamp(hour: int, day: int = 5) -> datetime:
    return datetime(2023, 1, day, hour)


def make_metered_trip(vendor: int | None, prefix: str = "tpep", **overrides) -> dict:
    timestamps = {
        f"{prefix}_pickup_datetime": make_timestamp(8),
        f"{prefix}_dropoff_datetime": make_timestamp(9),
    }
    return {"vendorid": vendor} | timestamps | overrides


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: JOBS[job](
        spark, write_small_archive(tmp_path, **tables)
    )


def test_reversals_pair_with_charges_in_order(run):
    totals = [
        (1, 10),
        (1, -10),
        (1, -10),
        (2, -5),
        (2, 5),
        (2, 0),
        (3, -7),
        (3, 7),
        (None, -1),
    ]
    yellow = [make_metered_trip(vendor, total_amount=total) for vendor, total in totals]
    assert collect_sorted_rows(run("reversal_pairs", yellow=yellow)) == [
        (2, 1, 10.0, "other"),
        (3, None, 10.0, "reversal"),
        (4, 5, 5.0, "other"),
        (7, 8, 7.0, "charge"),
    ]


def test_peak_concurrency_includes_overnight_trips_and_excludes_dropoff_instant(run):
    intervals = [
        (make_timestamp(8), make_timestamp(9)),
        (make_timestamp(9), make_timestamp(10)),
        (make_timestamp(23), make_timestamp(5, 6)),
        (make_timestamp(4, 6), make_timestamp(6, 6)),
    ]
    intervals += [
        (make_timestamp(4, 6), make_timestamp(5, 6)),
        (make_timestamp(5, 6), make_timestamp(7, 6)),
        (make_timestamp(9), make_timestamp(9)),
        (None, make_timestamp(9)),
    ]
    fhv = [
        {"pickup_datetime": start, "dropoff_datetime": end} for start, end in intervals
    ]
    assert collect_sorted_rows(run("peak_concurrent_trips", fhv=fhv)) == [
        ("fhv", date(2023, 1, 5), 3, 1, make_timestamp(8)),
        ("fhv", date(2023, 1, 6), 3, 3, make_timestamp(4, 6)),
    ]


def test_drift_is_measured_against_previous_nonempty_month(run):
    yellow = [make_metered_trip(vendor) for vendor in (1, 1, 1, 2)]
    yellow += [make_metered_trip(vendor, file_month=MARCH) for vendor in (1, None)]
    drift_df = run("monthly_code_drift", yellow=yellow)
    assert drift_df.count() == 4
    assert collect_sorted_rows(drift_df.where("mix_shift > 0")) == [
        ("yellow", MARCH, "vendorid", JANUARY, 0.5, 1, 1)
    ]


def test_dry_run_applies_defaults_limits_and_month_steps(run):
    fhv = [{}, {}, {}, {"file_month": MARCH}]
    base_request = {
        "requested_at": datetime(2023, 4, 9),
        "start_at": make_timestamp(0, 1),
        "categories": ["fhv"],
    }
    requests = [
        base_request,
        base_request | {"max_items": 1, "chunk_size": 2, "write_mode": "replace"},
        base_request
        | {"start_at": make_timestamp(0, 15), "end_at": datetime(2023, 3, 1)},
        base_request | {"write_mode": "upsert"},
    ]
    assert collect_sorted_rows(run("request_dry_run", fhv=fhv, requests=requests)) == [
        (1, "fhv", "append", 2, 2, 4),
        (2, "fhv", "replace", 2, 2, 3),
        (3, "fhv", "append", 1, 1, 3),
    ]


def test_reissue_change_feed_reports_inserts_updates_and_deletes(run):
    unchanged_trip = make_metered_trip(1, total_amount=float("nan"))
    yellow = [
        unchanged_trip,
        make_metered_trip(2, total_amount=10),
        make_metered_trip(3),
        make_metered_trip(5, file_month=FEBRUARY),
    ]
    reissues = [
        make_metered_trip(4),
        make_metered_trip(2, total_amount=12, tip_amount=2),
        unchanged_trip,
    ]
    changes_df = run("reissue_change_feed", yellow=yellow, reissues=reissues)
    assert collect_sorted_rows(
        changes_df.drop("file_month", "pickup_at", "dropoff_at")
    ) == [
        (2, "updated", "tip_amount,total_amount", 2, 2, 10.0, 12.0),
        (3, "deleted", None, 3, None, None, None),
        (4, "inserted", None, None, 1, None, None),
    ]


def test_conformed_load_casts_before_merging(run):
    green = [
        make_metered_trip(
            1,
            "lpep",
            ratecodeid=2.0,
            store_and_fwd_flag=" 1",
            file_month=date(2031, 1, 1),
        ),
        make_metered_trip(1, "lpep", ratecodeid=3.0),
        make_metered_trip(
            2, "lpep", ratecodeid=2.5, store_and_fwd_flag="Y", ehail_fee=1.0
        ),
        make_metered_trip(None, "lpep"),
    ]
    df = run("load_conformed_green", green=green)
    columns = ("row_id", "vendor_id", "ratecode_id", "store_and_fwd_flag", "ehale_fee")
    assert collect_sorted_rows(df, *columns) == [
        (1, 1.0, 2, 1.0, None),
        (3, 2.0, None, None, None),
    ]
    assert df.dtypes[2:4] == [("vendor_id", "double"), ("ratecode_id", "bigint")]


def test_backfill_inserts_old_trips_without_overwriting_corrections(run):
    correction = make_metered_trip(1, "lpep", file_month=date(2025, 3, 1))
    green = [correction, make_metered_trip(1, "lpep"), make_metered_trip(2, "lpep")]
    assert collect_sorted_rows(
        run("backfill_keeps_newer_rows", green=green), "row_id"
    ) == [(1,), (3,)]


def test_load_includes_start_month_and_excludes_end_month(run):
    months = [(2022, 12), (2023, 12), (2024, 1), (2025, 1), (2025, 6), (2025, 7)]
    df = run(
        "load_exclusive_end",
        fhvhv=[{"file_month": date(*month, 1)} for month in months],
    )
    assert collect_sorted_rows(df, "row_id", "load_no") == [
        (2, 1),
        (3, 2),
        (4, 3),
        (5, 3),
    ]


@pytest.mark.parametrize(
    "job",
    "attach_stored_dataset roll_back_loads rebuild_from_request_log load_conformed_green".split(),
)
def test_empty_archive_returns_empty_result(run, job):
    assert run(job).count() == 0
