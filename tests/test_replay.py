"""Tests that rebuilding from a request log matches running its requests sequentially."""

import shutil
from collections import Counter, defaultdict
from datetime import datetime

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, input_file_name

from tests.sql_checks import query_archive
from tests.support import (
    TINY_FEED,
    plan_of,
    collect_sorted_rows,
    settings,
    count_shuffles,
)
from tripwell.jobs.expected import with_shared_definitions
from tripwell.jobs.recovery import rebuild_from_request_log
from tripwell.plans.replay import replay_requests
from tripwell.session import create_small_dataframe
from tripwell.sinks.base import Table
from tripwell.sources.manifest import list_files, build_month_range_manifest

TRIPS_SQL = """
SELECT category, file_month, row_id,
       if(has_key AND is_metered, concat_ws(' ', vendor_id, pickup_at, dropoff_at), NULL)
FROM served_trips ORDER BY row_id"""
LOADS_SQL = """
SELECT request_id, category, write_mode, max_items, chunk_size, list_sort(list(file_month))
FROM (SELECT *, date_trunc('month', step)::DATE AS file_month FROM request_steps)
JOIN served USING (category, file_month)
JOIN (SELECT request_id, requested_at FROM load_requests) USING (request_id)
WHERE write_mode IN ('append', 'replace', 'merge') AND max_items >= 0 AND chunk_size > 0
GROUP BY requested_at, request_id, category, write_mode, max_items, chunk_size
ORDER BY requested_at, request_id"""


def replay_requests_sequentially(archive) -> list[tuple]:
    files = defaultdict(list)
    tables = defaultdict(list)
    for category, month, *row in query_archive(
        archive, with_shared_definitions(TRIPS_SQL)
    ).fetchall():
        files[category, month].append(row)
    loads = query_archive(archive, with_shared_definitions(LOADS_SQL)).fetchall()
    for request_id, category, mode, max_items, chunk_size, months in loads:
        limit = max_items * chunk_size or None
        rows = [
            (*row, request_id)
            for month in months
            for row in files[category, month][:limit]
        ]
        if mode == "replace":
            tables[category] = rows
        elif mode == "merge" and category in ("yellow", "green"):
            latest_by_key = {row[1]: row for row in rows if row[1]}
            unmatched_rows = [
                row for row in tables[category] if row[1] not in latest_by_key
            ]
            tables[category] = [*unmatched_rows, *latest_by_key.values()]
        else:
            tables[category] += rows
    stored = [
        ((name, id), request_id)
        for name, rows in tables.items()
        for id, _, request_id in rows
    ]
    row_counts = Counter(row for row, _ in stored)
    return sorted(
        (*row, row_counts[row], request_id) for row, request_id in dict(stored).items()
    )


def collect_rebuilt_rows(spark, archive) -> list[tuple]:
    return sorted(map(tuple, rebuild_from_request_log(spark, str(archive)).collect()))


def test_rebuild_matches_sequential_replay_with_replaces(spark, archive):
    assert (
        collect_rebuilt_rows(spark, archive)
        == replay_requests_sequentially(archive)
        != []
    )


def test_rebuild_matches_sequential_replay_without_replaces(
    spark, odd_archive, tmp_path
):
    archive = shutil.copytree(odd_archive, tmp_path / "archive")
    log_path = archive / "load_requests.parquet"
    pq.write_table(
        pq.read_table(log_path).filter(pc.field("write_mode") != "replace"), log_path
    )
    assert (
        collect_rebuilt_rows(spark, archive)
        == replay_requests_sequentially(archive)
        != []
    )


@pytest.fixture
def replay(spark, publisher, folders, monkeypatch):
    """Replay (mode, row limit) requests for January; return the rows and their staging plan."""
    plans, original_stage = [], Table.stage

    def stage_spy(table, df, *args):
        plans.append(plan_of(df))
        return original_stage(table, df, *args)

    def run_replay(category: str, *loads: tuple[str, int]):
        times = [datetime(2023, 1, 1)] * 3
        requests_df = create_small_dataframe(
            spark,
            (
                (request_id, [category], *times, *load, 1)
                for request_id, load in enumerate(loads, 1)
            ),
            "request_id bigint, categories array<string>, requested_at timestamp_ntz, "
            "start_at timestamp_ntz, end_at timestamp_ntz, write_mode string, max_items bigint, "
            "chunk_size bigint",
        )
        manifest = build_month_range_manifest(
            spark, [category], "2023-01", "2023-01", TINY_FEED
        )
        files = list_files(publisher.source.probe(manifest))
        table = folders.table("tiny", category)
        replay_requests(requests_df, publisher.source, files, table)
        return table.read(), plans[-1]

    monkeypatch.setattr(Table, "stage", stage_spy)
    return run_replay


def test_keyless_replay_does_not_shuffle(publisher, replay):
    publisher.put("keyless", "2023-01", v=[1, 2, 3])
    df, plan = replay("keyless", ("append", 2), ("merge", 9))
    assert collect_sorted_rows(df, "v", "request_id") == [
        (1, 1),
        (1, 2),
        (2, 1),
        (2, 2),
        (3, 2),
    ]
    assert count_shuffles(plan) == 0


@pytest.mark.parametrize("category", ["keyed", "timed"])
def test_keyed_replay_shuffles_once(publisher, replay, category):
    publisher.put(
        category,
        "2023-01",
        k=[1, None, 1, 2],
        at=[datetime(2023, 1, 5)] * 4,
        v=range(4),
    )
    df, plan = replay(
        category, ("append", 0), ("merge", 3), ("merge", 2), ("append", 1)
    )
    assert collect_sorted_rows(df, "v", "request_id") == [
        (0, 3),
        (0, 4),
        (1, 1),
        (3, 1),
    ]
    assert count_shuffles(plan) == 1 and "Window" in plan


def test_skewed_and_null_keys_are_distributed_across_tasks(spark, publisher, replay):
    keys = [1, None] * 40_000
    times = [datetime(2023, 1, 5)] * 80_000
    publisher.put("timed", "2023-01", k=keys, at=times, v=range(80_000))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        df, _ = replay(
            "timed", ("append", 10), ("merge", 0), ("merge", 50_000), ("append", 0)
        )
    assert collect_sorted_rows(
        df.groupBy("request_id").agg(count("*"), F.sum("v"))
    ) == [
        (1, 5, 1 + 3 + 5 + 7 + 9),
        (3, 1, 49_998),
        (4, 80_000, sum(range(80_000))),
    ]
    assert df.groupBy(input_file_name()).count().agg(F.max("count")).first()[0] < 20_000
