"""Scalability tests for properties that do not show in small results, such as shuffles and skew."""

import re
from datetime import datetime, timedelta
from itertools import pairwise

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, input_file_name, lit, when

from tests.support import (
    TINY_FEED,
    plan_of,
    collect_sorted_rows,
    settings,
    count_shuffles,
)
from tripwell import FolderSource, LoadRequest, ingest
from tripwell.jobs import key_audits, models, quality, record_models, reports, routes
from tripwell.jobs.registry import JOBS
from tripwell.operators.dedup import dedup_by_key, drop_repeats
from tripwell.operators.intervals import daily_peak_overlap
from tripwell.plans.report import TableReport
from tripwell.sinks.base import Table

ANALYSIS_MODULES = {
    module.__name__
    for module in (key_audits, models, quality, record_models, reports, routes)
}
SKEWED_ROW_COUNT = 100_000


def get_max_shuffle_rows(df) -> int:
    """Execute `df` and return the row count of its largest shuffle stage."""
    df.collect()
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(df._jdf.queryExecution(), "formatted")
    return max(
        int(float(n)) for n in re.findall(r"ShuffleQueryStage.*rowCount=([^)]+)", plan)
    )


@pytest.fixture
def staged_plans(publisher, folders, monkeypatch):
    """Run a load and return the query plans used to stage its main table."""
    plans, original_stage = [], Table.stage

    def stage_spy(table, df, *args):
        if table.folder.uri.endswith("timed"):
            plans.append(plan_of(df))
        return original_stage(table, df, *args)

    def run_load(mode: str) -> list[str]:
        plans.clear()
        ingest(publisher.source, folders, LoadRequest("2023-01", "2023-01", mode=mode))
        return plans

    publisher.put("timed", "2023-01", k=[1, 2], at=[datetime(2023, 1, 5)] * 2)
    monkeypatch.setattr(Table, "stage", stage_spy)
    return run_load


def test_only_merge_shuffles_or_rewrites_existing_rows(publisher, staged_plans):
    for mode in ("append", "append", "replace", "reload"):
        [plan] = staged_plans(mode)
        assert "Exchange" not in plan
    publisher.put("timed", "2023-01", k=[1], at=[datetime(2023, 1, 5)])
    incoming_plan, unmatched_plan = staged_plans("merge")
    assert incoming_plan.count("Exchange") == 1
    assert "LeftAnti" in unmatched_plan


def test_merging_reissued_files_shuffles_only_incoming_rows_once(
    spark, odd_archive, monkeypatch
):
    shuffle_counts, original_stage = [], Table.stage

    def stage_spy(table, df, *args):
        if table.folder.uri.endswith("yellow"):
            shuffle_counts.append(count_shuffles(plan_of(df)))
        return original_stage(table, df, *args)

    monkeypatch.setattr(Table, "stage", stage_spy)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        JOBS["merge_by_pickup_month"](spark, str(odd_archive))
    assert shuffle_counts == [1, 1, 0]


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: dedup_by_key(df, ["k"], ["id"]),
        lambda df: drop_repeats(df, ["id"]),
        lambda df: daily_peak_overlap(df, "k", "start", "end"),
    ],
    ids=["dedup_by_key", "drop_repeats", "daily_peak_overlap"],
)
def test_skewed_key_is_reduced_before_shuffle(spark, operator):
    times = {"start": "2009-01-01 00:00", "end": "2009-01-01 00:10"}
    time_columns = {
        name: lit(value).cast("timestamp_ntz") for name, value in times.items()
    }
    df = spark.range(SKEWED_ROW_COUNT, numPartitions=4).withColumns(
        time_columns | {"k": col("id") >= 0}
    )
    assert get_max_shuffle_rows(operator(df)) <= 8


def test_skewed_key_is_reduced_before_shuffle_by_month(spark):
    key = when(col("id") < 10, col("id")).otherwise(-1)
    df = spark.range(SKEWED_ROW_COUNT, numPartitions=4).withColumns(
        {"k": key, "month": F.abs(key) % 2}
    )
    deduped_df = dedup_by_key(df, ["k"], ["id"], "month")
    assert get_max_shuffle_rows(deduped_df) < SKEWED_ROW_COUNT / 10
    assert sorted(row.id for row in deduped_df.collect()) == [
        *range(10),
        SKEWED_ROW_COUNT - 1,
    ]


def test_load_splits_large_month_into_files_with_disjoint_time_ranges(
    spark, publisher, folders
):
    times = [
        datetime(2023, 1, 1) + timedelta(seconds=n * 7919 % 20_000)
        for n in range(30_000)
    ]
    publisher.put("timed", "2023-01", k=[1] * 30_000, at=times, v=range(30_000))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ingest(publisher.source, folders, LoadRequest("2023-01", "2023-01"))
    stored_df = folders.table("tiny", "timed").read()
    assert stored_df.agg(count("*"), F.min("v")).first() == (20_000, 10_000)
    file_stats = (
        stored_df.groupBy(input_file_name()).agg(F.min("at"), F.max("at")).collect()
    )
    time_ranges = sorted(row[1:] for row in file_stats)
    assert len(time_ranges) >= 4 and all(
        prev[1] < curr[0] for prev, curr in pairwise(time_ranges)
    )


def test_merge_sort_parallelism_scales_with_row_count(
    spark, publisher, folders, monkeypatch
):
    monkeypatch.setattr(
        "tripwell.operators.dedup._VALUES_PER_TASK", 2000, raising=False
    )
    for dataset, row_count in (("smaller", 1000), ("larger", 4000)):
        times = [datetime(2023, 1, 1) + timedelta(seconds=n) for n in range(row_count)]
        publisher.put("timed", "2023-01", k=[1] * row_count, at=times)
        with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            ingest(
                publisher.source,
                folders,
                LoadRequest("2023-01", "2023-01", dataset=dataset),
            )
        counts_df = (
            folders.table(dataset, "timed").read().groupBy(input_file_name()).count()
        )
        total_rows, max_file_rows = counts_df.agg(
            F.sum("count"), F.max("count")
        ).first()
        assert total_rows == row_count and max_file_rows < 600


@pytest.mark.parametrize(
    "job", [name for name, job in JOBS.items() if job.__module__ in ANALYSIS_MODULES]
)
def test_analysis_jobs_avoid_python_udfs_and_cross_joins(spark, odd_archive, job):
    plan = plan_of(JOBS[job](spark, str(odd_archive)))
    assert not re.search("Python|Pandas|InArrow|CartesianProduct|NestedLoop", plan)


def test_report_prunes_columns_and_pushes_down_filters(spark, odd_archive):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = plan_of(reports.hourly_demand_profile(spark, str(odd_archive)))
    assert (
        "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,pulocationid:bigint>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime)]" in plan


def test_task_retries_do_not_change_rows_or_counts(spark, publisher, folders):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a failure made up for the test")

    class FlakySource(FolderSource):
        def scan_partitions(self, *args):
            df = super().scan_partitions(*args)
            return df.mapInArrow(fail_first_attempt, df.schema)

    publisher.put("keyed", "2023-01", k=[1, 1, None], v=[1, 2, 3])
    publisher.put("keyless", "2023-01", v=[1, 1])
    source = FlakySource(spark, str(publisher.folder), TINY_FEED)
    report = ingest(
        source, folders, LoadRequest("2023-01", "2023-01", ["keyed", "keyless"])
    )
    assert report.tables == [
        TableReport(
            "keyed",
            "merge",
            1,
            0,
            3,
            rows_rejected=1,
            rows_superseded=1,
            rows_written=1,
        ),
        TableReport("keyless", "append", 1, 0, 2, rows_written=2),
    ]
    assert collect_sorted_rows(folders.table("tiny", "keyed").read(), "v") == [(2,)]
    assert collect_sorted_rows(folders.table("tiny", "keyless").read(), "v") == [
        (1,),
        (1,),
    ]
