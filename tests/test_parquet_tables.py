import json
import uuid
from datetime import date
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    raise_error,
    when,
    xxhash64,
)

from tests.support import (
    corrupt_column_chunks,
    plan_of,
    collect_sorted_rows,
    settings,
    count_shuffles,
)
from tripwell.errors import ConcurrentWriteError
from tripwell.operators.dedup import flag_keys
from tripwell.session import create_small_dataframe
from tripwell.sinks.base import WriteId
from tripwell.sinks.folder import FolderTable
from tripwell.sinks.writes import write_append, write_merge, write_replace

JANUARY, FEBRUARY, MARCH = (date(2023, month, 1) for month in (1, 2, 3))


@pytest.fixture(params=["folders", "catalog"])
def table(request, dataset):
    return request.getfixturevalue(request.param).table(dataset, "trips")


def create_df(spark, *rows):
    return create_small_dataframe(spark, rows, "month date, k bigint, v bigint")


def merge(table, *rows) -> None:
    write_merge(create_df(table.spark, *rows), table, ["month", "k"], "month")


def get_current_data_files(table) -> set[str]:
    return set(table.read_version(table.version()).inputFiles())


def test_merge_preserves_files_in_unaffected_partitions(table):
    merge(table, (JANUARY, 1, 1), (FEBRUARY, 1, 1), (FEBRUARY, 2, 1), (None, 1, 1))
    files_before = get_current_data_files(table)
    merge(table, (FEBRUARY, 2, 2), (MARCH, 1, 2), (None, 1, 2))
    assert files_before & get_current_data_files(table) == {
        file for file in files_before if "2023-01-01" in file
    }
    assert [v for *_, v in collect_sorted_rows(table.read())] == [2, 1, 1, 2, 2]
    assert len(table.unused_folders()) == 2


def test_insert_only_merge_does_not_rewrite_files(table):
    merge(table, (JANUARY, 1, 1), (FEBRUARY, 1, 1))
    files_before = get_current_data_files(table)
    merge(table, (JANUARY, 2, 2), (FEBRUARY, 2, 2))
    assert files_before < get_current_data_files(table) and table.unused_folders() == []


def test_merge_replacing_entire_partition_reads_only_key_columns(table):
    merge(table, (JANUARY, 1, 1), (JANUARY, 2, 1))
    for file in get_current_data_files(table):
        corrupt_column_chunks(Path(file.removeprefix("file://")), "v")
    merge(table, (JANUARY, 1, 2), (JANUARY, 2, 2))
    assert collect_sorted_rows(table.read()) == [(JANUARY, 1, 2), (JANUARY, 2, 2)]


def test_merge_succeeds_when_matched_keys_exceed_broadcast_threshold(
    table, monkeypatch
):
    monkeypatch.setattr("tripwell.sinks.folder.MAX_BROADCAST_BYTES", 0)
    merge(table, (JANUARY, 1, 1), (JANUARY, None, 1), (JANUARY, 2, 1))
    with settings(table.spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merge(table, (JANUARY, 1, 2), (JANUARY, None, 2))
    assert collect_sorted_rows(table.read(), "k", "v") == [(1, 2), (2, 1), (None, 2)]


@pytest.mark.parametrize(("broadcast_bytes", "rewrites"), [(4000, 1), (1000, 2)])
def test_unmatched_rows_are_not_shuffled_when_matched_keys_exceed_broadcast_threshold(
    spark, folders, monkeypatch, broadcast_bytes, rewrites
):
    table = folders.table("lake", "trips")
    plans = []
    original_stage = FolderTable.stage
    keys = [(month, k) for month in (JANUARY, None) for k in range(1000)]
    merge(table, *((month, k, 1) for month, k in keys))

    def spy_stage(table, df, *args):
        plans.append(plan_of(df))
        return original_stage(table, df, *args)

    monkeypatch.setattr(FolderTable, "stage", spy_stage)
    monkeypatch.setattr("tripwell.sinks.folder.MAX_BROADCAST_BYTES", broadcast_bytes)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merge(table, *((month, k, 2) for month, k in keys if k % 3))
    expected_df = create_df(
        spark, *((month, k, 2 if k % 3 else 1) for month, k in keys)
    )
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(expected_df)
    assert [count_shuffles(plan) for plan in plans[1:]] == [0] * rewrites


def test_large_partition_is_rewritten_without_sorting(spark, table, monkeypatch):
    large_df = spark.range(300_000).select(lit(JANUARY), "id", lit(1).cast("long"))
    small_df = create_df(spark, (MARCH, 1, 1), (MARCH, 2, 1))
    write_merge(small_df.union(large_df), table, ["month", "k"], "month")
    sorted_row_counts = []
    original_stage = FolderTable.stage

    def spy_stage(table, df, *args):
        sorted_row_counts.append(df.count())
        return original_stage(table, df, *args)

    monkeypatch.setattr(FolderTable, "stage", spy_stage)
    merge(table, (JANUARY, 70, 5), (MARCH, 1, 5))
    assert sorted_row_counts == [2, 1]
    totals_df = (
        table.read().groupBy("month").agg(count("*"), count_distinct("k"), F.sum("v"))
    )
    assert collect_sorted_rows(totals_df) == [
        (JANUARY, 300_000, 300_000, 300_004),
        (MARCH, 2, 2, 6),
    ]


def test_large_partition_rewrite_handles_null_and_fragmented_partitions(
    spark, table, monkeypatch
):
    monkeypatch.setattr("tripwell.sinks.folder._LARGE_MONTH_ROWS", 0)
    months = (JANUARY, None)
    for keys, v in (((1, 2), 1), ((3, 4), 2), ((2, 3), 3)):
        merge(table, *((month, k, v) for month in months for k in keys))
    expected = (
        (month, k, v) for month in months for k, v in enumerate((1, 3, 3, 2), 1)
    )
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        create_df(spark, *expected)
    )


def test_merge_does_not_shuffle_target_keys_in_partitions_with_few_late_rows(
    spark, table, monkeypatch
):
    existing = {(month, k): 1 for month in (None, JANUARY, MARCH) for k in range(100)}
    incoming = dict.fromkeys(
        [(None, 7), (JANUARY, 7), *((MARCH, k) for k in range(50, 150))], 2
    )
    merge(table, *((*key, v) for key, v in existing.items()))
    shuffled_key_counts = []

    def spy_flag_keys(df, *args):
        flagged_df = flag_keys(df, *args)
        if count_shuffles(plan_of(flagged_df)):
            shuffled_key_counts.append(df.count())
        return flagged_df

    monkeypatch.setattr("tripwell.sinks.folder.flag_keys", spy_flag_keys)
    monkeypatch.setattr("tripwell.sinks.folder.MAX_BROADCAST_BYTES", 1000)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merge(table, *((*key, v) for key, v in incoming.items()))
    assert shuffled_key_counts == [100]
    expected_df = create_df(
        spark, *((*key, v) for key, v in (existing | incoming).items())
    )
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(expected_df)


def test_duplicate_write_id_is_skipped_before_staging(spark, table):
    for _ in range(2):
        write_append(
            create_df(spark, (JANUARY, 1, 1)), table, "month", WriteId("stream", 1)
        )
    assert table.read().count() == 1 and table.unused_folders() == []


def test_reading_table_folder_directly_fails(spark, table):
    merge(table, (JANUARY, 1, 1))
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(table.folder.uri)


def test_catalog_drops_old_partitions_but_keeps_files(
    spark, catalog, dataset, monkeypatch
):
    monkeypatch.setattr("tripwell.sinks.catalog._VERSIONS_IN_CATALOG", 2)
    table = catalog.table(dataset, "trips")
    for value in range(4):
        write_replace(
            create_df(spark, (JANUARY, 1, value), (None, 1, value)), table, "month"
        )
    [backing_table] = spark.sql(f"SHOW TABLES IN {dataset} LIKE '*__files_*'").collect()
    assert (
        spark.sql(f"SHOW PARTITIONS {dataset}.{backing_table.tableName}").count() == 6
    )
    assert collect_sorted_rows(table.read_version(table.version(1)), "v") == [
        (0,),
        (0,),
    ]
    assert collect_sorted_rows(table.read(), "v") == [(3,), (3,)]


def test_compaction_rewrites_only_fragmented_partitions(spark, table):
    for rows in ([(JANUARY, 1, 1), (MARCH, 1, 1)], [(MARCH, 1, 1)], [(MARCH, 2, 2)]):
        write_append(create_df(spark, *rows), table, "month")
    rows = collect_sorted_rows(table.read())
    files_before = get_current_data_files(table)
    table.compact("month")
    assert collect_sorted_rows(table.read()) == rows
    assert (
        len(get_current_data_files(table)),
        len(files_before & get_current_data_files(table)),
    ) == (2, 1)


def test_reads_have_snapshot_isolation(spark, table):
    merge(table, (JANUARY, 1, 1))
    snapshot_df = table.read()
    write_replace(create_df(spark, (MARCH, 9, 9)), table, "month")
    assert (
        collect_sorted_rows(snapshot_df)
        == collect_sorted_rows(table.read_version(table.version(1)))
        == [(JANUARY, 1, 1)]
    )
    assert collect_sorted_rows(table.read()) == [(MARCH, 9, 9)]


def test_failed_write_leaves_table_unchanged(spark, table):
    merge(table, (JANUARY, 1, 1))
    failing_expr = when(col("id") == 99, raise_error("broken row")).otherwise(col("id"))
    df = (
        spark.range(100)
        .select(lit(JANUARY), "id", failing_expr)
        .toDF("month", "k", "v")
    )
    with pytest.raises(Exception, match="broken row"):
        write_append(df, table, "month")
    assert collect_sorted_rows(table.read()) == [(JANUARY, 1, 1)]


def test_month_filter_prunes_partitions(table):
    merge(table, (JANUARY, 1, 1), (MARCH, 1, 1))
    with settings(table.spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = plan_of(table.read().where(col("month") == MARCH).select("k"))
    assert (
        "= 2023-03-01"
        in plan.partition("PartitionFilters")[2].partition("PushedFilters")[0]
    )
    assert "ReadSchema: struct<k:bigint>" in plan


def test_concurrent_write_from_stale_version_fails(spark, table, monkeypatch):
    merge(table, (JANUARY, 1, 1))
    stale_version = table.version()
    merge(table, (JANUARY, 1, 2))
    with monkeypatch.context() as patch, pytest.raises(ConcurrentWriteError):
        patch.setattr(FolderTable, "version", lambda self: stale_version)
        merge(table, (JANUARY, 1, 3))
    assert collect_sorted_rows(table.read()) == [(JANUARY, 1, 2)]


def test_large_partition_is_split_into_files_sorted_by_key(spark, folders):
    table = folders.table("lake", "trips")
    df = spark.range(200_000, numPartitions=8).select(
        lit(JANUARY).alias("month"), xxhash64("id").alias("k")
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}):
        write_merge(df, table, ["k"], "month")
    assert len(get_current_data_files(table)) >= 4
    for file in get_current_data_files(table):
        keys = pq.ParquetFile(file.removeprefix("file://")).read()["k"].to_pylist()
        assert keys == sorted(keys)


def test_external_engine_can_read_table_from_version_file(folders):
    table = folders.table("lake", "trips")
    merge(table, (JANUARY, 1, 1), (JANUARY, 2, 1))
    merge(table, (JANUARY, 1, 2))
    folder = Path(table.folder.uri.removeprefix("file:"))
    version = json.loads(max(folder.glob("_versions/*.json")).read_text())
    files = [
        f"{folder}/_data/write_batch={batch['batch_id']}/{batch['month_column']}={month}/*.parquet"
        for batch in version["batches"]
        for month in batch["months"]
    ]
    with duckdb.connect() as conn:
        assert sorted(conn.read_parquet(files).select("k", "v").fetchall()) == [
            (1, 2),
            (2, 1),
        ]


def test_missing_catalog_entry_is_restored(spark, catalog, dataset):
    table = catalog.table(dataset, "trips")
    merge(table, (JANUARY, 1, 1))
    spark.sql(f"DROP VIEW {dataset}.trips")
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.table(f"{dataset}.trips"))
        == [(JANUARY, 1, 1)]
    )


KEYS = st.tuples(st.sampled_from([JANUARY, FEBRUARY, MARCH]), st.integers(0, 2))


@hypothesis_settings(
    max_examples=6, deadline=None, suppress_health_check=list(HealthCheck)
)
@given(
    st.lists(
        st.dictionaries(KEYS, st.none() | st.integers(0, 9)), min_size=2, max_size=3
    )
)
def test_merge_matches_dict_update_semantics(folders, loads):
    table = folders.table("lake", f"trips_{uuid.uuid4().hex}")
    expected = {}
    for load in [*loads, loads[-1]]:
        merge(table, *((*key, value) for key, value in load.items()))
        expected |= load
    assert sorted(collect_sorted_rows(table.read())) == sorted(
        (*key, value) for key, value in expected.items()
    )
