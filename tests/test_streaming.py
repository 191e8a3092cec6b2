import os
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import TINY_FEED, collect_sorted_rows, settings
from tripwell import WriteMode
from tripwell.errors import InvalidRequestError
from tripwell.feed import FHV
from tripwell.session import create_small_dataframe
from tripwell.streaming.batches import run_available_now
from tripwell.streaming.files import load_arriving_files
from tripwell.streaming.readers import file_reader, read_raw_stream
from tripwell.streaming.rows import (
    append_to_folder,
    append_deduplicated,
    merge_by_key,
)

JANUARY, MAY = date(2023, 1, 1), date(2023, 5, 1)
NOON = datetime(2023, 1, 5, 12)
FUTURE = datetime(2071, 1, 1)


def remove_last_commit(checkpoint: Path) -> None:
    """Delete the last commit to simulate a crash after a write, so that the batch is replayed."""
    commit = max(
        (checkpoint / "commits").glob("[0-9]*"), key=lambda file: int(file.name)
    )
    commit.unlink()
    commit.with_name(f".{commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def checkpoint(tmp_path) -> str:
    return str(tmp_path / "checkpoint")


@pytest.fixture
def run(spark, tmp_path, checkpoint):
    """Stream each input batch, restarting the query after each, then replay the last batch."""

    def run_batches(build_writer, schema: str, *batches: list[tuple]) -> None:
        input_dir = str(tmp_path / "inbox")
        for batch in batches:
            create_small_dataframe(spark, batch, schema).write.mode("append").parquet(
                input_dir
            )
            run_available_now(
                build_writer(file_reader(spark).schema(schema).parquet(input_dir))
            )
        remove_last_commit(Path(checkpoint))
        run_available_now(
            build_writer(file_reader(spark).schema(schema).parquet(input_dir))
        )

    return run_batches


def test_late_arriving_row_does_not_overwrite_newer_row(run, folders, checkpoint):
    table = folders.table("lake", "timed")
    rejects = folders.table("lake", "rejects")
    category = TINY_FEED.category("timed")
    order_by = ("file_month", "row_id")
    run(
        lambda df: merge_by_key(df, category, order_by, table, rejects, checkpoint),
        "k int, at timestamp_ntz, file_month date, row_id int",
        [(1, NOON, MAY, 1), (2, NOON, JANUARY, 2), (3, FUTURE, MAY, 3)],
        [
            (1, NOON, JANUARY, 4),
            (2, NOON, JANUARY, 5),
            (None, NOON, MAY, 6),
            (4, NOON, JANUARY, 7),
        ],
    )
    assert collect_sorted_rows(table.read(), "k", "row_id") == [
        (1, 1),
        (2, 5),
        (3, 3),
        (4, 7),
    ]
    assert collect_sorted_rows(rejects.read(), "row_id") == [(6,)]


def test_replayed_append_is_idempotent(spark, run, tmp_path, checkpoint):
    output_dir = str(tmp_path / "table")
    run(
        lambda df: append_to_folder(df, FHV, output_dir, checkpoint),
        "file_month date, v int",
        [(MAY, 1)],
        [(MAY, 1), (MAY, 2)],
    )
    stored_rows = collect_sorted_rows(spark.read.parquet(output_dir), "file_name", "v")
    assert stored_rows == [("fhv_tripdata_2023-05.parquet", v) for v in (1, 1, 2)]


def test_deduplication_drops_late_duplicates_and_keeps_late_new_rows(
    run, folders, checkpoint
):
    table = folders.table("lake", "records")
    first_batch = [("a", FUTURE), ("a", None), (None, NOON), (None, NOON)]
    second_batch = [
        ("a", None),
        (None, NOON),
        ("", NOON),
        ("A", None),
        ("a", datetime(2002, 1, 1)),
    ]
    run(
        lambda df: append_deduplicated(df, "at", table, checkpoint),
        "base string, at timestamp_ntz",
        first_batch,
        second_batch,
    )
    stored_rows = collect_sorted_rows(table.read(), "base", "at")
    assert (set(stored_rows), len(stored_rows)) == ({*first_batch, *second_batch}, 6)


def test_arriving_files_load_exactly_once_with_own_schema(
    spark, publisher, folders, checkpoint
):
    def load_available_files() -> None:
        # Any attempt to read a file's bytes into the stream would exceed this length.
        with settings(spark, {"spark.sql.sources.binaryFile.maxLength": "1"}):
            run_available_now(
                load_arriving_files(publisher.source, folders, "lake", checkpoint)
            )

    publisher.put("keyless", "2023-02", Riders=[1])
    (publisher.folder / "notes.txt").write_text("not a monthly file")
    load_available_files()
    backdated_file = publisher.put("keyless", "2023-01", riders=[1.5], fee=[2])
    os.utime(backdated_file, (1e9, 1e9))
    publisher.put("keyed", "2023-01", k=[1, 1, None])
    load_available_files()
    remove_last_commit(Path(checkpoint))
    load_available_files()
    keyless_df = folders.table("lake", "keyless").read()
    assert collect_sorted_rows(keyless_df, "riders", "fee") == [(1.5, 2), (1.0, None)]
    assert folders.table("lake", "keyed").read().count() == 3
    assert folders.table("lake", "keyed").unused_folders() == []


@pytest.mark.parametrize("files_per_batch", [1, 500])
@pytest.mark.parametrize("mode", [WriteMode.APPEND, WriteMode.MERGE, WriteMode.RELOAD])
def test_batch_size_does_not_affect_result(
    publisher, folders, checkpoint, mode, files_per_batch
):
    for arrival_index, month in enumerate((2, 3, 1)):
        file = publisher.put("keyed", f"2023-0{month}", k=[0, month], v=[month, month])
        os.utime(file, (1e9 + arrival_index, 1e9 + arrival_index))
    run_available_now(
        load_arriving_files(
            publisher.source, folders, "lake", checkpoint, mode, files_per_batch
        )
    )
    superseded = [] if mode is WriteMode.MERGE else [(0, 1), (0, 2)]
    expected = [*superseded, (0, 3), (1, 1), (2, 2), (3, 3)]
    assert (
        collect_sorted_rows(folders.table("lake", "keyed").read(), "k", "v") == expected
    )


def test_stream_rejects_replace_mode(publisher, folders, checkpoint):
    with pytest.raises(InvalidRequestError):
        load_arriving_files(
            publisher.source, folders, "lake", checkpoint, WriteMode.REPLACE
        )


def test_zero_byte_file_fails_stream_until_repaired(publisher, folders, checkpoint):
    corrupt_file = publisher.put("keyless", "2023-01", v=[1])
    corrupt_file.write_bytes(b"")
    with pytest.raises(StreamingQueryException, match=corrupt_file.name):
        run_available_now(
            load_arriving_files(publisher.source, folders, "lake", checkpoint)
        )
    publisher.put("keyless", "2023-01", v=[1])
    run_available_now(
        load_arriving_files(publisher.source, folders, "lake", checkpoint)
    )
    assert collect_sorted_rows(folders.table("lake", "keyless").read(), "v") == [(1,)]


def test_rate_limited_stream_processes_backlog_in_multiple_batches(
    spark, tmp_path, checkpoint
):
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "table")
    spark.range(30, numPartitions=3).toDF("row_id").write.parquet(input_dir)
    stream_df = read_raw_stream(spark, FHV, input_dir, bytes_per_batch=1)
    run_available_now(append_to_folder(stream_df, FHV, output_dir, checkpoint))
    assert len(list(Path(checkpoint).glob("commits/[0-9]*"))) == 3
    assert spark.read.parquet(output_dir).count() == 30
