from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pytest

from tests.support import (
    TINY_FEED,
    FeedFileWriter,
    corrupt_column_chunks,
    collect_sorted_rows,
    settings,
)
from tripwell import (
    CatalogDestination,
    FolderSource,
    LoadRequest,
    RecordModel,
    RemoteSource,
    Rule,
    ingest,
    resume,
)
from tripwell.errors import (
    InvalidRequestError,
    NullKeyError,
    SchemaConflictError,
    UnreadableFileError,
)
from tripwell.plans.journal import Journal, JournalEntry
from tripwell.plans.report import TableReport
from tripwell.sources.manifest import list_files, build_month_range_manifest

TWO_CATEGORY_REQUEST = LoadRequest("2023-01", "2023-02", ["keyless", "keyed"])


def values(destination, table: str, dataset: str = "tiny") -> list:
    return [
        value
        for (value,) in collect_sorted_rows(
            destination.table(dataset, table).read(), "v"
        )
    ]


def stop(report: TableReport) -> None:
    raise InterruptedError


@pytest.fixture
def stopped_load(publisher, folders):
    """Load January, interrupt February after its first table, and return the February request."""
    for month, value in (("2023-01", "old"), ("2023-02", "new")):
        publisher.put("keyless", month, v=[value])
        publisher.put("keyed", month, k=[1], v=[value])
    ingest(publisher.source, folders, replace(TWO_CATEGORY_REQUEST, end="2023-01"))
    request = replace(TWO_CATEGORY_REQUEST, start="2023-02")
    with pytest.raises(InterruptedError):
        ingest(publisher.source, folders, request, after_table=stop)
    return request


def test_report_counts_all_rows_and_files(publisher, folders, caplog):
    publisher.put("keyed", "2023-01", k=[1, 1, None, 2, 2], v=[1, 2, 3, 4, -5])
    publisher.put("keyless", "2023-01", v=[1])
    request = replace(
        TWO_CATEGORY_REQUEST,
        validate={"keyed": RecordModel({"v": Rule.POSITIVE_NUMBER})},
    )
    report = ingest(publisher.source, folders, request)

    assert report.tables == [
        TableReport("keyless", "append", 1, 1, rows_read=1, rows_written=1),
        TableReport("keyed", "merge", 1, 1, 5, 1, 1, 1, 2),
    ]
    assert values(folders, "keyed") == [2, 4]
    assert values(folders, "keyed_rejected") == [3]
    quarantine_df = folders.table("tiny", "keyed_quarantine").read()
    assert collect_sorted_rows(quarantine_df, "v", "violations") == [(-5, "v")]
    for warning in (
        "Skipping keyed:2023-02",
        "Skipping keyless:2023-02",
        "its merge appends",
    ):
        assert warning in caplog.text


def test_each_load_has_unique_number_and_id(publisher, folders):
    first, second = (
        ingest(publisher.source, folders, TWO_CATEGORY_REQUEST).load for _ in range(2)
    )
    assert (first.load_no, second.load_no) == (1, 2)
    assert first.load_id != second.load_id
    assert [entry.load for entry in Journal(folders, "tiny").entries()] == [
        first,
        second,
    ]


def test_ingest_adds_lineage_and_preserves_types(spark, tmp_path, dataset):
    publisher = FeedFileWriter(spark, tmp_path / "a [feed] {of} 100%")
    catalog = CatalogDestination(spark, str(tmp_path / "the lake's 100%"))
    row = {
        "price": Decimal("1.50"),
        "raw": b"\x00\xff",
        "ok": True,
        "stops": [1, None],
        "at": datetime(2024, 3, 10, 2, 30),
    }
    file = publisher.put(
        "keyless",
        "2023-01",
        Car=[{"Seat No": 2}],
        **{name: [value] for name, value in row.items()},
    )
    ingest(publisher.source, catalog, replace(TWO_CATEGORY_REQUEST, dataset=dataset))
    stored_row = (
        spark.sql(f"SELECT * FROM {dataset}.keyless").first().asDict(recursive=True)
    )
    lineage = {"filename": f"file:{file}", "file_month": date(2023, 1, 1), "load_no": 1}
    assert stored_row == row | {"car": {"Seat No": 2}} | lineage


def test_limit_keeps_first_rows_per_file_across_splits(spark, publisher, folders):
    for month in ("2023-01", "2023-02"):
        publisher.put("keyless", month, v=range(9999, 999, -1))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        ingest(
            publisher.source,
            folders,
            replace(TWO_CATEGORY_REQUEST, max_items=3, chunk_size=500),
        )
    assert values(folders, "keyless") == sorted([*range(8500, 10_000)] * 2)


def test_partially_read_file_is_not_marked_loaded(publisher, folders):
    publisher.put("keyed", "2023-01", k=[1, 2], v=[1, 2])
    ingest(
        publisher.source,
        folders,
        replace(TWO_CATEGORY_REQUEST, max_items=1, chunk_size=1),
    )
    ingest(
        publisher.source, folders, replace(TWO_CATEGORY_REQUEST, new_files_only=True)
    )
    assert values(folders, "keyed") == [1, 2]


def test_tz_aware_merge_key_matches_across_session_time_zones(
    spark, publisher, folders
):
    for value, time_zone in enumerate(("Asia/Tokyo", "America/Denver")):
        publisher.put(
            "timed", "2023-01", k=[1], at=[datetime(2023, 2, 1, tzinfo=UTC)], v=[value]
        )
        with settings(spark, {"spark.sql.session.timeZone": time_zone}):
            ingest(publisher.source, folders, LoadRequest("2023-01", "2023-01"))
    assert values(folders, "timed") == [1]


def test_dev_mode_writes_only_to_timestamped_dataset(publisher, folders):
    publisher.put("keyless", "2023-01", v=[1])
    report = ingest(
        publisher.source,
        folders,
        replace(TWO_CATEGORY_REQUEST, dev_mode=True),
        now="2025-03-15T10:30",
    )
    assert report.load.dataset.startswith("tiny_202503151030")
    assert folders.root.names() == [report.load.dataset]


def test_conforming_keeps_only_declared_columns_and_lineage(publisher, folders):
    publisher.put("keyless", "2023-01", RateID=[2.0, 2.5], other=["x", "y"])
    model = RecordModel({"RateID": Rule.POSITIVE_INTEGER})
    ingest(
        publisher.source,
        folders,
        replace(TWO_CATEGORY_REQUEST, conform={"keyless": model}),
    )
    df = folders.table("tiny", "keyless").read()
    assert sorted(df.columns) == ["file_month", "filename", "load_no", "rate_id"]
    assert collect_sorted_rows(df, "rate_id") == [(2,), (None,)]


def test_corrupt_file_fails_all_tables_until_repaired(spark, publisher, folders):
    publisher.put("keyless", "2023-01", v=[1])
    ingest(publisher.source, folders, TWO_CATEGORY_REQUEST)
    file = publisher.put("keyed", "2023-02", k=[1], v=[2])
    original_bytes = file.read_bytes()
    # Simulate corruption by truncating the file.
    file.write_bytes(original_bytes[: len(original_bytes) // 2])
    with settings(spark, {"spark.sql.files.ignoreCorruptFiles": "true"}):
        with pytest.raises(UnreadableFileError, match=file.name):
            ingest(publisher.source, folders, TWO_CATEGORY_REQUEST)
    assert values(folders, "keyless") == [1]

    file.write_bytes(original_bytes)
    assert ingest(publisher.source, folders, TWO_CATEGORY_REQUEST).load.load_no == 3
    assert (values(folders, "keyless"), values(folders, "keyed")) == ([1, 1], [2])


@pytest.mark.parametrize(
    ("names", "column"),
    [
        (("Fee", "fee"), "fee"),
        (("RateID", "rate_id"), "rate_id"),
        (("v", "Filename"), "filename"),
    ],
)
def test_column_name_collision_fails_load(publisher, folders, names, column):
    publisher.put("keyless", "2023-01", **dict.fromkeys(names, [1]))
    with pytest.raises(SchemaConflictError, match=f"keyless.2023-01.parquet.*{column}"):
        ingest(publisher.source, folders, TWO_CATEGORY_REQUEST)


def test_strict_merge_reports_null_key_columns(publisher, folders):
    publisher.put("timed", "2023-01", k=[1, 2], at=[datetime(2023, 1, 1), None])
    with pytest.raises(NullKeyError) as exc_info:
        ingest(
            publisher.source,
            folders,
            LoadRequest("2023-01", "2023-01", refuse_null_keys=True),
        )
    assert (exc_info.value.columns, exc_info.value.null_key_rows) == (("at",), 1)
    assert folders.table("tiny", "timed").schema() is None


def test_merge_requires_key_columns(publisher, folders):
    publisher.put("keyed", "2023-01", v=[1])
    with pytest.raises(SchemaConflictError, match="key columns"):
        ingest(publisher.source, folders, TWO_CATEGORY_REQUEST)


def test_all_null_column_type_is_inferred_from_other_months(publisher, folders):
    publisher.put("keyless", "2023-01", k=[1], v=pa.nulls(1))
    publisher.put("keyless", "2023-02", k=[2], v=["text"])
    ingest(publisher.source, folders, TWO_CATEGORY_REQUEST)
    assert values(folders, "keyless") == ["text", None]


def test_missing_source_folder_raises(spark, tmp_path, folders):
    with pytest.raises(InvalidRequestError, match="nowhere"):
        ingest(
            FolderSource(spark, str(tmp_path / "nowhere"), TINY_FEED),
            folders,
            TWO_CATEGORY_REQUEST,
        )


def test_rejects_path_traversal_in_dataset_name(publisher, folders):
    with pytest.raises(InvalidRequestError):
        ingest(
            publisher.source,
            folders,
            replace(TWO_CATEGORY_REQUEST, dataset="../elsewhere"),
        )


def test_resume_publishes_only_pending_tables(stopped_load, folders):
    assert (values(folders, "keyless"), values(folders, "keyed")) == (
        ["new", "old"],
        ["old"],
    )
    published = []
    for _ in range(2):
        report = resume(folders, "tiny", after_table=published.append)
    assert [table.category for table in published] == ["keyed"]
    assert (report.load.load_no, len(report.tables)) == (2, 2)
    assert (values(folders, "keyless"), values(folders, "keyed")) == (
        ["new", "old"],
        ["new"],
    )


def test_retry_resumes_interrupted_load(stopped_load, publisher, folders):
    assert ingest(publisher.source, folders, stopped_load).load.load_no == 2
    assert (values(folders, "keyless"), values(folders, "keyed")) == (
        ["new", "old"],
        ["new"],
    )


def test_new_request_completes_interrupted_load_first(stopped_load, publisher, folders):
    publisher.put("keyless", "2023-03", v=["newest"])
    assert (
        ingest(
            publisher.source, folders, LoadRequest("2023-03", "2023-03")
        ).load.load_no
        == 3
    )
    assert values(folders, "keyless") == ["new", "newest", "old"]
    assert values(folders, "keyed") == ["new"]


def test_abandoned_load_is_not_resumed(stopped_load, folders):
    Journal(folders, "tiny").latest().abandon("the files were withdrawn")
    resume(folders, "tiny")
    assert values(folders, "keyed") == ["old"]


def test_resume_is_idempotent_after_failure_between_publish_and_journal_update(
    publisher, folders, monkeypatch
):
    publisher.put("keyless", "2023-01", v=[1])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            JournalEntry, "record_published", lambda entry, staged: stop(staged.report)
        )
        ingest(publisher.source, folders, TWO_CATEGORY_REQUEST)
    resume(folders, "tiny")
    assert values(folders, "keyless") == [1]


@pytest.mark.parametrize("remote", [False, True])
def test_zero_byte_file_raises_error_with_filename(
    spark, publisher, folders, tmp_path, remote
):
    remote_source = RemoteSource(
        spark, publisher.folder.as_uri(), str(tmp_path / "landing"), TINY_FEED
    )
    source = remote_source if remote else publisher.source
    publisher.put("keyless", "2023-01", v=[1])
    file = publisher.put("keyless", "2023-02", v=[2, 3])
    ingest(source, folders, TWO_CATEGORY_REQUEST)
    file.write_bytes(b"")
    with pytest.raises(UnreadableFileError, match=file.name):
        ingest(source, folders, replace(TWO_CATEGORY_REQUEST, mode="replace"))
    assert values(folders, "keyless") == [1, 2, 3]


@pytest.mark.parametrize("split_size", ["8k", "128m"])
def test_row_groups_beyond_limit_are_not_decoded(spark, publisher, folders, split_size):
    file = publisher.put("keyless", "2023-01", v=range(1000, 9000))
    corrupt_column_chunks(file, "v", first_row_group=2)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_size}):
        ingest(
            publisher.source,
            folders,
            replace(TWO_CATEGORY_REQUEST, max_items=3, chunk_size=500),
        )
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            ingest(publisher.source, folders, TWO_CATEGORY_REQUEST)
    assert values(folders, "keyless") == list(range(1000, 2500))


def test_limited_scan_reads_each_file_in_separate_partition(spark, publisher):
    for month in (1, 2, 3):
        publisher.put("keyless", f"2023-0{month}", v=[1, 2])
    manifest = build_month_range_manifest(
        spark, ["keyless"], "2023-01", "2023-03", TINY_FEED
    )
    df = publisher.source.scan_partitions(
        list_files(publisher.source.probe(manifest)), 1
    )
    assert sorted(df.rdd.glom().map(len).collect()) == [1, 1, 1]


@pytest.mark.parametrize(
    ("zone", "kind"), [(None, "timestamp_ntz"), ("UTC", "timestamp")]
)
def test_nanosecond_keys_are_truncated_and_merge_with_microsecond_keys(
    publisher, folders, zone, kind
):
    # This local time does not exist in the session time zone (DST gap).
    dst_gap_micros = (
        datetime(2023, 3, 12, 2, 30) - datetime(1970, 1, 1)
    ) // timedelta.resolution
    timestamps_ns = pa.array(
        [dst_gap_micros * 1000 + 999, 1999, -1, None], pa.timestamp("ns", zone)
    )
    publisher.put("timed", "2023-02", k=[1, 2, 3, 4], at=timestamps_ns, v=["nano"] * 4)
    timestamps_us = pa.array([dst_gap_micros, 2], pa.timestamp("us", zone))
    publisher.put("timed", "2023-01", k=[1, 2], at=timestamps_us, v=["micro"] * 2)
    ingest(publisher.source, folders, LoadRequest("2023-01", "2023-02"))

    df = folders.table("tiny", "timed").read().orderBy("k", "at")
    assert dict(df.dtypes)["at"] == kind
    arrow_table = df.toArrow()
    assert arrow_table["at"].cast(pa.int64()).to_pylist() == [dst_gap_micros, 1, 2, -1]
    assert arrow_table["v"].to_pylist() == ["nano", "nano", "micro", "nano"]
