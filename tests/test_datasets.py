"""Tests for attaching stored datasets and rolling back loads."""

from datetime import date

import pytest

from tests.support import collect_sorted_rows
from tripwell import CatalogDestination, LoadRequest, ingest, resume, undo_last_load
from tripwell.__main__ import main
from tripwell.errors import ConcurrentWriteError
from tripwell.plans.journal import JournalEntry
from tripwell.session import create_small_dataframe
from tripwell.sinks.writes import write_append


@pytest.fixture
def load(publisher, catalog, dataset):
    def load_month(month: int, after_table=None, **options) -> None:
        period = f"2023-{month:02}"
        publisher.put("keyed", period, k=[0, month, None], v=[month] * 3)
        publisher.put("keyless", period, v=[month])
        request = LoadRequest(period, period, dataset=dataset, **options)
        ingest(publisher.source, catalog, request, after_table=after_table)

    return load_month


@pytest.fixture
def stored(spark, dataset):
    def read_stored_values() -> list[list[int]]:
        tables = (
            f"{dataset}.{name}" for name in ("keyed", "keyed_rejected", "keyless")
        )
        return [
            [value for (value,) in collect_sorted_rows(spark.table(table), "v")]
            for table in tables
        ]

    return read_stored_values


def stop(*arguments) -> None:
    raise InterruptedError


def test_reattaches_dataset_after_database_is_dropped(
    spark, catalog, dataset, load, stored
):
    load(1)
    load(2)
    spark.sql(f"DROP DATABASE {dataset} CASCADE")
    table_names = CatalogDestination(spark, catalog.root.uri).attach(dataset)
    assert table_names == ["keyed", "keyed_rejected", "keyless"]
    assert stored() == [[1, 2, 2], [1, 2], [1, 2]]


def test_cli_queries_detached_dataset(spark, catalog, dataset, load, capsys):
    load(7)
    catalog.detach(dataset)
    assert spark.sql(f"SHOW TABLES IN {dataset}").isEmpty()
    target_args = ["--root", catalog.root.uri, "--dataset", dataset]
    main(["sql", f"SELECT sum(v) * 1000 FROM {dataset}.keyed", *target_args])
    assert "14000" in capsys.readouterr().out


def test_undo_rolls_back_loads_in_reverse_order(catalog, dataset, load, stored):
    snapshots = [[[], [], []]]
    for month, mode in enumerate(("merge", "merge", "replace"), start=1):
        load(month, mode=mode)
        snapshots.append(stored())
    for load_no in (3, 2, 1):
        assert undo_last_load(catalog, dataset).load.load_no == load_no
        assert stored() == snapshots[load_no - 1]
    assert undo_last_load(catalog, dataset) is None
    load(1, new_files_only=True)
    assert stored() == snapshots[1]


def test_retry_completes_interrupted_undo_of_interrupted_load(
    catalog, dataset, load, stored, monkeypatch
):
    load(1)
    snapshot = stored()
    with pytest.raises(InterruptedError):
        load(2, after_table=stop)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(JournalEntry, "record_undone", stop)
        undo_last_load(catalog, dataset)
    assert undo_last_load(catalog, dataset).load.load_no == 2
    resume(catalog, dataset)
    assert stored() == snapshot


def test_undo_fails_without_data_loss_after_concurrent_write(
    spark, catalog, dataset, load, stored
):
    load(1)
    external_df = create_small_dataframe(
        spark, [(date(2023, 9, 1), 9)], "file_month date, v bigint"
    )
    write_append(external_df, catalog.table(dataset, "keyless"))
    with pytest.raises(ConcurrentWriteError):
        undo_last_load(catalog, dataset)
    assert stored() == [[1, 1], [1], [1, 9]]
