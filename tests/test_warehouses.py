from datetime import datetime

import pytest
from tripwell import ClickHouseDestination, LoadRequest, ingest
from tripwell.errors import InvalidRequestError
from tripwell.sinks.clickhouse import Script, TableOptions, parquet_table_function


@pytest.fixture
def statements(spark, publisher, tmp_path):
    def capture_sql(
        category: str, mode: str, options: TableOptions | None = None
    ) -> list[str]:
        pickups = [datetime(2023, 1, 5), datetime(2009, 1, 1)]
        publisher.put(category, "2023-01", k=[1, 2], at=pickups)
        database = Script(spark)
        destination = ClickHouseDestination(
            database, str(tmp_path / "staging"), options
        )
        ingest(
            publisher.source, destination, LoadRequest("2023-01", "2023-01", mode=mode)
        )
        excluded_tables = ("_rejected", "_loaded_files")
        return [
            sql
            for sql in database.statements
            if not any(map(sql.count, excluded_tables))
        ]

    return capture_sql


def filter_by_prefix(statements: list[str], prefix: str) -> list[str]:
    return [statement for statement in statements if statement.startswith(prefix)]


def test_bulk_merge_replaces_only_incoming_month_partitions(statements):
    script = statements(
        "timed", "merge", TableOptions("replicated_merge_tree", cluster="main")
    )
    [create_sql] = filter_by_prefix(script, "CREATE TABLE IF NOT EXISTS")
    assert "ON CLUSTER 'main'" in create_sql
    assert "ENGINE = ReplicatedMergeTree" in create_sql
    assert 'ORDER BY tuple("k", "at")' in create_sql
    assert sum("/*.parquet', 'Parquet')" in statement for statement in script) == 2
    partitions = [
        statement.split()[5] for statement in script if "REPLACE PARTITION" in statement
    ]
    assert partitions == ["200901", "202301"]


def test_bulk_replace_exchanges_tables_after_insert(statements):
    script = statements("keyless", "replace")
    assert "ENGINE = MergeTree" in script[1]
    assert [statement.split()[0] for statement in script[-3:]] == [
        "INSERT",
        "EXCHANGE",
        "DROP",
    ]


def test_bulk_append_deletes_previous_attempt_before_insert(statements):
    delete_sql, insert_sql, _ = statements("keyless", "append")[-3:]
    assert delete_sql.startswith('DELETE FROM "tiny"."keyless" WHERE _write_id =')
    assert insert_sql.startswith('INSERT INTO "tiny"."keyless"')


def test_bulk_load_records_whether_files_are_fully_loaded(spark, publisher, tmp_path):
    publisher.put("keyless", "2023-01", v=[1])
    script = Script(spark)
    for max_items, is_complete in ((1, 0), (None, 1)):
        request = LoadRequest("2023-01", "2023-01", max_items=max_items)
        ingest(
            publisher.source,
            ClickHouseDestination(script, str(tmp_path / "staging")),
            request,
        )
        assert script.statements[-1].endswith(
            f"VALUES ('keyless', '2023-01-01', {is_complete})"
        )


def test_staging_uri_maps_to_clickhouse_table_function():
    assert (
        parquet_table_function("s3a://lake/a=1")
        == "s3('s3://lake/a=1/*.parquet', 'Parquet')"
    )
    with pytest.raises(InvalidRequestError):
        parquet_table_function("ftp://lake/a=1")
    with pytest.raises(InvalidRequestError):
        TableOptions("memory")
