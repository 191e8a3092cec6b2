"""Tests for HTTP downloads, using an in-process mock server instead of a socket."""

import io
from email.message import Message
from pathlib import Path
from urllib.error import URLError
from urllib.request import HTTPHandler
from urllib.response import addinfourl

import pyarrow as pa
import pytest

from tests.support import TINY_FEED, collect_sorted_rows
from tripwell import LoadRequest, RemoteSource, ingest
from tripwell.jobs.landing import describe_landed_files, land_files
from tripwell.sources.transfer import Client

BASE_URL = "http://origin.example/monthly"
REQUEST = LoadRequest("2023-01", "2023-05", ["keyless"])


def origin(
    folder: Path, statuses: dict[str, int | None], missing_bytes: int = 0
) -> HTTPHandler:
    """Return a mock HTTP handler that serves the files in `folder`.

    `statuses` overrides the status code by month; None simulates a refused connection.
    """

    class MockOriginHandler(HTTPHandler):
        def http_open(self, request):
            file = folder / request.full_url.rpartition("/")[2]
            status = statuses.get(
                file.name.split(".")[1], 200 if file.exists() else 404
            )
            if status is None:
                raise URLError(ConnectionRefusedError())
            body = file.read_bytes() if status == 200 else b""
            headers = Message()
            headers["Content-Length"] = str(len(body))
            headers["Location"] = f"{BASE_URL}/keyless.2023-01.parquet"
            body_stream = io.BytesIO(body[: len(body) - missing_bytes])
            response = addinfourl(body_stream, headers, request.full_url, status)
            response.msg = "made up"
            return response

    return MockOriginHandler()


def create_remote_source(spark, tmp_path, handler: HTTPHandler) -> RemoteSource:
    return RemoteSource(
        spark, BASE_URL, str(tmp_path / "landing"), TINY_FEED, handlers=[handler]
    )


def test_error_statuses_and_redirects_are_skipped(
    spark, publisher, folders, tmp_path, caplog
):
    files = [
        publisher.put("keyless", f"2023-0{month}", v=[month]) for month in (1, 2, 3, 4)
    ]
    handler = origin(publisher.folder, {"2023-02": 301, "2023-03": 403, "2023-04": 503})
    ingest(create_remote_source(spark, tmp_path, handler), folders, REQUEST)

    stored_df = folders.table("tiny", "keyless").read()
    assert collect_sorted_rows(stored_df, "v", "filename") == [
        (1, f"{BASE_URL}/{files[0].name}")
    ]
    [landed] = (tmp_path / "landing").iterdir()
    assert (landed.name, landed.read_bytes()) == (files[0].name, files[0].read_bytes())
    assert all(f"status {status}" in caplog.text for status in (301, 403, 503, 404))


def test_connection_error_fails_load(spark, publisher, folders, tmp_path):
    publisher.put("keyless", "2023-01", v=[1])
    handler = origin(publisher.folder, {"2023-02": None})
    with pytest.raises(Exception, match="no answer for .*2023-02"):
        ingest(create_remote_source(spark, tmp_path, handler), folders, REQUEST)
    assert folders.table("tiny", "keyless").schema() is None


def test_truncated_download_preserves_existing_file(publisher, tmp_path):
    file = publisher.put("keyless", "2023-01", v=[1])
    url = f"{BASE_URL}/{file.name}"
    target = tmp_path / "landing" / file.name
    Client([origin(publisher.folder, {})]).land(url, target.as_uri())
    with pytest.raises(ConnectionError, match="ended after"):
        Client([origin(publisher.folder, {}, missing_bytes=9)]).land(
            url, target.as_uri()
        )
    assert list(target.parent.iterdir()) == [target]
    assert target.read_bytes() == file.read_bytes()


def test_file_is_recopied_only_when_changed(publisher, tmp_path):
    file = publisher.put("keyless", "2023-01", v=[1])
    target = tmp_path / "the landing" / file.name

    def land_and_get_inode() -> int:
        Client().land(file.as_uri(), target.as_uri())
        return target.stat().st_ino

    assert land_and_get_inode() == land_and_get_inode()
    publisher.put("keyless", "2023-01", v=range(99))
    land_and_get_inode()
    assert target.read_bytes() == file.read_bytes()


def test_describe_landed_files_reports_status_and_statistics(
    spark, publisher, tmp_path
):
    nonempty_file = publisher.put("keyless", "2023-01", row_id=[7, 3])
    empty_file = publisher.put("keyless", "2023-03", row_id=pa.array([], pa.int64()))
    source = RemoteSource(
        spark, publisher.folder.as_uri(), str(tmp_path / "a landing"), TINY_FEED
    )
    files = land_files(source, TINY_FEED.category("keyless"), "2023-01", "2023-03")
    assert collect_sorted_rows(describe_landed_files(source.folder, files)) == [
        (nonempty_file.name, "landed", 2, 3, 7, nonempty_file.stat().st_size),
        ("keyless.2023-02.parquet", "skipped", None, None, None, None),
        (empty_file.name, "landed", 0, None, None, empty_file.stat().st_size),
    ]


def test_head_returns_404_only_for_missing_local_files(tmp_path):
    (tmp_path / "empty").touch()
    assert Client().head((tmp_path / "empty").as_uri()).status == 200
    assert Client().head((tmp_path / "absent").as_uri()).status == 404
