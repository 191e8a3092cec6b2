"""Probe and download individual files. Runs on executors and imports nothing from tripwell."""

import shutil
import uuid
from collections.abc import Sequence
from contextlib import suppress
from email.utils import parsedate_to_datetime
from typing import BinaryIO, NamedTuple
from urllib.error import HTTPError, URLError
from urllib.request import BaseHandler, HTTPRedirectHandler, Request, build_opener

from pyarrow import fs

_TIMEOUT_SECONDS = 60
_COPY_BUFFER_BYTES = 8 * 1024 * 1024


class Answer(NamedTuple):
    """File metadata from a server or file system. `modified` is in seconds since the epoch."""

    status: int
    size: int | None = None
    modified: float | None = None

    def is_copy_of(self, source: "Answer") -> bool:
        has_mtimes = None not in (self.modified, source.modified)
        return (
            has_mtimes and self.size == source.size and self.modified >= source.modified
        )


def is_http(url: str) -> bool:
    return url.startswith(("http://", "https://"))


class _NoRedirectHandler(HTTPRedirectHandler):
    def redirect_request(self, *args, **kwargs) -> None:
        return None


class Client:
    """Transfer client for HTTP URLs and Arrow file systems: `file`, `hdfs`, `s3` and `gs`.

    Use `handlers` to customize HTTP requests, for example with proxies or authentication.
    """

    def __init__(self, handlers: Sequence[BaseHandler] = ()):
        self._opener = build_opener(_NoRedirectHandler, *handlers)

    def head(self, url: str) -> Answer:
        """Fetch a file's metadata. Error statuses are returned; connection failures raise."""
        if not is_http(url):
            file_system, path = _resolve_filesystem(url)
            info = file_system.get_file_info(path)
            return (
                Answer(200, info.size, info.mtime.timestamp())
                if info.is_file
                else Answer(404)
            )
        try:
            with self._opener.open(
                Request(url, method="HEAD"), timeout=_TIMEOUT_SECONDS
            ) as response:
                return _parse_response_metadata(response)
        except HTTPError as error:
            return Answer(error.code)
        except URLError as error:
            raise ConnectionError(f"no answer for {url}: {error.reason}") from error

    def land(self, url: str, target_url: str) -> int:
        """Copy `url` to `target_url`, unless the target is up to date, and return its size.

        Each attempt writes to its own hidden temporary file and renames it on completion, so
        failed, retried and concurrent attempts never leave a partial file at the target path.
        """
        target_metadata = self.head(target_url)
        if target_metadata.size and target_metadata.is_copy_of(self.head(url)):
            return target_metadata.size

        file_system, path = _resolve_filesystem(target_url)
        folder, _, name = path.rpartition("/")
        temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}.partial"
        file_system.create_dir(folder)
        src, expected_size = self._open(url)
        try:
            with src, file_system.open_output_stream(
                temp_path, compression=None
            ) as dst:
                shutil.copyfileobj(src, dst, _COPY_BUFFER_BYTES)
                size = dst.tell()
            if expected_size not in (None, size):
                raise ConnectionError(
                    f"{url} ended after {size} of {expected_size} bytes"
                )
            file_system.move(temp_path, path)
        except BaseException:
            with suppress(OSError):
                file_system.delete_file(temp_path)
            raise
        return size

    def _open(self, url: str) -> tuple[BinaryIO, int | None]:
        """Return an input stream for the file and its expected size, if known."""
        if is_http(url):
            response = self._opener.open(url, timeout=_TIMEOUT_SECONDS)
            return response, _parse_response_metadata(response).size
        file_system, path = _resolve_filesystem(url)
        file = file_system.open_input_file(path)
        return file, file.size()


def _parse_response_metadata(response) -> Answer:
    size = response.headers.get("Content-Length")
    modified = response.headers.get("Last-Modified")
    return Answer(
        status=response.status,
        size=None if size is None else int(size),
        modified=(
            None if modified is None else parsedate_to_datetime(modified).timestamp()
        ),
    )


def _resolve_filesystem(url: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URL to an Arrow file system and path, mapping Hadoop's `s3a` scheme to `s3`."""
    return fs.FileSystem.from_uri("s3" + url[3:] if url.startswith("s3a:") else url)
