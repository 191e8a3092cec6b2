"""Load monthly files as they arrive in a folder."""

import logging
import posixpath
import re
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tripwell.errors import InvalidRequestError, UnreadableFileError
from tripwell.feed import Feed
from tripwell.plans.report import Load
from tripwell.plans.request import LoadRequest
from tripwell.plans.staging import StagedCategory, stage_category
from tripwell.session import run_concurrently
from tripwell.sinks.base import Destination, WriteId, WriteMode
from tripwell.sources.folder import FolderSource
from tripwell.sources.manifest import AVAILABLE, SourceFile, route_by_category
from tripwell.storage import escape_glob
from tripwell.streaming.batches import for_each_batch
from tripwell.streaming.readers import file_reader

logger = logging.getLogger(__name__)


def load_arriving_files(
    source: FolderSource,
    destination: Destination,
    dataset: str,
    checkpoint: str,
    mode: WriteMode = WriteMode.APPEND,
    files_per_batch: int = 500,
) -> DataStreamWriter:
    """Load each new file in the source folder exactly once, routing it to a table by file name.

    A file stream requires a fixed schema but these files vary, so only their paths are streamed.
    Each batch of paths is then scanned and staged like any other load. Files must be added
    atomically, by a rename or an object upload. A corrupt or empty file fails the stream until
    it is repaired.

    Results do not depend on arrival order or `files_per_batch`: a merge gives precedence to the
    later file month, regardless of when it arrived. Replace mode is rejected because it would
    keep only the last batch.
    """
    if mode == WriteMode.REPLACE:
        raise InvalidRequestError(
            "a stream cannot replace a table; append, merge or reload instead"
        )
    spark, feed = source.spark, source.feed
    stream_df = (
        file_reader(spark)
        .format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .option("maxFilesPerTrigger", files_per_batch)
        .load(escape_glob(source.folder.uri))
        .select("path")
    )

    def load_batch(paths_df: DataFrame, write_id: WriteId) -> None:
        load = Load(f"{feed.name}_stream", dataset, write_id.sequence, write_id.writer)
        for name in source.folder.empty_files():
            if re.fullmatch(feed.file_name_regex, name):
                raise UnreadableFileError(f"{source.folder}/{name}")
        new_files = filter(
            None, (_parse_source_file(feed, path) for (path,) in paths_df.collect())
        )

        def stage_files(files: list[SourceFile]) -> StagedCategory:
            month_range = files[0].file_month, files[-1].file_month
            request = LoadRequest(*month_range, mode=mode, later_file_wins=True)
            category = feed.category(files[0].category)
            return stage_category(source, destination, request, load, category, files)

        pending_groups = (
            files
            for name, files in route_by_category(sorted(new_files)).items()
            if not destination.table(dataset, name).has_applied(write_id)
        )
        for staged in run_concurrently(spark, stage_files, pending_groups):
            staged.publish(destination, dataset)
            logger.info("Batch %d of %s: %s", load.load_no, dataset, staged.report)

    return for_each_batch(stream_df, checkpoint, load_batch)


def _parse_source_file(feed: Feed, path: str) -> SourceFile | None:
    name = posixpath.basename(path)
    if match := re.fullmatch(feed.file_name_regex, name):
        month = date.fromisoformat(f"{match[2]}-01")
        return SourceFile(match[1], month, name, path, 200, AVAILABLE)
    logger.warning("Ignoring %s, which is not a monthly file of the feed", path)
    return None
