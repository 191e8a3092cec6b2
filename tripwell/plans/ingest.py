"""Entry points for running a load or resuming an interrupted one."""

import logging
from collections.abc import Callable
from dataclasses import fields
from datetime import UTC, datetime

from tripwell.feed import Category
from tripwell.plans.journal import Journal, JournalEntry
from tripwell.plans.report import Load, LoadReport, TableReport
from tripwell.plans.request import Instant, LoadRequest, parse_instant
from tripwell.plans.staging import StagedCategory, stage_category
from tripwell.session import run_concurrently
from tripwell.sinks.base import Destination, WriteMode
from tripwell.sources.base import Source
from tripwell.sources.folder import FolderSource
from tripwell.sources.manifest import (
    SourceFile,
    list_files,
    build_partition_manifest,
    route_by_category,
    warn_about_skipped,
)
from tripwell.sources.remote import RemoteSource
from tripwell.sources.transfer import is_http

logger = logging.getLogger(__name__)

AfterTableCallback = Callable[[TableReport], None]


def ingest(
    source: Source | str,
    destination: Destination,
    request: LoadRequest,
    *,
    now: Instant | None = None,
    after_table: AfterTableCallback | None = None,
) -> LoadReport:
    """Load the requested monthly files into one table per category and return a load report.

    Unavailable files are skipped with a warning. All tables are staged before any is published,
    so invalid input leaves them unchanged. A dataset supports only one load at a time. If the
    previous load was interrupted while publishing, it is completed first; if it had the same
    request, this call is treated as a retry and loads nothing more.

    Args:
        source: A `Source`, a folder of taxi files, or their HTTP base URL. Remote files are
            downloaded to a landing folder under the destination's root.
        now: The current time, used for the default end and the dev-mode dataset suffix.
        after_table: Callback invoked after each table is published. Setting it makes publishing
            sequential. If it raises, the load stops at that table.
    """
    source = _open_source(source, destination)
    run_time = datetime.now(UTC) if now is None else parse_instant(now)
    categories = request.tables(source.feed)
    start, end = request.period(run_time)
    dataset = request.dataset or source.feed.name
    if request.dev_mode:
        dataset += f"_{run_time.astimezone(UTC):%Y%m%d%H%M%S%f}"

    journal = Journal(destination, dataset)
    arguments = {
        option.name: str(getattr(request, option.name)) for option in fields(request)
    }
    arguments |= {"start": str(start), "end": str(end), "source": str(source)}
    if (last_entry := journal.latest()) and last_entry.unpublished():
        report = _finish_load(last_entry, destination, after_table)
        if last_entry.request == arguments:
            return report

    names = [category.name for category in categories]
    logger.info(
        "Loading %s from %s to %s into %s", ", ".join(names), start, end, dataset
    )
    manifest = build_partition_manifest(
        source.spark,
        names,
        start,
        end,
        feed=source.feed,
        end_inclusive=request.end_inclusive,
    )
    files = list_files(source.probe(manifest))
    warn_about_skipped(files)
    entry = journal.begin(
        request.pipeline_name or f"{source.feed.name}_ingest", arguments
    )

    def stage(category: Category) -> StagedCategory:
        return _stage(source, destination, request, entry.load, category, files)

    entry.record_staged(run_concurrently(source.spark, stage, categories))
    return _finish_load(entry, destination, after_table)


def resume(
    destination: Destination,
    dataset: str,
    *,
    after_table: AfterTableCallback | None = None,
) -> LoadReport | None:
    """Publish the remaining staged tables of the dataset's last load and return its report.

    Does not reread the source. This is a no-op for a completed load.
    """
    entry = Journal(destination, dataset).latest()
    return entry and _finish_load(entry, destination, after_table)


def _open_source(source: Source | str, destination: Destination) -> Source:
    if isinstance(source, Source):
        return source
    if is_http(source):
        return RemoteSource(
            destination.spark, source, (destination.root / "_landing").uri
        )
    return FolderSource(destination.spark, source)


def _stage(
    source: Source,
    destination: Destination,
    request: LoadRequest,
    load: Load,
    category: Category,
    files: list[SourceFile],
) -> StagedCategory:
    to_load = route_by_category(files).get(category.name, [])
    loaded = {}
    if request.new_files_only and request.mode != WriteMode.REPLACE:
        loaded = destination.table(load.dataset, category.name).loaded_files()
        to_load = [
            file for file in to_load if not loaded.get(file.file_month.isoformat())
        ]
    partially_loaded = any(file.file_month.isoformat() in loaded for file in to_load)
    if request.mode_for(category) != request.mode:
        logger.warning("%s has no primary key, so its merge appends", category.name)
    files_skipped = sum(file.category == category.name for file in files) - len(to_load)
    return stage_category(
        source,
        destination,
        request,
        load,
        category,
        to_load,
        files_skipped,
        partially_loaded,
    )


def _finish_load(
    entry: JournalEntry,
    destination: Destination,
    after_table: AfterTableCallback | None,
) -> LoadReport:
    """Publish pending categories. Writes are idempotent, so an interrupted run is safe to retry."""

    def publish(staged: StagedCategory) -> None:
        staged.publish(destination, entry.load.dataset)
        entry.record_published(staged)
        logger.info(
            "Load %d of %s: %s", entry.load.load_no, entry.load.dataset, staged.report
        )

    if after_table:
        for staged in entry.unpublished():
            publish(staged)
            after_table(staged.report)
    else:
        run_concurrently(destination.spark, publish, entry.unpublished())
    return entry.report()
