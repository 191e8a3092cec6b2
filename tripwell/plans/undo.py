"""Roll back a load."""

import logging

from tripwell.errors import InvalidRequestError
from tripwell.plans.journal import Journal
from tripwell.plans.report import LoadReport
from tripwell.sinks.base import Destination
from tripwell.sinks.folder import FolderDestination

logger = logging.getLogger(__name__)


def undo_last_load(destination: Destination, dataset: str) -> LoadReport | None:
    """Roll back the latest load not yet undone, restoring each table to its pre-load version.

    Returns that load's report, or None if there is no load to undo. Each table switches atomically
    to existing data files, so the source is not needed and no rows are copied. An interrupted
    rollback can be completed by calling this again. No changes are made if any of the tables has
    since been written to by something other than a load.
    """
    if not isinstance(destination, FolderDestination):
        raise InvalidRequestError(
            "only Parquet tables keep the earlier versions that an undo needs"
        )
    entries = Journal(destination, dataset).newest_first()
    entry = next((entry for entry in entries if not entry.is_undone()), None)
    if entry is None:
        return None
    restore_points = []
    for staged in entry.staged():
        for name, change in staged.changes.items():
            table = destination.table(dataset, name)
            if table.has_applied(change.write_id):
                restore_points.append((table, table.version_before(change.write_id)))
    if entry.unpublished():
        entry.abandon("undone")
    for table, previous_version in restore_points:
        if previous_version:
            table.restore(previous_version)
    report = entry.report()
    entry.record_undone()
    logger.info("Undid load %d of %s", entry.load.load_no, dataset)
    return report
