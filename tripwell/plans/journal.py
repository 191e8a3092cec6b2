"""Per-dataset load journal, stored alongside the tables so that it persists across runs.

_loads/<load no>/request.json       the load started
_loads/<load no>/staged.json        staging completed; the load is now resumable
_loads/<load no>/published/<name>   the named category was published
_loads/<load no>/abandoned.json     an operator abandoned the unpublished categories
_loads/<load no>/undone.json        the tables were rolled back to their pre-load state
"""

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import asdict

from tripwell.errors import ConcurrentWriteError
from tripwell.plans.report import Load, LoadReport, TableReport
from tripwell.plans.staging import StagedCategory
from tripwell.sinks.base import Change, Destination
from tripwell.storage import Location


class JournalEntry:
    """The persisted progress of a single load."""

    def __init__(self, folder: Location):
        self._folder = folder
        payload = (folder / "request.json").read_json()
        self.load = Load(**payload["load"])
        self.request: dict = payload["request"]

    def record_staged(self, categories: Sequence[StagedCategory]) -> None:
        (self._folder / "staged.json").create_json(
            [asdict(staged) for staged in categories]
        )

    def record_published(self, staged: StagedCategory) -> None:
        (self._folder / "published" / staged.report.category).create_json(
            asdict(staged.report)
        )

    def abandon(self, reason: str) -> None:
        """Permanently skip this load's unpublished categories so they don't block later loads."""
        (self._folder / "abandoned.json").create_json({"reason": reason})

    def record_undone(self) -> None:
        (self._folder / "undone.json").create_json({})

    def is_undone(self) -> bool:
        return (self._folder / "undone.json").exists()

    def staged(self) -> list[StagedCategory]:
        """Return the staged categories, or an empty list if staging did not complete."""
        file = self._folder / "staged.json"
        return [
            StagedCategory(
                TableReport(**payload["report"]),
                {
                    name: Change.from_dict(change)
                    for name, change in payload["changes"].items()
                },
            )
            for payload in (file.read_json() if file.exists() else [])
        ]

    def unpublished(self) -> list[StagedCategory]:
        """Return the staged categories that a resumed load still has to publish."""
        if (self._folder / "abandoned.json").exists():
            return []
        published = self._published()
        return [
            staged
            for staged in self.staged()
            if staged.report.category not in published
        ]

    def report(self) -> LoadReport:
        """Return a report of the tables published so far. A rolled-back load lists no tables."""
        published = [] if self.is_undone() else self._published()
        reports = (staged.report for staged in self.staged())
        return LoadReport(
            self.load, [table for table in reports if table.category in published]
        )

    def _published(self) -> list[str]:
        return (self._folder / "published").names()


class Journal:
    def __init__(self, destination: Destination, dataset: str):
        self.dataset = dataset
        self._folder = destination.dataset_folder(dataset) / "_loads"

    def entries(self) -> list[JournalEntry]:
        return [
            JournalEntry(folder) for folder in self._folders() if _has_started(folder)
        ]

    def newest_first(self) -> Iterator[JournalEntry]:
        return map(JournalEntry, filter(_has_started, reversed(self._folders())))

    def latest(self) -> JournalEntry | None:
        return next(self.newest_first(), None)

    def begin(self, pipeline: str, request: dict) -> JournalEntry:
        """Reserve the next load number and create its journal entry."""
        load_no = max(map(int, self._folder.names()), default=0) + 1
        load = Load(pipeline, self.dataset, load_no, uuid.uuid4().hex)
        folder = self._folder / f"{load_no:010d}"
        try:
            (folder / "request.json").create_json(
                {"load": asdict(load), "request": request}
            )
        except FileExistsError:
            raise ConcurrentWriteError(
                f"another load of {self.dataset} has just begun"
            ) from None
        return JournalEntry(folder)

    def _folders(self) -> list[Location]:
        return [self._folder / name for name in self._folder.names()]


def _has_started(folder: Location) -> bool:
    return (folder / "request.json").exists()
