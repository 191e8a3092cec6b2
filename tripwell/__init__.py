"""Ingest, validate and analyse monthly Parquet feeds of trip records with Spark."""

from tripwell.errors import LoadError
from tripwell.feed import TAXI_FEED, Category, Feed
from tripwell.operators.validation import RecordModel, Rule
from tripwell.plans.ingest import ingest, resume
from tripwell.plans.request import LoadRequest
from tripwell.plans.undo import undo_last_load
from tripwell.session import create_session
from tripwell.sinks.base import WriteMode
from tripwell.sinks.catalog import CatalogDestination
from tripwell.sinks.clickhouse import ClickHouseDestination
from tripwell.sinks.folder import FolderDestination
from tripwell.sources.archive import Archive, ArchiveSource
from tripwell.sources.folder import FolderSource
from tripwell.sources.remote import RemoteSource

__all__ = [
    "TAXI_FEED",
    "Archive",
    "ArchiveSource",
    "CatalogDestination",
    "Category",
    "ClickHouseDestination",
    "Feed",
    "FolderDestination",
    "FolderSource",
    "LoadError",
    "LoadRequest",
    "RecordModel",
    "RemoteSource",
    "Rule",
    "WriteMode",
    "create_session",
    "ingest",
    "resume",
    "undo_last_load",
]
