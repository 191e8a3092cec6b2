"""Load parameters, defaults and validation, for a single request or a DataFrame of requests."""

from collections.abc import Mapping, Sequence
from dataclasses import KW_ONLY, dataclass, field
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    coalesce,
    col,
    isnull,
    lit,
    size,
    when,
    zeroifnull,
)

from tripwell.errors import InvalidRequestError
from tripwell.feed import TAXI_FEED, Category, Feed
from tripwell.functions.times import month_start
from tripwell.operators.validation import RecordModel
from tripwell.sinks.base import WriteMode

Instant = datetime | date | str
DEFAULT_CHUNK_SIZE = 100_000


def parse_instant(value: Instant) -> datetime:
    """Parse a datetime, date, ISO 8601 string or YYYY-MM. Naive values are assumed to be UTC."""
    text = value if isinstance(value, str) else value.isoformat()
    try:
        instant = datetime.fromisoformat(
            f"{text}-01" if len(text) == len("YYYY-MM") else text
        )
    except ValueError as error:
        raise InvalidRequestError(
            f"{value!r} is not an ISO 8601 date or time"
        ) from error
    return instant if instant.tzinfo else instant.replace(tzinfo=UTC)


@dataclass(frozen=True)
class LoadRequest:
    """The scope and options of a load.

    Attributes:
        start, end: The period to load, in monthly steps from `start`. `end` defaults to the start
            of the current UTC month and is inclusive unless `end_inclusive` is False.
        categories: The tables to load. Defaults to all categories in the feed.
        dataset: The namespace of the tables. Defaults to the feed name.
        mode: A `WriteMode`. Merge falls back to append for categories without a primary key.
        max_items, chunk_size: Read only the first `max_items` batches of `chunk_size` rows from
            each file. None and 0 mean no limit.
        dev_mode: Load into a new timestamp-suffixed dataset instead of the regular one.
        pipeline_name: A label for the report and the journal.
        new_files_only: Skip files that an earlier load published in full. Rows from partially
            loaded files are replaced by the newly read rows.
        later_file_wins: In a merge, keep an existing row if it came from a later month's file, so
            that a backfill never overwrites newer data. By default the later load takes precedence.
        refuse_null_keys: Fail a merge on null keys instead of routing those rows to the
            `<category>_rejected` table.
        validate: Record models by category. Invalid rows go to `<category>_quarantine`.
        conform: Record models by category whose columns and types replace the source schema.
        column_types: Type overrides, by snake-case name, for columns whose type varies by file.
    """

    start: Instant
    end: Instant | None = None
    categories: Sequence[str] = ()
    _: KW_ONLY
    dataset: str | None = None
    mode: WriteMode | str = WriteMode.MERGE
    max_items: int | None = None
    chunk_size: int = DEFAULT_CHUNK_SIZE
    end_inclusive: bool = True
    dev_mode: bool = False
    pipeline_name: str | None = None
    new_files_only: bool = False
    later_file_wins: bool = False
    refuse_null_keys: bool = False
    validate: Mapping[str, RecordModel] = field(default_factory=dict)
    conform: Mapping[str, RecordModel] = field(default_factory=dict)
    column_types: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if self.mode not in list(WriteMode):
            raise InvalidRequestError(
                f"the write mode must be one of {', '.join(WriteMode)}"
            )
        if (self.max_items or 0) < 0:
            raise InvalidRequestError("max_items must not be negative")
        if self.max_items and self.mode == WriteMode.RELOAD:
            raise InvalidRequestError(
                "a reload swaps whole files, so it takes no limit"
            )
        if self.chunk_size <= 0:
            raise InvalidRequestError("chunk_size must be positive")

    @property
    def row_limit(self) -> int | None:
        """The maximum number of rows to read per file, or None if unlimited."""
        return self.max_items * self.chunk_size if self.max_items else None

    def period(self, now: datetime) -> tuple[datetime, datetime]:
        """Return naive (start, end) datetimes in `start`'s time zone, which defines the months."""
        start = parse_instant(self.start)
        end = parse_instant(self.end or now.astimezone(UTC).date().replace(day=1))
        if start > end:
            raise InvalidRequestError(
                f"the period starts at {start}, after its end at {end}"
            )
        return start.replace(tzinfo=None), end.astimezone(start.tzinfo).replace(
            tzinfo=None
        )

    def tables(self, feed: Feed) -> list[Category]:
        """Return the requested categories in order, without duplicates."""
        return list(
            map(feed.category, dict.fromkeys(self.categories or feed.category_names))
        )

    def mode_for(self, category: Category) -> WriteMode:
        if self.mode == WriteMode.MERGE and not category.key:
            return WriteMode.APPEND
        return WriteMode(self.mode)


def review_requests(requests_df: DataFrame, feed: Feed = TAXI_FEED) -> DataFrame:
    """Apply defaults to a DataFrame of logged requests and add validation error columns.

    `scope_problem` covers the categories and period; `option_problem` covers the write mode and
    row limit. Each holds the first error found, or null if there is none.
    """
    all_categories = lit(feed.category_names)
    categories = when(size("categories") > 0, array_distinct("categories")).otherwise(
        all_categories
    )
    filled_df = requests_df.withColumns(
        {
            "categories": categories,
            "end_at": coalesce(
                "end_at", month_start("requested_at").cast("timestamp_ntz")
            ),
            "write_mode": coalesce("write_mode", lit(WriteMode.MERGE.value)),
            "max_items": zeroifnull("max_items"),
            "chunk_size": coalesce("chunk_size", lit(DEFAULT_CHUNK_SIZE)),
        }
    )
    scope_problem = (
        when(size(array_except("categories", all_categories)) > 0, "unknown category")
        .when(isnull("start_at"), "no start")
        .when(col("start_at") > col("end_at"), "start after end")
    )
    option_problem = (
        when(
            ~col("write_mode").isin("append", "replace", "merge"), "unknown write mode"
        )
        .when(col("max_items") < 0, "negative max_items")
        .when(col("chunk_size") <= 0, "chunk_size not positive")
    )
    return filled_df.withColumns(
        {"scope_problem": scope_problem, "option_problem": option_problem}
    )
