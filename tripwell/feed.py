"""Monthly feed definitions: categories, primary keys and file name patterns.

`TAXI_FEED` describes the public taxi trip records. To load another feed of monthly Parquet files,
define a `Feed` for it.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from tripwell.errors import InvalidRequestError
from tripwell.functions.names import snake_case
from tripwell.operators.validation import RecordModel, Rule

# Metadata columns that a load adds to every row.
FILENAME = "filename"
FILE_MONTH = "file_month"
LOAD_NO = "load_no"
# Added to tables whose key includes the pickup time, so that a merge can prune month partitions.
PICKUP_MONTH = "pickup_month"
# Row position in the source file. Breaks ties between rows with the same key and is not stored.
POSITION = "_position"
# Optional row ID assigned by the source. Retained even if the record model does not declare it.
ROW_ID = "row_id"


@dataclass(frozen=True)
class Category:
    """A series of monthly files, loaded into the table of the same name.

    `key`, `pickup` and `dropoff` are snake-case column names. `columns` maps each known source
    column name to its widest type; files may have more or fewer columns.
    """

    name: str
    key: tuple[str, ...] = ()
    pickup: str | None = None
    dropoff: str | None = None
    columns: Mapping[str, str] = field(default_factory=dict)
    model: RecordModel | None = None

    @property
    def keyed_by_pickup(self) -> bool:
        """Whether the key includes the pickup time, so that each key has a single pickup month."""
        return self.pickup in self.key

    @property
    def table_columns(self) -> dict[str, str]:
        """Data types of the known columns, keyed by their snake-case table column names."""
        return {snake_case(name): data_type for name, data_type in self.columns.items()}


@dataclass(frozen=True)
class Feed:
    """A publisher's categories. `file_pattern` takes the category, then the month as YYYY-MM."""

    name: str
    categories: tuple[Category, ...]
    file_pattern: str = "%s_tripdata_%s.parquet"

    @property
    def category_names(self) -> list[str]:
        return [category.name for category in self.categories]

    def category(self, name: str) -> Category:
        for category in self.categories:
            if category.name == name:
                return category
        raise InvalidRequestError(
            f"unknown category {name!r}; choose from {self.category_names}"
        )

    def file_name(self, category: str, month: date) -> str:
        return self.file_pattern % (category, month.isoformat()[:7])

    @property
    def file_name_regex(self) -> str:
        """Regex matching the feed's file names; group 1 is the category and group 2 the month."""
        names = "|".join(map(re.escape, self.category_names))
        return re.escape(self.file_pattern) % (
            f"({names})",
            "([0-9]{4}-(?:0[1-9]|1[0-2]))",
        )


# Record model validation rules, keyed by source column name. Every field is required. The rules
# are stricter than the real data, so a load applies them only on request.
_SHARED_FIELDS = {
    "VendorID": Rule.POSITIVE_NUMBER,
    "RatecodeID": Rule.POSITIVE_INTEGER,
    "extra": Rule.POSITIVE_NUMBER,
    "tolls_amount": Rule.POSITIVE_NUMBER,
    "trip_distance": Rule.POSITIVE_NUMBER,
    "PULocationID": Rule.POSITIVE_NUMBER,
    "DOLocationID": Rule.POSITIVE_INTEGER,
    "passenger_count": Rule.POSITIVE_NUMBER,
    "total_amount": Rule.POSITIVE_NUMBER,
    "fare_amount": Rule.POSITIVE_NUMBER,
    "improvement_surcharge": Rule.POSITIVE_NUMBER,
    "cbd_congestion_fee": Rule.POSITIVE_NUMBER,
    "congestion_surcharge": Rule.POSITIVE_NUMBER,
    "mta_tax": Rule.POSITIVE_NUMBER,
    "store_and_fwd_flag": Rule.POSITIVE_NUMBER,
    "payment_type": Rule.POSITIVE_INTEGER,
    "tip_amount": Rule.POSITIVE_NUMBER,
}
_YELLOW_FIELDS = {
    "tpep_pickup_datetime": Rule.TIME,
    "tpep_dropoff_datetime": Rule.TIME,
    "Airport_fee": Rule.POSITIVE_NUMBER,
}
_GREEN_FIELDS = {
    "lpep_pickup_datetime": Rule.TIME,
    "lpep_dropoff_datetime": Rule.TIME,
    "trip_type": Rule.POSITIVE_INTEGER,
    "ehale_fee": Rule.POSITIVE_NUMBER,
}

YELLOW = Category(
    name="yellow",
    key=("vendor_id", "tpep_pickup_datetime", "tpep_dropoff_datetime"),
    pickup="tpep_pickup_datetime",
    dropoff="tpep_dropoff_datetime",
    columns={
        "VendorID": "bigint",
        "tpep_pickup_datetime": "timestamp_ntz",
        "tpep_dropoff_datetime": "timestamp_ntz",
        "passenger_count": "double",
        "trip_distance": "double",
        "RatecodeID": "double",
        "store_and_fwd_flag": "string",
        "PULocationID": "bigint",
        "DOLocationID": "bigint",
        "payment_type": "bigint",
        "fare_amount": "double",
        "extra": "double",
        "mta_tax": "double",
        "tip_amount": "double",
        "tolls_amount": "double",
        "improvement_surcharge": "double",
        "total_amount": "double",
        "congestion_surcharge": "double",
        "Airport_fee": "double",
        "cbd_congestion_fee": "double",
    },
    model=RecordModel(_SHARED_FIELDS | _YELLOW_FIELDS),
)

GREEN = Category(
    name="green",
    key=("vendor_id", "lpep_pickup_datetime", "lpep_dropoff_datetime"),
    pickup="lpep_pickup_datetime",
    dropoff="lpep_dropoff_datetime",
    columns={
        "VendorID": "bigint",
        "lpep_pickup_datetime": "timestamp_ntz",
        "lpep_dropoff_datetime": "timestamp_ntz",
        "store_and_fwd_flag": "string",
        "RatecodeID": "double",
        "PULocationID": "bigint",
        "DOLocationID": "bigint",
        "passenger_count": "double",
        "trip_distance": "double",
        "fare_amount": "double",
        "extra": "double",
        "mta_tax": "double",
        "tip_amount": "double",
        "tolls_amount": "double",
        "ehail_fee": "double",
        "improvement_surcharge": "double",
        "total_amount": "double",
        "payment_type": "bigint",
        "trip_type": "double",
        "congestion_surcharge": "double",
        "cbd_congestion_fee": "double",
    },
    model=RecordModel(_SHARED_FIELDS | _GREEN_FIELDS),
)

FHV = Category(
    name="fhv",
    pickup="pickup_datetime",
    dropoff="drop_off_datetime",
    columns={
        "dispatching_base_num": "string",
        "pickup_datetime": "timestamp_ntz",
        "dropOff_datetime": "timestamp_ntz",
        "PUlocationID": "bigint",
        "DOlocationID": "bigint",
        "SR_Flag": "bigint",
        "Affiliated_base_number": "string",
    },
    model=RecordModel(_SHARED_FIELDS),
)

FHVHV = Category(
    name="fhvhv",
    pickup="pickup_datetime",
    dropoff="dropoff_datetime",
    columns={
        "hvfhs_license_num": "string",
        "dispatching_base_num": "string",
        "originating_base_num": "string",
        "request_datetime": "timestamp_ntz",
        "on_scene_datetime": "timestamp_ntz",
        "pickup_datetime": "timestamp_ntz",
        "dropoff_datetime": "timestamp_ntz",
        "PULocationID": "bigint",
        "DOLocationID": "bigint",
        "trip_miles": "double",
        "trip_time": "bigint",
        "base_passenger_fare": "double",
        "tolls": "double",
        "bcf": "double",
        "sales_tax": "double",
        "congestion_surcharge": "double",
        "airport_fee": "double",
        "tips": "double",
        "driver_pay": "double",
        "shared_request_flag": "string",
        "shared_match_flag": "string",
        "wav_request_flag": "string",
        "wav_match_flag": "string",
        "cbd_congestion_fee": "double",
    },
    model=RecordModel(_SHARED_FIELDS),
)

TAXI_FEED = Feed("nyc", (YELLOW, GREEN, FHV, FHVHV))
METERED_CATEGORIES = (YELLOW, GREEN)
