"""Generate a small, fully synthetic test archive with many edge-case values.

The data is skewed: a third of the rows share one key, route and file. Row IDs are sparse and partly
negative, timestamps have microseconds and fall in DST transitions, and numbers reach type limits.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tripwell.feed import TAXI_FEED, YELLOW, Category
from tripwell.sources.archive import LOOKUP_TABLES, raw_columns

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
MONTHS = [
    date(2022, 11, 1),
    date(2023, 1, 1),
    date(2023, 3, 1),
    date(2023, 11, 1),
    date(2024, 3, 1),
    date(2024, 5, 1),
    date(2024, 6, 1),
    date(2024, 11, 1),
    date(2025, 3, 1),
    date(2025, 6, 1),
    date(2025, 8, 1),
]
EDGE_CASE_VALUES = {
    "double": [
        None,
        0.0,
        -0.0,
        -3.5,
        1.005,
        -2.675,
        0.125,
        1e-9,
        1e16,
        9e15,
        -1e300,
        2.0**63,
    ]
    + [float("nan"), float("inf"), float("-inf")],
    "bigint": [None, 0, -1, 999, 2**63 - 1, -(2**63)],
    "string": [
        None,
        "",
        " ",
        "y ",
        " 1",
        "1\n",
        "-2.50",
        "1.",
        "1e3",
        "\tY",
        "b01 ",
        "ß'\"\n字",
    ],
    "timestamp_ntz": [
        None,
        datetime(1900, 1, 1),
        datetime(2071, 4, 7, 1),
        datetime(2022, 12, 25, 9),
        datetime(2023, 3, 12, 2, 30),
        datetime(2024, 11, 3, 1, 30),
    ],
}
SKEWED_PICKUP_TIME = datetime(2024, 3, 10, 1, 55)
REQUEST_COLUMNS = (
    dict.fromkeys(("request_id", "max_items", "chunk_size"), "bigint")
    | dict.fromkeys(("requested_at", "start_at", "end_at"), "timestamp_ntz")
    | {"categories": "array<string>", "write_mode": "string"}
)


def write_table(
    folder: Path, name: str, columns: dict[str, str], rows: list[dict]
) -> None:
    schema = pa.schema(
        [(column, ARROW_TYPES[dtype]) for column, dtype in columns.items()]
    )
    table = pa.Table.from_pylist(rows, schema)
    pq.write_table(table, folder / f"{name}.parquet", row_group_size=200)


def _generate_trip(rng: random.Random, columns: dict[str, str]) -> dict:
    is_hot_key = rng.random() < 1 / 3
    month = (
        date(2024, 3, 1) if is_hot_key and rng.random() < 0.9 else rng.choice(MONTHS)
    )
    pickup = datetime(month.year, month.month, 1) + timedelta(days=rng.uniform(-3, 31))
    duration = timedelta(
        minutes=rng.choice([rng.uniform(1, 90)] * 8 + [0, -5, 100_000])
    )
    if is_hot_key:
        pickup = SKEWED_PICKUP_TIME
        duration = timedelta(minutes=70)
    row = {}
    for name, dtype in columns.items():
        if dtype == "timestamp_ntz":
            wait = timedelta(seconds=0 if "pickup" in name else rng.uniform(-60, 600))
            row[name] = pickup + duration if "dropoff" in name else pickup - wait
        elif dtype == "bigint":
            row[name] = 1 if is_hot_key and name != "trip_time" else rng.randint(1, 9)
        elif dtype == "double":
            is_code = name in ("ratecodeid", "trip_type", "passenger_count")
            row[name] = 1.0 if is_code else round(rng.uniform(0.5, 40), 2)
        elif dtype == "string":
            row[name] = rng.choice(["Y", "N", "B01", "B02"])
        if name == "total_amount":
            row[name] = rng.choice([12.5, 12.5, -12.5, 30.0, -30.0])
        if dtype in EDGE_CASE_VALUES and rng.random() < 0.04:
            row[name] = rng.choice(EDGE_CASE_VALUES[dtype])
    return row | {"file_month": month}


def _assign_row_ids(rng: random.Random, rows: list[dict]) -> list[dict]:
    ids = rng.sample(range(-(2**20), 2**20), len(rows) - 2) + [2**63 - 1, -(2**63)]
    return [row | {"row_id": row_id} for row, row_id in zip(rows, ids)]


def _trips(rng: random.Random, category: Category) -> list[dict]:
    rows = [_generate_trip(rng, raw_columns(category)) for _ in range(800)]
    duplicates = [
        row | {"file_month": rng.choice(MONTHS)}
        for row in rng.choices(rows[:60], k=100)
    ]
    return _assign_row_ids(rng, rows + duplicates)


def _generate_reissues(rng: random.Random, original_rows: list[dict]) -> list[dict]:
    months = (date(2023, 3, 1), date(2024, 3, 1))
    retained_rows = [
        row
        for row in original_rows
        if row["file_month"] in months and rng.random() < 0.8
    ]
    updates = [
        {},
        {},
        {"tip_amount": None},
        {"extra": float("nan"), "store_and_fwd_flag": "n"},
    ]
    new_rows = [
        _generate_trip(rng, raw_columns(YELLOW))
        | {"file_month": rng.choice([*months, date(2024, 9, 1)])}
        for _ in range(30)
    ]
    normalized_rows = [
        row | {name: 0.0 for name in row if repr(row[name]) == "-0.0"}
        for row in retained_rows
    ]
    return _assign_row_ids(
        rng, [row | rng.choice(updates) for row in normalized_rows] + new_rows
    )


def _generate_requests(rng: random.Random) -> list[dict]:
    timestamps = [
        None,
        datetime(2023, 1, 31, 12),
        datetime(2023, 2, 28, 12),
        datetime(2023, 1, 15),
    ]
    timestamps += [
        datetime(2023, 2, 12, 2, 30),
        datetime(2023, 3, 12, 2, 30),
        datetime(1999, 12, 31),
    ]
    timestamps += [datetime(2024, 2, 29), datetime(2025, 2, 28), datetime(2026, 3, 1)]
    categories = [None, [], ["fhv"], ["green", "yellow", "green"], ["fhvhv"]]
    categories += [["Yellow"], ["fhv", None]]
    return [
        {
            "request_id": request_id,
            "requested_at": datetime(2024, 5, 31, 23, 59, 59),
            "categories": rng.choice(categories),
            "start_at": rng.choice(timestamps),
            "end_at": rng.choice(timestamps),
            "write_mode": rng.choice(
                [None, "merge", "append", "replace", "MERGE", "reload"]
            ),
            "max_items": rng.choice([None, 0, 1, 3, -1, 2**62]),
            "chunk_size": rng.choice([None, 1, 7, 0, 2**62]),
        }
        for request_id in range(400)
    ]


def write_edge_case_archive(folder: Path, seed: int = 7) -> Path:
    rng = random.Random(seed)
    feed_files, file_columns = [], []
    for category in TAXI_FEED.categories:
        trips = _trips(rng, category)
        write_table(folder, f"{category.name}_trips", raw_columns(category), trips)
        if category is YELLOW:
            write_table(
                folder,
                "yellow_reissues",
                raw_columns(YELLOW),
                _generate_reissues(rng, trips),
            )
        for month in [*MONTHS, date(2023, 8, 1)]:
            name = TAXI_FEED.file_name(category.name, month)
            status = (
                200
                if month.month == 3
                else rng.choice([200, 200, 200, 299, 300, 199, None])
            )
            if status:
                feed_files.append((name, f"https://feed.example/it's/{name}", status))
            raw_names = rng.sample(
                ["VendorID", "vendorid", " 2nd Fee$", "ABc1D", "é__x", ""], 4
            )
            dtypes = ["int", "int", "bigint", "bigint", "double", "double", "string"]
            file_columns += [
                (name, pos, raw_name, rng.choice(dtypes))
                for pos, raw_name in enumerate(raw_names, 1)
            ]
    feed_files.append(
        ("Yellow_tripdata_2023-02.parquet", "https://feed.example/other", 200)
    )
    file_columns.append(("yellow_tripdata_2023-01.parquet\n", 1, "Stray", "int"))

    boroughs = ["North", "South", None]
    zones = [
        (zone, boroughs[zone % 3], f"Zoné {zone // 2}", "core") for zone in range(8)
    ]
    zones += [(8, None, None, None), (50, "North", "Empty", "outer")]
    for name, rows in (
        ("feed_files", feed_files),
        ("file_columns", file_columns),
        ("zones", zones),
    ):
        columns = dict(column.split() for column in LOOKUP_TABLES[name].split(", "))
        write_table(folder, name, columns, [dict(zip(columns, row)) for row in rows])

    write_table(folder, "load_requests", REQUEST_COLUMNS, _generate_requests(rng))
    return folder
