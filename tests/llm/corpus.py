"""Helpers for building small test corpora. All text is generated from random syllables."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

SYLLABLES = (
    "ta",
    "ren",
    "ol",
    "mi",
    "ster",
    "un",
    "ka",
    "dor",
    "bi",
    "el",
    "so",
    "wen",
)
# Column names that the operators use internally or in their output.
CONFLICTING_COLUMN_NAMES = (
    "block content count digest draw kept label length listed_id prediction rate score size words"
).split()


def generate_words(
    rng: random.Random, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of `words` with random substitutions, insertions or deletions."""
    edited = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited))
        num_removed, num_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        edited[pos : pos + num_removed] = generate_words(rng, num_added)
    return edited


def create_documents_df(
    spark, rows: Iterable[Sequence], *extra_columns: str
) -> DataFrame:
    """Create a three-partition DataFrame with `doc_id`, `text` and extra string columns.

    Also adds the columns in `CONFLICTING_COLUMN_NAMES` to expose name collisions.
    """
    schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            *((name, pa.string()) for name in ("text", *extra_columns)),
        ]
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    conflicting_columns = {name: lit("unrelated") for name in CONFLICTING_COLUMN_NAMES}
    return spark.createDataFrame(table).repartition(3).withColumns(conflicting_columns)


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def edit_distance(left: Sequence, right: Sequence) -> int:
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_item != right_item),
                )
            )
    return row[-1]
