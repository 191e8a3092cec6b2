"""Helpers for running Arrow and NumPy code inside Spark tasks on batches of bounded size."""

import io
import math
import uuid
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import arrow_udf

from tripwell.session import new_work_folder

_LIBRARY = Path(__file__).parents[1]
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, unless it was loaded from an archive."""
    app_id = spark.sparkContext.applicationId
    if app_id in _shipped_app_ids or not _LIBRARY.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in _LIBRARY.rglob("*.py"):
            archive.writestr(
                source.relative_to(_LIBRARY.parent).as_posix(), source.read_bytes()
            )
    target = (new_work_folder(spark) / f"library-{uuid.uuid4().hex}.zip").qualified()
    target.create(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(target.uri)
    _shipped_app_ids.add(app_id)


def slice_text_batch(
    *columns: pa.Array, max_bytes: int = 1 << 20, max_rows: int = 4096
) -> list[slice]:
    """Split a batch into row slices of about `max_bytes` of text. A single text is never split."""
    sizes = sum(
        pc.binary_length(column).to_numpy().astype(np.int64) for column in columns
    )
    sizes = np.maximum(sizes, max_bytes // max_rows)
    slice_ids = (np.cumsum(sizes) - sizes) // max_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return [slice(start, stop) for start, stop in pairwise([*starts, len(sizes)])]


def make_text_udf(
    spark: SparkSession,
    batch_fn: Callable[[pa.Array], pa.Array],
    result_type: str,
    **limits: int,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `batch_fn` to each slice of texts; see `slice_text_batch`.

    `batch_fn` is broadcast, so any model it holds, including its caches, is loaded once per worker.
    """
    ship_library(spark)
    broadcast_fn = spark.sparkContext.broadcast(batch_fn)

    @arrow_udf(result_type)
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                broadcast_fn.value(texts[row_slice])
                for row_slice in slice_text_batch(texts, **limits)
            )

    return text_udf


def task_count(spark: SparkSession, total: float | None, per_task: float) -> int:
    """Return the task count needed to stay within `per_task`, at least the shuffle partition count."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, math.ceil((total or 0) / per_task))


def repartition_and_group(
    df: DataFrame, num_partitions: int, *keys: str
) -> GroupedData:
    """Group by `keys` with a fixed partition count, for groups that are expensive for their size."""
    ship_library(df.sparkSession)
    return df.repartition(num_partitions, *keys).groupBy(*keys)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each `values[offsets[i]:offsets[i + 1]]` as raw bytes to minimize shuffle cost."""
    byte_offsets = pa.array(offsets.astype(np.int64) * values.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a column produced by `to_binary` into flat values and row offsets."""
    values = np.frombuffer(b"".join(column.to_pylist()), dtype)
    return values, sizes_to_offsets(
        pc.binary_length(column).to_numpy() // values.itemsize
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
