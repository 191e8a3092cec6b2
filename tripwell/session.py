"""SparkSession creation and shared job utilities."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripwell.storage import Location

Item = TypeVar("Item")
Result = TypeVar("Result")

_CONCURRENT_JOBS = 8


def create_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the defaults the jobs are tuned for, overridden by `settings`."""
    defaults = {
        "spark.app.name": "tripwell",
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # A merge writes one file per shuffle partition of this size.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    }
    return SparkSession.builder.config(map=defaults | (settings or {})).getOrCreate()


def get_checkpoint_folder(spark: SparkSession) -> Location:
    """Return the checkpoint folder shared by all executors, as set by `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripwell-"))
        folder = sc.getCheckpointDir()
    return Location(spark, folder)


def new_work_folder(spark: SparkSession) -> Location:
    """Return a unique path under the checkpoint folder for one run's output."""
    return get_checkpoint_folder(spark) / f"tripwell-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` as Parquet so that it is computed once and survives executor loss."""
    spark = df.sparkSession
    folder = new_work_folder(spark).uri
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def materialize_with_aggregates(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, *tuple[Any, ...]]:
    """Materialize `df` and return it, followed by the values of `aggregates` computed over it."""
    materialized_df = materialize(df)
    return materialized_df, *materialized_df.agg(*aggregates).first()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so its plan needs no Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently so that stragglers don't leave the cluster idle.

    Results preserve the order of `items`. The first failure is raised after all actions finish.
    """
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
