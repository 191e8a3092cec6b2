"""Process micro-batches with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tripwell.sinks.base import WriteId
from tripwell.storage import Location


def for_each_batch(
    stream_df: DataFrame,
    checkpoint: str,
    write_fn: Callable[[DataFrame, WriteId], None],
) -> DataStreamWriter:
    """Call `write_fn` on each micro-batch with a write ID that is stable across replays.

    The write ID includes the query ID, which a new checkpoint resets along with the batch IDs.
    """
    metadata_file = Location(stream_df.sparkSession, checkpoint) / "metadata"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_fn(batch_df, WriteId(metadata_file.read_json()["id"], batch_id + 1))

    return stream_df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        write_batch
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, checkpoint the progress and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
