"""Helpers for streaming files from a landing directory.

Each job in this package takes such a stream and returns a `DataStreamWriter`, so the caller sets
the trigger and starts the query. A job restarted with the same checkpoint resumes where it stopped.
"""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ironquarry.schemas import TABLE_SCHEMAS
from ironquarry.sources.dataset import StreamBatch
from ironquarry.sources.storage import literal_path, passing_scratch, read_text


def read_input_stream(
    spark: SparkSession,
    table_name: str,
    landing_dir: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream an input table's incoming Parquet files using its declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(literal_path(landing_dir))


def for_each_batch(
    stream_df: DataFrame,
    checkpoint: str,
    batch_handler: Callable[[DataFrame, StreamBatch], None],
) -> DataStreamWriter:
    """Return a writer that calls `batch_handler` with each micro-batch and its identifier.

    The identifier is stable across replays. It uses the query id that Spark stores in the
    checkpoint, so it does not depend on how the path is written, and batches from a new checkpoint
    are not mistaken for replays.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(
            read_text(batch_df.sparkSession, f"{checkpoint}/metadata")
        )["id"]
        with passing_scratch(batch_df.sparkSession):
            batch_handler(batch_df, StreamBatch(stream_id, batch_id))

    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Run a streaming query until all available input is processed, then stop it."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
