"""Streaming job that publishes uploaded lines as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType, StructField, StructType

from ironquarry.operators import uploads
from ironquarry.schemas import TABLE_SCHEMAS
from ironquarry.sources.dataset import StreamBatch, open_dataset
from ironquarry.streaming.arrivals import for_each_batch

QUARANTINE_SCHEMA = StructType(
    [*TABLE_SCHEMAS["upload_lines"], StructField("reason", StringType())]
)


def stream_publish_lines(
    lines: DataFrame, dataset: str, quarantine: str, checkpoint: str
) -> DataStreamWriter:
    """Append records from valid lines to the dataset and quarantine the invalid lines.

    Lines are validated individually, so an invalid line does not block the rest of its upload. The
    quarantine dataset stores each line's location, text and reason: bad_suffix, not_object or
    wrong_type. Both sinks track committed batches, so a restart between the two writes creates no
    duplicates. Each may be a directory or a catalog table given as `table:<name>`.
    """
    dataset_sink = open_dataset(lines.sparkSession, dataset)
    quarantine_sink = open_dataset(lines.sparkSession, quarantine, QUARANTINE_SCHEMA)

    def publish_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        assessed_df = uploads.assess_lines(batch_df)
        is_valid = col("reason").isNull()
        invalid_text = when(~is_valid, col("line_text"))
        assessed_df = assessed_df.withColumn("line_text", invalid_text).persist()
        try:
            dataset_sink.append(
                uploads.objects_to_records(assessed_df.where(is_valid)), batch
            )
            quarantine_sink.append(
                assessed_df.where(~is_valid).select(QUARANTINE_SCHEMA.names), batch
            )
        finally:
            assessed_df.unpersist()

    return for_each_batch(lines, checkpoint, publish_batch)
