"""Streaming job that incrementally loads blobs or contents into a bucketed store."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ironquarry.operators.frames import create_empty_df
from ironquarry.sources.dataset import StreamBatch
from ironquarry.sources.keyed_store import MAX_BUCKET_BYTES, KeyedStore
from ironquarry.streaming.arrivals import for_each_batch


def stream_into_store(
    payloads: DataFrame,
    root: str,
    key: str,
    checkpoint: str,
    num_buckets: int | None = None,
    max_bucket_bytes: int = MAX_BUCKET_BYTES,
) -> DataStreamWriter:
    """Insert incoming rows with new keys into the `KeyedStore` at `root`.

    Creates the store with `num_buckets` buckets if it does not exist. Rows are deduplicated by key,
    so a replayed or redelivered row is stored once, even with a new checkpoint. The bucket count
    doubles whenever the buckets exceed `max_bucket_bytes`. Because the store has also doubled by
    then, the total cost of these rewrites is at most twice its size.
    """
    spark = payloads.sparkSession
    if not KeyedStore.exists(spark, root):
        KeyedStore.create(
            create_empty_df(spark, payloads.schema), root, key, num_buckets
        )
    elif KeyedStore.open(spark, root).layout.key != key:
        raise ValueError(f"the store at {root} is not keyed by {key}")

    def insert_batch(batch_df: DataFrame, _: StreamBatch) -> None:
        store = KeyedStore.open(batch_df.sparkSession, root)
        store.add(batch_df)
        required_buckets = store.buckets_needed(max_bucket_bytes)
        if required_buckets > store.layout.buckets:
            store.compact(required_buckets)

    return for_each_batch(payloads, checkpoint, insert_batch)
