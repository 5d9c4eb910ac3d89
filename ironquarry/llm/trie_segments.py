"""Split conversations into segments of turn hashes with a bounded number of turns.

Most conversations fit in one segment. Longer ones are split so that no task holds the entire
conversation. A segment's `path` starts with a hash of all preceding turns, so identical prefixes
sort together, followed by the SHA-256 of each turn in the segment.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count,
    length,
    lit,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    unhex,
)

from ironquarry.llm.texts import text_or_empty
from ironquarry.operators.balance import lookup_join
from ironquarry.operators.frames import union_sources
from ironquarry.operators.ordering import with_exclusive_prefix_sum
from ironquarry.sources.storage import materialize


def _digest(*cols: Column) -> Column:
    return unhex(sha2(concat_ws(":", *cols), 256))


def _steps(turns: DataFrame, conv_ids: DataFrame | None, size: Column) -> DataFrame:
    """Build a `step` struct per turn that sorts in turn order, plus a null step per `conv_ids` row."""
    role = text_or_empty("role")
    step = struct(
        "turn",
        role.alias("role"),
        _digest(length(role), role, text_or_empty()).alias("digest"),
        coalesce(size.cast("long"), lit(0)).alias("size"),
    )
    steps = turns.select("conv_id", step.alias("step"))
    if conv_ids is not None:
        steps = union_sources([steps, conv_ids.select("conv_id")])
    # The input partition ID breaks ties so that duplicate rows can be sorted across multiple tasks.
    new_cols = {"conv_id": col("conv_id").cast("long"), "task": spark_partition_id()}
    return materialize(
        steps.dropna(subset="conv_id").withColumns(new_cols), "turn-digests"
    )


def _aggregate_segments(steps: DataFrame) -> DataFrame:
    sorted_steps = sort_array(collect_list("step")).alias("steps")
    digests = unhex(array_join(transform("steps.digest", F.hex), "")).alias("digests")
    segments = steps.groupBy("conv_id", "start").agg(sorted_steps)
    return segments.select(
        "conv_id", "start", digests, col("steps.size").alias("sizes")
    )


def _split_long_conversations(
    steps: DataFrame, lengths: DataFrame, segment_turns: int
) -> DataFrame:
    """Split long conversations into segments. The last segment is never full and may be empty."""

    def get_segment_start(turn_offset: Column) -> Column:
        return (turn_offset - turn_offset % segment_turns).alias("start")

    sort_cols = [col("conv_id"), col("step"), col("task")]
    indexed_steps = with_exclusive_prefix_sum(
        steps.where(col("step").isNotNull()), "place", lit(1), sort_cols
    )
    conv_offsets = materialize(
        indexed_steps.groupBy("conv_id").agg(F.min("place").alias("first")), "firsts"
    )
    start = get_segment_start(col("place") - col("first"))
    segmented_steps = lookup_join(indexed_steps, conv_offsets, ["conv_id"]).select(
        "conv_id", "step", start
    )
    last_segments = lengths.select("conv_id", get_segment_start(col("length")))
    return materialize(
        _aggregate_segments(union_sources([segmented_steps, last_segments])), "segments"
    )


def _with_prefix_hashes(segments: DataFrame) -> DataFrame:
    """Add a prefix hash (`name`) derived from 240 bits of each preceding segment's digest."""
    digest = sha2(concat_ws(":", "start", sha2("digests", 256)), 256).alias("digest")
    hash_words = (
        conv(substring("digest", 1 + 15 * i, 15), 16, 10).cast("long") for i in range(4)
    )
    conv_window = Window.partitionBy("conv_id").orderBy("start")
    preceding_window = conv_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_hash = _digest(
        *(bit_xor(word).over(preceding_window) for word in hash_words)
    ).alias("name")
    prefix_hashes = segments.select("conv_id", "start", digest).select(
        "conv_id", "start", prefix_hash
    )
    return segments.join(prefix_hashes, ["conv_id", "start"])


def build_conversation_segments(
    turns: DataFrame, conv_ids: DataFrame | None, size: Column, segment_turns: int
) -> DataFrame:
    """Return (conv_id, start, path, sizes, goes_on) per segment, where `start` is its turn offset."""
    steps = _steps(turns, conv_ids, size)
    long_segment_dfs = []
    lengths = steps.groupBy("conv_id").agg(count("step").alias("length"))
    long_convs = materialize(
        lengths.where(col("length") >= segment_turns), "long-conversations"
    )
    if not long_convs.isEmpty():
        long_conv_steps = lookup_join(steps, long_convs, ["conv_id"], "left_semi")
        long_segment_dfs.append(
            _with_prefix_hashes(
                _split_long_conversations(long_conv_steps, long_convs, segment_turns)
            )
        )
        steps = lookup_join(steps, long_convs, ["conv_id"], "left_anti")
    unsplit_df = _aggregate_segments(
        steps.withColumn("start", lit(0).cast("long"))
    ).withColumn("name", _digest())
    return union_sources([unsplit_df, *long_segment_dfs]).select(
        "conv_id",
        "start",
        concat("name", "digests").alias("path"),
        array_prepend("sizes", 0).alias("sizes"),
        (F.size("sizes") == segment_turns).alias("goes_on"),
    )
