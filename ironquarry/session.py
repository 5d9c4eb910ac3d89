"""Spark session configuration for tables whose rows are whole source files."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STATIC_CONF = {
    "spark.ui.enabled": "false",
    # Recording the call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_DEFAULT_CONF = {
    # A row can hold megabytes of text, so use smaller batches for scans and Python workers.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # One concurrent writer per language lets exports skip sorting by language before the write.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Splitting a skewed join partition is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. `settings` and the cluster configuration override the defaults."""
    launch_conf = {**_STATIC_CONF, **(settings or {})}
    spark = (
        SparkSession.builder.appName("ironquarry").config(map=launch_conf).getOrCreate()
    )
    context_conf = spark.sparkContext.getConf()
    for key, value in _DEFAULT_CONF.items():
        if key not in launch_conf and not context_conf.contains(key):
            spark.conf.set(key, value)
    return spark
