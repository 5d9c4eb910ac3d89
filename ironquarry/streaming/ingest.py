"""Streaming source ingestion with exactly-once semantics.

If `stats` is set, a job also stores counts of kept and skipped records in that folder. The counts
are observed during the write and stored under the batch identifier. If a job fails between the two
steps, it recomputes the batch for the counts only, so they also stay exact across restarts.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from ironquarry.functions.languages import (
    ARCHIVE_EXTENSIONS,
    Extensions,
    Languages,
    normalize_languages,
)
from ironquarry.functions.licenses import LicensePolicy
from ironquarry.operators import repos
from ironquarry.operators.balance import (
    can_broadcast,
    bloom_filter_by_keys,
    explode_copies,
)
from ironquarry.operators.buckets import lookup_by_keys
from ironquarry.operators.gate import (
    BAD_EXTENSION,
    DEFAULT_QUALITY_GATE,
    FAILED_GATE,
    KEPT,
    NO_CONTENT,
    Gate,
)
from ironquarry.plans.build import BuildReport, build_corpus
from ironquarry.reports.archive import archive_ingest_stats
from ironquarry.reports.repos import candidate_counts
from ironquarry.sources import storage
from ironquarry.sources.blob_store import BlobStore
from ironquarry.sources.catalog import parse_table_name
from ironquarry.sources.dataset import StreamBatch, open_dataset
from ironquarry.sources.jsonl import write_jsonl
from ironquarry.sources.keyed_store import KeyedStore
from ironquarry.sources.tables import DEFAULT_REPO_RULES, Archive, RepoRules
from ironquarry.streaming.arrivals import for_each_batch
from ironquarry.streaming.totals import archive_stats_table, repo_stats_table


def _write_noop(rows: DataFrame, output: str) -> None:
    """Send already written rows to the no-op sink, only to collect their observed metrics."""
    rows.write.format("noop").mode("append").save()


class _BatchFolderSink:
    """A JSON Lines sink owned by a single stream, with one folder per micro-batch."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    def _folder(self, batch_id: int) -> str:
        return f"{self.output}/batch-{batch_id:08}"

    def has_applied(self, batch: StreamBatch) -> bool:
        if not storage.claim_folder(self.spark, self.output, "_stream", batch.stream):
            raise RuntimeError(f"{self.output} was not written under this checkpoint")
        if storage.exists(self.spark, self._folder(batch.number + 1)):
            raise RuntimeError(
                f"the checkpoint of stream {batch.stream} is older than the output"
            )
        return storage.exists(self.spark, f"{self._folder(batch.number)}/_SUCCESS")

    def append(self, records: DataFrame, batch: StreamBatch) -> None:
        write_jsonl(records, self._folder(batch.number))


def _archive_counts(archive: Archive, report: BuildReport) -> DataFrame:
    """Return the build's counts plus those for skipped files, which sum to `archive_ingest_stats`.

    A build does not fetch files with disallowed extensions, so only those are read for the counts.
    """
    observed_counts = []
    for language, outcomes in report.outcomes.items():
        fetched = {name: outcomes[name] for name in (NO_CONTENT, FAILED_GATE, KEPT)}
        observed_counts.append(
            {"language": language, "listed": sum(fetched.values()), **fetched}
        )
    build_counts = archive.listing.sparkSession.createDataFrame(
        pa.Table.from_pylist(observed_counts)
    )
    skipped_counts = archive_ingest_stats(
        archive.where(~archive.extension_allowed()), report.outcomes
    )
    return skipped_counts.unionByName(build_counts.withColumn(BAD_EXTENSION, lit(0)))


def stream_archive_ingest(
    listing: DataFrame,
    blobs: BlobStore,
    output: str,
    checkpoint: str,
    languages: Languages = None,
    gate: Gate = DEFAULT_QUALITY_GATE,
    extensions: Extensions = ARCHIVE_EXTENSIONS,
    stats: str | None = None,
) -> DataStreamWriter:
    """Append records for a stream of listing rows to a JSON Lines output or to `table:<name>`.

    Each micro-batch runs a small corpus build. It reads only the referenced blobs from an object
    folder or a `KeyedStore`; any other table is scanned. A batch replayed after a crash is written
    only if it had not finished. A JSON Lines output is tied to one checkpoint, and a job using a
    different checkpoint fails without modifying it. Multiple streams may write to the same table.
    """
    languages = normalize_languages(languages)
    stats_table = (
        archive_stats_table(listing.sparkSession, stats)
        if stats and languages
        else None
    )
    open_sink = _BatchFolderSink if parse_table_name(output) is None else open_dataset
    sink = open_sink(listing.sparkSession, output)

    def process_batch(rows: DataFrame, batch: StreamBatch) -> None:
        is_written = sink.has_applied(batch)
        is_counted = stats_table is None or stats_table.has_applied(batch)
        if is_written and is_counted:
            return
        archive = Archive(rows, blobs, extensions).of_languages(languages).narrowed()
        write = (
            _write_noop
            if is_written
            else lambda records, _: sink.append(records, batch)
        )
        report = build_corpus(
            rows.sparkSession, output, archive, languages, gate=gate, write=write
        )
        if not is_counted:
            stats_table.upsert(_archive_counts(archive, report), batch)

    return for_each_batch(listing, checkpoint, process_batch)


def _materialize_locations(
    files: DataFrame, licenses: DataFrame, rules: RepoRules, root: str
) -> DataFrame:
    if KeyedStore.exists(files.sparkSession, root):
        return KeyedStore.open(files.sparkSession, root).read()
    return KeyedStore.create(
        repos.select_canonical_locations(files, licenses, rules), root, "id"
    ).read()


def _lookup_locations(contents: DataFrame, locations: DataFrame) -> DataFrame:
    if can_broadcast(locations):
        return locations
    matched = lookup_by_keys(locations, contents, "id")
    if matched is None:
        return storage.materialize(
            bloom_filter_by_keys(locations, contents, "id"), "places"
        )
    return matched


def stream_repo_ingest(
    contents: DataFrame,
    files: DataFrame,
    licenses: DataFrame,
    output: str,
    checkpoint: str,
    policy: LicensePolicy,
    gate: Gate = DEFAULT_QUALITY_GATE,
    rules: RepoRules = DEFAULT_REPO_RULES,
    stats: str | None = None,
) -> DataStreamWriter:
    """Append records for a stream of repository contents to a dataset folder or `table:<name>`.

    The file listing and licenses are static. They are deduplicated and joined once, on the first
    run, and persisted with the checkpoint as a `KeyedStore` that each micro-batch queries by id.
    """
    locations = _materialize_locations(
        files, licenses, rules, f"{checkpoint}/places-by-id"
    )
    sink = open_dataset(contents.sparkSession, output)
    stats_table = repo_stats_table(contents.sparkSession, stats) if stats else None

    def process_batch(rows: DataFrame, batch: StreamBatch) -> None:
        is_written = sink.has_applied(batch)
        is_counted = stats_table is None or stats_table.has_applied(batch)
        if is_written and is_counted:
            return
        encoded = repos.join_location_contents(
            _lookup_locations(rows, locations), rows, rules
        )
        observation = Observation()
        assessed = repos.assess_contents(encoded, gate, rules).observe(
            observation, *candidate_counts()
        )
        accepted = assessed.where(col("outcome") == KEPT)
        records = explode_copies(
            repos.normalize_repo_rows(accepted, policy, "copies", rules=rules)
        )
        if is_written:
            _write_noop(records, output)
        else:
            sink.append(records, batch)
        if not is_counted:
            observed_counts = pa.Table.from_pylist([observation.get])
            stats_table.upsert(
                rows.sparkSession.createDataFrame(observed_counts), batch
            )

    return for_each_batch(contents, checkpoint, process_batch)
