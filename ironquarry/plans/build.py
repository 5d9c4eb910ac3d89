"""Corpus build jobs: ingest the sources, write the records, and report kept and skipped counts."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import col, concat_ws, count_if

from ironquarry.functions.languages import Languages, normalize_languages
from ironquarry.functions.licenses import LicensePolicy
from ironquarry.operators.archive import export_records, assess_archive
from ironquarry.operators.frames import create_empty_df, union_sources
from ironquarry.operators.gate import BUILD_OUTCOMES, KEPT, Gate
from ironquarry.operators.repos import assess_repos
from ironquarry.schemas import RECORD_SCHEMA, REPO_SOURCE
from ironquarry.sources.jsonl import Writer, write_jsonl, write_jsonl_by_language
from ironquarry.sources.storage import replace_output
from ironquarry.sources.tables import Archive, RepoTables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BuildReport:
    """File counts by origin (an archive language or the repository source) and outcome."""

    outcomes: dict[str, dict[str, int]]

    @property
    def records(self) -> dict[str, int]:
        """Number of records written per origin."""
        return {origin: counts[KEPT] for origin, counts in self.outcomes.items()}

    @property
    def total(self) -> int:
        return sum(self.records.values())

    def __str__(self) -> str:
        lines = [
            f"{origin}: "
            + ", ".join(f"{count:,} {outcome}" for outcome, count in counts.items())
            for origin, counts in self.outcomes.items()
        ]
        return "\n".join([*lines, f"total: {self.total:,} records"])


def write_parquet(records: DataFrame, path: str) -> None:
    """Overwrite `path` with Parquet files. Intended for builds that only Spark will read."""
    replace_output(records, path, DataFrameWriter.parquet)


def _write_and_report(
    assessed: DataFrame, origins: list[str], output: str, write: Writer
) -> BuildReport:
    """Write the kept records, observing outcome counts during the write to avoid a second pass."""
    metric_key = concat_ws(":", "outcome", "origin")
    metric_names = [
        f"{outcome}:{origin}" for origin in origins for outcome in BUILD_OUTCOMES
    ]
    observation = Observation()
    observed = assessed.withColumn("cell", metric_key).observe(
        observation,
        *(count_if(col("cell") == name).alias(name) for name in metric_names),
    )
    write(observed.where(col("outcome") == KEPT).select(*RECORD_SCHEMA.names), output)
    counts = observation.get
    return BuildReport(
        {
            origin: {
                outcome: counts[f"{outcome}:{origin}"] for outcome in BUILD_OUTCOMES
            }
            for origin in origins
        }
    )


def build_corpus(
    spark: SparkSession,
    output: str,
    archive: Archive | None,
    languages: Languages = None,
    repos: RepoTables | None = None,
    *,
    gate: Gate,
    policy: LicensePolicy | None = None,
    write: Writer = write_jsonl,
) -> BuildReport:
    """Build the corpus and overwrite `output`, as JSON Lines unless another writer is given.

    The corpus contains the archive files for `languages` (COBOL, REXX and RPGLE by default, none
    for an empty list) and, if `repos` is given, the mainframe files from the repository tables.
    Duplicates within and across sources are kept. A build with no records writes an empty output,
    and a failed build leaves the previous output intact. Repository files require a `policy` to
    classify their licenses.

    Use a `ShardWriter` for evenly sized files in a deterministic order, or `write_published` to
    append the records directly to the dataset named by `output`.
    """
    if repos is not None and policy is None:
        raise ValueError("repository files need a license policy")
    origins = normalize_languages(languages)
    sources = []
    if origins:
        sources.append(assess_archive(archive, origins, gate))
    if repos is not None:
        sources.append(assess_repos(repos, policy, gate))
        origins.append(REPO_SOURCE)

    if sources:
        report = _write_and_report(union_sources(sources), origins, output, write)
    else:
        write(create_empty_df(spark, RECORD_SCHEMA), output)
        report = BuildReport({})
    log.info("Built %s\n%s", output, report)
    return report


def export_language_splits(
    archive: Archive,
    root: str,
    languages: Languages = "REXX",
    *,
    gate: Gate,
    write: Writer | None = None,
) -> dict[str, int]:
    """Write one JSON Lines output per language under `root` and return row counts by language.

    Unlike a build, an export accepts every extension. Outputs for other languages are unchanged.
    """
    languages = normalize_languages(languages)
    records = export_records(archive, languages, gate)
    counts = write_jsonl_by_language(records, root, languages, write)
    log.info("Exported to %s: %s", root, counts)
    return counts
