"""Dry-run builds and exports, and reports on a build from both sources."""

import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ironquarry.functions.languages import (
    ARCHIVE_EXTENSIONS,
    DEFAULT_LANGUAGES,
    REPO_EXTENSIONS,
)
from ironquarry.operators import frames
from ironquarry.operators.archive import ingest_archive
from ironquarry.operators.gate import DEFAULT_QUALITY_GATE, Gate
from ironquarry.operators.repos import ingest_repos
from ironquarry.plans import build
from ironquarry.plans.trials import (
    build_scratch_corpus,
    new_scratch_output_path,
    create_scratch_stores,
)
from ironquarry.reports import corpus
from ironquarry.schemas import EXPORT_RECORD_SCHEMA
from ironquarry.sources import jsonl
from ironquarry.sources.shards import ShardWriter, read_shards
from ironquarry.sources.storage import create_scratch_path
from ironquarry.sources.tables import RepoRules, Tables, read_tokenizer

PRETRAINED_TOKENIZER = "byte_bpe_50k.json"

SHARD_BYTES = 2_000_000

# Broader rules covering the files that the defaults miss or decode incorrectly, as reported by
# `unlisted_extension_yield`, `missed_suffix_yield` and `latin1_misread_audit`.
WIDER_ARCHIVE_EXTENSIONS = ARCHIVE_EXTENSIONS | {
    "COBOL": (*ARCHIVE_EXTENSIONS["COBOL"], "copy", "sqb"),
    "RPGLE": ("rpgle", "sqlrpgle", "rpgleinc"),
}
WIDER_REPO_RULES = RepoRules(
    extensions={
        "JCL": ("jcl", "proc", "cntl"),
        "PL/I": ("pli", "pl1", "plinc", "plc"),
        "HLASM": ("asm", "mac", "mlc", "cpy"),
        "BMS": ("bms", "map"),
    },
    max_bytes=5_000_000,
    charset="utf-8",
)


def union_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Union the records from both sources without writing them."""
    tables = Tables(spark, folder)
    repo_records = ingest_repos(tables.repos(), policy=tables.license_policy())
    return frames.union_sources([ingest_archive(tables.archive()), repo_records])


def build_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Build the full corpus as JSON Lines and read it back."""
    return jsonl.read_output(spark, build_scratch_corpus(Tables(spark, folder)))


def build_corpus_archive_only(spark: SparkSession, folder: str) -> DataFrame:
    """Build an archive-only corpus of COBOL, JCL, PL/I and HLASM and read it back."""
    tables = Tables(spark, folder)
    output_path = new_scratch_output_path(tables)
    languages = ["COBOL", "JCL", "PL/I", "HLASM"]
    build.build_corpus(
        spark, output_path, tables.archive(), languages, gate=DEFAULT_QUALITY_GATE
    )
    return jsonl.read_output(spark, output_path)


def build_corpus_model_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Build the full corpus using `tokenizer_merges` to count tokens and apply the token limit."""
    tables = Tables(spark, folder)
    return jsonl.read_output(
        spark, build_scratch_corpus(tables, Gate(tokenizer=tables.tokenizer()))
    )


def build_corpus_pretrained_tokenizer(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Build the full corpus with a pretrained tokenizer, loaded from TOKENIZER_DIR by default."""
    tokenizer_dir = tokenizer_folder or "file:" + os.path.abspath(
        os.environ["TOKENIZER_DIR"]
    )
    gate = Gate(
        tokenizer=read_tokenizer(spark, f"{tokenizer_dir}/{PRETRAINED_TOKENIZER}")
    )
    return jsonl.read_output(spark, build_scratch_corpus(Tables(spark, folder), gate))


def build_corpus_custom_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Build the full corpus with custom extensions, a higher size limit and UTF-8 repo contents."""
    rules = DEFAULT_QUALITY_GATE, WIDER_ARCHIVE_EXTENSIONS, WIDER_REPO_RULES
    return jsonl.read_output(spark, build_scratch_corpus(Tables(spark, folder), *rules))


def build_corpus_bucketed(spark: SparkSession, folder: str) -> DataFrame:
    """Build the full corpus from blobs and contents bucketed by id, so joins do not shuffle them."""
    return jsonl.read_output(
        spark, build_scratch_corpus(create_scratch_stores(Tables(spark, folder)))
    )


def shard_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Shard the corpus evenly in deterministic order and read it back with each line's position."""
    return read_shards(
        spark,
        build_scratch_corpus(Tables(spark, folder), write=ShardWriter(SHARD_BYTES)),
    )


def export_language_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Write one export per default language, without extension filtering, and read them back."""
    archive = Tables(spark, folder).archive()
    root = create_scratch_path(spark, "exports")
    build.export_language_splits(
        archive, root, DEFAULT_LANGUAGES, gate=DEFAULT_QUALITY_GATE
    )
    return jsonl.read_output(spark, root, EXPORT_RECORD_SCHEMA)


def refresh_language_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Write four exports, then overwrite three using a higher `min_lines`, leaving one empty."""
    archive = Tables(spark, folder).archive()
    root = create_scratch_path(spark, "exports")
    runs = [
        ([*DEFAULT_LANGUAGES, "PL/I"], 10),
        (["REXX", "PL/I"], 20),
        ("RPGLE", 10_001),
    ]
    for languages, min_lines in runs:
        gate = replace(DEFAULT_QUALITY_GATE, min_lines=min_lines)
        build.export_language_splits(archive, root, languages, gate=gate)
    return jsonl.read_output(spark, root, EXPORT_RECORD_SCHEMA)


def write_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    """Write the published records as JSON Lines and read them back."""
    tables = Tables(spark, folder)
    output_path = new_scratch_output_path(tables)
    jsonl.write_jsonl(tables.read("published_corpus"), output_path)
    return jsonl.read_output(spark, output_path)


def write_jsonl_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Write the published records to one output per mainframe language and read them back."""
    root = create_scratch_path(spark, "dumps")
    languages = [*DEFAULT_LANGUAGES, *REPO_EXTENSIONS]
    jsonl.write_jsonl_by_language(
        Tables(spark, folder).read("published_corpus"), root, languages
    )
    return jsonl.read_output(spark, root)


def build_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Report build statistics per archive language, for the repository tables and in total."""
    tables = Tables(spark, folder)
    return corpus.build_stats(tables.archive(), tables.repos())


def top_repos_by_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten repositories by token count for each language in a build."""
    tables = Tables(spark, folder)
    return corpus.top_repos_by_tokens(tables.archive(), tables.repos())


def corpus_repeated_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Find content that would be duplicated in the dataset after a release."""
    tables = Tables(spark, folder)
    published = tables.read("published_corpus")
    return corpus.corpus_repeated_contents(tables.archive(), tables.repos(), published)


def release_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Compare a fresh build with the published dataset, file by file."""
    tables = Tables(spark, folder)
    return corpus.release_diff(
        tables.archive(), tables.repos(), tables.read("published_corpus")
    )
