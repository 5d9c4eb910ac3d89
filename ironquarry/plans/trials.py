"""Helpers for dry-running jobs in scratch space without modifying production data."""

import uuid

from ironquarry.functions.languages import ARCHIVE_EXTENSIONS, Extensions
from ironquarry.operators.gate import DEFAULT_QUALITY_GATE, Gate
from ironquarry.plans.build import build_corpus
from ironquarry.sources.dataset import write_published
from ironquarry.sources.jsonl import SUFFIX, Writer, write_jsonl
from ironquarry.sources.storage import qualify_path, create_scratch_path
from ironquarry.sources.table_files import to_sql_literal
from ironquarry.sources.tables import (
    DEFAULT_REPO_RULES,
    PAYLOAD_KEYS,
    RepoRules,
    Tables,
)


def new_scratch_output_path(tables: Tables) -> str:
    """Return a scratch path for a new JSON Lines output."""
    return create_scratch_path(tables.spark, "build") + "/corpus" + SUFFIX


def build_scratch_corpus(
    tables: Tables,
    gate: Gate = DEFAULT_QUALITY_GATE,
    archive_extensions: Extensions = ARCHIVE_EXTENSIONS,
    repo_rules: RepoRules = DEFAULT_REPO_RULES,
    write: Writer = write_jsonl,
) -> str:
    """Build the corpus from both sources and return the output path."""
    output_path = new_scratch_output_path(tables)
    policy = tables.license_policy()
    archive = tables.archive(archive_extensions)
    repos = tables.repos(repo_rules)
    build_corpus(
        tables.spark,
        output_path,
        archive,
        repos=repos,
        gate=gate,
        policy=policy,
        write=write,
    )
    return output_path


def create_scratch_dataset(tables: Tables) -> str:
    """Copy `published_corpus` to a new dataset and return its path."""
    root = create_scratch_path(tables.spark, "dataset")
    write_published(tables.read("published_corpus"), root)
    return root


def create_scratch_stores(tables: Tables, *table_names: str) -> Tables:
    """Return `tables` with the named tables (default: blobs and contents) copied to keyed stores."""
    for name in table_names or PAYLOAD_KEYS:
        tables = tables.store_by_key(name, create_scratch_path(tables.spark, name))
    return tables


def create_scratch_namespace(tables: Tables) -> str:
    """Create a catalog namespace located in scratch space and return its name."""
    spark = tables.spark
    name = f"trial_{uuid.uuid4().hex}"
    location = qualify_path(spark, create_scratch_path(spark, "namespace"))
    spark.sql(f"CREATE NAMESPACE {name} LOCATION {to_sql_literal(location)}")
    return name
