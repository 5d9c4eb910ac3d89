import json
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from ironquarry.plans import build, resume
from ironquarry.plans.publish import publish_files
from ironquarry.plans.resume import ResumableBuild
from ironquarry.schemas import EXPORT_RECORD_SCHEMA, RECORD_SCHEMA
from ironquarry.sources.blob_store import BlobFolder
from ironquarry.sources.jsonl import language_output_path, read_output
from ironquarry.sources.tables import Tables
from tests.brute_force import BruteForceOracle
from tests.support import (
    POLICY,
    assert_same_rows,
    rows_of,
    collect_column,
    make_word_quality_gate,
)

build_corpus = partial(build.build_corpus, gate=make_word_quality_gate(), policy=POLICY)
build_units = partial(resume.build_units, gate=make_word_quality_gate(), policy=POLICY)
export_language_splits = partial(
    build.export_language_splits, gate=make_word_quality_gate()
)


@pytest.fixture(scope="module")
def tables(spark, odd_folder):
    return Tables(spark, odd_folder)


@pytest.fixture(scope="module")
def expected(odd_folder):
    return BruteForceOracle(odd_folder)


def read_json_lines(output_dir):
    """Parse the JSONL part files in an output directory without using Spark."""
    parts = Path(output_dir).rglob("part-*")
    return [
        json.loads(line) for part in parts for line in part.read_bytes().splitlines()
    ]


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


def test_build_overwrites_output_and_reports_counts(spark, tables, expected, tmp_path):
    output_path = str(tmp_path / "corpus.jsonl")
    build_corpus(spark, output_path, tables.archive(), ["JCL"])
    report = build_corpus(spark, output_path, tables.archive(), repos=tables.repos())

    records = read_json_lines(output_path)
    assert all(list(record) == RECORD_SCHEMA.names for record in records)
    assert_same_rows(records, expected.build_corpus())
    expected_counts = {row["origin"]: row["records"] for row in expected.build_stats()}
    assert report.records | {"total": report.total} == expected_counts
    cobol_files = expected.listed(["COBOL"])
    assert sum(report.outcomes["COBOL"].values()) == len(cobol_files)
    num_skipped = sum(not file["allowed"] for file in cobol_files)
    assert report.outcomes["COBOL"]["skipped_extension"] == num_skipped


def test_build_excludes_repos_by_default(spark, tables, expected, tmp_path):
    build_corpus(spark, str(tmp_path / "out"), tables.archive())
    assert_same_rows(read_json_lines(tmp_path), expected.ingest_archive())


@pytest.mark.parametrize("languages", [[], ["HLASM"], ["Visual Basic .NET", "a:b`"]])
def test_build_without_records_writes_empty_output(spark, tables, tmp_path, languages):
    output_path = str(tmp_path / "corpus.jsonl")
    build_corpus(spark, output_path, tables.archive(), ["JCL"])
    report = build_corpus(spark, output_path, tables.archive(), languages)
    assert report.records == dict.fromkeys(languages, 0)
    assert rows_of(read_output(spark, output_path)) == []


def test_failed_build_preserves_previous_output(spark, tables, expected, tmp_path):
    output_path = str(tmp_path / "corpus.jsonl")
    build_corpus(spark, output_path, tables.archive())
    unreachable_archive = replace(
        tables.archive(), blobs=BlobFolder(str(tmp_path / "unmounted"))
    )
    with pytest.raises(PySparkException, match="unmounted"):
        build_corpus(spark, output_path, unreachable_archive)
    assert_same_rows(read_output(spark, output_path), expected.ingest_archive())
    assert [path.name for path in tmp_path.iterdir()] == ["corpus.jsonl"]

    build_corpus(spark, output_path, tables.archive(), [])
    [backup_path] = tmp_path.glob(".replaced-corpus.jsonl-*")
    assert_same_rows(read_json_lines(backup_path), expected.ingest_archive())


def test_repo_files_require_license_policy(spark, tables, tmp_path):
    with pytest.raises(ValueError, match="license policy"):
        build_corpus(spark, str(tmp_path), None, [], tables.repos(), policy=None)


def test_build_does_not_overwrite_unrelated_files(spark, tables, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        build_corpus(spark, str(tmp_path), tables.archive())
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_export_overwrites_only_requested_languages(spark, tables, expected, tmp_path):
    root, archive = str(tmp_path), tables.archive()
    rexx_records = expected.export_language_splits(["REXX"])
    assert export_language_splits(archive, root) == {"REXX": len(rexx_records)}
    rexx_mtimes = get_file_mtimes(language_output_path(root, "REXX"))

    export_language_splits(archive, root, "PL/I")
    records = read_json_lines(language_output_path(root, "PL/I"))
    assert all(list(record) == EXPORT_RECORD_SCHEMA.names for record in records)
    assert_same_rows(records, expected.export_language_splits(["PL/I"]))

    reject_all_gate = make_word_quality_gate(min_lines=10_001)
    assert export_language_splits(archive, root, "PL/I", gate=reject_all_gate) == {
        "PL/I": 0
    }
    assert (
        rows_of(
            read_output(spark, language_output_path(root, "PL/I"), EXPORT_RECORD_SCHEMA)
        )
        == []
    )
    assert get_file_mtimes(language_output_path(root, "REXX")) == rexx_mtimes
    assert_same_rows(read_json_lines(root), rexx_records)


def test_interrupted_build_resumes_on_next_run(spark, tables, expected, tmp_path):
    units = build_units(spark, tables.archive(), repos=tables.repos())
    cobol, rexx, rpgle, repos = units

    def crash_before_commit(path):
        rpgle.write(path)
        raise KeyboardInterrupt

    build = ResumableBuild(spark, str(tmp_path / "build.jsonl"))
    assert rows_of(build.read()) == []
    with pytest.raises(KeyboardInterrupt):
        build.run([cobol, rexx, replace(rpgle, write=crash_before_commit), repos])
    assert set(collect_column(build.read(), "language")) == {"COBOL", "REXX"}
    with pytest.raises(ValueError, match="not finished"):
        publish_files(spark, str(tmp_path / "dataset"), build.root)

    assert build.run(units) == [rpgle.name, repos.name]
    run_by_language = {"COBOL": 1, "REXX": 1}
    records = [
        row | {"run_no": run_by_language.get(row["language"], 2)}
        for row in expected.build_corpus()
    ]
    assert_same_rows(build.read(), records)

    mtimes_before = get_file_mtimes(build.root)
    assert build.run(units) == []
    assert get_file_mtimes(build.root) == mtimes_before
    assert publish_files(spark, str(tmp_path / "dataset"), build.root) == len(records)


def test_resume_rejects_changed_settings(spark, tables, expected, tmp_path):
    build = ResumableBuild(spark, str(tmp_path))
    build.run(build_units(spark, tables.archive(), "PL/I"))
    stricter_gate = make_word_quality_gate(min_lines=20)
    with pytest.raises(ValueError, match="other settings"):
        build.run(
            build_units(spark, tables.archive(), ["JCL", "PL/I"], gate=stricter_gate)
        )
    with pytest.raises(ValueError, match="other settings"):
        build.run(build_units(spark, tables.archive({"PL/I": ["pli"]}), "PL/I"))
    assert_same_rows(build.read().drop("run_no"), expected.ingest_archive(["PL/I"]))
