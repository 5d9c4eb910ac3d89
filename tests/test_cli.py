import pytest

from ironquarry.cli import main
from ironquarry.sources.dataset import read_published
from ironquarry.sources.jsonl import read_output
from ironquarry.sources.shards import read_shards
from tests.brute_force import BruteForceOracle, assign_shards
from tests.odd_tables import make_edge_case_tables
from tests.support import assert_same_rows, collect_column, write_table


def test_release_workflow_end_to_end(spark, odd_folder, tmp_path, capsys):
    corpus_path = str(tmp_path / "corpus.jsonl")
    dataset_path = str(tmp_path / "dataset")
    records = BruteForceOracle(odd_folder).build_corpus()
    assert main(["build", odd_folder, corpus_path, "--include-repos", "--words"]) == 0
    assert f"total: {len(records)} records" in capsys.readouterr().out

    assert main(["check", corpus_path]) == 0
    assert main(["publish", dataset_path, corpus_path, corpus_path]) == 0
    assert_same_rows(read_published(spark, dataset_path), records * 2)
    assert main(["publish", dataset_path, corpus_path, "--new-only"]) == 0
    assert capsys.readouterr().out.endswith("\n0 rows added\n")
    assert main(["compact", dataset_path]) == 0
    assert read_published(spark, dataset_path).count() == len(set(map(repr, records)))
    (tmp_path / "licenses.txt").write_text("gpl-3.0")
    assert main(["relabel", dataset_path, str(tmp_path / "licenses.txt")]) == 0
    zlib_df = read_published(spark, dataset_path).where(
        "source = 'bigquery' AND licenses = array('zlib')"
    )
    assert set(collect_column(zlib_df, "license_type")) == {"no_license"}
    assert main(["recount", dataset_path, "--min-lines", "20000", "--words"]) == 0
    assert read_published(spark, dataset_path).isEmpty()


def test_build_with_custom_rules(spark, odd_folder, tmp_path, capsys):
    command = ["build", odd_folder, str(tmp_path / "corpus.jsonl"), "--include-repos"]
    assert main(command) == 1
    assert "how to count tokens" in capsys.readouterr().err

    rules = """--words --max-bytes 5000000 --charset UTF-8
        --extensions COBOL=cbl,cob,cobol,cpy,ccp,wks,pco,copy,sqb
        --extensions RPGLE=rpgle,sqlrpgle,rpgleinc
        --repo-suffixes JCL=jcl,proc,cntl --repo-suffixes PL/I=pli,pl1,plinc,plc
        --repo-suffixes HLASM=asm,mac,mlc,cpy --repo-suffixes BMS=bms,map"""
    assert main([*command, *rules.split()]) == 0
    expected = BruteForceOracle(odd_folder).build_corpus_custom_rules()
    assert_same_rows(read_output(spark, command[2]), expected)


def test_shards_from_bucketed_stores_are_published_to_a_table(
    spark, odd_folder, tmp_path, capsys
):
    corpus_path = str(tmp_path / "corpus.jsonl")
    store_args = []
    for name in ("archive_blobs", "repo_contents"):
        assert (
            main(["bucket", odd_folder, name, str(tmp_path / name), "--buckets", "3"])
            == 0
        )
        store_args += capsys.readouterr().out.split()[-2:]
    build_args = [
        "build",
        odd_folder,
        corpus_path,
        "--include-repos",
        "--words",
        *store_args,
    ]
    assert main([*build_args, "--shard-bytes", "9000", "--resumable"]) == 1
    assert main([*build_args, "--shard-bytes", "9000", "--compression", "gzip"]) == 0
    records = BruteForceOracle(odd_folder).build_corpus()
    assert_same_rows(read_shards(spark, corpus_path), assign_shards(records, 9_000))
    assert main(["publish", "table:from_shards", corpus_path]) == 0
    assert_same_rows(spark.table("from_shards"), records)


def test_invalid_input_reports_rejection_reason(spark, tmp_path, capsys):
    # The second line is intentionally invalid.
    (tmp_path / "rows.jsonl").write_text('{}\n{"content": 5}\n')
    assert main(["check", str(tmp_path / "rows.jsonl")]) == 1
    assert "|2      |wrong_type|" in capsys.readouterr().out
    assert (
        main(["publish", str(tmp_path / "dataset"), str(tmp_path / "absent.jsonl")])
        == 1
    )
    assert "absent.jsonl" in capsys.readouterr().err


@pytest.mark.parametrize(
    "job, table",
    [
        ("archive-ingest", "archive_meta"),
        ("daily-counts", "archive_meta"),
        ("repo-ingest", "repo_contents"),
        ("dedup-winners", "repo_files"),
        ("publish-lines", "upload_lines"),
    ],
)
def test_streaming_job_processes_available_data_and_stops(
    spark, odd_folder, tmp_path, job, table
):
    landing_dir, output_dir, state_dir = (
        tmp_path / name for name in ("landing", "output", "state")
    )
    write_table(landing_dir / "0.parquet", table, make_edge_case_tables()[table])
    path_args = map(str, (landing_dir, output_dir, state_dir))
    assert main(["stream", job, *path_args, "--tables", odd_folder, "--words"]) == 0
    assert any(part.stat().st_size for part in output_dir.rglob("part-*"))


def test_query_writes_result_to_parquet(spark, odd_folder, tmp_path):
    output_path = str(tmp_path / "rejects")
    assert main(["query", "archive_rejects", odd_folder, "--output", output_path]) == 0
    assert_same_rows(
        spark.read.parquet(output_path), BruteForceOracle(odd_folder).archive_rejects()
    )
