"""Tests for blob stores and decoding. Corrupt blobs here are synthetic test data."""

import gzip
import hashlib
import random
import tracemalloc

import pytest
from pyspark.errors import PythonException

from ironquarry.functions import batches, blobs
from ironquarry.operators.archive import decode_charset, fetch_blobs, ingest_archive
from ironquarry.sources.blob_store import BlobFolder, BlobTable
from ironquarry.sources.prefetch import Prefetcher
from ironquarry.sources.tables import (
    Archive,
    Tables,
    scan_language_partitions,
    write_language_partitions,
)
from tests.brute_force import BruteForceOracle
from tests.support import (
    assert_same_rows,
    make_df,
    listing,
    rows_of,
    collect_column,
    make_word_quality_gate,
    write_table,
)


def test_charsets_decode_strictly(spark):
    cases = [
        (b"\xc1\x15\x25", "ibm037", "ok", "A\x85\n"),
        (b"\xef\xbb\xbfa\r\n", "utf-8", "ok", "\ufeffa\r\n"),
        (b"\xfe\xff\x00a", "UTF-16", "ok", "a"),
        (b"\x83\x4a", "SHIFT_JIS", "ok", "\u30ab"),
        (b"\xc3\xa9", "latin-1", "ok", "\xc3\xa9"),
        (b"\x80", "Windows-1252", "ok", "\u20ac"),
        (b"", "US-ASCII", "ok", ""),
        (b"\x81", "windows-1252", "malformed", None),
        (b"\xed\xa0\x80", "UTF-8", "malformed", None),
        (b"\xff\xfea", "UTF-16", "malformed", None),
        (b"+2AA-", "UTF-7", "malformed", None),
        (b"", "x-site", "unknown_charset", None),
        (b"", "hex", "unknown_charset", None),
        (b"a", "unicode_escape", "unknown_charset", None),
        (b"a", "utf\x008", "unknown_charset", None),
        (b"a", "utf-8?", "unknown_charset", None),
        (b"a", "", "unknown_charset", None),
        (b"a", None, "unknown_charset", None),
    ]
    meta_rows = [
        {"blob_id": str(n), "src_encoding": case[1]} for n, case in enumerate(cases)
    ]
    blob_rows = [(str(n), gzip.compress(case[0])) for n, case in enumerate(cases)]
    store = BlobTable(make_df(spark, blob_rows, "archive_blobs"))
    expected = [
        row | {"status": case[2], "content": case[3]}
        for row, case in zip(meta_rows, cases)
    ]
    assert_same_rows(
        decode_charset(Archive(make_df(spark, meta_rows, "archive_meta"), store)),
        expected,
    )


def test_blob_folder_matches_blob_table(spark, odd_folder, tmp_path, as_if_large):
    oracle = BruteForceOracle(odd_folder)
    for blob in oracle.table("archive_blobs"):
        (tmp_path / blob["blob_id"]).write_bytes(blob["data"])
    store = BlobFolder(str(tmp_path), Prefetcher(threads=2, max_bytes=500))
    archive = Archive(Tables(spark, odd_folder).read("archive_meta"), store)
    assert_same_rows(fetch_blobs(archive), oracle.fetch_blobs())
    assert_same_rows(ingest_archive(archive), oracle.ingest_archive())


def test_blob_folder_prevents_path_traversal(spark, tmp_path):
    (tmp_path / "store").mkdir()
    (tmp_path / "outside").write_bytes(gzip.compress(b"a"))
    store = BlobFolder(f"file://{tmp_path}/store")
    archive = Archive(listing(spark, "../outside", "..", ""), store)
    assert collect_column(fetch_blobs(archive), "status") == ["missing"] * 3


def test_unreachable_store_fails_the_job(spark, tmp_path):
    archive = Archive(listing(spark, "a"), BlobFolder(str(tmp_path / "unmounted")))
    with pytest.raises(PythonException, match="unmounted"):
        fetch_blobs(archive).collect()


def test_unreadable_object_fails_the_job(spark, tmp_path):
    (tmp_path / "a").mkdir()
    with pytest.raises(PythonException, match="directory"):
        fetch_blobs(Archive(listing(spark, "a"), BlobFolder(str(tmp_path)))).collect()


def test_small_chunk_size_does_not_affect_results(
    spark, odd_folder, monkeypatch, settings
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    for module in (batches, blobs):
        monkeypatch.setattr(module, "CHUNK_BYTES", 700)
    records_df = ingest_archive(Tables(spark, odd_folder).archive())
    assert_same_rows(records_df, BruteForceOracle(odd_folder).ingest_archive())


def test_large_blob_stats_are_exact_with_bounded_memory():
    line = b"A" * (2**20 - 3) + b" B\n"
    num_lines = 200
    compressed = gzip.compress(line * 20) * 10
    digest = hashlib.sha256()
    for _ in range(num_lines):
        digest.update(line)
    tracemalloc.start()
    summary = blobs.summarize_blob(compressed)
    decoded = blobs.decode_blob(
        compressed, "UTF-8", lambda _: False, with_words=True, with_sha256=True
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert summary == ("ok", num_lines << 20, digest.hexdigest())
    assert decoded == ("ok", None, num_lines, 2 * num_lines, digest.hexdigest(), None)
    assert peak < 20 << 20


@pytest.mark.parametrize("charset", ["UTF-8", "UTF-16", "UTF-16-LE", "UTF-7"])
def test_decodes_characters_words_and_newlines_across_chunk_boundaries(
    charset, monkeypatch
):
    monkeypatch.setattr(blobs, "CHUNK_BYTES", 3)
    monkeypatch.setattr(blobs, "_PACKED_BYTES_AT_ONCE", 5)
    rng = random.Random(0)
    declared_charset = charset.removesuffix("-LE")
    for length in range(200):
        text = "".join(rng.choices("ab \r\n\x85\u3000\U0001f600", k=length % 20))
        raw = text.encode(charset)
        compressed = gzip.compress(raw[:5]) + gzip.compress(raw[5:])
        decoded = blobs.decode_blob(
            compressed, declared_charset, lambda _: True, with_words=True
        )
        assert decoded.text == text
        assert (decoded.lines, decoded.tokens) == (
            len(text.splitlines()),
            len(text.split()),
        )


def test_empty_file_is_rejected_when_min_lines_is_zero(spark):
    blob_rows = [("empty", gzip.compress(b"")), ("short", gzip.compress(b"a"))]
    store = BlobTable(make_df(spark, blob_rows, "archive_blobs"))
    archive = Archive(listing(spark, "empty", "short"), store)
    records_df = ingest_archive(archive, gate=make_word_quality_gate(min_lines=0))
    assert collect_column(records_df, "content") == ["a"]


def test_scan_reads_only_requested_language_partitions(spark, tmp_path):
    languages = ["PL/I", "C#", "007", "a=b [%41]", "Cobol"]
    root = str(tmp_path / "listing")
    rows = [
        {"blob_id": "a", "language": language} for language in [*languages, "COBOL"]
    ]
    write_language_partitions(make_df(spark, rows, "archive_meta"), root)
    write_table(f"{root}/REXX/train-0.parquet", "archive_meta", [{"language": "Rexx"}])

    scanned_df = scan_language_partitions(spark, root, [*languages, "REXX", "absent"])
    assert sorted(collect_column(scanned_df, "folder")) == sorted([*languages, "REXX"])
    assert sorted(collect_column(scanned_df, "language")) == sorted(
        [*languages, "Rexx"]
    )
    assert len(scanned_df.inputFiles()) == len(languages) + 1
    assert collect_column(scan_language_partitions(spark, root, "007"), "language") == [
        "007"
    ]
    assert rows_of(scan_language_partitions(spark, root, "absent")) == []
    with pytest.raises(FileNotFoundError):
        scan_language_partitions(spark, root + "-mistyped", "COBOL")
