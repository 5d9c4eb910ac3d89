"""Tests for report edge cases that randomly generated tables rarely cover."""

import gzip

from ironquarry.reports.archive import reconcile_blob_store
from ironquarry.reports.repos import missed_suffix_yield
from tests.support import assert_same_rows, make_df


def test_missed_suffix_yield_excludes_files_with_null_id(spark):
    files = make_df(
        spark, [(None, "r", "a.asm"), ("unstored", "r", "a.JCL")], "repo_files"
    )
    report = missed_suffix_yield(files, make_df(spark, [], "repo_contents"))
    assert_same_rows(
        report, [{"extension": "jcl", "files": 1, "usable": 0, "tokens": 0}]
    )


def test_reconciliation_flags_length_mismatch_in_any_metadata_row(spark):
    lengths = {"short": [3, 2], "long": [3, 4], "sound": [3, None], "unknown": [None]}
    listing = [
        {"blob_id": key, "length_bytes": n} for key in lengths for n in lengths[key]
    ]
    blobs = make_df(
        spark, [(key, gzip.compress(b"abc")) for key in lengths], "archive_blobs"
    )
    findings = reconcile_blob_store(make_df(spark, listing, "archive_meta"), blobs)
    mismatch = {"finding": "wrong_length", "meta_rows": 2}
    assert_same_rows(
        findings, [mismatch | {"blob_id": "short"}, mismatch | {"blob_id": "long"}]
    )
