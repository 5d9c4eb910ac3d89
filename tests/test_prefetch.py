"""Tests for prefetching objects within a memory budget and retrying transient errors."""

import gzip
import io
import threading
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import pytest
from pyarrow.fs import FileInfo, FileType, LocalFileSystem

from ironquarry.operators.archive import fetch_blobs
from ironquarry.sources.blob_store import BlobFolder
from ironquarry.sources.prefetch import Prefetcher
from ironquarry.sources.tables import Archive
from tests.support import listing, collect_column


class ZeroFilledStore:
    """Fake object store in which the object named n contains n zero bytes."""

    def __init__(self, before_reading=lambda: None):
        self.before_reading = before_reading

    def get_file_info(self, path):
        return FileInfo(path, FileType.File, size=int(path))

    def open_input_stream(self, path, compression):
        self.before_reading()
        stream = io.RawIOBase()
        stream.readall = lambda: bytes(int(path))
        return stream


def test_peak_memory_is_bounded_for_large_objects():
    sizes = [5, 4 << 20, 0, 3 << 20] * 60 + [20 << 20, 1]
    tracemalloc.start()
    read_sizes = list(
        map(len, Prefetcher(max_bytes=8 << 20).read(ZeroFilledStore(), map(str, sizes)))
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert read_sizes == sizes and peak_bytes < 25 << 20


def test_small_objects_are_read_concurrently():
    barrier = threading.Barrier(8, timeout=20)
    payloads = Prefetcher(threads=8).read(ZeroFilledStore(barrier.wait), ["1"] * 32)
    assert list(payloads) == [b"\0"] * 32


def test_persistent_error_is_raised_after_retries_are_exhausted():
    attempts = []

    def deny_access():
        attempts.append(1)
        raise PermissionError("denied")

    with pytest.raises(PermissionError):
        list(
            Prefetcher(attempts=3, pause_seconds=0).read(
                ZeroFilledStore(deny_access), [None, "1"]
            )
        )
    assert len(attempts) == 3


def test_transient_errors_do_not_fail_task(spark, tmp_path):
    def make_flaky_method(method_name):
        call_counts = Counter()

        def wrapper(path, **options):
            call_counts[path] += 1
            if call_counts[path] <= 2:
                raise ConnectionResetError(path)
            return getattr(LocalFileSystem(), method_name)(path, **options)

        return wrapper

    flaky_fs = SimpleNamespace(
        **{n: make_flaky_method(n) for n in ("get_file_info", "open_input_stream")}
    )
    for name in "ab":
        (tmp_path / name).write_bytes(gzip.compress(b"text"))
    store = BlobFolder(str(tmp_path), Prefetcher(pause_seconds=0), flaky_fs)
    fetched_df = fetch_blobs(Archive(listing(spark, *"abc"), store))
    assert collect_column(fetched_df.orderBy("blob_id"), "status") == [
        "ok",
        "ok",
        "missing",
    ]
