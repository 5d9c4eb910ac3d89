"""Prefetch objects from high-latency storage, preserving order and limiting in-flight bytes."""

import random
import time
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Executor, ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

from pyarrow.fs import FileSystem, FileType

Result = TypeVar("Result")


@dataclass(frozen=True)
class Prefetcher:
    """Reads objects using `threads` concurrent requests, with at most `max_bytes` in flight.

    Each object's size is fetched before it is read, so the limit holds however much sizes vary. An
    object larger than the limit is read alone. Requests are tried up to `attempts` times, with
    exponential backoff starting at about `pause_seconds`, so a transient error retries one object
    instead of the whole task.
    """

    threads: int = 16
    max_bytes: int = 32 << 20
    attempts: int = 4
    pause_seconds: float = 0.2

    def __post_init__(self):
        if min(self.threads, self.max_bytes, self.attempts) < 1:
            raise ValueError("threads, max_bytes and attempts must be positive")

    def retry(self, request: Callable[[str], Result], path: str) -> Result:
        """Call `request(path)`, retrying on OSError. An error on the last attempt propagates."""
        for attempt in range(self.attempts - 1):
            try:
                return request(path)
            except OSError:
                # Add jitter so that the tasks of a throttled job do not all retry at once.
                time.sleep(self.pause_seconds * 2**attempt * random.uniform(0.5, 1.5))
        return request(path)

    def read(
        self, fs: FileSystem, paths: Iterable[str | None]
    ) -> Iterator[bytes | None]:
        """Yield each object's bytes in input order, or None for a None path or missing object."""

        def read_object(path: str) -> bytes | None:
            try:
                with fs.open_input_stream(path, compression=None) as stream:
                    return stream.readall()
            except FileNotFoundError:
                return None

        def fetch(path: str | None) -> bytes | None:
            return self.retry(read_object, path) if path else None

        pool = ThreadPoolExecutor(self.threads)
        queue = deque()
        queued_bytes = 0
        try:
            for path, size in self._sized(pool, fs, paths):
                while queue and (
                    queued_bytes + size > self.max_bytes or len(queue) >= self._ahead
                ):
                    queued_bytes -= queue[0][0]
                    yield queue.popleft()[1].result()
                queue.append((size, pool.submit(fetch, path)))
                queued_bytes += size
            while queue:
                yield queue.popleft()[1].result()
        finally:
            pool.shutdown(cancel_futures=True)

    @property
    def _ahead(self) -> int:
        return 8 * self.threads

    def _sized(
        self, pool: Executor, fs: FileSystem, paths: Iterable[str | None]
    ) -> Iterator[tuple[str | None, int]]:
        def get_path_and_size(path: str | None) -> tuple[str | None, int]:
            file_info = self.retry(fs.get_file_info, path) if path else None
            is_missing = file_info is None or file_info.type == FileType.NotFound
            return (None, 0) if is_missing else (path, file_info.size or 0)

        futures = deque()
        for path in paths:
            futures.append(pool.submit(get_path_and_size, path))
            if len(futures) >= self._ahead:
                yield futures.popleft().result()
        yield from (future.result() for future in futures)
