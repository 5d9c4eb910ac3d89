"""Exactly-once streaming appends to non-transactional catalog tables.

Without transactions, a crash between an insert and the stream's checkpoint would duplicate a batch.
Instead, each batch is staged in a hidden directory, committed with a numbered marker file, and then
moved into the table. On replay, a batch without a marker is written again; a batch with one has its
remaining files moved. Readers may briefly see a partial batch, but never uncommitted rows.

Commit markers are stored in the table directory, so they outlive an in-memory catalog.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from ironquarry.sources import storage
from ironquarry.sources.table_files import TableFiles

_LEDGER_DIR = "_streams"

# Formats whose tables consist only of data files, with no transaction log.
_PLAIN_FORMATS = ("parquet", "orc", "json")


class StreamBatch(NamedTuple):
    """Identifies a micro-batch so that replaying it after a restart is idempotent."""

    stream: str
    number: int


def _batch_marker_path(location: str, batch: StreamBatch) -> str:
    return f"{location}/{_LEDGER_DIR}/{batch.stream}/{batch.number:010}"


class BatchLedger:
    """Tracks the batches committed to a table. Multiple streams may write to the same table."""

    def __init__(self, table: TableFiles):
        if table.format not in _PLAIN_FORMATS:
            raise ValueError(
                f"{table.name} is not a table of Parquet, ORC or JSON files"
            )
        self.table = table
        self._spark = table.spark
        self._root = f"{table.location}/{_LEDGER_DIR}"

    def _is_noted(self, batch: StreamBatch) -> bool:
        return storage.exists(
            self._spark, _batch_marker_path(self.table.location, batch)
        )

    def _last_batch(self, stream: str) -> StreamBatch | None:
        batch_ids = filter(
            str.isdigit, storage.list_names(self._spark, f"{self._root}/{stream}")
        )
        return max(
            (StreamBatch(stream, int(batch_id)) for batch_id in batch_ids), default=None
        )

    def settle(self, batch: StreamBatch) -> bool:
        """Return whether the batch was committed and, if so, finish moving it into the table."""
        if self._is_noted(batch._replace(number=batch.number + 1)) or self._was_carried(
            batch
        ):
            raise RuntimeError(
                f"the checkpoint of stream {batch.stream} is older than the table"
            )
        if not self._is_noted(batch):
            return False
        staging_name = storage.read_text(
            self._spark, _batch_marker_path(self.table.location, batch)
        )
        self.table.take_in(f"{self._root}/{batch.stream}/{staging_name}")
        return True

    def _was_carried(self, batch: StreamBatch) -> bool:
        """Return whether a later batch was committed before the table moved to this location."""
        first_batch_path = f"{self._root}/{batch.stream}/first"
        has_first_batch = storage.exists(self._spark, first_batch_path)
        return has_first_batch and batch.number < int(
            storage.read_text(self._spark, first_batch_path)
        )

    def append(self, df: DataFrame, batch: StreamBatch) -> None:
        """Append a batch for which `settle` returned False. Columns must be in table order."""
        staging_dir = storage.TempFolder(
            self._spark, f"{self._root}/{batch.stream}", "staged"
        )
        try:
            self.table.stage(df, staging_dir.path)
        except Exception:
            staging_dir.remove()
            raise
        storage.create_text(
            self._spark,
            _batch_marker_path(self.table.location, batch),
            staging_dir.name,
        )
        self.table.take_in(staging_dir.path)
        staging_dir.remove()

    def carry_to(self, location: str) -> None:
        """Complete each stream's last batch and write its marker at the table's new location."""
        streams = storage.list_names(self._spark, self._root)
        for batch in filter(None, map(self._last_batch, streams)):
            self.settle(batch)
            storage.create_text(
                self._spark, _batch_marker_path(location, batch), "nothing-staged"
            )
            first_batch_path = f"{location}/{_LEDGER_DIR}/{batch.stream}/first"
            storage.create_text(self._spark, first_batch_path, str(batch.number))
