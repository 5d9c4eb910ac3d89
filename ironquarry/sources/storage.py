"""Utilities for small files and scratch space on any file system Spark is configured to use."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def escape_partition_value(value: str) -> str:
    """Escape a value the way Spark does in partition folder names."""
    return re.sub(
        r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", value
    )


def partition_folder(root: str, column: str, value: str) -> str:
    """Return the path of the `column=value` partition under `root`."""
    return f"{root}/{column}={escape_partition_value(value)}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists. Raise if the file system is unreachable."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. Raise if the destination already exists."""
    (fs, src), (_, dst) = _get_fs_and_path(spark, path), _get_fs_and_path(
        spark, new_path
    )
    if fs.exists(dst) or not fs.rename(src, dst):
        raise FileExistsError(f"cannot rename {path} to {new_path}")


def has_incomplete_write(spark: SparkSession, path: str) -> bool:
    """Return whether the path or any of its subfolders is an incomplete Spark output.

    A running or killed job leaves a `_temporary` folder, and a failed job leaves an empty folder.
    """
    if not is_folder(spark, path) or exists(spark, f"{path}/_SUCCESS"):
        return False
    names = list_names(spark, path)
    children = (
        f"{path}/{name}" for name in names if not name.startswith(("_", ".", "part-"))
    )
    return (
        not names
        or "_temporary" in names
        or any(has_incomplete_write(spark, child) for child in children)
    )


def read_text(spark: SparkSession, path: str, max_bytes: int = 256 << 20) -> str:
    """Read a small UTF-8 file in full, such as a manifest or a tokenizer."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    if fs.getFileStatus(hadoop_path).getLen() > max_bytes:
        raise ValueError(f"{path} is larger than {max_bytes:,} bytes")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(
        spark, f"{hadoop_path.getParent().toString()}/.draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        fs.delete(temp_path, False)
        raise FileExistsError(path)


def claim_folder(
    spark: SparkSession, folder: str, marker_name: str, owner: str
) -> bool:
    """Return whether `owner` owns the folder, first claiming it if it is missing or empty."""
    marker_path = f"{folder}/{marker_name}"
    if all(name.startswith(".") for name in list_names(spark, folder)):
        create_text(spark, marker_path, owner)
    return exists(spark, marker_path) and read_text(spark, marker_path) == owner


def require_replaceable(spark: SparkSession, output: str) -> None:
    """Raise unless the output is missing or written by Spark, to guard against mistyped paths."""
    names = [] if exists(spark, f"{output}/_SUCCESS") else list_names(spark, output)
    if not all(name.startswith(("part-", "_temporary")) for name in names):
        raise FileExistsError(f"{output} holds something other than an earlier output")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_parent_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).getParent().toString()


def promote_staged_output(
    spark: SparkSession, draft: str, output: str, attic: str
) -> None:
    """Move the completed staging folder `draft` to `output`.

    Any existing output is backed up under `attic` as `.replaced-<name>-<id>`, for a retention
    policy to expire. The backup is restored if the move fails.
    """
    fs, hadoop_path = _get_fs_and_path(spark, output)
    if not fs.exists(hadoop_path):
        return rename(spark, draft, output)
    backup_path = f"{attic}/.replaced-{hadoop_path.getName()}-{uuid.uuid4().hex}"
    rename(spark, output, backup_path)
    try:
        rename(spark, draft, output)
    except Exception:
        rename(spark, backup_path, output)
        raise


class TempFolder:
    """A uniquely named folder that this run creates and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._files, self._location = _get_fs_and_path(spark, self.path)
        self._files.mkdirs(self._location)

    def remove(self) -> None:
        self._files.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._location)


def replace_output(
    rows: DataFrame, path: str, save: Callable[[DataFrameWriter, str], None]
) -> None:
    """Write rows with `save`. If an output exists, stage them and replace it only on success."""
    spark = rows.sparkSession
    writer = rows.write.mode("append")
    if not list_names(spark, path):
        return save(writer, path)
    require_replaceable(spark, path)
    staging = TempFolder(spark, get_parent_path(spark, path), ".draft")
    try:
        save(writer, staging.path)
        promote_staged_output(
            spark, staging.path, path, attic=get_parent_path(spark, path)
        )
    finally:
        staging.remove()


@cache
def _create_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="ironquarry-")


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _create_local_temp_folder()


_scoped_scratch: ContextVar[TempFolder | None] = ContextVar(
    "passing_scratch", default=None
)


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch folders that this thread created inside the block.

    A streaming query runs indefinitely, so each micro-batch must clean up its own scratch space.
    """
    folder = TempFolder(spark, _shared_folder(spark), "passing")
    token = _scoped_scratch.set(folder)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        folder.remove()


def create_scratch_folder(spark: SparkSession, label: str) -> TempFolder:
    """A new folder under `spark.checkpoint.dir`. It goes with the application at the latest."""
    if scoped_folder := _scoped_scratch.get():
        return TempFolder(spark, scoped_folder.path, label)
    folder = TempFolder(spark, _shared_folder(spark), label)
    folder.remove_at_exit()
    return folder


def create_scratch_path(spark: SparkSession, label: str) -> str:
    """Create a folder with `create_scratch_folder` and return its path."""
    return create_scratch_folder(spark, label).path


def store(rows: DataFrame, folder: str) -> DataFrame:
    """Write the rows to an empty folder as Parquet and read them back."""
    rows.write.mode("append").parquet(folder, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(literal_path(folder))


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write the rows to shared scratch space and read them back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, it also gives the
    planner accurate size statistics, so a result that turns out to be small is broadcast.
    """
    return store(rows, create_scratch_path(rows.sparkSession, label))
