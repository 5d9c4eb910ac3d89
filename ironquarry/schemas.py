"""Declared schemas of the input tables and of the corpus record."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_STRING_ARRAY = ArrayType(_STRING)
_LONG = LongType()
_TIMESTAMP_NTZ = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# One source file with its provenance. Used for build output and the published dataset.
RECORD_SCHEMA = _build_schema(
    content=_STRING,
    repo_name=_STRING,
    file_path=_STRING,
    language=_STRING,
    extension=_STRING,
    license_type=_STRING,
    licenses=_STRING_ARRAY,
    host_url=_STRING,
    source=_STRING,
    num_tokens=_LONG,
    revision_id=_STRING,
    commit_date=_STRING,
    branch=_STRING,
)

# Records that share this key are versions of the same file.
FILE_KEY = ("source", "repo_name", "file_path")

# Values that a build writes to the host_url and source columns.
HOST_URL = "https://github.com"
ARCHIVE_SOURCE = "stack"
REPO_SOURCE = "bigquery"

# Schema of a per-language export. It omits the source column.
EXPORT_RECORD_SCHEMA = _build_schema(
    content=_STRING,
    licenses=_STRING_ARRAY,
    license_type=_STRING,
    host_url=_STRING,
    repo_name=_STRING,
    file_path=_STRING,
    language=_STRING,
    extension=_STRING,
    branch=_STRING,
    revision_id=_STRING,
    commit_date=_STRING,
    num_tokens=_LONG,
)

ARCHIVE_META_SCHEMA = _build_schema(
    blob_id=_STRING,
    src_encoding=_STRING,
    detected_licenses=_STRING_ARRAY,
    license_type=_STRING,
    repo_name=_STRING,
    path=_STRING,
    language=_STRING,
    extension=_STRING,
    branch_name=_STRING,
    revision_id=_STRING,
    committer_date=_TIMESTAMP_NTZ,
    visit_date=_TIMESTAMP_NTZ,
    length_bytes=_LONG,
)

_UPLOAD_LINES_SCHEMA = _build_schema(
    upload_id=_LONG, file_name=_STRING, line_no=_LONG, line_text=_STRING
)

TABLE_SCHEMAS = {
    "archive_meta": ARCHIVE_META_SCHEMA,
    "archive_blobs": _build_schema(blob_id=_STRING, data=BinaryType()),
    "repo_files": _build_schema(id=_STRING, repo_name=_STRING, path=_STRING),
    "repo_contents": _build_schema(
        id=_STRING, content=_STRING, binary=BooleanType(), size=_LONG
    ),
    "repo_licenses": _build_schema(repo_name=_STRING, license=_STRING),
    "plain_files": _build_schema(file_id=_LONG, language=_STRING, content=_STRING),
    "published_corpus": RECORD_SCHEMA,
    "upload_lines": _UPLOAD_LINES_SCHEMA,
    "freeform_lines": _UPLOAD_LINES_SCHEMA,
    "tokenizer_merges": _build_schema(
        merge_rank=_LONG, left_piece=_STRING, right_piece=_STRING
    ),
}


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's columns do not match the expected table schema."""


def require_same_columns(expected: StructType, actual: StructType) -> None:
    """Raise unless column names and types match, since a union would silently coerce values."""
    expected_cols, actual_cols = (
        {field.simpleString() for field in schema} for schema in (expected, actual)
    )
    if expected_cols != actual_cols:
        raise SchemaMismatchError(
            f"missing columns {sorted(expected_cols - actual_cols)}, unexpected columns {sorted(actual_cols - expected_cols)}"
        )
