"""Validate uploaded JSON Lines against the record schema.

The input has one row per line, in `line_text`. If it also has an `upload_id`, any number of uploads
can be validated together in a single job.

Lines are parsed in the JVM. Only lines that fail to parse and may exceed the parser's limits fall
back to a second check in Python, in a separate branch of the plan.

Building the column expressions takes hundreds of JVM calls, so they are cached.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    every,
    lit,
    nullif,
    to_json,
    try_variant_get,
    variant_get,
    when,
    xxhash64,
)

from ironquarry.functions.json_lines import (
    matches_schema,
    is_blank,
    build_variant_object,
    extract_single_object,
    parse_line,
    escape_lone_surrogates,
    sanitize_for_variant,
)
from ironquarry.functions.outsize_json import truncate_json_column, may_exceed_limits
from ironquarry.operators.balance import lookup_join
from ironquarry.operators.frames import union_sources, with_column_evaluated_once
from ironquarry.schemas import RECORD_SCHEMA
from ironquarry.sources.jsonl import SUFFIX
from ironquarry.sources.storage import materialize

OK = "ok"
NOT_OBJECT = "not_object"
WRONG_TYPE = "wrong_type"

ACCEPTED = "accepted"
BAD_SUFFIX = "bad_suffix"
BAD_LINE = "bad_line"


def has_jsonl_suffix() -> Column:
    """Return whether `file_name` ends in the lowercase JSON Lines suffix."""
    return col("file_name").endswith(SUFFIX)


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines, which count as neither records nor errors."""
    return lines.where(~is_blank(col("line_text")))


@cache
def _parsing_steps() -> tuple[Column, Column, Column]:
    text = col("_text")
    return (
        parse_line(text),
        text != col("line_text"),
        extract_single_object(text, col("_parsed")),
    )


def _parse_in_jvm(lines: DataFrame, text: Column) -> DataFrame:
    parsed, is_rewritten, json_object = _parsing_steps()
    parse_cols = {"_parsed": parsed, "rewritten": is_rewritten}
    lines = lines.withColumn("_text", text).withColumns(parse_cols)
    return with_column_evaluated_once(lines, "object", json_object).drop(
        "_text", "_parsed"
    )


def _abridge(lines: DataFrame, text: Column, exact_only: bool) -> DataFrame:
    lines = lines.withColumn("rewritten", text != col("line_text"))
    return with_column_evaluated_once(
        lines, "abridged", truncate_json_column(text, exact_only)
    )


def _parse_abridged(lines: DataFrame) -> DataFrame:
    return with_column_evaluated_once(
        lines, "object", build_variant_object(col("abridged"))
    )


@cache
def _may_exceed_limits() -> Column:
    return may_exceed_limits(col("line_text"))


def needs_second_check() -> Column:
    """Return whether a line has a null `object` but might parse with the Python fallback."""
    return col("object").isNull() & _may_exceed_limits()


def parse_objects(
    lines: DataFrame, text: Column, exact_only: bool = False
) -> DataFrame:
    """Parse `text` into the variant column `object`, null unless it is exactly one JSON object.

    `rewritten` flags rows where `text` differs from the raw line. For lines that exceed the
    parser's limits, `object` is built from the truncated members in `abridged`, which is null for
    all other lines. A second scan finds these lines, parsing only the very long ones.
    """
    candidates = _parse_in_jvm(lines.where(_may_exceed_limits()), text)
    reparsed = _parse_abridged(
        _abridge(candidates.where(col("object").isNull()), text, exact_only)
    )
    return union_sources(
        [_parse_in_jvm(lines, text).where(~needs_second_check()), reparsed]
    )


def _lone_surrogate_marker() -> Column:
    """Build a sentinel from the line's hash, which in practice cannot occur in the line itself."""
    return concat(lit("~"), xxhash64("line_text"))


@cache
def _storable_text() -> Column:
    return sanitize_for_variant(col("line_text"))


@cache
def _marked_text() -> Column:
    return escape_lone_surrogates(col("line_text"), _lone_surrogate_marker())


@cache
def _line_status() -> Column:
    """Return a line's validation status. Lone surrogates are invalid only in record field values."""
    line = col("line_text")
    json_object = col("object")
    record_json = to_json(
        try_variant_get(json_object, "$", RECORD_SCHEMA.simpleString())
    )
    has_lone_surrogate = col("rewritten") & record_json.contains(
        _lone_surrogate_marker()
    )
    return (
        when(json_object.isNull(), when(~is_blank(line), NOT_OBJECT))
        .when(matches_schema(json_object, RECORD_SCHEMA) & ~has_lone_surrogate, OK)
        .otherwise(WRONG_TYPE)
    )


def check_lines(lines: DataFrame, second_check: bool = True) -> DataFrame:
    """Add `object` and a `status`: ok, not_object, wrong_type, or null for a blank line.

    With `second_check` disabled, the input is scanned once and lines matching `needs_second_check`
    are reported as not_object.
    """
    parse = parse_objects if second_check else _parse_in_jvm
    checked = with_column_evaluated_once(
        parse(lines, _marked_text()), "status", _line_status()
    )
    return checked.drop("abridged", "rewritten")


def objects_to_records(objects: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `extra_cols` and the record fields of each `object`. Missing keys become null."""
    record = variant_get("object", "$", RECORD_SCHEMA.simpleString())
    return objects.select(*extra_cols, record.alias("_record")).select(
        *extra_cols, "_record.*"
    )


def read_jsonl(lines: DataFrame) -> DataFrame:
    """Return each non-blank line's status and record fields, which are null for invalid lines."""
    location_cols = [name for name in lines.columns if name != "line_text"]
    checked = check_lines(drop_blank_lines(lines))
    masked = checked.withColumn("object", when(col("status") == OK, col("object")))
    return objects_to_records(masked, *location_cols, "status")


def assess_lines(lines: DataFrame) -> DataFrame:
    """Return each non-blank line with its `object` and rejection `reason`, if any.

    The reason is bad_suffix if the file has the wrong suffix, otherwise any status other than ok.
    """
    error = nullif(col("status"), lit(OK))
    reason = when(has_jsonl_suffix(), error).otherwise(BAD_SUFFIX)
    return (
        check_lines(drop_blank_lines(lines)).withColumn("reason", reason).drop("status")
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that block publishing, with their location, text and rejection reason."""
    return assess_lines(lines).where(col("reason").isNotNull()).drop("object")


def validate_uploads(lines: DataFrame) -> DataFrame:
    """Return a verdict per upload. Any wrong file suffix or invalid line rejects the whole upload."""
    status = col("status")
    file_stats = (
        check_lines(lines)
        .groupBy("upload_id", "file_name")
        .agg(count_if(status == OK).alias("good"), count_if(status != OK).alias("bad"))
    )
    verdict = (
        when(~every(has_jsonl_suffix()), BAD_SUFFIX)
        .when(F.sum("bad") > 0, BAD_LINE)
        .otherwise(ACCEPTED)
    )
    return file_stats.groupBy("upload_id").agg(
        verdict.alias("verdict"),
        count("*").alias("files"),
        F.sum("good").alias("good_lines"),
        F.sum("bad").alias("bad_lines"),
    )


def _parse_accepted_uploads(
    lines: DataFrame, text: Column, is_invalid: Column, exact_only: bool
) -> DataFrame:
    """Parse the uploads that have no invalid lines or wrong file suffixes, using two scans.

    Parsing twice is cheaper than materializing the parsed lines. The first scan materializes only
    the errors, with the text of lines that need a second check, so Spark knows how small that side
    of the join is and avoids shuffling the input lines.
    """
    lines = lines.select("upload_id", "file_name", "line_text")
    observation = Observation()
    fallback_text = when(
        needs_second_check() & has_jsonl_suffix(), col("line_text")
    ).alias("line_text")
    invalid_lines = _parse_in_jvm(lines, text).where(~has_jsonl_suffix() | is_invalid)
    observed = invalid_lines.select("upload_id", fallback_text).observe(
        observation, count("line_text").alias("doubts")
    )
    errors = materialize(observed, "faults")

    fallback_dfs = []
    if observation.get["doubts"]:
        truncated = materialize(_abridge(errors.dropna(), text, exact_only), "abridged")
        reparsed = _parse_abridged(truncated)
        confirmed_errors = errors.where(col("line_text").isNull())
        errors, fallback_dfs = union_sources(
            [confirmed_errors, reparsed.where(is_invalid)]
        ), [reparsed]
        errors = materialize(errors.select("upload_id"), "faults")

    def filter_accepted(df: DataFrame) -> DataFrame:
        return lookup_join(
            df, errors.select("upload_id").distinct(), ["upload_id"], "left_anti"
        )

    parsed = _parse_in_jvm(filter_accepted(lines), text).where(
        col("object").isNotNull()
    )
    untruncated = parsed.withColumn("abridged", lit(None).cast("map<string, string>"))
    return union_sources([untruncated, *map(filter_accepted, fallback_dfs)])


def accepted_records(lines: DataFrame) -> DataFrame:
    """Return the records, with their upload_id, from uploads that `validate_uploads` accepts."""
    objects = _parse_accepted_uploads(
        lines, _marked_text(), _line_status() != OK, exact_only=False
    )
    return objects_to_records(objects, "upload_id")


def storable_objects(lines: DataFrame) -> DataFrame:
    """Parse arbitrary JSON objects, omitting values that a variant cannot store losslessly."""
    return parse_objects(lines, _storable_text(), exact_only=True)


def accepted_objects(lines: DataFrame) -> DataFrame:
    """Return `storable_objects` for uploads with only JSON objects and valid file suffixes."""
    is_malformed = col("object").isNull() & ~is_blank(col("line_text"))
    return _parse_accepted_uploads(
        lines, _storable_text(), is_malformed, exact_only=True
    )
