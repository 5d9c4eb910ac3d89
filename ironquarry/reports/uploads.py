"""Schema inference for uploads, to detect producers that drift from the record schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    from_json,
    try_element_at,
)

from ironquarry.functions.json_lines import json_type, escape_lone_surrogates
from ironquarry.operators.uploads import parse_objects
from ironquarry.schemas import RECORD_SCHEMA


def infer_upload_schema(lines: DataFrame) -> DataFrame:
    """Count top-level fields by upload and JSON type, flagging those in the record schema."""
    field_name = col("field_name")
    entries = explode(col("object").cast("map<string, variant>")).alias(
        "field_name", "value"
    )
    parsed = parse_objects(lines, escape_lone_surrogates(col("line_text")))
    fields = parsed.select("upload_id", "line_text", "abridged", entries)
    raw_values = coalesce("abridged", from_json("line_text", "map<string, string>"))
    field_type = json_type(col("value"), try_element_at(raw_values, field_name)).alias(
        "json_type"
    )
    return fields.groupBy("upload_id", field_name, field_type).agg(
        count("*").alias("occurrences"),
        field_name.isin(RECORD_SCHEMA.names).alias("declared"),
    )
