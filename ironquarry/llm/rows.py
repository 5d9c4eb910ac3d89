"""Filter documents by row key, applying results that were computed on narrow DataFrames."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when, xxhash64


def row_key() -> Column:
    """Return a key that identifies a document even if `doc_id` is null or used by another text."""
    # Match the nullability of the stored keys. Mismatched join key types would add a shuffle.
    text_hash = when(col("text").isNotNull(), xxhash64("text"))
    return struct("doc_id", text_hash.alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def exclude_by_row_key(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the documents whose `row_key` is not in the `row` column of `excluded_keys`."""
    key_col = unique_column_name(docs, "row")
    keys = excluded_keys.select(col("row").alias(key_col))
    return (
        docs.withColumn(key_col, row_key())
        .join(keys, key_col, "left_anti")
        .drop(key_col)
    )


def select_one_per_row_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose `row_key` is in the `row` column of `keys`, deduplicated by key.

    Keeps the first duplicate when ordered by source, lang and the other columns cast to strings.
    """
    key_col = unique_column_name(docs, "row")
    rank_col = unique_column_name(docs, "rank")
    label_cols = [name for name in ("source", "lang") if name in docs.columns]
    other_cols = (
        name.replace("`", "``")
        for name in docs.drop("doc_id", "text", *label_cols).columns
    )
    sort_keys = [
        key_col,
        *label_cols,
        *(col(f"`{name}`").cast("string") for name in other_cols),
    ]
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(*sort_keys))
    deduped = (
        docs.withColumn(key_col, row_key())
        .withColumn(rank_col, row_number)
        .where(col(rank_col) == 1)
    )
    return deduped.join(
        keys.select(col("row").alias(key_col)), key_col, "left_semi"
    ).drop(key_col, rank_col)
