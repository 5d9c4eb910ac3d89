"""Exact deduplication of texts after ASCII lowercasing, keeping the row with the largest id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, struct

from ironquarry.llm.hash_index import HashIndex
from ironquarry.llm.rows import select_one_per_row_key, row_key
from ironquarry.operators.balance import lookup_join
from ironquarry.sources.storage import materialize, create_scratch_path


def _index_documents(
    docs: DataFrame, index: HashIndex | None
) -> tuple[DataFrame, DataFrame]:
    """Index the documents and return their `row` keys and the index entries, keyed by `sha256`."""
    spark = docs.sparkSession
    index = index or HashIndex.open(spark, create_scratch_path(spark, "index"))
    hashed_docs = docs.select(
        row_key().alias("row"), index.layout.address("text").alias("address")
    )
    addresses = materialize(hashed_docs.select("row", "address.*"), "addresses")
    return addresses, index.add(docs, addresses).entries().select(
        "sha256", "copies", "last_id"
    )


def find_exact_duplicate_groups(
    docs: DataFrame, index: HashIndex | None = None
) -> DataFrame:
    """Return (doc_id, keep_id, group_size, kept, text_sha256) for every row, including duplicates.

    The documents are added to `index`, so their groups also include previously indexed documents.
    Without an index, they are compared only with each other, using one in scratch space. An already
    indexed batch is not counted again, so a failed job is safe to retry.

    Null text is treated as ''. Identical rows each count towards `group_size` and get the same
    result. Null ids sort first. The digest covers the full lowercased UTF-8 text, regardless of
    length. Other columns are ignored, and empty input produces empty output.
    """
    return lookup_join(*_index_documents(docs, index), ["sha256"]).select(
        "row.doc_id",
        col("last_id").alias("keep_id"),
        col("copies").alias("group_size"),
        col("row.doc_id").eqNullSafe(col("last_id")).alias("kept"),
        lower(F.hex("sha256")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep exactly one row, with the largest id, per group from `find_exact_duplicate_groups`."""
    addresses, entries = _index_documents(docs, None)

    def build_join_key(id_col: str) -> Column:
        """Combine the digest and id into a join key to avoid skew from heavily duplicated texts."""
        return struct("sha256", col(id_col).cast("long").alias("doc_id")).alias(
            "holder"
        )

    candidates = addresses.select("row", "sha256", build_join_key("row.doc_id"))
    max_id_rows = lookup_join(
        candidates, entries.select(build_join_key("last_id")), ["holder"], "left_semi"
    )
    return select_one_per_row_key(
        docs, max_id_rows.groupBy("sha256").agg(F.min("row").alias("row"))
    )
