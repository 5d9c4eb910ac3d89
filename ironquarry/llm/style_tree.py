"""Main text extraction from web pages using a site style tree.

The pages of a host are merged into one tree, where each node represents the same position on every
page. Template boilerplate has the same style and text across pages, whereas articles vary in both.
A node's importance is therefore the entropy of its presentation and content, and low-importance
branches are pruned from each page (Yi, Liu and Li, "Eliminating noisy information in web pages for
data mining", KDD 2003).

Entropy gives no signal for single-page hosts and little for rotating adverts, so each branch's
markup is used as a prior; see `branch_pruning`.

The tree is a table of nodes built by aggregation, so no task has to hold an entire site.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    posexplode,
    sort_array,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from ironquarry.functions.batches import byte_lengths, split_by_bytes
from ironquarry.llm.branch_pruning import DEFAULT_IMPORTANCE, Branch, compute_keep_mask
from ironquarry.llm.page_outline import outline
from ironquarry.llm.texts import text_or_empty
from ironquarry.llm.urls import extract_host
from ironquarry.operators.balance import lookup_join
from ironquarry.sources.storage import materialize

# The more styles a node has, the more weight shifts from content entropy to presentation entropy.
ATTENUATION = 0.9

_BRANCH_FIELDS = {
    "node": "int64",
    "parent": "int32",
    "mark": "utf8",
    "style": "int64",
    "linked": "int32",
}
_BLOCK_FIELDS = {"branch": "int32", "text": "utf8"}
_OUTLINE_TYPE = pa.struct(
    {
        "branches": pa.list_(pa.struct(_BRANCH_FIELDS)),
        "blocks": pa.list_(pa.struct(_BLOCK_FIELDS)),
    }
)


def _parse_outlines(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for hosts, documents in batches:
        pages = pa.record_batch([hosts, documents], ["host", "html"])
        for chunk in split_by_bytes(pages, byte_lengths(documents)):
            yield pa.array(map(outline, *chunk.to_pydict().values()), _OUTLINE_TYPE)


def outline_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into `branches`, `blocks` metadata, block `texts` and a `layout` hash."""
    parse_udf = arrow_udf(_parse_outlines, from_arrow_type(_OUTLINE_TYPE))
    parsed = pages.select(
        "page_id",
        "url",
        parse_udf(extract_host("url"), text_or_empty("html")).alias("page"),
    )

    def build_block_metadata(block: Column) -> Column:
        text_hash = xxhash64(block.text)
        size = length(block.text)
        return struct(
            block.branch.alias("branch"), text_hash.alias("content"), size.alias("size")
        )

    return parsed.select(
        "page_id",
        "url",
        xxhash64("page.branches.node", to_json("page.branches.mark")).alias("layout"),
        "page.branches",
        transform("page.blocks", build_block_metadata).alias("blocks"),
        col("page.blocks.text").alias("texts"),
    )


def build_site_style_tree(outlines: DataFrame) -> DataFrame:
    """Aggregate page outlines into the style tree nodes of all sites.

    Returns (node, pages, presentation, content, length, link_share, importance). Both entropies use
    the node's page count as the log base: 0 if all pages are identical, 1 if all are distinct.
    """
    frequency = col("times")
    page_count = col("pages")
    style_stats = (
        outlines.select(inline("branches"))
        .groupBy("node", "style")
        .agg(count("*").alias("times"), F.sum("linked").alias("linked"))
        .groupBy("node")
        .agg(
            F.sum("times").alias("pages"),
            count("*").alias("styles"),
            F.sum("linked").alias("linked"),
            (F.sum(frequency * log(frequency)) / F.sum(frequency)).alias(
                "style_repeats"
            ),
        )
    )
    content_stats = (
        outlines.select(col("branches.node").alias("nodes"), inline("blocks"))
        .groupBy(col("nodes")[col("branch")].alias("node"), "content")
        .agg(count("*").alias("times"), F.sum("size").alias("size"))
        .groupBy("node")
        .agg(
            F.sum("size").alias("size"),
            (F.sum(col("size") * log(frequency)) / F.sum("size")).alias("text_repeats"),
        )
    )

    def entropy(mean_log_freq_col: str) -> Column:
        return greatest(1 - try_divide(mean_log_freq_col, log(page_count)), lit(0.0))

    presentation = entropy("style_repeats")
    content = entropy("text_repeats")
    content_weight = F.pow(lit(ATTENUATION), col("styles"))
    # Presentation can only raise the score, so articles with a uniform layout are not penalised.
    entropy_score = greatest(
        content, content_weight * content + (1 - content_weight) * presentation
    )
    return style_stats.join(content_stats, "node", "left").select(
        "node",
        "pages",
        presentation.alias("presentation"),
        content.alias("content"),
        (coalesce("size", lit(0)) / page_count).alias("length"),
        least(try_divide("linked", "size"), lit(1.0)).alias("link_share"),
        when(
            col("size") > 0,
            (entropy_score * (page_count - 1) + DEFAULT_IMPORTANCE) / page_count,
        )
        .otherwise(0.0)
        .alias("importance"),
    )


def _prune_layouts(outlines: DataFrame, tree: DataFrame, threshold: float) -> DataFrame:
    """Compute the `kept` branch mask per layout, since a site has far fewer layouts than pages."""
    branches = (
        outlines.select("layout", posexplode("branches").alias("number", "branch"))
        .select("layout", "number", "branch.node", "branch.parent", "branch.mark")
        .distinct()
    )
    indexed_branch = struct("number", struct(*Branch._fields).alias("branch"))

    def compute_masks(layouts: pa.Array) -> pa.Array:
        trees = ([Branch(**branch) for branch in layout.as_py()] for layout in layouts)
        return pa.array(
            [compute_keep_mask(tree, threshold) for tree in trees], pa.list_(pa.bool_())
        )

    return (
        lookup_join(branches, tree, ["node"])
        .groupBy("layout")
        .agg(sort_array(collect_list(indexed_branch)).alias("branches"))
        .select(
            "layout",
            arrow_udf(compute_masks, "array<boolean>")("branches.branch").alias("kept"),
        )
    )


def extract_main_text(pages: DataFrame, threshold: float = 0.35) -> DataFrame:
    """Remove boilerplate and return one (page_id, url, text) per input row.

    Retained blocks are joined with blank lines. Character references are decoded and whitespace
    within a block is collapsed to a single space. Null or empty HTML produces ''. A page without a
    host is scored on its markup alone. Duplicate rows are preserved and each counts as a page. Each
    page is parsed once, without truncation. Other columns are ignored, and empty input produces
    empty output.
    """
    outlines = materialize(outline_pages(pages), "outlines")
    tree = materialize(build_site_style_tree(outlines), "tree")
    layouts = materialize(_prune_layouts(outlines, tree, threshold), "layouts")
    texts = outlines.select("page_id", "url", "layout", "texts", "blocks.branch")
    retained_texts = F.filter("texts", lambda _, i: col("kept")[col("branch")[i]])
    text = array_join(retained_texts, "\n\n").alias("text")
    return lookup_join(texts, layouts, ["layout"]).select("page_id", "url", text)
