"""SpotSigs near-duplicate detection for document prose, using only built-in Spark functions.

Stop words such as "the" are frequent in sentences and rare in menus and tables. Each one anchors a
signature made up of the stop word and a short chain of the following content words. Documents are
compared by the Jaccard similarity of their signature sets. Sets of very different sizes cannot be
similar, so sets are partitioned by size and compared only within the same or adjacent partitions
(Theobald, Siddharth and Paepcke, "SpotSigs", SIGIR 2008).
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    md5,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from ironquarry.llm.rows import unique_column_name
from ironquarry.llm.texts import text_or_empty
from ironquarry.operators.balance import (
    lookup_join,
    bloom_filter_by_keys,
    get_shuffle_partitions,
)
from ironquarry.operators.components import connected_components
from ironquarry.operators.frames import with_column_evaluated_once
from ironquarry.sources.storage import materialize

# Stop words by language: articles, auxiliaries, pronouns, prepositions and conjunctions.
COMMON_WORDS = {
    "de": "auch auf aus bei das dem den der des die ein eine es für hat im in ist mit nicht sich "
    "sie sind und von war wird zu",
    "en": "a an and are as at be by for from has have in is it not of on or that the this to was "
    "were will with",
    "es": "al como con de del el en es la las lo los no para por que se su un una y",
    "fr": "au avec ce dans de des du en est et il la le les ne par pas pour que qui sur un une",
}

# Floating-point tolerance, so that a pair exactly at the threshold is not pruned.
_SLACK = 1e-9

# A span without anchors gets a signature at every word if it exceeds this many words, or this
# fraction of the text's content words.
_LONGEST_UNSIGNED = 16
_LARGEST_UNSIGNED_SHARE = 0.3

# Long posting lists are split into blocks of about this many sets, each paired in its own task.
_BLOCK_SETS = 64


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, even if `body` references it for every element of an array."""
    return transform(array(value), body)[0]


@dataclass(frozen=True)
class SpotSigs:
    """Configuration for signature extraction and matching.

    A chain takes every `distance`th content word after an anchor, up to `chain_length` words.
    """

    anchors: tuple[str, ...] = tuple(
        sorted(set(" ".join(COMMON_WORDS.values()).split()))
    )
    distance: int = 1
    chain_length: int = 2
    threshold: float = 0.8

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or min(self.distance, self.chain_length) < 1:
            raise ValueError(
                "the threshold must be in (0, 1], distance and chain_length positive"
            )

    def signatures(self, text: Column | str) -> Column:
        """Return the full text's distinct signatures as a sorted, non-empty array of bigints.

        Case and punctuation are ignored, and chains are truncated at the end of the text. In a
        long span without anchors, such as one in another language, a chain starts at every word.
        A text without content words, such as '' or null, gets one signature: its full-text hash.
        """
        text = text_or_empty(text)
        words = regexp_extract_all(lower(text), lit(r"(?U)\p{Alnum}+"), 0)

        def extract_signatures(words: Column) -> Column:
            content = F.filter(words, lambda word: ~word.isin(*self.anchors))
            return _let(content, lambda content: self._chains(text, words, content))

        return sort_array(array_distinct(_let(words, extract_signatures)))

    def _chains(self, text: Column, words: Column, content: Column) -> Column:
        def hash_chain(anchor: Column, start: Column) -> Column:
            offsets = range(
                self.distance - 1, self.distance * self.chain_length, self.distance
            )
            return xxhash64(
                anchor, *(get(content, start + offset) for offset in offsets)
            )

        def hash_anchored_chain(position: Column, anchors_before: Column) -> Column:
            start = position - anchors_before
            return when(start < F.size(content), hash_chain(words[position], start))

        def hash_unanchored_span(start: Column, end: Column) -> Column:
            max_length = least(
                F.size(content) * _LARGEST_UNSIGNED_SHARE, lit(_LONGEST_UNSIGNED)
            )
            chains = transform(
                sequence(start, end - 1), lambda i: hash_chain(content[i], i + 1)
            )
            return when(end - start > max_length, chains)

        def drop_nulls(values: Column) -> Column:
            return F.filter(values, lambda value: value.isNotNull())

        def hash_all_chains(positions: Column) -> Column:
            splits = transform(
                positions, lambda position, anchors_before: position - anchors_before
            )
            starts = concat(lit([0]), splits)
            ends = concat(splits, array(F.size(content)))
            span_hashes = flatten(
                drop_nulls(zip_with(starts, ends, hash_unanchored_span))
            )
            return concat(
                drop_nulls(transform(positions, hash_anchored_chain)), span_hashes
            )

        positions = transform(words, lambda word, i: when(word.isin(*self.anchors), i))
        signatures = _let(drop_nulls(positions), hash_all_chains)
        return when(F.size(content) > 0, signatures).otherwise(array(xxhash64(text)))

    def partition(self, signatures: Column) -> Column:
        """Return the set's size partition. Similar sets fall in the same or adjacent partitions."""
        width = _SLACK - math.log(self.threshold)
        return floor(log(F.size(signatures)) / width)

    def matches(self, left: Column, right: Column) -> Column:
        """Return whether the sets meet the threshold, checking sizes before intersecting them."""
        is_adjacent = F.abs(self.partition(left) - self.partition(right)) <= 1
        upper_bound = least(F.size(left), F.size(right)) / greatest(
            F.size(left), F.size(right)
        )
        return (
            is_adjacent
            & (upper_bound >= self.threshold)
            & (jaccard(left, right) >= self.threshold)
        )


def jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two signature sets, from 0 to 1."""
    overlap = F.size(array_intersect(left, right))
    return _let(
        overlap, lambda overlap: overlap / (F.size(left) + F.size(right) - overlap)
    )


def fingerprint(signatures: Column) -> Column:
    """Format a signature set as a comma-separated string of hexadecimal values."""
    return lower(
        array_join(transform(signatures, lambda signature: F.hex(signature)), ",")
    )


def _prefix_length(size: Column, spots: SpotSigs) -> Column:
    """Return the prefix filter length: any subset this large overlaps every similar set."""
    return floor(size * (1 - spots.threshold + _SLACK)).cast("int") + 1


def _count_signatures(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Count sets per shared signature (spot, count) and unshared signatures per set (set, own)."""
    exploded = sets.select("set", explode("spots").alias("spot"))
    counts = exploded.groupBy("spot").agg(
        count("*").alias("count"), F.min("set").alias("set")
    )
    is_shared = col("count") > 1
    # Most signatures occur once. Store only their set ID, which takes far fewer bytes than a hash.
    signature = when(is_shared, col("spot"))
    set_id = when(~is_shared, col("set"))
    counts = materialize(
        counts.withColumns({"spot": signature, "set": set_id}), "counts"
    )
    unshared_counts = (
        counts.where(~is_shared).groupBy("set").agg(count("*").alias("own"))
    )
    return counts.where(is_shared).drop("set"), unshared_counts


def _filter_matchable_sets(
    sets: DataFrame, unshared_counts: DataFrame, spots: SpotSigs
) -> DataFrame:
    """Drop sets that have too many unshared signatures to match any other set."""
    sizes = sets.select("set", F.size("spots").alias("size")).join(
        unshared_counts, "set", "left"
    )
    is_matchable = coalesce("own", lit(0)) < _prefix_length(col("size"), spots)
    matchable_ids = materialize(sizes.where(is_matchable).select("set"), "wanted")
    pruned = bloom_filter_by_keys(sets.select("set", "spots"), matchable_ids, "set")
    return materialize(pruned.join(matchable_ids, "set", "left_semi"), "matchable")


def _build_postings(
    sets: DataFrame, shared_counts: DataFrame, spots: SpotSigs
) -> DataFrame:
    """Build an inverted index on each set's rarest signatures. Similar sets share at least one.

    `extent` holds the set's size and the number of remaining signatures, including the indexed one.
    """
    partition = spots.partition(col("spots")).alias("place")
    size = F.size("spots").alias("size")
    exploded = sets.select("set", partition, size, explode("spots").alias("spot"))
    prefix_length = _prefix_length(col("size"), spots)
    by_frequency = sort_array(collect_list(struct("count", "spot")))
    extent = struct("size", (col("size") - col("rank")).alias("rest"))
    return (
        lookup_join(exploded, shared_counts, ["spot"])
        .fillna({"count": 1})
        .groupBy("set", "place", "size")
        .agg(F.slice(by_frequency, 1, prefix_length).alias("rarest"))
        .select("set", "place", "size", posexplode("rarest").alias("rank", "rare"))
        .where(col("rare.count") > 1)
        .withColumn("place", explode(array("place", col("place") + 1)))
        .select(
            "set", xxhash64("place", "rare.spot").alias("list"), extent.alias("extent")
        )
    )


def _merge_matching(pairs: DataFrame, sets: DataFrame, spots: SpotSigs) -> DataFrame:
    """Verify candidate pairs from the same posting list and merge the clusters that match.

    Returns a mapping from old cluster ID (`leader`) to new cluster ID (`merged`).
    """
    # Positional filter: at their first shared signature, the overlap of two sets is bounded by the
    # number of signatures remaining in each.
    left = col("left.extent")
    right = col("right.extent")
    min_overlap = (left.size + right.size) * (
        spots.threshold / (1 + spots.threshold) - _SLACK
    )
    edge = struct(col("left.leader").alias("left"), col("right.leader").alias("right"))
    filtered_pairs = pairs.where(least(left.rest, right.rest) >= min_overlap)
    id_pairs = filtered_pairs.select("left.set", "right.set", edge).toDF(
        "left", "right", "link"
    )
    joined = candidates = materialize(id_pairs.distinct(), "candidates")
    for side in ("left", "right"):
        side_sets = sets.select(
            col("set").alias(side), col("spots").alias(f"{side}_spots")
        )
        side_sets = bloom_filter_by_keys(side_sets, candidates, side)
        joined = lookup_join(joined, side_sets, [side], census=candidates)
    matched = joined.where(spots.matches(col("left_spots"), col("right_spots")))
    components = connected_components(matched.select("link.*"), contract_fully=True)
    return materialize(components.toDF("leader", "merged"), "merges")


def _apply_merges(
    rows: DataFrame, merges: DataFrame, census: DataFrame | None = None
) -> DataFrame:
    joined = lookup_join(rows, merges, ["leader"], census=census)
    relabelled = joined.withColumn("leader", coalesce("merged", "leader")).drop(
        "merged"
    )
    return materialize(relabelled, "led")


def _count_unconnected_pairs(members: DataFrame) -> float:
    size = col("count").cast("double")
    cluster_sizes = members.groupBy("list", "leader").count()
    pair_counts = cluster_sizes.groupBy("list").agg(
        (F.sum(size) ** 2 - F.sum(size**2)).alias("twice")
    )
    return (pair_counts.agg(F.sum("twice")).first()[0] or 0) / 2


def _with_block_counts(rows: DataFrame, *keys: str) -> DataFrame:
    block_counts = rows.groupBy(*keys).agg(
        ceil(count("*") / _BLOCK_SETS).alias("blocks")
    )
    large_groups = materialize(block_counts.where(col("blocks") > 1), "blocks")
    return lookup_join(rows, large_groups, keys).fillna({"blocks": 1})


def _generate_unconnected_pairs(members: DataFrame) -> DataFrame:
    """Generate the cross-cluster pairs of each posting list, salting large lists and clusters."""
    num_partitions = get_shuffle_partitions(members)
    num_blocks = col("blocks")
    posting = struct("set", "leader", "extent")
    shard_keys = ["list", "other", "part"]
    right = _with_block_counts(members, "list", "leader").select(
        "list",
        col("leader").alias("other"),
        pmod(xxhash64("set"), num_blocks).alias("part"),
        posting.alias("right"),
    )
    shards = materialize(right.select(*shard_keys).distinct(), "pieces")
    shards = _with_block_counts(shards, "list").withColumn(
        "block", pmod(xxhash64(*shard_keys), num_blocks)
    )
    block_counts = materialize(
        shards.select("list", "blocks").distinct(), "block-counts"
    )
    left = (
        lookup_join(members, block_counts, ["list"])
        .withColumn("block", explode(sequence(lit(0), num_blocks - 1)))
        .select("list", "block", posting.alias("left"))
        .repartition(num_partitions, "list", "block")
        .join(shards, ["list", "block"])
        .where(col("left.leader") < col("other"))
    )
    return left.join(right, shard_keys)


def _merge_passes(sets: DataFrame, spots: SpotSigs) -> Iterator[DataFrame]:
    """Yield merge mappings that, applied in order, cluster all similar sets.

    Each pass compares a random pivot from every posting list with the rest of the list, then
    removes the pivot. This quickly merges large groups of near-duplicates without generating all
    their pairs. Once passes are no longer cost-effective, all remaining cross-cluster pairs are
    compared. Each pass links the IDs of earlier clusters, so no edge is contracted twice.
    """
    shared_counts, unshared_counts = _count_signatures(sets)
    sets = _filter_matchable_sets(sets, unshared_counts, spots)
    postings = _build_postings(sets, shared_counts, spots)
    members = materialize(postings.withColumn("leader", col("set")), "postings")
    posting = struct("set", "leader", "extent")
    pivot = min_by(posting, struct(xxhash64("list", "set"), "set"))
    num_pairs = _count_unconnected_pairs(members)
    prev_num_pairs = math.inf
    while members.count() < num_pairs < 0.9 * prev_num_pairs:
        pivots = members.groupBy("list").agg(pivot.alias("left"))
        remaining = lookup_join(members, pivots, ["list"]).where(
            col("set") != col("left.set")
        )
        pairs = remaining.where(col("leader") != col("left.leader")).withColumn(
            "right", posting
        )
        merges = _merge_matching(pairs, sets, spots)
        yield merges
        members = _apply_merges(remaining.drop("left"), merges, census=members)
        num_pairs, prev_num_pairs = _count_unconnected_pairs(members), num_pairs
    yield _merge_matching(_generate_unconnected_pairs(members), sets, spots)


def fingerprint_documents(docs: DataFrame, spots: SpotSigs = SpotSigs()) -> DataFrame:
    """Add `signatures`, `fingerprint` and `length_partition` columns computed from `text`.

    Identical texts get identical values, and null is treated as ''. Existing columns with these
    names are replaced, duplicate rows are preserved, and empty input produces empty output. Does
    not shuffle.
    """
    signatures = col("signatures")
    return with_column_evaluated_once(
        docs, "signatures", spots.signatures("text")
    ).withColumns(
        {
            "fingerprint": fingerprint(signatures),
            "length_partition": spots.partition(signatures),
        }
    )


def compare_texts(
    rows: DataFrame, *other_cols: str, spots: SpotSigs = SpotSigs()
) -> DataFrame:
    """Apply `fingerprint_documents` and compare each row's `text` with each of `other_cols`.

    For a column `x`, adds or replaces `x_fingerprint`, `near_x` (Jaccard similarity from 0 to 1)
    and `matches_x` (the threshold check with size pruning). Null is treated as '' on both sides.
    """
    result = fingerprint_documents(rows, spots)
    signatures = col("signatures")
    temp_col = unique_column_name(result, "other")
    for name in other_cols:
        metrics = {
            f"{name}_fingerprint": fingerprint(col(temp_col)),
            f"near_{name}": jaccard(signatures, col(temp_col)),
            f"matches_{name}": spots.matches(signatures, col(temp_col)),
        }
        with_signatures = with_column_evaluated_once(
            result, temp_col, spots.signatures(name)
        )
        result = with_signatures.withColumns(metrics).drop(temp_col)
    return result


def cluster_similar_documents(
    docs: DataFrame, spots: SpotSigs = SpotSigs()
) -> DataFrame:
    """Cluster near-duplicate documents and return one (doc_id, class_id) per input row.

    `class_id` is the minimum `doc_id` among transitively matching documents, and is null only if
    every ID in the cluster is null. Null text is treated as '', and duplicate rows share a cluster.
    """
    fingerprinted = fingerprint_documents(docs.select("doc_id", "text"), spots)
    digest = unhex(md5("fingerprint")).alias("name")
    rows = materialize(
        fingerprinted.select("doc_id", digest, col("signatures").alias("spots")),
        "spots",
    )
    distinct_sets = rows.groupBy("name", "spots").agg(F.min("doc_id").alias("least"))
    # A set's ID is shuffled with each of its signatures, and sequential IDs compress well.
    sets = materialize(
        distinct_sets.withColumn("set", monotonically_increasing_id()), "sets"
    )
    assignments = sets.select("name", "least", col("set").alias("leader"))
    for merges in _merge_passes(sets, spots):
        assignments = _apply_merges(assignments, merges)
    min_doc_ids = assignments.groupBy("leader").agg(F.min("least").alias("class_id"))
    clusters = materialize(lookup_join(assignments, min_doc_ids, ["leader"]), "classes")
    return lookup_join(rows.drop("spots"), clusters, ["name"]).select(
        "doc_id", "class_id"
    )
