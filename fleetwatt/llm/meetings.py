"""Partition the comparisons of the Jaccard join into bounded-size blocks.

Each set has a bucket (``home``) that its near-duplicates are likely to share, and each bucket is split into
blocks. Posting lists reference buckets rather than sets. A set probes the blocks of each larger bucket in its
posting lists and the later blocks of its own bucket, so any two sets in a list are compared exactly once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from fleetwatt.llm.bloom import filter_possible_matches
from fleetwatt.llm.corpus import get_shuffle_partitions
from fleetwatt.llm.shingles import SimilarityConfig
from fleetwatt.operators.skew import salted_join
from fleetwatt.session import materialize

# Approximate maximum block size in shingles, or in sets when the sets are small.
BLOCK_SHINGLES, BLOCK_SETS = 1 << 19, 1 << 10

# Below this block size, the extra probes outweigh the benefit of better load balancing.
_MIN_BLOCK_SHINGLES = 1 << 14

# Columns describing a class of identical sets: its first document's key, its document count and the set size.
_MEMBER_COLUMNS = ("node", "copies", "size")


def _total_shingle_load() -> Column:
    """Return an aggregate expression for the block space that sets occupy, in shingles."""
    return F.sum(greatest("size", lit(BLOCK_SHINGLES // BLOCK_SETS)))


def _blocks(capacity: int) -> Column:
    """Return an aggregate expression for the number of blocks required. An oversized set needs only one block."""
    return least(ceil(_total_shingle_load() / capacity), count("*"))


def compute_block_capacity(candidates: DataFrame) -> int:
    """Return the block capacity in shingles: the average load per shuffle partition, clamped to fixed limits."""
    load_per_partition = (
        candidates.agg(_total_shingle_load()).first()[0] or 0
    ) // get_shuffle_partitions(candidates)
    return min(max(load_per_partition, _MIN_BLOCK_SHINGLES), BLOCK_SHINGLES)


def _assign_block(df: DataFrame, bucket_col: str, block_index: Column) -> DataFrame:
    return df.select(
        xxhash64(f"{bucket_col}.tag", block_index).alias("block"), *_MEMBER_COLUMNS
    )


def place(
    candidates: DataFrame, capacity: int, connected: Column | None = None
) -> DataFrame:
    """Expand ``home`` into a bucket struct that sorts by load, and assign each set a block index, ``part``.

    ``connected`` flags buckets whose sets are already known to form one connected component.
    """
    is_connected = lit(False) if connected is None else connected
    bucket_loads = candidates.groupBy("home").agg(
        _total_shingle_load().alias("load"), _blocks(capacity).alias("blocks")
    )
    bucket = struct(
        "load", col("home").alias("tag"), "blocks", is_connected.alias("connected")
    ).alias("home")
    block_index = pmod(xxhash64("node"), "blocks").alias("part")
    return materialize(
        salted_join(candidates, bucket_loads, ["home"], "inner").select(
            bucket, block_index, *_MEMBER_COLUMNS, "signatures"
        )
    )


def build_index_probes(
    assignments: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each set with the other blocks that may contain a match, based on posting lists and set sizes."""
    postings = assignments.select(
        explode("signatures").alias("signature"), "home", "part", *_MEMBER_COLUMNS
    )
    # Most posting lists fall within a single block, so their entries do not need to be shuffled.
    block_id = xxhash64("home.tag", "part")
    cross_block_signatures = (
        postings.groupBy("signature")
        .agg((F.min(block_id) != F.max(block_id)).alias("crosses"))
        .filter("crosses")
    )
    cross_block_postings = materialize(
        filter_possible_matches(postings, cross_block_signatures, "signature")
    )
    inverted_index = cross_block_postings.groupBy(
        "signature", col("home").alias("host")
    ).agg(F.min("size").alias("smallest"), F.max("size").alias("largest"))
    size_filter = expr(
        f"100 * size >= {similarity.percent} * smallest AND 100 * largest >= {similarity.percent} * size"
    )
    first_block = expr("IF(home = host, part + 1, 0)")
    last_block = col("host.blocks") - 1
    should_probe = expr("home < host OR home = host AND NOT home.connected") & (
        first_block <= last_block
    )
    target_buckets = salted_join(
        cross_block_postings,
        inverted_index,
        ["signature"],
        "inner",
        should_probe,
        size_filter,
    )
    probe_ranges = target_buckets.select(
        "host", first_block.alias("first"), *_MEMBER_COLUMNS
    ).distinct()
    return _assign_block(
        probe_ranges.withColumn("part", explode(sequence("first", last_block))),
        "host",
        col("part"),
    )


def filter_multi_block_groups(assignments: DataFrame) -> DataFrame:
    """Return the sets whose bucket has more than one block."""
    return assignments.filter("home.blocks > 1")


def build_tree_probes(assignments: DataFrame) -> DataFrame:
    """Build one probe per set into its parent block, connecting each bucket's blocks as a binary tree."""
    return _assign_block(assignments.filter("part > 0"), "home", shiftright("part", 1))


def reassign_large_groups(
    assignments: DataFrame, roots: DataFrame, capacity: int
) -> DataFrame:
    """Move each known component larger than a block to its own bucket, flagged to skip internal probes."""
    sets_with_root = materialize(
        assignments.join(roots, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
    )
    large_components = (
        sets_with_root.groupBy("root")
        .agg((_total_shingle_load() > capacity).alias("is_large"))
        .filter("is_large")
    )
    reassigned_sets = salted_join(sets_with_root, large_components, ["root"], "left")
    reassigned_sets = reassigned_sets.withColumn(
        "home", when(col("is_large"), xxhash64("root")).otherwise(col("home.tag"))
    )
    return place(
        materialize(reassigned_sets), capacity, connected=isnotnull("is_large")
    )


def meetings(assignments: DataFrame, probes: DataFrame, capacity: int) -> DataFrame:
    """Combine each block's own sets with its probes, splitting probes into task-sized shards keyed by ``shift``."""
    probe_side = materialize(probes).withColumn("is_visitor", lit(True))
    build_side = _assign_block(assignments, "home", col("part")).withColumn(
        "is_visitor", lit(False)
    )
    shard_counts = (
        probe_side.groupBy("block")
        .agg(_blocks(capacity).alias("shifts"))
        .filter("shifts > 1")
    )
    num_shards = coalesce("shifts", lit(1))
    probe_shards = when(
        col("is_visitor"), array(pmod(xxhash64("node", "block"), num_shards))
    )
    shard_id = explode(probe_shards.otherwise(sequence(lit(0), num_shards - 1))).alias(
        "shift"
    )
    block_rows = salted_join(
        build_side.union(probe_side), shard_counts, ["block"], "left"
    )
    return block_rows.select("block", shard_id, "is_visitor", "node", "copies")
