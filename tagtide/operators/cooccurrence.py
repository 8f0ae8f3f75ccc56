"""Hashtag co-occurrence and community detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    pmod,
    sha2,
    size,
    sort_array,
    to_json,
    xxhash64,
)

from tagtide.operators.graphs import connected_components
from tagtide.operators.joins import Lookup
from tagtide.session import materialize, shuffle_partitions

# Approximate number of tags per block when pairing, so that no row explodes into more than a few thousand pairs.
BLOCK_SIZE = 64


def tag_pairs(
    tagged_posts: DataFrame, min_posts: int = 2, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return tag pairs that co-occur in at least ``min_posts`` posts. ``strength`` is their Jaccard similarity.

    Pairs are generated within each post, never across the posts of a tag, so a hot tag adds no extra
    cost. Identical tag sets are deduplicated before pairing and weighted by their post count.
    """
    tag_sets = materialize(
        tagged_posts.filter("size(hashtags) > 0")
        .groupBy(sort_array(array_distinct("hashtags")).alias("tags"))
        .agg(count("*").alias("posts"))
    )
    frequent_tags = Lookup.of(
        tag_sets.select(explode("tags").alias("tag"), "posts")
        .groupBy("tag")
        .agg(F.sum("posts").alias("total"))
        .filter(col("total") >= min_posts)
    )
    is_large = size("tags") > block_size
    small_sets = tag_sets.filter(~is_large).selectExpr(
        "tags as first", "tags as second", "posts"
    )
    block_pairs = small_sets.unionByName(
        _block_pairs(tag_sets.filter(is_large), frequent_tags.table, block_size)
    )
    pairs = (
        block_pairs.withColumn("tag_a", explode("first"))
        .withColumn("tag_b", explode("second"))
        .filter("tag_a < tag_b")
        .groupBy("tag_a", "tag_b")
        .agg(F.sum("posts").alias("posts_both"))
        .filter(col("posts_both") >= min_posts)
    )
    pairs = frequent_tags.renamed("tag_a", "posts_a").join_to(pairs, ["tag_a"])
    pairs = frequent_tags.renamed("tag_b", "posts_b").join_to(pairs, ["tag_b"])
    jaccard_expr = "posts_both / (posts_a + posts_b - posts_both) as strength"
    return pairs.selectExpr(
        "tag_a", "tag_b", "posts_both", "posts_a", "posts_b", jaccard_expr
    )


def find_tag_communities(pairs: DataFrame, min_strength: float = 0.1) -> DataFrame:
    """Find connected components over pairs of at least ``min_strength``, each named by its first tag in sort order."""
    edges = pairs.filter(col("strength") >= min_strength).selectExpr(
        "tag_a as node", "tag_b as neighbour"
    )
    members = connected_components(edges)
    communities = Lookup.of(
        members.groupBy("component").agg(
            F.min("node").alias("community"), count("*").alias("community_size")
        )
    )
    return communities.join_to(members, ["component"]).selectExpr(
        "node as hashtag", "community", "community_size"
    )


def _block_pairs(
    tag_sets: DataFrame, frequent_tags: DataFrame, block_size: int
) -> DataFrame:
    """Split large tag sets into blocks and distribute the block pairs across partitions.

    Tags too rare to be in any reported pair are pruned first, which removes most of a set of one-off tags.
    """
    block_id = pmod(xxhash64("tag"), col("n_blocks"))
    blocks = (
        tag_sets.select(
            sha2(to_json("tags"), 256).alias("pile"),
            ceil(size("tags") / block_size).alias("n_blocks"),
            "posts",
            "tags",
        )
        .select("pile", "n_blocks", "posts", explode("tags").alias("tag"))
        .join(frequent_tags, "tag", "left_semi")
        .groupBy("pile", "n_blocks", "posts", block_id.alias("block"))
        .agg(collect_list("tag").alias("first"))
        .withColumn("partner", expr("explode(sequence(0L, n_blocks - 1))"))
    )
    right_blocks = blocks.selectExpr(
        "pile", "partner as block", "block as partner", "first as second"
    )
    # Set the partition count explicitly to prevent AQE coalescing: these rows are small but explode into many pairs.
    join_keys = ["pile", "block", "partner"]
    n_partitions = shuffle_partitions(blocks)
    block_pairs = blocks.repartition(n_partitions, *join_keys).join(
        right_blocks.repartition(n_partitions, *join_keys), join_keys
    )
    return block_pairs.select("first", "second", "posts")
