"""Approximate aggregations using bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
    xxhash64,
)

from tagtide.functions.times import (
    HOUR,
    to_micros,
    seconds_between,
    utc_date,
    window_start,
)

# 2**14 HyperLogLog registers: at most 16 KiB per sketch, for a standard error of 0.8%.
REGISTER_BITS = 14
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def user_sketch() -> Column:
    """Aggregate ``user_name`` into a HyperLogLog sketch. Names are hashed because sketches skip empty strings."""
    return hll_sketch_agg(xxhash64("user_name"), REGISTER_BITS)


def estimate_cardinality(sketch: Column) -> Column:
    """Estimate the number of distinct values in a sketch.

    The estimate of an unmerged sketch depends on input order. Merging the sketch with itself makes
    the estimate depend only on the set of values.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))


def estimate_hashtag_audience(tagged_posts: DataFrame) -> DataFrame:
    """Estimate distinct users per hashtag and day, ignoring null user names."""
    return (
        tagged_posts.filter("user_name is not null")
        .select(
            explode("hashtags").alias("hashtag"),
            utc_date("posted_at").alias("post_day"),
            "user_name",
        )
        .groupBy("hashtag", "post_day")
        .agg(estimate_cardinality(user_sketch()).alias("approx_users"))
    )


def hourly_user_sketches(activity: DataFrame) -> DataFrame:
    """Build a sketch of the ``users`` who posted in each clock hour, ignoring null user names."""
    user_posts = activity.filter("user_name is not null")
    return user_posts.groupBy(window_start("posted_at", HOUR).alias("hour_start")).agg(
        user_sketch().alias("users")
    )


def estimate_rolling_users(sketches: DataFrame, hours: int = 24) -> DataFrame:
    """Estimate active users for each hour with a sketch, and for the rolling window of ``hours`` ending with it."""
    target_hour = timestamp_micros(
        unix_micros("hour_start") + col("age") * to_micros(HOUR)
    )
    hour_users = when(col("age") == 0, estimate_cardinality(col("users")))
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(hours - 1))))
        .groupBy(target_hour.alias("hour_start"))
        .agg(
            F.max(hour_users).alias("hour_users"),
            estimate_cardinality(hll_union_agg("users")).alias("day_users"),
        )
        .filter("hour_users is not null")
    )


def delay_quantiles(
    writes: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Compute approximate percentiles of ingestion delay in seconds, per arrival hour."""
    delay = seconds_between("posted_at", "written_at")
    quantiles = percentile_approx(
        delay, [percentile / 100 for percentile in percentiles], PERCENTILE_ACCURACY
    )
    return (
        writes.groupBy(window_start("written_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("n_rows"),
            map_from_arrays(lit(list(percentiles)), quantiles).alias("delays"),
        )
        .select("*", explode("delays").alias("pct", "delay_seconds"))
        .select("hour_start", "pct", "n_rows", "delay_seconds")
    )


def merge_heavy_hitters(
    summary: DataFrame, counts: DataFrame, capacity: int
) -> DataFrame:
    """Merge exact ``(hashtag, n)`` counts into a single-row summary of at most ``capacity`` counters.

    Uses the Misra-Gries merge (Agarwal et al., "Mergeable Summaries", 2012): sum the counts, then
    subtract the largest count that does not fit from every counter. Regardless of batching, a counter
    never overestimates, and underestimates by at most ``total / (capacity + 1)``.
    """
    total = counts.select("n").union(summary.select("total")).agg(F.sum("n")).scalar()
    top_counters = (
        counts.unionByName(summary.select(inline("counters")))
        .groupBy("hashtag")
        .agg(F.sum("n").alias("n"))
        .orderBy(desc("n"))
        .limit(capacity + 1)
        .agg(
            sort_array(collect_list(struct("n", "hashtag")), asc=False).alias(
                "counters"
            )
        )
    )
    decrement = coalesce(get("counters", capacity)["n"], lit(0))
    decremented_counters = transform(
        "counters", lambda counter: counter.withField("n", counter["n"] - decrement)
    )
    return top_counters.select(
        coalesce(total, lit(0)).alias("total"),
        F.filter(decremented_counters, lambda counter: counter["n"] > 0).alias(
            "counters"
        ),
    )


def heavy_hashtags(summary: DataFrame, min_share: float) -> DataFrame:
    """Return the hashtags whose approximate count in ``summary`` is at least ``min_share`` of all occurrences."""
    counters = summary.select(inline("counters"), "total")
    return counters.filter(col("n") >= min_share * col("total")).selectExpr(
        "hashtag", "n as approx_count", "total"
    )
