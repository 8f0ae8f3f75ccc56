"""Chart datasets for the sentiment timeline, tag cloud, activity histogram and hashtag streamgraph."""

import math
from datetime import datetime, timedelta
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    floor,
    greatest,
    inline,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from tagtide.functions.text import cloud_terms
from tagtide.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    as_utc,
    timestamp_literal,
    to_micros,
    shift_timestamp,
    window_start,
)
from tagtide.operators import sentiment
from tagtide.operators.grouping import top_n, with_global_aggregates
from tagtide.operators.series import (
    generate_time_series,
    fill_missing_windows,
    get_time_range,
)
from tagtide.session import materialize

# Tag cloud font sizes at zero weight and at the maximum weight.
SMALLEST_FONT = 10
LARGEST_FONT = 100

TermWeight = Literal["windows", "occurrences"]


def diverging_bands(counts: DataFrame, time_col: str) -> DataFrame:
    """Unpivot four class counts into stacked bands, hostile and negative below zero, and add the axis range."""
    bands = counts.selectExpr(
        time_col,
        """stack(4,
            'hostile',  hostile,  -hostile,  -hostile,            0L,
            'negative', negative, -negative, -hostile - negative, -hostile,
            'neutral',  neutral,  neutral,   0L,                  neutral,
            'positive', positive, positive,  neutral,             neutral + positive
        ) as (sentiment, n_posts, signed_count, band_low, band_high)""",
    )
    return with_global_aggregates(
        bands, axis_low=F.min("band_low"), axis_high=F.max("band_high")
    )


def sentiment_timeline(
    sentiments: DataFrame, minutes: int = 10, until: datetime | None = None
) -> DataFrame:
    """Return diverging bands for the last ``minutes`` of a stored series, or the last completed by ``until``.

    Missing minutes are filled with zeros.
    """
    last_window_end = (
        window_start(timestamp_literal(until), MINUTE) if until else F.max("window_end")
    )
    time_range = sentiments.agg(
        shift_timestamp(last_window_end, (1 - minutes) * MINUTE).alias("first"),
        last_window_end.alias("last"),
    )
    return diverging_bands(
        fill_missing_windows(sentiments, time_range, short=True), "window_end"
    ).drop("n_posts")


def hourly_sentiment_stack(scored_posts: DataFrame) -> DataFrame:
    """Return diverging bands for every hour with a scored post. Very positive posts count as positive."""
    counts = (
        scored_posts.filter("score is not null")
        .groupBy(window_start("posted_at", HOUR).alias("hour_start"))
        .agg(*sentiment.class_counts("fold"))
    )
    return diverging_bands(materialize(counts), "hour_start").drop("signed_count")


def term_frequencies(
    windows: DataFrame, stop_words: DataFrame, weight: TermWeight
) -> DataFrame:
    """Compute the weight ``n`` of each term in the stored hashtags, as a window count or occurrence count."""
    tag_counts = (
        windows.groupBy("hashtag").agg(count("*").alias("n"))
        if weight == "windows"
        else windows.filter("counts > 0")
        .groupBy("hashtag")
        .agg(F.sum("counts").alias("n"))
    )
    return (
        tag_counts.select(explode(cloud_terms("hashtag")).alias("term"), "n")
        .groupBy("term")
        .agg(F.sum("n").alias("n"))
        .join(stop_words.selectExpr("word as term"), "term", "left_anti")
    )


def with_font_size(terms: DataFrame) -> DataFrame:
    """Add a ``font_size`` that scales linearly with the weight ``n``, from zero to the maximum weight."""
    size = SMALLEST_FONT + float(LARGEST_FONT - SMALLEST_FONT) * col("n") / col(
        "heaviest"
    )
    return with_global_aggregates(terms, heaviest=F.max("n")).select(
        *terms.columns, size.alias("font_size")
    )


def tag_cloud(
    windows: DataFrame,
    stop_words: DataFrame,
    n: int = 250,
    weight: TermWeight = "windows",
) -> DataFrame:
    """Return the top ``n`` terms by weight, with their font sizes."""
    top_terms = top_n(
        term_frequencies(windows, stop_words, weight),
        [desc("n"), "term"],
        n,
        "term_rank",
    )
    return with_font_size(top_terms).select("term", "n", "font_size", "term_rank")


def activity_histogram(
    activity: DataFrame, as_of: datetime, period: timedelta = DAY
) -> DataFrame:
    """Count posts per clock hour in the ``period`` up to and including ``as_of``, and add the peak count.

    Empty bins are kept, and the first and last bins are clipped to the period.
    """
    end = as_utc(as_of)
    start = end - period
    first_hour = start.replace(minute=0, second=0, microsecond=0)
    n_bins = math.ceil((end - first_hour) / HOUR)
    origin = unix_micros(timestamp_literal(first_hour))

    bin_index = least(
        floor((unix_micros("posted_at") - origin) / to_micros(HOUR)), lit(n_bins - 1)
    )
    period_activity = activity.filter(
        col("posted_at").between(timestamp_literal(start), timestamp_literal(end))
    )
    counts = period_activity.groupBy(bin_index.alias("id")).count()

    hour_start = timestamp_micros(origin + col("id") * to_micros(HOUR))
    bins = activity.sparkSession.range(n_bins, numPartitions=1).join(
        counts, "id", "left"
    )
    histogram = bins.select(
        greatest(hour_start, timestamp_literal(start)).alias("bin_start"),
        least(shift_timestamp(hour_start, HOUR), timestamp_literal(end)).alias(
            "bin_end"
        ),
        coalesce("count", lit(0)).alias("n_posts"),
    )
    return with_global_aggregates(histogram, peak=F.max("n_posts"))


def streamgraph(tagged_posts: DataFrame, n_layers: int = 10) -> DataFrame:
    """Build hourly stacked layers for the top tags, centred on zero, from the first post to the last."""
    # Keep untagged posts under a null hashtag, because they also determine the time range.
    hourly_counts = (
        tagged_posts.select(
            window_start("posted_at", HOUR).alias("hour_start"),
            explode_outer("hashtags").alias("hashtag"),
        )
        .groupBy("hour_start", "hashtag")
        .agg(count("*").alias("occurrences"))
        .transform(materialize)
    )
    totals = (
        hourly_counts.filter("hashtag is not null")
        .groupBy("hashtag")
        .agg(F.sum("occurrences").alias("total"))
    )
    layers = top_n(totals, [desc("total"), "hashtag"], n_layers, "layer").select(
        "hashtag", "layer"
    )
    all_layers = layers.agg(collect_list(struct("hashtag", "layer"))).scalar()
    hours = generate_time_series(
        get_time_range(hourly_counts, "hour_start"), HOUR, "hour_start"
    )
    grid = hours.withColumn("layers", all_layers).select("hour_start", inline("layers"))
    layer_counts = hourly_counts.join(broadcast(layers), "hashtag", "left_semi")

    hour_window = Window.partitionBy("hour_start")
    band_high = (
        F.sum("occurrences").over(hour_window.orderBy("layer"))
        - F.sum("occurrences").over(hour_window) / 2
    )
    return (
        grid.join(layer_counts, ["hour_start", "hashtag"], "left")
        .fillna({"occurrences": 0})
        .withColumns(
            {"band_low": band_high - col("occurrences"), "band_high": band_high}
        )
    )
