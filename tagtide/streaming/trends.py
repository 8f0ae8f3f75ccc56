"""Live rankings and alerts that can be revised by late-arriving posts.

Each job maintains running counts and updates only the affected part of its output.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tagtide.functions.times import MINUTE, window_end
from tagtide.operators import hashtags, sentiment
from tagtide.operators.sentiment import Scorer
from tagtide.operators.wordlists import Keywords
from tagtide.session import cached
from tagtide.sources.schemas import TableSpec
from tagtide.sources.store import Store
from tagtide.streaming.run import Run

SLIDING_TRENDS = TableSpec(
    "sliding_trends",
    {"window_end": "timestamp", "hashtag": "string"},
    {"counts": "bigint", "tag_rank": "int"},
)
KEYWORD_SENTIMENT = TableSpec(
    "keyword_tone",
    {"keyword": "string", "window_end": "timestamp"},
    {"n_posts": "bigint", "n_negative": "bigint"},
)
NEGATIVITY_ALERTS = TableSpec(
    "negativity_alerts", KEYWORD_SENTIMENT.key_types, KEYWORD_SENTIMENT.value_types
)


def rank_sliding_trends(
    posts: DataFrame,
    store: Store,
    run: Run,
    n: int = 10,
    length: timedelta = 15 * MINUTE,
    slide: timedelta = 5 * MINUTE,
) -> StreamingQuery:
    """Maintain the top ``n`` hashtags per sliding window, deleting tags that drop out of the ranking.

    Totals are kept in Spark's state store, and each batch receives only those it updated.
    """
    ranking = store.table(SLIDING_TRENDS).create()

    def write_batch(updated_counts: DataFrame, batch_label: str) -> None:
        # Counts only increase, so any top-n tag was either already ranked or updated in this batch.
        previous_ranking = ranking.last_writes(
            updated_counts.select("window_end").distinct()
        )
        candidates = (
            updated_counts.unionByName(
                previous_ranking.filter("not deleted").select(*updated_counts.columns)
            )
            .groupBy(*SLIDING_TRENDS.key)
            .agg(F.max("counts").alias("counts"))
        )
        ranking.replace(
            previous_ranking, hashtags.top_per_window(candidates, n), batch_label
        )

    tagged_posts = hashtags.with_hashtags(posts.select("posted_at", "content"))
    return run.for_each_change(
        hashtags.count_per_sliding_window(tagged_posts, length, slide),
        write_batch,
        ranking,
    )


def alert_on_negativity(
    posts: DataFrame,
    store: Store,
    keywords: Keywords,
    scorer: Scorer,
    run: Run,
    length: timedelta = 10 * MINUTE,
    min_posts: int = 5,
    min_percent: int = 60,
) -> StreamingQuery:
    """Maintain an alert for each keyword and window with mostly negative posts, retracting it if that changes."""
    totals = store.table(KEYWORD_SENTIMENT).create()
    alerts = store.table(NEGATIVITY_ALERTS).create()
    should_alert = (col("n_posts") >= min_posts) & (
        100 * col("n_negative") >= min_percent * col("n_posts")
    )

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        scored = sentiment.score_posts(keywords.track(batch_df), scorer)
        with cached(
            sentiment.aggregate_by_keyword(
                scored, window_end("posted_at", length).alias("window_end")
            )
        ) as counts:
            totals.accumulate(counts, batch_label)
            updated_keys = counts.select(*KEYWORD_SENTIMENT.key)
            alerts.replace(
                alerts.last_writes(updated_keys),
                totals.last_writes(updated_keys).filter(should_alert),
                batch_label,
            )

    return run.for_each_batch(
        posts.select("posted_at", "content"), write_batch, totals, alerts
    )
