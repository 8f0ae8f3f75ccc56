"""CLI subcommands. Each one opens its input and output locations and delegates to a single job.

A command returns the streaming queries it started, a DataFrame to display or save, or None.
"""

import inspect
from datetime import date, datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tagtide.jobs import archive as archive_jobs
from tagtide.jobs import maintenance, serving, training
from tagtide.models.lexicon import LexiconScorer, default_lexicon
from tagtide.models.pretrained import load_onnx_scorer
from tagtide.operators.events import post_writes
from tagtide.operators.sentiment import Scorer
from tagtide.operators.wordlists import Keywords
from tagtide.plans.catalog import QUERIES
from tagtide.sources import schemas
from tagtide.sources.channels import open_channel, open_source
from tagtide.sources.folders import read_table
from tagtide.sources.store import Store
from tagtide.streaming import (
    activity,
    chain,
    closing,
    collect,
    counts,
    digest,
    heavy,
    ingest,
    reposts,
    trends,
)
from tagtide.streaming.run import Run

TABLES = {
    spec.name: spec
    for spec in (
        *schemas.STORED_TABLES,
        activity.SESSIONS,
        counts.ARRIVAL_SENTIMENTS,
        counts.ON_TIME_HASHTAGS,
        counts.POST_VOLUME,
        heavy.HASHTAG_SUMMARY,
        maintenance.ROLLUPS,
        maintenance.USER_SKETCHES,
        trends.KEYWORD_SENTIMENT,
        trends.NEGATIVITY_ALERTS,
        trends.SLIDING_TRENDS,
    )
}
MONITORS = {
    "hashtags": counts.count_hashtags,
    "on-time-hashtags": counts.count_on_time,
    "sliding-trends": trends.rank_sliding_trends,
    "heavy-hashtags": heavy.summarise_hashtags,
    "volume": counts.measure_volume,
    "activity": activity.record_activity,
    "sessions": activity.track_sessions,
}
FOLLOWERS = {
    "first-deliveries": activity.deduplicate,
    "closed-hashtags": closing.close_hashtag_windows,
}
EXPORTS = {
    "sentiments": lambda store, as_of, output, page_size=None: serving.export_sentiments(
        store, as_of, output
    ),
    "hashtags": serving.export_hashtag_text,
    "activity": serving.export_activity,
    "posts": lambda store, as_of, output, page_size=100: serving.export_recent_posts(
        store, output, page_size
    ),
}
ARCHIVE_TABLES = {
    "rejects": archive_jobs.quarantine_rejects,
    "authors": archive_jobs.write_authors,
    "typed": archive_jobs.write_typed_archive,
    "fields": archive_jobs.catalog_fields,
}


def run_collect(
    spark: SparkSession, source: str, keywords: str, archive: str, output: str, run: Run
) -> StreamingQuery:
    """Archive and forward raw events that match a tracked keyword."""
    sink = open_channel(spark, output)
    return collect.collect(
        open_source(spark, source), _load_keywords(spark, keywords), archive, sink, run
    )


def run_ingest(
    spark: SparkSession, source: str, output: str, quarantine: str, run: Run
) -> StreamingQuery:
    """Publish valid raw events as post messages and quarantine invalid events."""
    return ingest.ingest(
        open_source(spark, source), open_channel(spark, output), quarantine, run
    )


def run_digest(
    spark: SparkSession, source: str, store: str, run: Run, scorer: str | None = None
) -> StreamingQuery:
    """Stream post messages into the post, activity, hashtag and sentiment tables."""
    return digest.digest(
        open_source(spark, source),
        Store(spark, store),
        _build_scorer(spark, scorer),
        run,
    )


def run_chain(
    spark: SparkSession,
    source: str,
    keywords: str,
    root: str,
    run: Run,
    scorer: str | None = None,
) -> list[StreamingQuery]:
    """Run the collect, ingest and digest stages in a single Spark application."""
    feed = open_source(spark, source)
    return chain.chain(
        spark,
        feed,
        _load_keywords(spark, keywords),
        _build_scorer(spark, scorer),
        root,
        run,
    )


def run_account(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile hourly message counts across the stages of the chain pipeline."""
    return chain.reconcile_hourly_counts(spark, root)


def run_monitor(
    spark: SparkSession, what: Literal[*MONITORS], source: str, store: str, run: Run
) -> StreamingQuery:
    """Incrementally update the selected table from post messages."""
    return MONITORS[what](_read_post_stream(spark, source), Store(spark, store), run)


def run_monitor_sentiment(
    spark: SparkSession,
    by: Literal["posting", "arrival"],
    source: str,
    store: str,
    run: Run,
    scorer: str | None = None,
) -> StreamingQuery:
    """Maintain per-minute sentiment counts by posting time or arrival time."""
    job = (
        counts.count_sentiments if by == "posting" else counts.count_arrival_sentiments
    )
    return job(
        _read_post_stream(spark, source),
        Store(spark, store),
        _build_scorer(spark, scorer),
        run,
    )


def run_alert(
    spark: SparkSession,
    source: str,
    store: str,
    keywords: str,
    run: Run,
    scorer: str | None = None,
) -> StreamingQuery:
    """Record alerts for keywords whose posts become mostly negative."""
    tracked = _load_keywords(spark, keywords)
    return trends.alert_on_negativity(
        _read_post_stream(spark, source),
        Store(spark, store),
        tracked,
        _build_scorer(spark, scorer),
        run,
    )


def run_follow(
    spark: SparkSession, what: Literal[*FOLLOWERS], source: str, output: str, run: Run
) -> StreamingQuery:
    """Stream deduplicated posts or finalised hashtag windows to a folder."""
    return FOLLOWERS[what](_read_post_stream(spark, source), output, run)


def run_early_reposts(
    spark: SparkSession, source: str, output: str, run: Run
) -> StreamingQuery:
    """Join reposts in the raw feed to originals posted within the preceding hour."""
    return reposts.match_early_reposts(open_source(spark, source), output, run)


def run_read(
    spark: SparkSession, table: Literal[*TABLES], store: str, as_of: datetime
) -> DataFrame:
    """Read the current, unexpired rows of a keyed table."""
    return Store(spark, store).log(TABLES[table]).live(as_of)


def run_dominant_hashtags(spark: SparkSession, store: str) -> DataFrame:
    """Report the heavy hitters found by the heavy-hashtags monitor."""
    return heavy.get_heavy_hitters(Store(spark, store))


def run_export(
    spark: SparkSession,
    what: Literal[*EXPORTS],
    store: str,
    output: str,
    as_of: datetime,
    page_size: int | None = None,
) -> None:
    """Export a stored table as JSON documents for chart clients."""
    EXPORTS[what](Store(spark, store), as_of, output, *[page_size] if page_size else [])


def run_timeline(
    spark: SparkSession, store: str, as_of: datetime, fill: bool = False
) -> DataFrame:
    """Compute the sentiment timeline."""
    return serving.sentiment_timeline(Store(spark, store), as_of, fill)


def run_tag_cloud(
    spark: SparkSession, store: str, as_of: datetime, stop_words: str | None = None
) -> DataFrame:
    """Compute the tag cloud."""
    stop_words_df = (
        read_table(spark, stop_words, schemas.STOP_WORDS) if stop_words else None
    )
    return serving.tag_cloud(Store(spark, store), as_of, stop_words_df)


def run_histogram(spark: SparkSession, store: str, as_of: datetime) -> DataFrame:
    """Compute the activity histogram."""
    return serving.activity_histogram(Store(spark, store), as_of)


def run_load(
    spark: SparkSession, table: Literal[*TABLES], log: str, store: str
) -> None:
    """Upsert a write log into a table in daily increments."""
    spec = TABLES[table]
    maintenance.load_increments(
        read_table(spark, log, spec.write_schema), Store(spark, store).table(spec)
    )


def run_compact(
    spark: SparkSession, table: Literal[*TABLES], store: str, as_of: datetime
) -> None:
    """Compact a table by dropping superseded and expired rows, and print the obsolete folders."""
    for folder in maintenance.compact(Store(spark, store), TABLES[table], as_of):
        print(folder)


def run_backfill(
    spark: SparkSession, archive: str, store: str, quarantine: str
) -> DataFrame:
    """Backfill the post table from the archive and report inserted and updated row counts."""
    changes = maintenance.backfill_posts(
        read_table(spark, archive, schemas.MESSAGES), Store(spark, store), quarantine
    )
    return changes.groupBy("merge_action").count()


def run_check_hashtags(
    spark: SparkSession, store: str, messages: str | None = None
) -> DataFrame:
    """Compare each day of the hashtag table with counts recomputed from post messages (default: stored posts)."""
    return maintenance.check_hashtags(
        Store(spark, store), _read_deliveries(spark, messages)
    )


def run_repair_hashtags(
    spark: SparkSession, store: str, day: date, messages: str | None = None
) -> None:
    """Overwrite one day of the hashtag table with counts recomputed from post messages (default: stored posts)."""
    maintenance.repair_hashtag_day(
        Store(spark, store), day, deliveries=_read_deliveries(spark, messages)
    )


def run_roll_up(
    spark: SparkSession, store: str, day: date | None = None, afresh: bool = False
) -> None:
    """Store hourly and daily hashtag rollups that persist beyond the hashtag table's 24-hour TTL."""
    maintenance.roll_up_hashtags(Store(spark, store), Store(spark, store), day, afresh)


def run_sketch_users(spark: SparkSession, store: str) -> DataFrame:
    """Update the hourly user sketches, and estimate active users from them."""
    return maintenance.sketch_users(Store(spark, store), Store(spark, store))


def run_retention(spark: SparkSession, store: str, as_of: datetime) -> DataFrame:
    """Count duplicate, superseded, expired and live rows in the post, activity, hashtag and sentiment tables."""
    return maintenance.retention_report(Store(spark, store), as_of)


def run_derive(
    spark: SparkSession, what: Literal[*ARCHIVE_TABLES], archive: str, output: str
) -> None:
    """Derive a table from the archive."""
    ARCHIVE_TABLES[what](read_table(spark, archive, schemas.MESSAGES), output)


def run_train(spark: SparkSession, labelled: str, output: str) -> DataFrame:
    """Train a sentiment scorer and evaluate it on held-out sentences."""
    return training.train_scorer(
        read_table(spark, labelled, schemas.LABELLED_SENTENCES), output
    )


def run_tune(spark: SparkSession, labelled: str, output: str) -> DataFrame:
    """Tune scorer hyperparameters with cross-validation and save the best model."""
    return training.tune_scorer(
        read_table(spark, labelled, schemas.LABELLED_SENTENCES), output
    )


def run_learn_lexicon(
    spark: SparkSession, labelled: str, lexicon: str, output: str
) -> DataFrame:
    """Learn word weights from labelled sentences."""
    sentences = read_table(spark, labelled, schemas.LABELLED_SENTENCES)
    return training.learn_lexicon(
        sentences, read_table(spark, lexicon, schemas.LEXICON), output
    )


def run_score(
    spark: SparkSession, store: str, output: str, scorer: str | None = None
) -> None:
    """Write every stored post with its sentiment class."""
    training.score_stored_posts(
        Store(spark, store), _build_scorer(spark, scorer), output
    )


def run_query(
    spark: SparkSession,
    name: Literal[*QUERIES],
    data: str,
    as_of: datetime,
    day: date | None = None,
    model: str | None = None,
) -> DataFrame:
    """Run a named query on a dataset or on the output of the chain pipeline."""
    query = QUERIES[name]
    options = {"as_of": as_of, "day": day, "model": model}
    query_params = inspect.signature(query).parameters
    return query(
        spark,
        data,
        **{
            key: value
            for key, value in options.items()
            if value and key in query_params
        },
    )


def _read_post_stream(spark: SparkSession, source: str) -> DataFrame:
    return post_writes(open_source(spark, source).stream())


def _read_deliveries(spark: SparkSession, messages: str | None) -> DataFrame | None:
    return (
        post_writes(read_table(spark, messages, schemas.MESSAGES)) if messages else None
    )


def _load_keywords(spark: SparkSession, location: str) -> Keywords:
    return Keywords(read_table(spark, location, schemas.TRACK_KEYWORDS))


def _build_scorer(spark: SparkSession, description: str | None) -> Scorer:
    if description is None:
        return LexiconScorer(default_lexicon(spark))
    match description.split(":", 1):
        case ["lexicon", location]:
            return LexiconScorer(read_table(spark, location, schemas.LEXICON))
        case ["trained", location]:
            return training.load_scorer(spark, location)
        case ["onnx", location]:
            return load_onnx_scorer(spark, location)
    raise ValueError(
        f"Expected lexicon:<table>, trained:<folder> or onnx:<folder>, not {description!r}"
    )
