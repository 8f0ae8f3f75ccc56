"""Topic modelling for posts that mention a tracked keyword.

Posts are too short to model as topic mixtures, so they are clustered with spherical k-means over
IDF-weighted word vectors. Every iteration scans all posts. Feature hashing bounds the model size
without dropping any words.
"""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    exists,
    explode,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    unwrap_udt,
)

from tagtide.functions.columns import once
from tagtide.functions.text import hash_terms, hashtags, words
from tagtide.functions.times import HOUR, window_start
from tagtide.operators.grouping import top_n_per_group
from tagtide.operators.joins import Lookup
from tagtide.operators.wordlists import Keywords, WordList
from tagtide.session import materialize

LINKS_AND_MENTIONS = r"https?://\S+|@\w+"


def hourly_topics(
    posts: DataFrame,
    keywords: Keywords,
    stop_words: DataFrame,
    n_topics: int = 12,
    n_terms: int = 6,
    min_word_length: int = 3,
    min_posts: int = 3,
    n_buckets: int = 2**18,
) -> DataFrame:
    """Compute the post count, untagged post count and topic share per keyword, hour and topic.

    Topics are numbered from 1 and described by their ``top_terms``. Keywords, stop words and words shorter
    than ``min_word_length`` are ignored as uninformative, as are hash buckets that occur in all posts or in
    fewer than ``min_posts``. Posts with no remaining features are assigned to topic 0.
    """
    tracked = keywords.track(posts).withColumn(
        "text", regexp_replace("content", LINKS_AND_MENTIONS, " ")
    )
    long_words = F.filter(words("text"), lambda word: length(word) >= min_word_length)
    documents = materialize(
        WordList(stop_words.selectExpr("word", "word as value").dropna())
        .attach(tracked, "text", "stop_words")
        .select(
            "keywords",
            window_start("posted_at", HOUR).alias("hour_start"),
            (size(hashtags("content")) == 0).alias("untagged"),
            array_except(long_words, concat("keywords", "stop_words")).alias("words"),
        )
    )
    assignments = materialize(_assign_topics(documents, n_topics, min_posts, n_buckets))
    topic_counts = (
        assignments.withColumn("keyword", explode("keywords"))
        .groupBy("keyword", "hour_start", "topic")
        .agg(count("*").alias("n_posts"), count_if("untagged").alias("n_untagged"))
    )
    share = col("n_posts") / F.sum("n_posts").over(
        Window.partitionBy("keyword", "hour_start")
    )
    return (
        Lookup.of(_top_terms(assignments, n_terms))
        .join_to(topic_counts, ["topic"], "left")
        .fillna("", "top_terms")
        .select(
            "keyword",
            "hour_start",
            "topic",
            "top_terms",
            "n_posts",
            "n_untagged",
            share.alias("topic_share"),
        )
    )


def _assign_topics(
    documents: DataFrame, n_topics: int, min_posts: int, n_buckets: int
) -> DataFrame:
    """Cluster the documents and add a ``topic`` column."""
    if documents.filter("size(words) > 0").isEmpty():
        return _with_default_topic(documents)
    hashed = documents.withColumn("buckets", hash_terms("words", n_buckets))
    stages = [
        CountVectorizer(
            inputCol="buckets", outputCol="present", vocabSize=n_buckets, binary=True
        ),
        IDF(inputCol="present", outputCol="weighted", minDocFreq=min_posts),
    ]
    weighted = Pipeline(stages=stages).fit(hashed).transform(hashed)
    vectors = weighted.select(*documents.columns, once(features=col("weighted")))
    is_nonzero = exists(unwrap_udt("features")["values"], lambda weight: weight > 0)
    nonzero_df = vectors.filter(is_nonzero)
    default_topic_df = _with_default_topic(vectors.filter(~is_nonzero).drop("features"))
    if nonzero_df.isEmpty():
        return default_topic_df
    model = KMeans(k=n_topics, distanceMeasure="cosine", maxIter=12, seed=7).fit(
        nonzero_df
    )
    return (
        model.transform(nonzero_df)
        .select(*documents.columns, (col("prediction") + 1).alias("topic"))
        .union(default_topic_df)
    )


def _top_terms(assignments: DataFrame, n_terms: int) -> DataFrame:
    """Return each topic's top terms, ranked by frequency in the topic times exclusivity to it."""
    term_counts = (
        assignments.filter("topic > 0")
        .withColumn("word", explode("words"))
        .groupBy("topic", "word")
        .count()
    )
    relevance = col("count") * (
        col("count") / F.sum("count").over(Window.partitionBy("word"))
    )
    top_terms = top_n_per_group(
        term_counts.withColumn("telling", relevance),
        ["topic"],
        [desc("telling"), "word"],
        n_terms,
        "place",
    )
    sorted_terms = sort_array(collect_list(struct("place", "word")))["word"]
    return top_terms.groupBy("topic").agg(
        array_join(sorted_terms, " ").alias("top_terms")
    )


def _with_default_topic(documents: DataFrame) -> DataFrame:
    return documents.withColumn("topic", lit(0))
