"""Input loaders and temporary storage helpers shared by the queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tagtide.models.lexicon import LexiconScorer
from tagtide.operators.wordlists import Keywords
from tagtide.session import new_scratch_path
from tagtide.sources.dataset import Dataset, open_dataset
from tagtide.sources.store import Store
from tagtide.streaming.run import Run

# Default as-of timestamp for reading a dataset's write logs.
READ_TIME = datetime(2025, 3, 13, 12, 30, tzinfo=UTC)


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_dataset(spark, data_dir).read_texts("raw_events")


def load_lexicon_scorer(dataset: Dataset) -> LexiconScorer:
    return LexiconScorer(dataset.read("lexicon"))


def load_tracked_keywords(dataset: Dataset) -> Keywords:
    return Keywords(dataset.read("track_keywords"))


def create_temp_store(spark: SparkSession) -> Store:
    return Store(spark, new_scratch_path(spark, "store"))


def create_available_now_run(spark: SparkSession) -> Run:
    """Create a streaming run that starts from a new checkpoint, processes all available data and stops."""
    return Run(new_scratch_path(spark, "checkpoint"), interval=None)
