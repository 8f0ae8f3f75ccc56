"""Check that streams with out-of-order batches and interrupted writes match a single pass over the full input."""

import random
import re
import uuid
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tagtide import session
from tagtide.plans.catalog import QUERIES
from tagtide.sources.dataset import SCHEMAS
from tagtide.sources.files import Location
from tests.support import assert_same_rows, rows, fetch_sql_rows, get_reference_sql

STREAMED_TABLES = {
    "raw_feed_to_tables": "raw_events",
    "digest_posts": "post_messages",
    "stream_hashtag_counts": "posts",
    "stream_sentiment_counts": "posts",
    "stream_post_volume": "posts",
    "stream_lateness_cutoff": "posts",
    "stream_sliding_trends": "posts",
    "stream_negativity_alerts": "posts",
    "stream_activity_table": "posts",
    "stream_user_sessions": "activity_writes",
    "stream_early_reposts": "raw_events",
}
N_PIECES = 2


@pytest.fixture
def run_in_pieces(spark, odd_dir, tmp_path, monkeypatch):
    # Keep scratch paths stable so that rerunning a query resumes from its checkpoint.
    fixed_uuid = uuid.uuid4()
    monkeypatch.setattr(session, "uuid", SimpleNamespace(uuid4=lambda: fixed_uuid))

    def run_query(name: str, streamed_table: str):
        for table in set(SCHEMAS) - {streamed_table}:
            (tmp_path / f"{table}.parquet").symlink_to(f"{odd_dir}/{table}.parquet")
        source_dir = tmp_path / f"{streamed_table}.parquet"
        source_dir.mkdir()
        full_table = pq.read_table(f"{odd_dir}/{streamed_table}.parquet")
        shuffled_indices = random.Random(1).sample(
            range(len(full_table)), len(full_table)
        )
        for batch_index in range(N_PIECES):
            pq.write_table(
                full_table.take(shuffled_indices[batch_index::N_PIECES]),
                source_dir / f"{batch_index}.parquet",
            )
            if batch_index == N_PIECES - 1:
                interrupted_writes = _interrupt_each_write_once(monkeypatch)
            result_df = _retry_on_interruption(
                lambda: QUERIES[name](spark, str(tmp_path))
            )
        assert interrupted_writes
        return result_df

    return run_query


def _interrupt_each_write_once(monkeypatch) -> set[str]:
    """Make every write fail once, after it has made its first file or folder visible."""
    original_move = Location.move_files_into
    interrupted_writes = set()

    def move_then_fail(source: Location, target: Location) -> None:
        original_move(source, target)
        staging_path = re.match(r".*/_staged/[^/]+", source.uri).group()
        if staging_path not in interrupted_writes:
            interrupted_writes.add(staging_path)
            raise OSError("planned interruption")

    monkeypatch.setattr(Location, "move_files_into", move_then_fail)
    return interrupted_writes


def _retry_on_interruption(job):
    while True:
        try:
            return job()
        except StreamingQueryException as error:
            if "planned interruption" not in str(error):
                raise


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_restarted_stream_matches_reference_sql(run_in_pieces, odd_db, name):
    result_df = run_in_pieces(name, STREAMED_TABLES[name])

    assert_same_rows(rows(result_df), fetch_sql_rows(odd_db, get_reference_sql(name)))


def test_deduplication_emits_exactly_one_input_row_per_post(run_in_pieces, odd_db):
    output_rows = rows(run_in_pieces("stream_dedupe_posts", "posts"))

    input_rows = fetch_sql_rows(
        odd_db, "select post_id, posted_at, write_id, user_name, content from posts"
    )
    assert set(output_rows) <= set(input_rows)
    assert_same_rows([row[:2] for row in output_rows], {row[:2] for row in input_rows})
