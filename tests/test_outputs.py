"""Tests for append folders, versioned outputs, JSON exports and the shared folder."""

import json
from pathlib import Path
from unittest.mock import Mock

import pytest

from tagtide.jobs import serving
from tagtide.jobs.archive import catalog_fields
from tagtide.plans.common import READ_TIME
from tagtide.session import SHARED_FOLDER_SETTING, new_scratch_path, shared_folder
from tagtide.sources.dataset import open_dataset
from tagtide.sources.folders import (
    AppendFolder,
    VersionedOutput,
    publish_documents,
    publish_table,
    read_table,
)
from tests.support import assert_same_rows, make_event, messages, rows


def documents(spark, output_path) -> list[dict]:
    files = Path(VersionedOutput(spark, str(output_path)).current().uri).glob("*.json")
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def test_folder_append_is_idempotent_per_label(spark, tmp_path):
    folder = AppendFolder(spark, str(tmp_path), "id bigint")
    for label in ("a", "a", "b"):
        folder.append(spark.range(2), label)

    assert_same_rows(rows(folder.read()), [(0,), (1,)] * 2)


def test_failed_publish_preserves_previous_version(spark, tmp_path):
    output_path = str(tmp_path)
    publish_table(spark.range(1), output_path)
    with pytest.raises(OSError), VersionedOutput(
        spark, output_path
    ).publishing() as version:
        spark.range(5).write.parquet(version.uri)
        raise OSError("planned interruption")
    assert read_table(spark, output_path, "id bigint").count() == 1

    publish_table(spark.range(3), output_path)
    assert read_table(spark, output_path, "id bigint").count() == 3


@pytest.mark.parametrize(
    ("export", "fields"),
    [
        (
            serving.export_sentiments,
            {"length", "date", "hostile", "negative", "neutral", "positive"},
        ),
        (serving.export_hashtag_text, {"hashtags"}),
        (serving.export_activity, {"id", "date", "user"}),
    ],
)
def test_exports_write_one_document_per_row(spark, odd_dir, tmp_path, export, fields):
    exported_df = export(open_dataset(spark, odd_dir), READ_TIME, str(tmp_path))

    written_documents = documents(spark, tmp_path)
    assert len(written_documents) == exported_df.count()
    assert all(fields <= document.keys() for document in written_documents)


def test_large_document_is_read_back_without_truncation(spark, tmp_path):
    document_df = publish_documents(
        spark.range(1).selectExpr("repeat('#a ', 7000000 + int(id)) as text"),
        str(tmp_path),
    )

    assert rows(document_df.selectExpr("length(text)")) == [(21_000_000,)]


def test_recent_posts_are_exported_as_single_document(spark, odd_dir, tmp_path):
    recent_posts = sorted(
        rows(serving.export_recent_posts(open_dataset(spark, odd_dir), str(tmp_path)))
    )

    assert documents(spark, tmp_path) == [
        {
            "length": 100,
            "date": [row[2] for row in recent_posts],
            "content": [row[3] for row in recent_posts],
        }
    ]


def test_field_catalog_reports_exceeded_field_limit(spark, tmp_path):
    catalog_fields(messages(spark, [make_event()]), str(tmp_path), limit=7)

    assert documents(spark, tmp_path / "limit") == [
        {"n_fields": 8, "field_limit": 7, "over_limit": True}
    ]


def mock_cluster_session(conf: dict):
    spark_context = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    return Mock(conf=conf, sparkContext=spark_context)


def test_scratch_paths_use_configured_shared_folder():
    spark = mock_cluster_session({SHARED_FOLDER_SETTING: "hdfs:///shared"})

    assert new_scratch_path(spark, "test").startswith("hdfs:///shared/")
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_requires_shared_folder_setting():
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(mock_cluster_session({}))
