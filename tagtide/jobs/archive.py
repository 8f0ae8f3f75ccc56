"""Jobs that derive tables from the raw event archive. Each returns its output table, read back from storage."""

import logging

from pyspark.sql import DataFrame

from tagtide.operators import events, fields
from tagtide.operators.archive import typed_view
from tagtide.sources.folders import publish_documents, publish_table

logger = logging.getLogger(__name__)


def quarantine_rejects(archive: DataFrame, output: str) -> DataFrame:
    """Write each invalid event in full, along with the first validation rule it fails."""
    return publish_table(events.rejected(events.validate(archive)), output)


def write_authors(archive: DataFrame, output: str) -> DataFrame:
    """Write the author table: one row per ``user_id``, with the latest profile."""
    return publish_table(events.author_profiles(archive), output)


def write_typed_archive(archive: DataFrame, output: str) -> DataFrame:
    """Write the declared fields as typed columns alongside the full payload."""
    return publish_table(typed_view(archive), output)


def catalog_fields(
    archive: DataFrame, output: str, limit: int = fields.FIELD_LIMIT
) -> DataFrame:
    """Write a ``catalog`` of all fields and a ``limit`` report on whether the field count exceeds the limit."""
    catalog = publish_table(fields.build_field_catalog(archive), f"{output}/catalog")
    report = publish_documents(
        fields.field_limit_report(catalog, limit), f"{output}/limit"
    ).first()
    level = logging.WARNING if report.over_limit else logging.INFO
    logger.log(
        level, "The archive has %d fields; the limit is %d", report.n_fields, limit
    )
    return catalog
