import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df


@pytest.fixture
def dataset(spark, tmp_path):
    """Return a function that writes ``name=(schema, rows)`` tables to Parquet and returns their directory."""

    def write_tables(**tables: tuple[str, list]) -> str:
        for name, (schema, records) in tables.items():
            with_conflicting_columns(create_df(spark, schema, records)).repartition(
                3
            ).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write_tables


@pytest.fixture(scope="session")
def medium_rows(medium_dir):
    """Return a function that reads selected columns of a table in the medium dataset as tuples."""

    def read_rows(name: str, *columns: str) -> list[tuple]:
        return list(
            zip(
                *pq.read_table(f"{medium_dir}/{name}.parquet", columns=list(columns))
                .to_pydict()
                .values()
            )
        )

    return read_rows
