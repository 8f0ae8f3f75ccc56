"""Run NumPy and Arrow code in Spark tasks on size-bounded batches of rows."""

import ctypes
import io
import sys
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tagtide
from tagtide.llm import files
from tagtide.llm.arrays import slices_by_size
from tagtide.session import new_scratch_path

# Intermediate arrays take roughly 20 times the memory of the text batch they are derived from.
BATCH_BYTES = 2 * 2**20
# Batches are copied several times in transit to Python. Spark's default suits short rows, not documents.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "6m"

Columns = Sequence
Batches = Iterator[pa.RecordBatch]

_contexts_with_library = weakref.WeakSet()


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield columns in ``schema`` order."""
    build_batch = _make_batch_builder(df.sparkSession, schema)

    def process_partition(batches: Batches) -> Batches:
        yield from map(build_batch, func(batches))
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches bounded by ``text`` size. It must return columns in ``schema`` order."""
    return map_partitions(
        df,
        lambda batches: map(func, split_text_batches(batches, max_batch_bytes)),
        schema,
    )


def map_cogroups(
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
    left: GroupedData,
    right: GroupedData,
) -> DataFrame:
    """Apply ``func`` to the cogrouped rows of each key. The caller must keep group sizes bounded."""
    build_batch = _make_batch_builder(left.session, schema)

    def process_cogroup(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        return pa.Table.from_batches([build_batch(func(left_table, right_table))])

    return left.cogroup(right).applyInArrow(process_cogroup, schema)


def split_text_batches(batches: Batches, max_batch_bytes: int = BATCH_BYTES) -> Batches:
    """Split batches by row to at most ``max_batch_bytes`` of ``text`` each. An oversized row gets its own batch."""
    for batch in batches:
        for row_slice in slices_by_size(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), max_batch_bytes
        ):
            yield batch[row_slice]


def _make_batch_builder(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    _ship_library(spark)
    spark.conf.set(_BATCH_SETTING, spark.conf.get(_BATCH_SETTING, _BATCH_BYTES))
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_batch(columns: Columns) -> pa.RecordBatch:
        arrays = [
            (
                column.cast(data_type)
                if isinstance(column, pa.Array)
                else pa.array(column, data_type)
            )
            for column, data_type in zip(columns, arrow_schema.types, strict=True)
        ]
        return pa.record_batch(arrays, schema=arrow_schema)

    return build_batch


def _release_memory() -> None:
    """Release unused allocator memory so that idle workers do not stay at their peak memory usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def _ship_library(spark: SparkSession) -> None:
    """Ship the library to the executors once per SparkContext, so it does not need to be installed there."""
    context = spark.sparkContext
    package_dir = Path(tagtide.__file__).parent
    # If the library runs from an archive, --py-files has already distributed it to the executors.
    if context in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    location = files.qualify_path(
        spark, f"{new_scratch_path(spark, 'code')}/tagtide-{uuid.uuid4().hex}.zip"
    )
    files.upload(spark, location, buffer.getvalue())
    context.addPyFile(location)
    _contexts_with_library.add(context)
