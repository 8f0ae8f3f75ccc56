"""Manifest-based I/O for binary files that tasks write to shared storage.

Each task attempt writes uniquely named files and reports them as rows. Spark commits the rows of only one attempt
per task to the folder's manifest. Readers use the manifest, so orphan files from failed attempts are never read.
"""

import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from tagtide.session import shuffle_partitions

MANIFEST = "manifest"


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of ``location``, so that it resolves the same way on every node."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def require_unused_folder(spark: SparkSession, folder: str) -> str:
    """Return the qualified URI of ``folder``, raising ``FileExistsError`` if it already has a manifest."""
    fs, manifest_path = _resolve_hadoop_path(spark, f"{folder}/{MANIFEST}")
    if fs.exists(manifest_path):
        raise FileExistsError(f"{folder} already has a manifest")
    return qualify_path(spark, folder)


def upload(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file from the driver. The file must not already exist."""
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def unique_file_name(stem: str, suffix: str) -> str:
    return f"{stem}-{uuid.uuid4().hex}{suffix}"


def create(location: str) -> pa.NativeFile:
    """Open a new file for writing at a qualified URI."""
    fs, path = _resolve_arrow_path(location)
    fs.create_dir(path.rpartition("/")[0])
    return fs.open_output_stream(path, compression=None, buffer_size=2**20)


def open_file(location: str) -> pa.NativeFile:
    """Open the file at a qualified URI for reading. Files ending in ``.gz`` are decompressed automatically."""
    fs, path = _resolve_arrow_path(location)
    return fs.open_input_stream(path)


def write_manifest(entries: DataFrame, folder: str) -> None:
    entries.write.parquet(f"{folder}/{MANIFEST}")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file in the folder's manifest, with its qualified URI in ``location``."""
    entries = spark.read.parquet(f"{folder}/{MANIFEST}")
    return entries.withColumn(
        "location", concat(lit(f"{qualify_path(spark, folder)}/"), "file")
    )


def distribute_files(entries: DataFrame) -> DataFrame:
    """Repartition a file listing for parallelism, since its rows are small but expensive to process."""
    return entries.repartition(shuffle_partitions(entries))


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def _resolve_arrow_path(location: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(location, safe=":/@"))
