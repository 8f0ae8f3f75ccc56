"""File operations built on the Hadoop FileSystem API, so they work on any file system Spark supports."""

from copy import copy

from pyspark.sql import SparkSession


class Location:
    """A file or directory identified by ``location.uri``. Use ``location / "name"`` to get a child path."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> "Location":
        child = copy(self)
        child.uri, child._path = f"{self.uri}/{name}", self._path.suffix(f"/{name}")
        return child

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def names(self, pattern: str = "[^_.]*") -> list[str]:
        """Return the sorted entry names matching a glob. The default excludes those Spark treats as hidden."""
        if not self._system.isDirectory(self._path):
            return []
        jvm = self.spark._jvm
        statuses = self._system.listStatus(
            self._path, getattr(jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
        )
        # Fetch the listing as a single string, which takes one JVM call instead of three per entry.
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.split("\n") if path)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def touch(self) -> None:
        self._system.create(self._path, False).close()

    def rename(self, target: "Location") -> None:
        if not self._system.rename(self._path, target._path):
            raise OSError(f"Could not move {self.uri} to {target.uri}")

    def move_files_into(self, target: "Location") -> None:
        """Move this directory to ``target`` in a single rename. No-op if it is missing or ``target`` exists."""
        if self.exists() and not target.exists():
            self._system.mkdirs(target._path.getParent())
            self.rename(target)
