"""Folder utilities for any Hadoop file system, and the commit protocol shared by all jobs.

Data is written to a hidden staging path and then renamed into place. Readers never see partial
output on file systems with atomic renames (HDFS, POSIX, object stores with a hierarchical
namespace). Each folder is assumed to have a single writer at a time.
"""

import tempfile
from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_root(spark: SparkSession) -> str:
    """Return the root folder for intermediate data, accessible to all executors.

    On a cluster, set it with ``spark.checkpoint.dir``. Only local sessions fall back to a
    temporary directory.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="roaslake-"))
    return context.getCheckpointDir()


def new_workspace(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the shared root."""
    return f"{get_shared_root(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def is_path(location: str) -> bool:
    """Return True for a path (``/data/orders``, ``./orders``, ``s3a://...``), False for a table name."""
    return "/" in location


class Folder:
    """A folder on a Hadoop file system, which may not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._context = spark.sparkContext
        self._hadoop_path = self._java("org.apache.hadoop.fs.Path")
        folder_path = self._hadoop_path(location)
        self._fs = folder_path.getFileSystem(self._context._jsc.hadoopConfiguration())
        self.location = self._fs.makeQualified(folder_path).toString()

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self) -> bool:
        return self.contains(".")

    def create(self) -> None:
        self._fs.mkdirs(self._entry("."))

    def contains(self, name: str) -> bool:
        return self._fs.exists(self._entry(name))

    def size(self, name: str) -> int:
        """Return the total size in bytes of a file or subfolder."""
        return self._fs.getContentSummary(self._entry(name)).getLength()

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted names of the entries that start with ``prefix``."""
        if not self.exists():
            return []
        # Fetch the paths from the JVM as a single string; one Py4J call per entry would be slow.
        statuses = self._fs.listStatus(self._entry("."))
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        entry_names = (path.rpartition("/")[2] for path in listing.split("\n") if path)
        return sorted(name for name in entry_names if name.startswith(prefix))

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a staging path hidden from Spark readers, and delete it on exit unless published."""
        name = f"_draft-{uuid4().hex}"
        try:
            yield self.path(name)
        finally:
            self._fs.delete(self._entry(name), True)

    def publish(self, staging_path: str, name: str) -> None:
        """Rename a staging path to ``name``, which must not already exist."""
        if self.contains(name):
            raise FileExistsError(
                f"{self.path(name)} exists; is another job writing here?"
            )
        if not self._fs.rename(self._hadoop_path(staging_path), self._entry(name)):
            raise OSError(f"could not rename {staging_path} to {self.path(name)}")

    def publish_file(self, staged_file: str, name: str) -> None:
        """Rename a single staged file to ``name``, overwriting any existing file."""
        rename_option = self._java("org.apache.hadoop.fs.Options$Rename")
        options = self._context._gateway.new_array(rename_option, 1)
        options[0] = rename_option.OVERWRITE
        file_context_class = self._java("org.apache.hadoop.fs.FileContext")
        file_context = file_context_class.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        file_context.rename(self._hadoop_path(staged_file), self._entry(name), options)

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._entry(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        with self.draft() as staging_path:
            with closing(self._fs.create(self._hadoop_path(staging_path))) as stream:
                stream.write(text.encode())
            self.publish(staging_path, name)

    def _entry(self, name: str):
        return self._hadoop_path(self.path(name))

    def _java(self, class_name: str):
        return getattr(self._context._jvm, class_name)
