"""Scratch storage shared by all executors, and Hadoop file system helpers."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path that nothing uses yet, in the shared folder that `spark.checkpoint.dir` names.

    Like Spark's own checkpoints there, it is left to the folder's retention rule. Nothing in it is
    needed once the application has ended.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="dispense-recon-")
        sc.setCheckpointDir(root)
    return f"{root.rstrip('/')}/{sc.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str, **options: str) -> DataFrame:
    """Write `rows` to a scratch table and read it back.

    This truncates the lineage, and the result survives executor loss. `options` are passed to the
    Parquet writer.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class Folder:
    """A directory on any file system that Spark supports."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(path)
        self._file_system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, name: str = ".") -> bool:
        """Return whether the directory, or the named entry in it, exists."""
        return self._file_system.exists(self._hadoop_path(self._root, name))

    def names(self, subdir: str = ".") -> list[str]:
        """List entry names in the directory or `subdir`. The list is empty if it does not exist."""
        if not self.exists(subdir):
            return []
        entries = self._file_system.listStatus(self._hadoop_path(self._root, subdir))
        return [status.getPath().getName() for status in entries]

    def any_entry_of(self, subdir: str) -> str | None:
        """Return the relative path of an arbitrary entry in `subdir`, or None if it is empty."""
        entries = self._file_system.listStatusIterator(
            self._hadoop_path(self._root, subdir)
        )
        return (
            f"{subdir}/{entries.next().getPath().getName()}"
            if entries.hasNext()
            else None
        )

    def is_split_by(self, column: str) -> bool:
        """Return whether the first non-hidden entry is a partition directory for `column`."""
        entries = (
            self._file_system.listStatusIterator(self._root) if self.exists() else None
        )
        while entries is not None and entries.hasNext():
            if not (name := entries.next().getPath().getName()).startswith(("_", ".")):
                return name.startswith(f"{column}=")
        return False

    def address(self) -> str:
        """Return the directory's fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._root).toString()

    def make(self, subdir: str) -> None:
        """Create `subdir` if it does not exist."""
        if not self._file_system.mkdirs(self._hadoop_path(self._root, subdir)):
            raise OSError(f"cannot create {subdir} in {self.address()}")

    def noted(self, key: str) -> str | None:
        """Return the value that `note_once` stored for `key`, or None if there is none."""
        return min(self.names(key), default=None)

    def note_once(self, key: str, value: str) -> str:
        """Store a short value as a directory name if `key` is unset. Return the stored value."""
        if (existing_value := self.noted(key)) is None:
            self.make(f"{key}/{value}")
        return existing_value or value

    def take_back_placeholder(self, subdir: str) -> None:
        """Delete the placeholder part file that the caller just wrote to `subdir` with Spark."""
        for file_name in self.names(subdir):
            if file_name.startswith("part-"):
                self._file_system.delete(
                    self._hadoop_path(self._root, f"{subdir}/{file_name}"), False
                )
