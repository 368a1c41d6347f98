"""Directory utilities for the file system shared by all executors."""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

from leaksift.session import is_local_mode

SHARED_ROOT_SETTING = "spark.checkpoint.dir"


class Folder:
    """A path on any Hadoop-compatible file system accessible to Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._fs = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified path, as it appears in Spark's file metadata."""
        return self._fs.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def n_bytes(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        return self._fs.getContentSummary(self._hadoop_path).getLength()

    def create(self) -> None:
        self._fs.mkdirs(self._hadoop_path)

    def glob(self, pattern: str) -> list[str]:
        """Return the full paths under this directory that match a glob pattern."""
        statuses = self._fs.globStatus((self / pattern)._hadoop_path) or []
        return [status.getPath().toString() for status in statuses]

    def move_to(self, target: "Folder") -> None:
        if not self._fs.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_note(self, name: str) -> str | None:
        """Read a small text file in this directory, or return None if it does not exist."""
        file_path = self / name
        if not file_path.exists():
            return None
        stream = self._fs.open(file_path._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = self / f"{name}.{uuid.uuid4().hex}"
        stream = self._fs.create(temp_path._hadoop_path)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_path.move_to(self / name)

    def run_once(self, step: str, action: Callable[[], object]) -> None:
        """Run an idempotent action unless its completion marker already exists in this directory."""
        if self.read_note(step) is None:
            action()
            self.write_note(step, "")


class ScratchFolder(Folder):
    """A uniquely named directory. Only scratch directories are ever deleted, and only by their creator."""

    def __init__(self, parent: Folder, name: str):
        self.name = f"{name}-{uuid.uuid4().hex}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")

    def remove(self) -> None:
        self._fs.delete(self._hadoop_path, True)


def shared_root(spark: SparkSession) -> Folder:
    """Return the checkpoint directory configured for durable intermediate data.

    If none is set, local mode falls back to a temporary directory. On a cluster this raises an
    error, since a local directory would be lost if its node failed.
    """
    sc = spark.sparkContext
    if path := spark.conf.get(SHARED_ROOT_SETTING, None) or sc.getCheckpointDir():
        return Folder(spark, path)
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_ROOT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="leaksift-"))
    return Folder(spark, sc.getCheckpointDir())


def new_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared root."""
    return ScratchFolder(shared_root(spark), name).path


def intermediate_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path for intermediate data that backs a lazy result. It is deleted at process exit."""
    folder = ScratchFolder(shared_root(spark), name)

    @atexit.register
    def cleanup() -> None:
        with suppress(Py4JError, OSError):
            folder.remove()

    return folder.path


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """Yield a temporary path for copies that must not be retained. It is deleted when the ``with`` block exits."""
    folder = ScratchFolder(shared_root(spark), name)
    try:
        yield folder.path
    finally:
        folder.remove()
