"""A crash-safe, append-only commit log stored in a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leaksift.sources.folders import Folder, ScratchFolder

_COMPLETE_MARKER = "_SUCCESS"
_WRITE_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class CommitLog:
    """A directory of numbered Parquet writes, each visible only once committed.

    Each attempt writes to its own directory, so partial output from a failed attempt is never read or
    overwritten. Rewriting a committed step is a no-op. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema: StructType | None = None
        self._highest: int | None = None

    def steps(self) -> dict[int, str]:
        """Return the path of each committed step, keyed by step number."""
        paths = (
            marker.rpartition("/")[0]
            for marker in self._folder.glob(f"step-*/{_COMPLETE_MARKER}")
        )
        return {int(path.rsplit("-", 2)[1]): path for path in sorted(paths)}

    def write(self, step_no: int, df: DataFrame) -> None:
        """Write ``df`` unless ``step_no`` is already committed. Increasing steps need only one directory listing."""
        self._schema = df.schema
        if self._highest is None:
            self._highest = max(self.steps(), default=-1)
        if step_no > self._highest or step_no not in self.steps():
            self._highest = max(self._highest, step_no)
            df.write.option(_WRITE_MARKER_OPTION, "true").parquet(
                ScratchFolder(self._folder, f"step-{step_no}").path
            )

    def read(self) -> DataFrame:
        """Read the rows of all committed steps."""
        if not (paths := self.steps().values()):
            raise FileNotFoundError(
                f"nothing has been stored in {self._folder.path} yet"
            )
        reader = self._spark.read
        return (reader.schema(self._schema) if self._schema else reader).parquet(*paths)
