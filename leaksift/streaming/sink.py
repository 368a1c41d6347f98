"""Start streaming queries with exactly-once output across restarts."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from leaksift.sources.folders import Folder, scratch_folder

# A mounted file system has atomic renames, and Hadoop already keeps checksums for it. With Spark's
# defaults, Hadoop would spawn a dozen shell commands for every checkpoint file there.
_MOUNTED_FS_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@dataclass(frozen=True)
class StreamSink:
    """The output path and checkpoint location of a streaming job.

    Restarting a job with the same sink resumes it; to start from scratch, change both paths. With
    ``available_now``, the job stops after processing the input available at startup. Otherwise it
    runs until it is stopped.
    """

    path: str
    checkpoint: str
    available_now: bool = False

    def append(self, stream: DataFrame) -> StreamingQuery:
        """Append the rows to a Parquet folder."""
        return self._start(
            stream.sparkSession,
            stream.writeStream.format("parquet").option("path", self.path),
        )

    def each_batch(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call ``process_batch`` with each micro-batch and its id. It must be idempotent per batch id.

        The batch is first staged in the shared folder, so it must not contain raw secrets. The staged batch
        is computed only once, survives executor loss, and is planned like a regular table.
        """
        spark = stream.sparkSession

        def stage_and_process(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_folder(spark, "batch") as staging_path:
                batch_df.write.parquet(staging_path)
                process_batch(
                    spark.read.schema(batch_df.schema).parquet(staging_path), batch_id
                )

        return self._start(spark, stream.writeStream.foreachBatch(stage_and_process))

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        if self.available_now:
            writer = writer.trigger(availableNow=True)
        is_mounted = Folder(spark, self.checkpoint).uri.startswith("file:")
        with _with_default_conf(spark, _MOUNTED_FS_CONF if is_mounted else {}):
            return writer.option("checkpointLocation", self.checkpoint).start()


@contextmanager
def _with_default_conf(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply ``defaults`` to unset session config keys. A query copies the config when it starts."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
