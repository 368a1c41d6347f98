"""Helpers for testing streaming jobs one input file at a time."""

from collections.abc import Callable, Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from leaksift import StreamSink
from leaksift.sources.tables import SCHEMAS
from tests.support.frames import create_arrow_table


class FileStreamSource:
    """A Parquet streaming source with the schema of one of the company tables."""

    def __init__(self, spark: SparkSession, tmp_path: Path, name: str):
        self._folder = tmp_path / "input" / name
        self._schema = SCHEMAS[name]
        self._folder.mkdir(parents=True)
        self.stream = spark.readStream.schema(self._schema).parquet(str(self._folder))

    def add(self, records: Iterable[dict]) -> None:
        file_index = len(list(self._folder.iterdir()))
        pq.write_table(
            create_arrow_table(records, self._schema),
            self._folder / f"{file_index}.parquet",
        )


def create_sink(tmp_path: Path) -> StreamSink:
    return StreamSink(
        str(tmp_path / "output" / "results"),
        str(tmp_path / "output" / "checkpoint"),
        available_now=True,
    )


def process_available(start_query: Callable[[], StreamingQuery]) -> None:
    """Start or resume a streaming query and wait until it has processed all available input."""
    assert start_query().awaitTermination(300)


def delete_last_commit(sink: StreamSink) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(sink.checkpoint) / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
