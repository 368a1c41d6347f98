"""Replay a stored table as a stream, to backfill a streaming job or test it on historical data."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from leaksift.sources.folders import Folder, scratch_folder
from leaksift.sources.slices import quantile_boundaries, slice_no

N_BATCHES = 3

_BATCH_NO_COL = "replay_batch_no"


class TableReplay:
    """Stage a table's rows unchanged and deliver them one batch at a time to the file source ``stream``."""

    def __init__(self, df: DataFrame, batch_no: Column, folder: Folder):
        self._df = df
        self._waiting = folder / "waiting"
        self._inbox = folder / "inbox"
        self._n_delivered = 0
        df.withColumn(_BATCH_NO_COL, batch_no).write.partitionBy(_BATCH_NO_COL).parquet(
            self._waiting.path
        )
        self._inbox.create()
        reader = df.sparkSession.readStream.schema(df.schema).option(
            "recursiveFileLookup", "true"
        )
        self.stream = reader.parquet(self._inbox.path)

    def deliver_next(self) -> None:
        """Move the next batch into the stream's input folder, or write an empty batch if it has no rows."""
        batch_dir = self._waiting / f"{_BATCH_NO_COL}={self._n_delivered}"
        target_dir = self._inbox / f"batch-{self._n_delivered}"
        if batch_dir.exists():
            batch_dir.move_to(target_dir)
        else:
            self._df.filter(lit(False)).write.parquet(target_dir.path)
        self._n_delivered += 1


@contextmanager
def replayed(
    df: DataFrame, arrival: Column, cuts: Sequence | None = None
) -> Iterator[TableReplay]:
    """Yield a replay ordered by ``arrival``, split at ``cuts`` or else into :data:`N_BATCHES` evenly sized batches.

    The staged files contain raw text, so they are deleted when the ``with`` block exits.
    """
    batch_no = slice_no(
        arrival, quantile_boundaries(df, arrival, N_BATCHES) if cuts is None else cuts
    )
    with scratch_folder(df.sparkSession, "replay") as path:
        yield TableReplay(df, batch_no, Folder(df.sparkSession, path))


def run_batches(
    start_query: Callable[[], StreamingQuery],
    replays: Sequence[TableReplay],
    n_batches: int,
) -> None:
    """Start a query, process the next ``n_batches`` of each replay, and stop it."""
    query = None
    try:
        for _ in range(n_batches):
            for replay in replays:
                replay.deliver_next()
            query = query or start_query()
            query.processAllAvailable()
    finally:
        if query:
            query.stop()


def run_with_restart(
    start_query: Callable[[], StreamingQuery], *replays: TableReplay
) -> None:
    """Run a query over all replay batches, restarting it from its checkpoint before the last batch."""
    run_batches(start_query, replays, N_BATCHES - 1)
    run_batches(start_query, replays, 1)
