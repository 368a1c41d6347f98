"""A persistent table with one row per key, where each step upserts only the changed keys."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from leaksift.sources.snapshots import SnapshotTable

_RUN_NO = "run_no"
_WRITTEN_IN = "written_in_step"
_IS_REMOVED = "is_removed"


class KeyedTable:
    """A log-structured table: each step appends a run of rows, and reads return the latest row per key.

    A run is compacted with all newer runs once their total size reaches :data:`GROWTH` times its own. A small
    step therefore never forces a rewrite of a large state, and both the number of runs and the write amplification
    are logarithmic. Steps are atomic and safe to retry, as in a :class:`SnapshotTable`.
    """

    GROWTH = 3

    def __init__(self, spark: SparkSession, path: str, key: str):
        """Open the table at ``path``, keyed by column ``key``. Null is a valid key value."""
        self._runs = SnapshotTable(spark, path, _RUN_NO)
        self._key = key

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._current(self._runs.read())

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame | None], DataFrame],
        step_no: int | None = None,
        is_removed: Column | bool = False,
    ) -> DataFrame:
        """Upsert and return one row per key in ``updates_df``. Streaming jobs pass the batch ID as ``step_no``.

        ``merge_fn`` builds the new rows from ``updates_df`` and the existing rows for the same keys (None in the
        first step). Existing rows are filtered without a shuffle, provided Spark considers the keys small enough
        to broadcast. A key is deleted if its new row satisfies ``is_removed``.
        """
        step_no = self._runs.next_step_no() if step_no is None else step_no
        if (existing_df := self._runs.before(step_no)) is not None:
            keys_df = updates_df.select(col(self._key).alias("wanted_key"))
            existing_df = self._current(
                existing_df.join(
                    keys_df, col(self._key).eqNullSafe(col("wanted_key")), "left_semi"
                )
            )
        merged_df = merge_fn(updates_df, existing_df)
        run_df = merged_df.withColumns(
            {_WRITTEN_IN: lit(step_no).cast("bigint"), _IS_REMOVED: lit(is_removed)}
        )
        run_sizes = self._runs.partition_bytes(step_no)
        if runs_to_compact := self._outgrown(run_sizes):
            run_df = self._latest(
                run_df.unionByName(
                    self._runs.before(step_no, runs_to_compact).drop(_RUN_NO)
                )
            )
            if len(runs_to_compact) == len(run_sizes):
                run_df = run_df.filter(
                    ~col(_IS_REMOVED) | (col(_WRITTEN_IN) == step_no)
                )
        self._runs.write(
            step_no,
            run_df.withColumn(_RUN_NO, lit(step_no).cast("bigint")),
            runs_to_compact,
        )
        return (
            self._runs.before(step_no + 1, [step_no])
            .filter(col(_WRITTEN_IN) == step_no)
            .select(*merged_df.columns)
        )

    def _outgrown(self, run_sizes: dict[int, int]) -> list[int]:
        """Return the runs to compact: the oldest run that meets the compaction threshold, and all newer runs."""
        run_nos = sorted(run_sizes)
        for index, run_no in enumerate(run_nos):
            if (
                sum(map(run_sizes.get, run_nos[index + 1 :]))
                >= self.GROWTH * run_sizes[run_no]
            ):
                return run_nos[index:]
        return []

    def _latest(self, df: DataFrame) -> DataFrame:
        latest_df = df.groupBy(self._key).agg(
            max_by(struct(*df.columns), _WRITTEN_IN).alias("latest")
        )
        return latest_df.select("latest.*")

    def _current(self, df: DataFrame) -> DataFrame:
        return (
            self._latest(df.drop(_RUN_NO))
            .filter(~col(_IS_REMOVED))
            .drop(_WRITTEN_IN, _IS_REMOVED)
        )
