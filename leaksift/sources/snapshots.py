"""A partitioned Parquet table with incremental, versioned updates that rewrite only the affected partitions."""

import json
import math
from collections.abc import Callable, Container, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from leaksift.functions.times import to_micros
from leaksift.sources.folders import Folder, ScratchFolder

ALL_PARTITIONS = range(-(2**63), 2**63)

_UNPARTITIONED = "0"
_MANIFEST = "manifest.json"
_PARTITION_NO = "partition_no"
_ADDED_IN = "added_in_step"


def partition_by_period(
    timestamp_col: str, period: timedelta = timedelta(days=1)
) -> str:
    """Return a SQL partition expression that maps a non-null timestamp to its period index since the epoch."""
    return f"(unix_micros({timestamp_col}) - pmod(unix_micros({timestamp_col}), {to_micros(period)})) DIV {to_micros(period)}"


class SnapshotTable:
    """A versioned table. Each step writes a new data folder, then a manifest of each partition's current folders.

    Readers use the latest manifest, so an interrupted write leaves the previous version intact, and
    retrying a committed step is a no-op. Concurrent writers are not supported. A writer deletes its own
    folders once the last :data:`KEPT_VERSIONS` versions no longer reference them, but never deletes
    folders from earlier runs: :meth:`superseded` lists those for external cleanup.
    """

    KEPT_VERSIONS = 3
    MAX_FOLDERS_PER_PARTITION = 16

    def __init__(
        self, spark: SparkSession, path: str, partitioning: str = _UNPARTITIONED
    ):
        """``partitioning`` is a SQL expression for a row's partition number. Readers can omit it."""
        self._spark = spark
        self._folder = Folder(spark, path)
        self._partitioning = partitioning
        self._written: list[ScratchFolder] = []

    def steps(self) -> dict[int, str]:
        """Return the folder name of each committed version, keyed by step number."""
        names = (
            manifest.split("/")[-2]
            for manifest in self._folder.glob(f"version-*/{_MANIFEST}")
        )
        return dict(sorted((int(name.split("-")[1]), name) for name in names))

    def next_step_no(self) -> int:
        return max(self.steps(), default=-1) + 1

    def read(self, partitions: Container[int] = ALL_PARTITIONS) -> DataFrame:
        """Read the latest committed version."""
        if (latest_df := self.before(math.inf, partitions)) is None:
            raise FileNotFoundError(
                f"nothing has been stored in {self._folder.path} yet"
            )
        return latest_df

    def before(
        self, step_no: float, partitions: Container[int] = ALL_PARTITIONS
    ) -> DataFrame | None:
        """Read ``partitions`` from the latest version before ``step_no``, or return None if there is none."""
        if not (manifest := self._manifest_before(step_no)):
            return None
        selected = (
            (partition, names)
            for partition, names in manifest["folders"].items()
            if int(partition) in partitions
        )
        paths = [
            f"{self._folder.path}/{name}/{_PARTITION_NO}={partition}"
            for partition, names in selected
            for name in names
        ]
        return self._spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
            *paths
        )

    def partition_bytes(self, step_no: float) -> dict[int, int]:
        """Return the size in bytes of each partition in the latest version before ``step_no``."""
        manifest = self._manifest_before(step_no) or {"folders": {}}
        return {
            int(partition): sum(
                (self._folder / f"{name}/{_PARTITION_NO}={partition}").n_bytes()
                for name in names
            )
            for partition, names in manifest["folders"].items()
        }

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition numbers of the rows in ``df``."""
        return {
            partition
            for (partition,) in df.selectExpr(self._partitioning).distinct().collect()
        }

    def write(
        self, step_no: int, df: DataFrame, replaced: Container[int] = ALL_PARTITIONS
    ) -> None:
        """Commit a version that truncates the ``replaced`` partitions and then appends ``df``."""
        if step_no in self.steps():
            return
        manifest = self._manifest_before(step_no) or {
            "partitioning": self._partitioning,
            "folders": {},
        }
        if manifest["partitioning"] != self._partitioning:
            raise ValueError(
                f"{self._folder.path} is partitioned by {manifest['partitioning']}"
            )
        data_dir = ScratchFolder(self._folder, "rows")
        version_dir = ScratchFolder(self._folder, f"version-{step_no}")
        self._written += [data_dir, version_dir]
        partitioned_df = df.withColumn(_PARTITION_NO, expr(self._partitioning))
        if self._partitioning != _UNPARTITIONED:
            partitioned_df = partitioned_df.hint("rebalance", _PARTITION_NO)
        partitioned_df.write.partitionBy(_PARTITION_NO).parquet(data_dir.path)

        folders = {
            partition: names
            for partition, names in manifest["folders"].items()
            if int(partition) not in replaced
        }
        for path in data_dir.glob(f"{_PARTITION_NO}=*"):
            folders.setdefault(path.rpartition("=")[2], []).append(data_dir.name)
        version_dir.write_note(
            _MANIFEST,
            json.dumps(
                manifest | {"folders": folders, "schema": df.schema.jsonValue()}
            ),
        )
        referenced = self._needed()
        for folder in [
            folder for folder in self._written if folder.name not in referenced
        ]:
            folder.remove()
            self._written.remove(folder)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` as a new version and return that version."""
        self.write(self.next_step_no(), df)
        return self.read()

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        step_no: int | None = None,
        partitions: Container[int] | None = None,
    ) -> None:
        """Overwrite ``partitions`` (by default those of ``df``) with ``merge_fn`` applied to their union with ``df``.

        Streaming jobs pass the batch id as ``step_no``, so a redelivered batch is merged only once.
        """
        step_no = self.next_step_no() if step_no is None else step_no
        partitions = self.partitions_of(df) if partitions is None else partitions
        existing_df = self.before(step_no, partitions)
        self.write(
            step_no,
            merge_fn(df if existing_df is None else df.unionByName(existing_df)),
            partitions,
        )

    def insert_new(self, df: DataFrame, keys: Sequence[str], step_no: int) -> DataFrame:
        """Deduplicate ``df`` on ``keys``, then insert and return the rows whose key no earlier step inserted.

        Rows with equal keys must map to the same partition. Affected partitions with too many folders are compacted.
        """
        partitions = self.partitions_of(df)
        insert_df = df.dropDuplicates(list(keys)).withColumn(
            _ADDED_IN, lit(step_no).cast("bigint")
        )
        to_compact = set()
        if manifest := self._manifest_before(step_no):
            folders = manifest["folders"]
            to_compact = {
                p
                for p in partitions
                if len(folders.get(str(p), ())) >= self.MAX_FOLDERS_PER_PARTITION
            }
            insert_df = insert_df.join(
                self.before(step_no, partitions), list(keys), "left_anti"
            )
            insert_df = self.before(step_no, to_compact).unionByName(insert_df)
        self.write(step_no, insert_df, to_compact)
        return (
            self.before(step_no + 1, partitions)
            .filter(col(_ADDED_IN) == step_no)
            .select(*df.columns)
        )

    def superseded(self) -> list[str]:
        """List the folders that no retained version references. They can be deleted while no writer is running."""
        referenced = self._needed()
        return [
            path
            for path in self._folder.glob("{rows,version}-*")
            if path.rpartition("/")[2] not in referenced
        ]

    def _needed(self) -> set[str]:
        retained = list(self.steps().values())[-self.KEPT_VERSIONS :]
        return set(retained).union(
            *(
                names
                for name in retained
                for names in self._manifest(name)["folders"].values()
            )
        )

    def _manifest_before(self, step_no: float) -> dict | None:
        earlier_versions = [
            name for step, name in self.steps().items() if step < step_no
        ]
        return self._manifest(earlier_versions[-1]) if earlier_versions else None

    def _manifest(self, version: str) -> dict:
        return json.loads(self._folder.read_note(f"{version}/{_MANIFEST}"))
