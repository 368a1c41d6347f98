"""Redact leaked secrets from a stored archive in place."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, octet_length
from pyspark.sql.types import StructType

from leaksift.functions.columns import redact
from leaksift.operators.scan import filter_secrets
from leaksift.rules import BUILTIN, RulePack
from leaksift.sources.folders import Folder
from leaksift.sources.ledger import CommitLog
from leaksift.sources.storage import replace_partitions


class ArchiveScrub:
    """A resumable redaction job for a Parquet archive partitioned by the ``day`` column.

    Redacted copies of the partitions with findings are staged in ``journal`` before they replace the
    originals. Publishing reads only the staged data, so it is idempotent and can be retried after any
    interruption: no row is lost, duplicated or redacted twice. Each job needs its own journal
    directory, and there must be no concurrent writes to the affected partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        archive: str,
        schema: StructType | str,
        text: str,
        day: str,
        journal: str,
        pack: RulePack = BUILTIN,
    ):
        self._spark = spark
        self._archive = archive
        self._schema = schema
        self._text = text
        self._day = day
        self._pack = pack
        self._journal = Folder(spark, journal)
        self._staged = CommitLog(spark, f"{journal}/staged")

    def run(self) -> None:
        """Stage and publish the redacted partitions, skipping completed steps."""
        self.stage()
        self.publish()

    def stage(self) -> None:
        """Stage redacted copies of the partitions that have findings, without modifying the archive."""
        if self._staged.steps():
            return
        archive_df = self._read_archive()
        flagged_df = filter_secrets(archive_df, self._text, pack=self._pack)
        affected_days = [
            day for (day,) in flagged_df.select(self._day).distinct().collect()
        ]
        redacted_df = (
            archive_df.filter(
                col(self._day).isin(affected_days)
                | (col(self._day).isNull() & (None in affected_days))
            )
            .withColumn("_scrubbed", redact(self._text, self._pack))
            .withColumns(
                {
                    self._text: col("_scrubbed"),
                    "was_changed": col("_scrubbed") != col(self._text),
                }
            )
        )
        self._staged.write(0, redacted_df.drop("_scrubbed"))

    def publish(self) -> None:
        """Overwrite the affected partitions with their staged copies."""
        redacted_df = self._staged.read().drop("was_changed")
        self._journal.run_once(
            "published",
            lambda: replace_partitions(redacted_df, self._archive, self._day),
        )

    def report(self) -> DataFrame:
        """Return each day's row count, number of rows changed by this job, and current text size in bytes."""
        sizes_df = (
            self._read_archive()
            .groupBy(self._day)
            .agg(
                count("*").alias("n_rows"),
                F.sum(octet_length(self._text)).alias("n_bytes"),
            )
        )
        changes_df = (
            self._staged.read()
            .groupBy(self._day)
            .agg(count_if("was_changed").alias("n_changed"))
        )
        stats_df = sizes_df.join(
            changes_df, sizes_df[self._day].eqNullSafe(changes_df[self._day]), "left"
        )
        return stats_df.select(
            sizes_df[self._day], "n_rows", "n_changed", "n_bytes"
        ).fillna(0, ["n_changed", "n_bytes"])

    def _read_archive(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self._archive)
