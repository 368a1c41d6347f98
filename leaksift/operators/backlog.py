"""Scan a backlog that is too large for a single run."""

import hashlib
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from leaksift.operators.scan import scan
from leaksift.rules import BUILTIN, RulePack
from leaksift.sources.folders import Folder
from leaksift.sources.ledger import CommitLog
from leaksift.sources.slices import quantile_boundaries, slice_conditions

_PLAN_FILE = "plan.json"


class BacklogScan:
    """A resumable scan that processes a backlog in slices and outputs every finding exactly once.

    The first run persists the slice plan, and each slice is committed once its findings are fully
    written. ``backlog_df`` must be file-based and must not change between runs. It is sliced by
    file if there are enough files, so that each is read once, and otherwise by ranges of the
    first key, which must be numeric.
    """

    def __init__(
        self,
        backlog_df: DataFrame,
        text: str,
        keys: Sequence[str],
        path: str,
        pack: RulePack = BUILTIN,
        n_slices: int = 16,
    ):
        self._backlog = backlog_df
        self._text = text
        self._keys = keys
        self._pack = pack
        self._findings = CommitLog(backlog_df.sparkSession, f"{path}/findings")
        plan = self._stored_plan(Folder(backlog_df.sparkSession, path), n_slices)
        self._slices = slice_conditions(col(plan["column"]), plan["cuts"])

    def pending(self) -> list[int]:
        """Return the indices of the slices that have not been committed yet."""
        return sorted(set(range(len(self._slices))) - set(self._findings.steps()))

    def run(self, max_slices: int | None = None) -> None:
        """Scan the pending slices, up to ``max_slices`` if given."""
        for slice_index in self.pending()[:max_slices]:
            slice_df = self._backlog.filter(self._slices[slice_index])
            self._findings.write(
                slice_index, scan(slice_df, self._text, self._keys, self._pack)
            )

    def findings(self) -> DataFrame:
        """Return the findings from all committed slices."""
        return self._findings.read()

    def _stored_plan(self, folder: Folder, n_slices: int) -> dict:
        rules_hash = hashlib.sha256(repr(self._pack.rules).encode()).hexdigest()
        if plan_json := folder.read_note(_PLAN_FILE):
            plan = json.loads(plan_json)
            if plan["rules"] != rules_hash:
                raise ValueError(
                    f"the scan in {folder.path} was started with other rules"
                )
            return plan
        files = sorted(self._backlog.inputFiles())
        if len(files) >= n_slices:
            paths = [
                Folder(folder.spark, files[len(files) * i // n_slices]).uri
                for i in range(1, n_slices)
            ]
            plan = {"column": "_metadata.file_path", "cuts": sorted(paths)}
        else:
            plan = {
                "column": self._keys[0],
                "cuts": quantile_boundaries(self._backlog, self._keys[0], n_slices),
            }
        folder.write_note(_PLAN_FILE, json.dumps(plan | {"rules": rules_hash}))
        return plan
