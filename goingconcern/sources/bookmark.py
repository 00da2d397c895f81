"""Job bookmarks that track processed files across runs."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from goingconcern.sources import landing
from goingconcern.sources.folders import Folder, VersionStore
from goingconcern.sources.tables import KeyedTable, SnapshotTable

logger = logging.getLogger(__name__)

_RUN_METADATA_FILE = "run.json"


def run_label(run_no: int) -> str:
    """Return the version label for a run's writes."""
    return f"run-{run_no}"


@dataclass(frozen=True)
class Run:
    """A job run: its number, staged files, parsed lines and, once committed, control totals."""

    number: int
    files: DataFrame
    lines: DataFrame
    totals: Mapping[str, int] = field(default_factory=dict)

    @property
    def label(self) -> str:
        return run_label(self.number)


class Bookmark:
    """Tracks the runs and processed files of one job.

    A run first parses its files into a staging table. If that fails, the next attempt lists the
    files again, so a bad file can simply be removed. After staging, an interrupted run resumes with
    the same run number and staged lines, regardless of files added or removed since.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._files = SnapshotTable(spark, f"{path}/staged_files")
        self._lines = SnapshotTable(spark, f"{path}/staged_lines")
        self._taken = KeyedTable(spark, f"{path}/taken", ["path"], buckets=1)
        self._committed = VersionStore(Folder(spark, path) / "committed")

    def last_run(self) -> int:
        """Return the last committed run number, or 0 if there is none."""
        if not self._committed.has():
            return 0
        return self._committed.latest().folder.read_json(_RUN_METADATA_FILE)["run_no"]

    def was_stopped(self) -> bool:
        """Return whether a run staged its lines but was not committed."""
        return self._lines.has(run_label(self.last_run() + 1))

    def history(self) -> list[dict[str, int]]:
        """Return each committed run's ``run_no`` and control totals, oldest first."""
        return [
            version.folder.read_json(_RUN_METADATA_FILE)
            for version in self._committed.all_committed()
        ]

    def begin(
        self,
        pending_df: DataFrame,
        parse: Callable[[DataFrame], DataFrame],
        incremental: bool = True,
    ) -> Run:
        """Stage the pending files from ``list_landed_files``, or resume an interrupted run."""
        run_no = self.last_run() + 1
        label = run_label(run_no)
        if self._lines.has(label):
            logger.info("Resuming run %d with the lines that it had staged", run_no)
            return Run(run_no, self._files.read(), self._lines.read(label))
        if incremental and self._taken.exists():
            pending_df = pending_df.join(self._taken.read(), "path", "left_anti")
        files_df = self._files.replace(pending_df)
        parsed_df = landing.append_skipped_files(parse(files_df), files_df)
        return Run(run_no, files_df, landing.stage_lines(parsed_df, self._lines, label))

    def commit(self, run: Run, totals: Mapping[str, int]) -> Run:
        """Mark the run's files as processed and record its control totals."""
        self._taken.upsert(run.files.select("path"), run.label)
        with self._committed.new(run.label) as version:
            version.folder.write_json(
                _RUN_METADATA_FILE, {"run_no": run.number, **totals}
            )
        return replace(run, totals=totals)
