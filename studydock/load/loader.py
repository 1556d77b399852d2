"""Load files from the landing area into the store.

A load commits the nine data tables atomically, then records its files in the ledger. If it fails
between the two commits, the files remain pending and reloading them is idempotent.
"""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studydock.functions.keys import DATA_SUFFIX, normalize_prefix, parse_run_id
from studydock.functions.numbers import total
from studydock.load import ledger, outcomes
from studydock.load.staging import DedupOrder, count_lines_by_file, stage
from studydock.quality.constraints import count_file_violations
from studydock.schemas import LEDGER
from studydock.sources.landing import Landing
from studydock.sources.scratch import Scratch
from studydock.store.studies import upsert_studies
from studydock.store.versioned import Store

log = logging.getLogger(__name__)

# Maps each `Loader.run` action to its required argument.
ACTIONS = {"file": "key", "run": "run_id", "all": None}


class NoDataFiles(LookupError):
    """Raised when no .ndjson file matches the requested key, run or prefix."""


@dataclass(frozen=True)
class Loader:
    """Loads files from a landing area into a store and returns per-file outcomes.

    `force` reloads files already in the ledger. `strict` rejects an entire file if it violates a
    store constraint. `loaded_at` overrides the load timestamp, which defaults to the current time.
    Outcomes are written to `reports` if set, otherwise to a new directory that outlives the call.
    """

    store: Store
    landing: Landing
    force: bool = False
    strict: bool = False
    order: DedupOrder = DedupOrder.KEY
    loaded_at: datetime | None = None
    reports: Scratch | None = None

    def run(
        self,
        action: str,
        key: str | None = None,
        run_id: str | None = None,
        prefix: str = "",
    ) -> DataFrame:
        """Load one 'file', one 'run' or 'all' files under the prefix."""
        if action not in ACTIONS:
            raise ValueError(
                f"Unknown action {action!r}; expected one of {', '.join(ACTIONS)}."
            )
        if action == "file" and key:
            return self.load_file(key)
        if action == "run" and run_id:
            return self.load_run(run_id, prefix)
        if action == "all":
            return self.load_all(prefix)
        raise ValueError(
            f"The action {action!r} needs the argument {ACTIONS[action]!r}."
        )

    def load_file(self, key: str) -> DataFrame:
        """Load one file; a key that does not end in .ndjson is skipped."""
        if not key.endswith(DATA_SUFFIX):
            return outcomes.not_data(self.store.spark, key)
        files = self.landing.data_files(key).filter(F.col("s3_key") == key)
        return self._load_found(files, key, f"the key {key!r}")

    def load_run(self, run_id: str, prefix: str = "") -> DataFrame:
        """Load a run's files. If a prefix is given, only the run's directory is listed."""
        run_prefix = f"{normalize_prefix(prefix)}{run_id}/" if prefix else ""
        # The first predicate is implied by the second, but it can be pushed down to the scan.
        in_run = F.col("s3_key").contains(f"/{run_id}/") & (parse_run_id() == run_id)
        files = self.landing.data_files(run_prefix).filter(in_run)
        return self._load_found(files, run_prefix, f"the run {run_id!r}")

    def load_all(self, prefix: str = "") -> DataFrame:
        """Load the files of all runs under the prefix."""
        folder = normalize_prefix(prefix)
        return self._load_found(
            self.landing.data_files(folder), folder, f"the prefix {folder!r}"
        )

    def load(self, files: DataFrame, prefix: str = "") -> DataFrame:
        """Load the given data files, which must be under the prefix. `files` may be empty."""
        report = self.store_data(files, prefix)
        self.enter_in_ledger(report)
        return report

    def store_data(self, files: DataFrame, prefix: str = "") -> DataFrame:
        """Upsert the files' studies and child rows (the first commit of a load)."""
        snapshot = self.store.snapshot()
        ledger_df = (
            snapshot.read(LEDGER.name).limit(0)
            if self.force
            else snapshot.read(LEDGER.name)
        )
        with Scratch(self.store.spark) as scratch:
            files = scratch.materialize(
                ledger.with_known_flag(files.select("s3_key"), ledger_df)
            )
            to_load = files.filter(~F.col("known"))
            if self.strict:
                violations = count_file_violations(
                    self.landing.lines_of(to_load, prefix)
                )
                validation_results = scratch.materialize(violations)
                to_load = validation_results.filter(~F.col("broken"))
            staged = stage(self.landing.lines_of(to_load, prefix), self.order, scratch)
            counts = (
                validation_results if self.strict else count_lines_by_file(staged.lines)
            )
            report_dir = self.reports or Scratch(self.store.spark)
            report = report_dir.materialize(outcomes.get_file_outcomes(files, counts))

            if _log_totals(report):
                upsert_studies(snapshot, staged.studies, self._now()).commit()
        return report

    def enter_in_ledger(self, report: DataFrame) -> None:
        """Record the committed files in the ledger (the second commit of a load)."""
        committed = report.filter(F.col("outcome") == outcomes.COMMITTED)
        if not committed.isEmpty():
            ledger.mark_loaded(self.store.snapshot(), committed, self._now()).commit()

    def _load_found(self, files: DataFrame, prefix: str, description: str) -> DataFrame:
        report = self.load(files, prefix)
        if report.isEmpty():
            raise NoDataFiles(f"There is no {DATA_SUFFIX} file for {description}.")
        return report

    def _now(self) -> datetime:
        return self.loaded_at or datetime.now(UTC)


def _log_totals(report: DataFrame) -> int:
    """Log warnings for skipped lines and files, and return the number of records to store."""
    outcome = F.col("outcome")
    record_count, rejected_count, empty_count, rolled_back_count = report.agg(
        total(F.when(outcome == outcomes.COMMITTED, F.col("records"))),
        total("rejected"),
        F.count_if(outcome == outcomes.EMPTY),
        F.count_if(outcome == outcomes.ROLLED_BACK),
    ).first()
    if rejected_count:
        log.warning(
            "Skipping %d lines that are malformed or have no study id.", rejected_count
        )
    if empty_count:
        log.warning("Skipping %d files without a line of valid JSON.", empty_count)
    if rolled_back_count:
        log.warning("Rolling back %d files that break a constraint.", rolled_back_count)
    log.info("Storing %d records.", record_count)
    return record_count
