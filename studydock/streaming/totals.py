"""Incrementally maintain totals over an update-mode streaming aggregate.

Spark does not support chained aggregations in update mode. Instead, the streaming aggregate reduces
the input to *facts*, such as a study's current status, and each micro-batch retracts the changed
facts' previous contributions from the totals and adds their new ones.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from studydock.operators.frames import key_range_predicate, union, semi_join_keys
from studydock.schemas import Table
from studydock.sources.scratch import Scratch
from studydock.store.versioned import Snapshot, Store
from studydock.streaming import runner


@dataclass(frozen=True)
class StreamingTotals:
    """Running totals over a fact table. `to_facts` aggregates the stream by the key of `facts`.

    `contributions` maps facts to rows of `totals`, whose non-key columns are summed per key.
    """

    facts: Table
    totals: Table
    to_facts: Callable[[DataFrame], DataFrame]
    contributions: Callable[[DataFrame], DataFrame]

    def start(
        self, stream: DataFrame, path: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query, storing its tables and checkpoint under `path`."""
        store = self.store(stream.sparkSession, path)
        store.create()

        def process_batch(changed_facts: DataFrame, scratch: Scratch) -> None:
            self.apply(store, scratch.materialize(changed_facts), scratch)

        return runner.start(self.to_facts(stream), store, process_batch, interval)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Return the totals as of the last committed batch."""
        return self.store(spark, path).snapshot().read(self.totals.name)

    def store(self, spark: SparkSession, path: str) -> Store:
        return Store(spark, path, [self.facts, self.totals])

    def apply(self, store: Store, changed_facts: DataFrame, scratch: Scratch) -> None:
        """Upsert changed facts and the affected totals in a single commit.

        Idempotent: on replay the stored facts already match the batch, so the totals do not change.
        """
        snapshot = store.snapshot()
        key_cols = self.totals.key
        measure_cols = [c for c in self.totals.columns if c not in key_cols]
        previous_facts = lookup_stored_rows(snapshot, self.facts, changed_facts)
        retractions = self.contributions(previous_facts).withColumns(
            {c: -F.col(c) for c in measure_cols}
        )

        def sum_by_key(*dfs: DataFrame) -> DataFrame:
            return (
                union(dfs)
                .groupBy(*key_cols)
                .agg(*(F.sum(c).alias(c) for c in measure_cols))
            )

        deltas = scratch.materialize(
            sum_by_key(self.contributions(changed_facts), retractions)
        )
        updated_totals = sum_by_key(
            deltas, lookup_stored_rows(snapshot, self.totals, deltas)
        )
        nonzero_totals = updated_totals.filter(
            " OR ".join(f"{c} != 0" for c in measure_cols)
        )
        draft = snapshot.upsert({self.facts.name: changed_facts})
        draft.upsert(
            {self.totals.name: nonzero_totals}, keys=deltas.select(*key_cols)
        ).commit()


def lookup_stored_rows(snapshot: Snapshot, table: Table, batch: DataFrame) -> DataFrame:
    """Return stored rows matching the batch's keys, range-pruned on the first key column."""
    rows_in_range = snapshot.read(table.name).filter(
        key_range_predicate(batch, table.key[0])
    )
    return semi_join_keys(rows_in_range, batch, table.key)
