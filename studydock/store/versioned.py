"""Parquet tables with atomic multi-table commits whose cost scales with the size of the change.

Data directories, called segments, are immutable. A versioned commit file lists the segments that
make up each table; it is written last, so readers see all of a change or none of it. A change
appends a segment with the new rows and the keys they replace. Tables are merge-on-read: each
segment is anti-joined with the keys of later ones. Segments are compacted as they accumulate.

Only one writer at a time is supported: a commit based on a stale snapshot is rejected.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import takewhile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studydock.operators.frames import empty, union, semi_join_keys, anti_join_keys
from studydock.schemas import Table
from studydock.session import run_concurrently, configure
from studydock.sources.filesystem import Folder, escape_glob

MAX_SEGMENTS = 8


class StoreError(RuntimeError):
    """The store or version does not exist, or a commit conflicts with another writer."""


@dataclass(frozen=True)
class Segment:
    """Paths to the Parquet directories of rows and of the keys they replace; either may be None.

    `only` holds equality filters on string columns that select the table's rows from a directory
    shared with other tables.
    """

    rows: str | None
    replaces: str | None = None
    only: dict[str, str] | None = None


class Store:
    """A directory of versioned tables."""

    def __init__(self, spark: SparkSession, path: str, tables: Iterable[Table]):
        self.spark = configure(spark)
        self.folder = Folder(spark, path)
        self.tables = {table.name: table for table in tables}
        self._commits = Folder(spark, self.folder.path("commits"))

    def create(
        self, initial_data: Mapping[str, DataFrame | Segment] | None = None
    ) -> "Snapshot":
        """Create any missing tables, leaving existing ones unchanged.

        A new table starts empty, as a copy of a DataFrame, or with a segment referenced in place.
        """
        current = self.snapshot() if self.version() else Snapshot(self, 0, {})
        new_tables = {
            name: (initial_data or {}).get(name)
            for name in self.tables.keys() - current.segments
        }
        if not new_tables:
            return current
        initial_segments = {
            name: [data] if isinstance(data, Segment) else []
            for name, data in new_tables.items()
        }
        dfs_to_copy = {
            name: data
            for name, data in new_tables.items()
            if isinstance(data, DataFrame)
        }
        return current.with_segments(initial_segments).overwrite(dfs_to_copy).commit()

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none.

        Versions are contiguous, so an exponential search avoids listing the commit directory.
        """
        latest, step = 0, 1
        while step:
            if self._commits.exists(_commit_filename(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest

    def snapshot(self, version: int | None = None) -> "Snapshot":
        """Return the snapshot at the given or latest version. It is isolated from later commits."""
        version = self.version() if version is None else version
        if not self._commits.exists(_commit_filename(version)):
            missing = f"version {version} of the store" if version else "store"
            raise StoreError(f"There is no {missing} at {self.folder.uri}.")
        tables = json.loads(self._commits.read_text(_commit_filename(version)))
        segments = {
            name: [Segment(**entry) for entry in tables[name]["segments"]]
            for name in tables
        }
        return Snapshot(self, version, segments)

    def publish(self, snapshot: "Snapshot") -> "Snapshot":
        """Write the commit file that makes an uncommitted snapshot the latest version."""
        version = snapshot.version + 1
        tables = {
            name: {
                "schema": self.tables[name].ddl,
                "segments": [asdict(segment) for segment in segments],
            }
            for name, segments in sorted(snapshot.segments.items())
        }
        try:
            self._commits.create_text(
                _commit_filename(version), json.dumps(tables, indent=2)
            )
        except FileExistsError as error:
            raise StoreError(
                f"Another writer has committed version {version}."
            ) from error
        return replace(snapshot, version=version)

    def write(self, dfs: Mapping[str, DataFrame]) -> dict[str, str]:
        """Write each DataFrame to a new directory, invisible to readers until it is committed."""
        paths = {name: f"{name}/{uuid4().hex}" for name in dfs}
        run_concurrently(
            self.spark, lambda name: dfs[name].write.parquet(self.uri(paths[name])), dfs
        )
        return paths

    def uri(self, path: str) -> str:
        """Resolve a segment path to a URI. Internal paths are relative so the store can be moved."""
        return path if ":/" in path else self.folder.path(path)


@dataclass(frozen=True)
class Snapshot:
    """An immutable view of all tables. Changes return a new snapshot, published only by `commit`."""

    store: Store
    version: int
    segments: Mapping[str, Sequence[Segment]]

    def read(self, name: str) -> DataFrame:
        """Read the table as of this snapshot."""
        return self._surviving_rows(name, self.segments[name])

    def shared_segments(self, name: str, other: "Snapshot") -> list[Segment]:
        """Return the common prefix of the table's segments in the two snapshots."""
        pairs = zip(self.segments[name], other.segments[name], strict=False)
        return [
            segment for segment, _ in takewhile(lambda pair: pair[0] == pair[1], pairs)
        ]

    def read_unshared(self, name: str, other: "Snapshot") -> DataFrame:
        """Read the table, excluding rows that both snapshots still read from a shared segment.

        This leaves the rows in this snapshot's later segments and those that `other` has replaced.
        """
        shared = self.shared_segments(name, other)
        own_segments, other_segments = (
            snapshot.segments[name][len(shared) :] for snapshot in (self, other)
        )
        own_rows = self._surviving_rows(name, own_segments)
        if not (shared and other_segments):
            return own_rows
        shared_rows = self._surviving_rows(
            name,
            [*shared, *(Segment(None, segment.replaces) for segment in own_segments)],
        )
        replaced_rows = semi_join_keys(
            shared_rows,
            other._replaced_keys(name, other_segments),
            self.store.tables[name].key,
        )
        return own_rows.unionByName(replaced_rows)

    def upsert(
        self, rows_by_table: Mapping[str, DataFrame], keys: DataFrame | None = None
    ) -> "Snapshot":
        """Upsert rows, replacing existing rows that match `keys` (by default, the new rows' keys)."""
        dfs = {name: self._conformed(name, df) for name, df in rows_by_table.items()}
        paths = self.store.write(dfs if keys is None else {**dfs, "keys": keys})
        return self._appended(
            {
                name: Segment(paths[name], paths.get("keys", paths[name]))
                for name in rows_by_table
            }
        )

    def merge(
        self, rows_by_table: Mapping[str, DataFrame], keys: DataFrame
    ) -> "Snapshot":
        """Like `upsert`, but rewrite each table in full; preferable when many of its rows change."""
        merged = {}
        for name, df in rows_by_table.items():
            unchanged_rows = anti_join_keys(
                self.read(name), keys, self.store.tables[name].key
            )
            merged[name] = unchanged_rows.unionByName(self._conformed(name, df))
        return self.overwrite(merged)

    def delete(self, table_names: Iterable[str], keys: DataFrame) -> "Snapshot":
        """Delete the rows with the given keys from the named tables."""
        tombstone = Segment(None, self.store.write({"keys": keys})["keys"])
        return self._appended(dict.fromkeys(table_names, tombstone))

    def overwrite(self, rows_by_table: Mapping[str, DataFrame]) -> "Snapshot":
        """Replace the entire contents of the given tables."""
        paths = self.store.write(
            {name: self._sorted(name, df) for name, df in rows_by_table.items()}
        )
        return self.with_segments(
            {name: [Segment(path)] for name, path in paths.items()}
        )

    def compact(self, table_names: Iterable[str] | None = None) -> "Snapshot":
        """Compact the named tables (all by default) into one segment each, so reads need no joins."""
        table_names = self.segments if table_names is None else table_names
        return self.overwrite({name: self.read(name) for name in table_names})

    def commit(self) -> "Snapshot":
        """Atomically commit all pending changes in this snapshot."""
        tables_to_compact = [
            name
            for name, segments in self.segments.items()
            if len(segments) > MAX_SEGMENTS
        ]
        compacted = run_concurrently(
            self.store.spark, self._merge_newest, tables_to_compact
        )
        return self.store.publish(
            self.with_segments(dict(zip(tables_to_compact, compacted, strict=True)))
        )

    def with_segments(self, segments: Mapping[str, Sequence[Segment]]) -> "Snapshot":
        """Return an uncommitted snapshot in which the named tables consist of the given segments."""
        return replace(self, segments={**self.segments, **segments})

    def _appended(self, new_segments: Mapping[str, Segment]) -> "Snapshot":
        return self.with_segments(
            {
                name: [*self.segments[name], segment]
                for name, segment in new_segments.items()
            }
        )

    def _merge_newest(self, name: str) -> list[Segment]:
        """Compact from the first segment that is no larger than all later segments combined.

        Falls back to the last two segments. Large segments are rarely rewritten this way.
        """
        segments = self.segments[name]
        sizes = [self._bytes(segment) for segment in segments]
        candidate_starts = (
            index
            for index in range(len(sizes) - 1)
            if sizes[index] <= sum(sizes[index + 1 :])
        )
        start = next(candidate_starts, len(sizes) - 2)
        dfs = {name: self._sorted(name, self._surviving_rows(name, segments[start:]))}
        if start:
            dfs["keys"] = self._replaced_keys(name, segments[start:]).distinct()
        paths = self.store.write(dfs)
        return [*segments[:start], Segment(paths[name], paths.get("keys"))]

    def _bytes(self, segment: Segment) -> int:
        return (
            Folder(self.store.spark, self.store.uri(segment.rows)).size()
            if segment.rows
            else 0
        )

    def _surviving_rows(self, name: str, segments: Sequence[Segment]) -> DataFrame:
        table = self.store.tables[name]
        segment_dfs = []
        for index, segment in enumerate(segments):
            if not segment.rows:
                continue
            rows = self._rows(table, segment)
            if later_segments := segments[index + 1 :]:
                # Both join sides are plain scans, so Spark broadcasts the keys when they are small
                # enough, and otherwise splits partitions skewed by a hot key.
                rows = anti_join_keys(
                    rows, self._replaced_keys(name, later_segments), table.key
                )
            segment_dfs.append(rows)
        return (
            union(segment_dfs)
            if segment_dfs
            else empty(self.store.spark, table.columns)
        )

    def _rows(self, table: Table, segment: Segment) -> DataFrame:
        filters = segment.only or {}
        ddl = ", ".join([table.ddl, *(f"{column} string" for column in filters)])
        rows = self.store.spark.read.schema(ddl).parquet(
            escape_glob(self.store.uri(segment.rows))
        )
        for column, value in filters.items():
            rows = rows.filter(F.col(column) == value).drop(column)
        return rows

    def _replaced_keys(self, name: str, segments: Sequence[Segment]) -> DataFrame:
        table = self.store.tables[name]
        ddl = ", ".join(f"{column} {table.columns[column]}" for column in table.key)
        paths = (escape_glob(self.store.uri(segment.replaces)) for segment in segments)
        return self.store.spark.read.schema(ddl).parquet(*paths)

    def _conformed(self, name: str, df: DataFrame) -> DataFrame:
        columns = self.store.tables[name].columns
        return df.selectExpr(
            *(
                f"CAST(`{column}` AS {columns[column]}) AS `{column}`"
                for column in columns
            )
        )

    def _sorted(self, name: str, df: DataFrame) -> DataFrame:
        rows = self._conformed(name, df)
        sort_columns = self.store.tables[name].sort
        return rows.sortWithinPartitions(*sort_columns) if sort_columns else rows


def _commit_filename(version: int) -> str:
    return f"{version:010d}.json"
