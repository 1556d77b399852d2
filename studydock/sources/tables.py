"""Read tables by name from a directory of Parquet exports or from a store snapshot."""

from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studydock import schemas
from studydock.schemas import API_PAGES, LANDING_LINES, MESH_BRANCHES, MESH_TERMS
from studydock.session import configure
from studydock.sources.filesystem import Folder, escape_glob
from studydock.sources.landing import (
    STREAM_OPTIONS,
    Landing,
    LandingFolder,
    LandingTable,
)

_EXPORTED = {table.name: table for table in schemas.EXPORTED_TABLES}


class TableProvider(Protocol):
    """Interface for reading the store's tables by name."""

    def read(self, name: str) -> DataFrame: ...


class Dataset:
    """A directory with one Parquet file or directory per table, named TABLE.parquet.

    It may contain the raw files under `landing` instead of the landing_lines table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        """Return the table's path; the two MeSH heading tables share mesh_terms."""
        return f"{self.folder}/{MESH_TERMS.name if name in MESH_BRANCHES else name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read the table with its declared schema, which omits the serial ids of child tables."""
        if branch := MESH_BRANCHES.get(name):
            return (
                self.read(MESH_TERMS.name)
                .filter(F.col("branch") == branch)
                .drop("branch")
            )
        if name == LANDING_LINES.name and self._landed_files:
            return self._landed_files.lines()
        return self.spark.read.schema(_EXPORTED[name].ddl).parquet(
            escape_glob(self.path(name))
        )

    def stream(self, name: str) -> DataFrame:
        """Stream the table from its existing and newly arriving files."""
        if name == LANDING_LINES.name and self._landed_files:
            return self._landed_files.stream()
        # Unlike a plain path, a glob pattern can match a single file as well as a directory.
        pattern = f"{escape_glob(self.folder)}/{{{name}.parquet}}"
        reader = self.spark.readStream.schema(_EXPORTED[name].ddl).options(
            **STREAM_OPTIONS
        )
        return self._spread(name, reader.parquet(pattern))

    def landing(self) -> Landing:
        """Return the landing area for load jobs."""
        return self._landed_files or LandingTable(self._spread(LANDING_LINES.name))

    def landing_lines(self) -> DataFrame:
        """Return the landing area's lines for jobs that parse them."""
        return self.landing().lines()

    def api_pages(self) -> DataFrame:
        """Return the registry API requests for jobs that parse their responses."""
        return self._spread(API_PAGES.name)

    @cached_property
    def _landed_files(self) -> LandingFolder | None:
        root = Folder(self.spark, f"{self.folder}/landing")
        return LandingFolder(root) if root.exists() else None

    def _spread(self, name: str, stream_df: DataFrame | None = None) -> DataFrame:
        """Repartition to parallelize JSON parsing if the table is too small for Spark to split."""
        batch_df = self.read(name)
        parallelism = self.spark.sparkContext.defaultParallelism
        df = batch_df if stream_df is None else stream_df
        if batch_df.rdd.getNumPartitions() * 2 > parallelism:
            return df
        return df.repartition(parallelism, *_EXPORTED[name].key)
