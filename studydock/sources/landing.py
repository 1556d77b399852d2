"""Landing area sources, backed by a directory of files or by a table of their lines.

Both return lines as (s3_key, line_no, line, landed_at). The only line delimiter is a line feed, so
U+2028 and similar Unicode separators do not split a record.
"""

import re
from itertools import batched
from typing import Protocol

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from studydock.functions.keys import is_data_file
from studydock.operators.frames import (
    create_literal_df,
    empty,
    key_range_predicate,
    union,
)
from studydock.operators.ordering import SLICE_COLUMN, with_slice_offsets
from studydock.schemas import LANDING_LINES
from studydock.sources import textfiles
from studydock.sources.filesystem import Folder, escape_glob

# Files up to this size are read whole; larger ones are split across tasks.
WHOLE_FILE_BYTES = 64 << 20

# Requested files are read by explicit path, with at most this many paths per scan.
FILES_PER_SCAN = 20_000

# When streaming, large files are repartitioned in chunks of this many lines.
STREAMED_RUN_LINES = 64

# By default a file stream processes all pending files in one micro-batch, and ignores any that are
# a week older than the latest file.
STREAM_OPTIONS = {"maxFilesPerTrigger": "10000", "maxFileAge": "36500d"}

_BYTE_ORDER_MARK = "\ufeff"

# Keys that Spark's readers skip or reject.
_HIDDEN_KEY = re.compile(r"(\A|/)[._]|:")


class Landing(Protocol):
    """Source of files for a load. `prefix` is a directory with a trailing slash, a key or ''."""

    def lines(self, prefix: str = "") -> DataFrame:
        """Return the lines of all files under the prefix, including manifests and non-data files."""

    def files(self, prefix: str = "") -> DataFrame:
        """Return the distinct s3_key of all files under the prefix."""

    def data_files(self, prefix: str = "") -> DataFrame:
        """Return the distinct s3_key of the .ndjson files under the prefix."""

    def lines_of(self, files: DataFrame, prefix: str = "") -> DataFrame:
        """Return the lines of the given files, which must all be under the prefix."""


class LandingTable:
    """A landing area backed by a table with one row per line; it may contain duplicate rows."""

    def __init__(self, lines: DataFrame):
        self._lines = lines

    def lines(self, prefix: str = "") -> DataFrame:
        return self._lines.filter(F.col("s3_key").startswith(prefix))

    def files(self, prefix: str = "") -> DataFrame:
        return self.lines(prefix).select("s3_key").distinct()

    def data_files(self, prefix: str = "") -> DataFrame:
        return self.files(prefix).filter(is_data_file())

    def lines_of(self, files: DataFrame, prefix: str = "") -> DataFrame:
        keys = files.select("s3_key")
        lines_in_range = self.lines(prefix).filter(key_range_predicate(keys, "s3_key"))
        return lines_in_range.join(keys, "s3_key", "left_semi")


class LandingFolder:
    """A landing area backed by a directory. A file's key is its path relative to the root."""

    def __init__(self, root: Folder):
        self.root = root
        self.spark = root.spark

    def lines(self, prefix: str = "") -> DataFrame:
        return self.lines_of(self.files(prefix))

    def files(self, prefix: str = "") -> DataFrame:
        return textfiles.list_files(
            self.root, create_literal_df(self.spark, ["prefix"], [(prefix,)])
        )

    def data_files(self, prefix: str = "") -> DataFrame:
        return self.files(prefix).filter(is_data_file())

    def data_files_in(self, prefixes: DataFrame) -> DataFrame:
        """Like `data_files`, but for a single-column DataFrame of prefixes."""
        return textfiles.list_files(self.root, prefixes).filter(is_data_file())

    def lines_of(self, files: DataFrame, prefix: str = "") -> DataFrame:
        scans = [empty(self.spark, LANDING_LINES.columns)]
        file_keys = (
            key
            for (key,) in files.select("s3_key").toLocalIterator(
                prefetchPartitions=True
            )
        )
        for keys in batched(file_keys, FILES_PER_SCAN):
            if visible_keys := [key for key in keys if not _HIDDEN_KEY.search(key)]:
                scans.append(self._lines_at(visible_keys))
            if hidden_keys := [(key,) for key in keys if _HIDDEN_KEY.search(key)]:
                hidden_files = self.spark.createDataFrame(hidden_keys, "s3_key string")
                scans.append(textfiles.read_lines(hidden_files, self.root))
        return union(scans)

    def stream(self, prefix: str = "") -> DataFrame:
        """Stream the lines of existing and newly arriving files.

        For large files the source emits only the key. A task then numbers the lines in bounded
        memory, and they are repartitioned. Spark's streaming source skips empty and hidden files;
        a batch load includes them.
        """
        path = escape_glob(self.root.path(prefix))
        file_size = F.col("_metadata.file_size")
        whole_files = self._scan(
            self.spark.readStream.options(**STREAM_OPTIONS), path, whole=True
        )
        # The `content` column is never selected, so this source does not open any files.
        schema = "path string, modificationTime timestamp, length long, content binary"
        reader = self.spark.readStream.options(
            **STREAM_OPTIONS, recursiveFileLookup=True
        )
        listing = reader.load(path, "binaryFile", schema)
        large_files = listing.filter(file_size > WHOLE_FILE_BYTES).select(
            self._key().alias("s3_key")
        )
        chunk_id = F.floor(F.col("line_no") / STREAMED_RUN_LINES)
        large_file_lines = textfiles.read_lines(large_files, self.root).repartition(
            "s3_key", chunk_id
        )
        return self._split(
            whole_files.filter(file_size <= WHOLE_FILE_BYTES)
        ).unionByName(large_file_lines)

    def _lines_at(self, keys: list[str]) -> DataFrame:
        paths = [escape_glob(self.root.path(key)) for key in keys]
        # Spark pushes file metadata predicates down to the listing, so each file is opened by
        # only one of the two scans.
        is_small = F.col("_metadata.file_size") <= WHOLE_FILE_BYTES
        small_files = self._scan(self.spark.read, paths, whole=True).filter(is_small)
        large_file_lines = self._scan(self.spark.read, paths, whole=False).filter(
            ~is_small
        )
        return self._split(small_files).unionByName(self._number(large_file_lines))

    @staticmethod
    def _scan(
        reader: DataFrameReader | DataStreamReader, paths: str | list[str], whole: bool
    ) -> DataFrame:
        return reader.text(
            paths, wholetext=whole, lineSep="\n", recursiveFileLookup=True
        )

    def _split(self, files: DataFrame) -> DataFrame:
        """Split whole files into numbered lines, stripping any BOM and trailing line feed."""
        text = F.col("value")
        without_bom = F.when(
            text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
        )
        line_arrays = files.select(
            self._key().alias("s3_key"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
            F.split(without_bom.otherwise(text), "\n").alias("all"),
            text.endswith("\n").cast("int").alias("closed"),
        )
        lines = F.slice("all", 1, F.size("all") - F.col("closed"))
        return line_arrays.select("s3_key", "landed_at", F.posexplode(lines)).select(
            "s3_key",
            (F.col("pos") + 1).alias("line_no"),
            F.col("col").alias("line"),
            "landed_at",
        )

    def _number(self, scan: DataFrame) -> DataFrame:
        """Assign line numbers, offsetting each file split by the line count of earlier splits."""
        lines = scan.select(
            self._key().alias("s3_key"),
            F.col("_metadata.file_block_start").alias(SLICE_COLUMN),
            F.monotonically_increasing_id().alias("row"),
            F.col("value").alias("line"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
        )
        splits = lines.groupBy("s3_key", SLICE_COLUMN).agg(
            F.min("row").alias("first_row"), F.count("*").alias("lines")
        )
        line_no = F.col("lines_before") + F.col("row") - F.col("first_row") + 1
        return lines.join(
            with_slice_offsets(splits, ["s3_key"], ["lines"]), ["s3_key", SLICE_COLUMN]
        ).select("s3_key", line_no.cast("int").alias("line_no"), "line", "landed_at")

    def _key(self) -> Column:
        # The metadata path is a URI, where "+" is literal and must not be decoded as a space.
        path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
        return F.substr(path, F.lit(len(self.root.path()) + 1))
