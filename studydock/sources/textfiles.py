"""List, read and write text files by exact name on the executors.

Spark's built-in sources cannot control output file names, and they skip files that are empty or
whose names start with a dot or an underscore. Each task here uses Arrow's filesystem API instead.
Files are written under a hidden temporary name and then moved into place, so readers never see a
partial file and task retries are safe.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studydock.sources.filesystem import Folder

READ_BYTES = 8 << 20

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def is_safe_key(key: Column) -> Column:
    """Check that a key is a canonical relative file path that cannot escape its directory."""
    return ~key.rlike(r"(\A|/)\.{0,2}(/|\z)|[\\\x00]")


def list_files(folder: Folder, prefixes: DataFrame) -> DataFrame:
    """List the s3_key of every file under a column of prefixes: subdirectories, keys or '' for all.

    One task lists the top level of a prefix, and its subdirectories are then listed in parallel.
    """
    get_filesystem = _make_filesystem_factory(folder)
    schema = pa.schema({"s3_key": pa.string(), "is_file": pa.bool_()})

    def expand_dirs(entries: DataFrame, recursive: bool) -> DataFrame:
        def list_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, root = get_filesystem()
            for batch in batches:
                yield batch.filter(batch["is_file"]).cast(schema)
                for key in (
                    row["s3_key"] for row in batch.to_pylist() if not row["is_file"]
                ):
                    file_infos = [
                        filesystem.get_file_info(f"{root}/{key}".removesuffix("/"))
                    ]
                    if file_infos[0].type == arrow_fs.FileType.Directory:
                        selector = arrow_fs.FileSelector(
                            file_infos[0].path, recursive=recursive
                        )
                        file_infos = filesystem.get_file_info(selector)
                    keys = [info.path[len(root) + 1 :] for info in file_infos]
                    yield pa.record_batch(
                        [keys, [info.is_file for info in file_infos]], schema=schema
                    )

        return entries.mapInArrow(list_partition, "s3_key string, is_file boolean")

    root_entries = prefixes.select("*", F.lit(False)).toDF(*schema.names)
    parallelism = folder.spark.sparkContext.defaultParallelism
    entries = expand_dirs(
        expand_dirs(root_entries, recursive=False).repartition(parallelism, "s3_key"),
        recursive=True,
    )
    return entries.filter("is_file").select("s3_key")


def read_lines(files: DataFrame, folder: Folder) -> DataFrame:
    """Read the given files as (s3_key, line_no, line, landed_at), a few megabytes at a time."""
    get_filesystem = _make_filesystem_factory(folder)
    block_size = READ_BYTES

    def read_blocks(stream: pa.NativeFile) -> Iterator[bytes]:
        """Yield blocks of complete lines, without the trailing line feed."""
        buffer = []
        while block := stream.read(block_size):
            complete_lines, line_feed, remainder = block.rpartition(b"\n")
            if line_feed:
                yield b"".join([*buffer, complete_lines])
                buffer = []
            buffer.append(remainder)
        if any(buffer):
            yield b"".join(buffer)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = get_filesystem()
        for key in (key for batch in batches for key in batch["s3_key"].to_pylist()):
            # Truncate to millisecond precision to match Spark's built-in readers.
            mtime_ms = filesystem.get_file_info(f"{root}/{key}").mtime_ns // 1_000_000
            landed_at = pa.scalar(mtime_ms * 1000, pa.timestamp("us", "UTC"))
            lines_read = 0
            with filesystem.open_input_stream(
                f"{root}/{key}", compression=None
            ) as stream:
                for block in read_blocks(stream):
                    lines = block.decode(
                        "utf-8" if lines_read else "utf-8-sig", "replace"
                    ).split("\n")
                    yield pa.record_batch(
                        {
                            "s3_key": pa.repeat(key, len(lines)),
                            "line_no": pa.array(
                                range(lines_read + 1, lines_read + len(lines) + 1),
                                pa.int32(),
                            ),
                            "line": lines,
                            "landed_at": pa.repeat(landed_at, len(lines)),
                        }
                    )
                    lines_read += len(lines)

    return files.select("s3_key").mapInArrow(
        read_partition, "s3_key string, line_no int, line string, landed_at timestamp"
    )


def write_lines(lines: DataFrame, folder: Folder, order: Sequence[str]) -> int:
    """Write (s3_key, text) rows as lines of UTF-8 files in the given order; return the file count.

    An existing file with the same key is overwritten.
    """
    is_last = (
        F.lead("s3_key").over(Window.partitionBy("s3_key").orderBy(*order)).isNull()
    )
    flagged_lines = lines.withColumn("is_last", is_last)
    return _write_text_chunks(
        flagged_lines.sortWithinPartitions("s3_key", *order), folder
    )


def write_files(
    files: DataFrame, folder: Folder, render: Callable[[bytes], bytes] = bytes
) -> int:
    """Like `write_lines`, but without a shuffle: `render` converts each row's text to one file."""
    return _write_text_chunks(files.withColumn("is_last", F.lit(True)), folder, render)


def _write_text_chunks(
    chunks: DataFrame, folder: Folder, render: Callable[[bytes], bytes] = bytes
) -> int:
    """Write (s3_key, text, is_last) rows. Each file's rows must be contiguous in one partition.

    A task failure can look like end of input to the Python worker, so a file is only committed
    after its `is_last` row.
    """
    get_filesystem = _make_filesystem_factory(folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = get_filesystem()
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        files_written = 0
        for key, file_chunks in groupby(rows, key=lambda row: row[0].as_py()):
            target_path = f"{root}/{key}"
            parent_dir = target_path.rpartition("/")[0]
            temp_path = f"{parent_dir}/.{uuid4().hex}.tmp"
            filesystem.create_dir(parent_dir)
            with filesystem.open_output_stream(
                temp_path, buffer_size=1 << 20
            ) as stream:
                for _, text, is_last in file_chunks:
                    stream.write(render(text.as_buffer().to_pybytes()))
                    stream.write(b"\n")
                    is_complete = is_last.as_py()
            if not is_complete:
                filesystem.delete_file(temp_path)
                raise EOFError(f"The lines of {key} ended early.")
            filesystem.move(temp_path, target_path)
            files_written += 1
        yield pa.RecordBatch.from_pydict({"files": [files_written]})

    key = F.col("s3_key")
    unsafe_key_error = F.raise_error(F.concat(F.lit("Unsafe file key: "), key))
    safe_key = F.when(is_safe_key(key), key).otherwise(unsafe_key_error).alias("s3_key")
    counts = chunks.select(safe_key, "text", "is_last").mapInArrow(
        write_partition, "files bigint"
    )
    return counts.agg(F.sum("files")).first()[0] or 0


def _make_filesystem_factory(
    folder: Folder,
) -> Callable[[], tuple[arrow_fs.FileSystem, str]]:
    """Return a factory that tasks call to get the directory's Arrow filesystem and path."""
    scheme, _, location = folder.uri.partition(":")
    arrow_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{location}"

    def get_filesystem() -> tuple[arrow_fs.FileSystem, str]:
        if scheme == "file":
            return arrow_fs.LocalFileSystem(), location
        return arrow_fs.FileSystem.from_uri(arrow_uri)

    return get_filesystem
