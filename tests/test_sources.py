"""Filesystem tests for the landing folder, named text files, outputs and scratch directories."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException

from studydock.sources import landing, textfiles
from studydock.sources.filesystem import Folder
from studydock.sources.landing import LandingFolder
from studydock.sources.outputs import publish
from studydock.sources.scratch import Scratch, get_checkpoint_dir
from studydock.sources.textfiles import write_files, write_lines
from tests.build import multiset, make_df, rows

FILES = {
    "raw/run 1+[x]%20/page_0001.ndjson": "a\N{LINE SEPARATOR}b\r\n\n é \n",
    "raw/run2/page_0001.ndjson": "\N{BYTE ORDER MARK}first\nno closing line feed",
    "raw/run2/page_0002.ndjson": "".join(f"line {n}\n" for n in range(1, 501)),
    "raw/run2/page_0003.ndjson.tmp": "leftover",
    "raw/run2/manifest.json": "{\n}",
}
DATA_KEYS = [key for key in FILES if key.endswith(".ndjson")]


@pytest.fixture
def area(spark, tmp_path) -> LandingFolder:
    root = tmp_path / "landing área"
    for key, text in FILES.items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_bytes(text.encode())
    return LandingFolder(Folder(spark, root))


def lines_of(*keys: str):
    texts = {
        key: FILES[key].removeprefix("\N{BYTE ORDER MARK}").removesuffix("\n")
        for key in keys
    }
    return multiset(
        *((key, *row) for key in keys for row in enumerate(texts[key].split("\n"), 1))
    )


def test_lists_data_files_by_prefix(area):
    assert rows(area.data_files()) == multiset(*((key,) for key in DATA_KEYS))
    assert area.data_files("raw/run2/").count() == 2
    assert area.data_files("raw/absent/").isEmpty()


@pytest.mark.parametrize("spelling", ["file://{}", "file:{}//", "{}/raw/.."])
def test_equivalent_root_paths_produce_same_keys(spark, area, spelling):
    root = Folder(spark, spelling.format(area.root.uri.removeprefix("file:")))
    assert rows(LandingFolder(root).data_files()) == rows(area.data_files())
    assert rows(LandingFolder(root).lines("raw/run2/")) == rows(area.lines("raw/run2/"))


def test_small_files_split_on_line_feeds_only(area):
    assert rows(area.lines(), "s3_key", "line_no", "line") == lines_of(*FILES)


def test_large_files_preserve_line_numbers_across_input_partitions(
    area, monkeypatch, setting
):
    monkeypatch.setattr(landing, "WHOLE_FILE_BYTES", 10)
    setting("spark.sql.files.maxPartitionBytes", "400")
    assert rows(area.lines(), "s3_key", "line_no", "line") == lines_of(*FILES)


@pytest.mark.parametrize("files_per_scan", [100, 1])
def test_reads_only_requested_files(spark, area, monkeypatch, files_per_scan):
    monkeypatch.setattr(landing, "FILES_PER_SCAN", files_per_scan)
    keys_df = make_df(spark, "s3_key string", [(key,) for key in DATA_KEYS[:2]])
    assert rows(area.lines_of(keys_df), "s3_key", "line_no", "line") == lines_of(
        *DATA_KEYS[:2]
    )


def test_large_key_list_does_not_scan_unrequested_files(spark, tmp_path):
    for i in range(100):
        (tmp_path / f"{i}.ndjson").write_text("{}")
    keys_df = spark.range(33).selectExpr("id || '.ndjson' AS s3_key")
    lines_df = LandingFolder(Folder(spark, tmp_path)).lines_of(keys_df)
    assert len(lines_df.inputFiles()) == lines_df.count() == 33


def test_writes_ordered_lines_to_exact_file_names(spark, tmp_path, many_partitions):
    lines = [(f"run/{n % 3}.txt", -n, f"é{n}") for n in range(30)]
    lines_df = make_df(spark, "s3_key string, place int, text string", lines)
    for _ in range(2):
        assert write_lines(lines_df, Folder(spark, tmp_path), ["place"]) == 3
    assert sorted(path.name for path in (tmp_path / "run").iterdir()) == [
        "0.txt",
        "1.txt",
        "2.txt",
    ]
    assert (tmp_path / "run/0.txt").read_text() == "".join(
        f"é{n}\n" for n in range(27, -1, -3)
    )


def test_failed_task_does_not_publish_partial_file(spark, tmp_path, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    lines_df = spark.range(0, 50_000, 1, 1).selectExpr(
        "'page' AS s3_key",
        "if(id < 49995, string(id), raise_error('task lost')) AS text",
        "id = 49999 AS is_last",
    )
    with pytest.raises(Exception, match="task lost"):
        textfiles._write_text_chunks(lines_df, Folder(spark, tmp_path))
    assert not (tmp_path / "page").exists()


def test_retried_task_writes_complete_files_without_duplicates(
    spark, tmp_path, setting
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "10")

    def fail_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 7 and TaskContext.get().attemptNumber() == 0:
                raise OSError("task lost")
            yield batch

    lines_df = spark.range(0, 100, 1, 1).selectExpr(
        "string(id div 25) AS s3_key", "string(id) AS text", "id % 25 = 24 AS is_last"
    )
    flaky_df = lines_df.mapInArrow(fail_first_attempt, lines_df.schema)
    assert textfiles._write_text_chunks(flaky_df, Folder(spark, tmp_path)) == 4
    written_df = LandingFolder(Folder(spark, tmp_path)).lines()
    assert rows(written_df, "s3_key", "line") == rows(lines_df, "s3_key", "text")


@pytest.mark.parametrize("key", ["../outside", "/absolute", "a//b", "run/./x", "run/"])
def test_rejects_unsafe_file_keys(spark, tmp_path, key):
    files_df = make_df(spark, "s3_key string, text string", [(key, "x")])
    with pytest.raises(Exception, match="Unsafe file key"):
        write_files(files_df, Folder(spark, tmp_path / "root"))
    assert not list(tmp_path.iterdir())


def test_publish_does_not_overwrite_existing_output(spark, tmp_path):
    path = str(tmp_path / "report")
    publish(spark.range(2), path)
    with pytest.raises(AnalysisException):
        publish(spark.range(5), path)
    assert spark.read.parquet(path).count() == 2


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_dir_is_under_checkpoint_dir_and_deletes_only_its_own_files(spark):
    other_df = Scratch(spark).materialize(spark.range(3))
    with Scratch(spark) as scratch:
        assert scratch.materialize(spark.range(5)).count() == 5
        assert scratch.uri.startswith(Folder(spark, get_checkpoint_dir(spark)).uri)
    assert not Path(scratch.uri.removeprefix("file:")).exists()
    assert other_df.count() == 3
