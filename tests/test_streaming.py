"""Tests that streaming matches batch results under out-of-order delivery, restarts and replays."""

import json
import random
import shutil
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from studydock import sqltext
from studydock.sources import landing, textfiles
from studydock.sources.filesystem import Folder
from studydock.sources.landing import LandingFolder
from studydock.sources.scratch import Scratch
from studydock.store.studies import create_store
from studydock.store.versioned import Snapshot
from studydock.streaming import ingest, jobs, runner, skipped
from tests.build import (
    NOON,
    to_json_line,
    multiset,
    append_landing_batch,
    make_landing_rows,
    landed,
    record,
    rows,
)
from tests.compare import assert_matches_sql

LATER = NOON + timedelta(days=20)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.stream_ingest_files, "landing_lines"),
        (jobs.stream_status_breakdown, "landing_lines"),
        (jobs.stream_landing_health, "landing_lines"),
        (jobs.stream_run_readiness, "landing_lines"),
        (jobs.stream_load_warnings, "landing_lines"),
        (jobs.stream_report_usage, "query_requests"),
    ],
)
def test_stream_matches_batch_despite_reordering_duplicates_and_crash(
    spark, small_data, tmp_path, monkeypatch, setting, job, table
):
    setting("spark.sql.session.timeZone", "Asia/Kathmandu")
    data = tmp_path / "data"
    state_dir = str(tmp_path / "state")
    table_dir = f"{table}.parquet"
    shutil.copytree(small_data, data, ignore=shutil.ignore_patterns(table_dir))
    data.chmod(0o755)
    (data / table_dir).mkdir()
    source = pq.read_table(f"{small_data}/{table_dir}")
    row_indices = [*range(source.num_rows), *range(0, source.num_rows, 3)]
    random.Random(5).shuffle(row_indices)

    original_commit = Snapshot.commit

    def commit_and_crash(snapshot):
        original_commit(snapshot)
        raise OSError("lost before the batch was logged")

    for i in range(3):
        pq.write_table(
            source.take(row_indices[i::3]), data / table_dir / f"wave_{i}.parquet"
        )
        if i == 1:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(Snapshot, "commit", commit_and_crash)
                job(spark, str(data), state_dir)
        assert_matches_sql(
            job(spark, str(data), state_dir),
            data,
            sqltext.build_statement(job.__name__),
        )


def test_status_change_updates_counts_and_drops_empty_statuses(spark, tmp_path):
    def ingest_and_get_counts(*files):
        return rows(
            jobs.stream_status_breakdown(
                spark, append_landing_batch(tmp_path, *files), f"{tmp_path}/s"
            )
        )

    newer_run = make_landing_rows(
        "r2/p.ndjson", record("A", "FIRST"), record("B", None)
    )
    late_file = make_landing_rows("r1/p.ndjson", record("A", None), landed_at=LATER)
    assert ingest_and_get_counts(newer_run) == multiset(("FIRST", 1), (None, 1))
    assert ingest_and_get_counts(late_file) == multiset((None, 2))


def test_run_readiness_handles_out_of_order_manifests_and_files(spark, tmp_path):
    def ingest_and_get_state(*files):
        return rows(
            jobs.stream_run_readiness(
                spark, append_landing_batch(tmp_path, *files), f"{tmp_path}/s"
            )
        )

    text = json.dumps(
        {"files": ["r/1.ndjson", "r/2.ndjson", "r/1.ndjson", 7]}, indent=1
    )
    manifest = make_landing_rows("r/manifest.json", *text.split("\n"))
    # This synthetic manifest parses as a JSON object until its corrupt middle line arrives.
    corrupt = make_landing_rows("t/manifest.json", "{", "torn", "}")
    assert ingest_and_get_state(
        manifest[::-1], corrupt[::2], make_landing_rows("r/1.ndjson", "")
    ) == multiset(("r/manifest.json", 2, 1, None), ("t/manifest.json", 0, 0, NOON))
    assert ingest_and_get_state(
        corrupt[1:], make_landing_rows("r/2.ndjson", "", landed_at=LATER)
    ) == multiset(("r/manifest.json", 2, 0, LATER))


def test_processed_files_counts_upserts_for_file_spanning_batches(spark, tmp_path):
    store = create_store(spark, tmp_path)
    lines = make_landing_rows(
        "r/p.ndjson", "{}", *(record("A", str(n), "X" * (n % 3)) for n in range(140))
    )
    for batch in (lines[:1], lines[60:], lines[:100]):
        with Scratch(spark) as scratch:
            ingest.ingest_batch(store, landed(spark, batch), scratch)
    snapshot = store.snapshot()
    assert rows(snapshot.read("processed_files"), "studies_upserted") == multiset(
        (140,)
    )
    assert rows(snapshot.read("studies"), "overall_status") == multiset(("139",))
    assert snapshot.read("study_locations").count() == 1


def test_file_stream_ingests_each_new_file_once(spark, tmp_path):
    store = create_store(spark, tmp_path / "store")
    run_dir = tmp_path / "landing/raw/run"
    run_dir.mkdir(parents=True)
    landing_folder = LandingFolder(Folder(spark, tmp_path / "landing"))
    (run_dir / "manifest.json").write_text(to_json_line(record("never")))
    for page, study_record in enumerate(
        [record("A", sites="XY"), record("A", sites="Z")], 1
    ):
        (run_dir / f"page_{page}.ndjson").write_text(to_json_line(study_record))
        ingest.start(landing_folder.stream("raw/"), store).awaitTermination()
    snapshot = store.snapshot()
    assert rows(snapshot.read("study_locations"), "nct_id", "country") == multiset(
        ("A", "Z")
    )
    assert rows(snapshot.read("processed_files"), "s3_key") == multiset(
        ("raw/run/page_1.ndjson",), ("raw/run/page_2.ndjson",)
    )


def test_streaming_ingest_logs_warnings_and_retracts_stale_ones(
    spark, tmp_path, caplog
):
    store = create_store(spark, tmp_path)
    # Synthetic corrupt lines.
    lines = make_landing_rows("p.ndjson", "torn{", " ", "[]", "torn again")

    def ingest_and_get_warnings(batch):
        with Scratch(spark) as scratch:
            ingest.ingest_batch(store, landed(spark, batch), scratch)
        return rows(skipped.read(store.snapshot()), "line_no", "warning")

    assert ingest_and_get_warnings(lines[:2]) == multiset(
        (1, "malformed_json"), (0, "empty_file")
    )
    assert "Skipping p.ndjson:1: malformed_json." in caplog.text
    assert "Skipping p.ndjson: empty_file." in caplog.text
    assert ingest_and_get_warnings(lines[:3]) == multiset(
        (1, "malformed_json"), (3, "missing_key")
    )
    assert (0, "empty_file") not in ingest_and_get_warnings(lines[3:])


def test_large_streamed_file_is_split_across_partitions(
    spark, tmp_path, monkeypatch, many_partitions
):
    monkeypatch.setattr(landing, "WHOLE_FILE_BYTES", 100)
    monkeypatch.setattr(textfiles, "READ_BYTES", 7)
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing/large").write_text(
        "".join(f"liné {n}\n" for n in range(1, 1001))
    )
    (tmp_path / "landing/small").write_text("liné 1")
    lines_df = LandingFolder(Folder(spark, tmp_path / "landing")).stream()
    collected_rows = []

    def collect(batch_df, _scratch):
        collected_rows.extend(
            batch_df.withColumn("task", F.spark_partition_id()).collect()
        )

    runner.start(
        lines_df, create_store(spark, tmp_path / "store"), collect
    ).awaitTermination()
    assert sorted(row.line_no for row in collected_rows) == [1, *range(1, 1001)]
    assert all(row.line == f"liné {row.line_no}" for row in collected_rows)
    assert len({row.task for row in collected_rows if row.s3_key == "large"}) > 3


def test_state_partition_count_is_independent_of_cluster_size(spark, monkeypatch):
    session = spark.newSession()
    conf_key = "spark.sql.shuffle.partitions"
    session.conf.unset(conf_key)
    monkeypatch.setattr(runner, "is_local", lambda _: False)
    with runner._stream_defaults(session):
        assert session.conf.get(conf_key) == "200"
