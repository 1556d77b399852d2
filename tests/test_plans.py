"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from studydock import examples
from studydock.cli import discover_jobs, collect_jobs
from studydock.extract import repage
from studydock.load.loader import Loader
from studydock.reports.catalog import REPORT_NAMES
from studydock.resolve.sponsors import with_canonical_names
from studydock.schemas import DATA_TABLES, Table
from studydock.sources.landing import LandingTable
from studydock.sources.tables import Dataset
from studydock.store.changes import diff_snapshots
from studydock.store.studies import attach_store
from studydock.store.versioned import Store
from tests.build import (
    append_landing_batch,
    make_landing_rows,
    landed,
    record,
    study,
    write_dataset,
)

JOBS = discover_jobs() | collect_jobs(examples)
FLATTEN_JOBS = [name for name in JOBS if name.startswith("flatten_")]


def get_query_plan(df: DataFrame) -> str:
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture
def plan(spark, small_data, setting):
    """Return a function that gets a job's plan, with auto-broadcast off to mimic large tables."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    return lambda name: get_query_plan(JOBS[name](spark, small_data))


@pytest.fixture
def written(monkeypatch, setting) -> list[str]:
    """Capture the query plan of every Parquet write during a test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_query_plan(writer._df))
        original_parquet(writer, path)

    setting("spark.sql.debug.maxToStringFields", "1000")
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans


@pytest.fixture
def steps(plan, written):
    """Return a function that lists the plans of a job's result and intermediate tables."""
    return lambda name: [plan(name), *written]


@pytest.mark.parametrize(
    "name",
    [
        *REPORT_NAMES,
        *FLATTEN_JOBS,
        "answer_duration_requests",
        "country_pairs",
        "sponsor_scorecard",
    ],
)
def test_no_python_udfs_or_cross_joins(plan, name):
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan(name))


@pytest.mark.parametrize(
    "name",
    [
        "recent_studies",
        "report_recent",
        "report_longest",
        "top_conditions",
        "top_countries",
    ],
)
def test_top_n_queries_avoid_global_sort(plan, name):
    assert "TakeOrderedAndProject" in plan(name)
    assert "rangepartitioning" not in plan(name)


def test_scans_use_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan("duration_summary_filtered")
    for predicate in (
        "overall_status,COMPLETED",
        "completion_date,2021-01-01",
        "country,Valdoria",
    ):
        assert predicate in plan_text
    assert "ReadSchema: struct<nct_id:string,country:string>" in plan_text
    assert "brief_summary" not in plan_text


@pytest.mark.parametrize(
    "name", [*FLATTEN_JOBS, "scan_landing_files", "incoming_constraint_report"]
)
def test_each_line_is_parsed_once(plan, name):
    assert plan(name).count("parseJson") == 1


@pytest.mark.parametrize("name", FLATTEN_JOBS)
def test_study_deduplication_uses_partial_aggregation(plan, name):
    assert "partial_max_by" in plan(name)


@pytest.mark.parametrize(
    "name", ["answer_panel_requests", "top_interventions_per_condition"]
)
def test_window_group_limit_is_applied_before_shuffle(steps, name):
    assert re.search(r"row_number\(\), \d+, Partial", "".join(steps(name)))


@pytest.mark.parametrize(
    "name",
    ["sponsor_network_components", "resolve_sponsor_names", "resolve_facilities"],
)
def test_graph_and_entity_resolution_jobs_avoid_cross_joins(steps, name):
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", "".join(steps(name)))


@pytest.mark.parametrize(
    "name", ["match_submitted_sponsors", "resolved_sponsor_scorecard"]
)
def test_exploded_sponsor_name_variants_are_not_broadcast(
    spark, tmp_path, written, name
):
    sponsors = [(str(number), "lead", "Varelo Medica", None) for number in range(20)]
    submissions = [("a", "Varelo Medcia")]
    JOBS[name](
        spark,
        write_dataset(
            tmp_path, study_sponsors=sponsors, sponsor_submissions=submissions
        ),
    )
    explode_plans = [step for step in written if "Generate" in step]
    assert explode_plans
    assert "BroadcastExchange" not in "".join(explode_plans)


@pytest.mark.parametrize("name", ["sponsor_scorecard", "resolved_sponsor_scorecard"])
def test_scorecard_broadcasts_only_rank_lookup(spark, tmp_path, written, name):
    lead_sponsors = {"A": "Varelo Medica", "B": "Varelo Medica", "C": "VARELO MEDICA"}
    studies = [
        study(nct_id, lead_sponsor_name=sponsor)
        for nct_id, sponsor in lead_sponsors.items()
    ]
    sites = [{"nct_id": nct_id, "country": "Orvenia"} for nct_id in lead_sponsors]
    result = JOBS[name](
        spark, write_dataset(tmp_path, studies=studies, study_locations=sites)
    )
    assert sum(row.studies for row in result.collect()) == 3
    plans = re.sub(r"#\d+L?", "", "".join([get_query_plan(result), *written]))
    assert set(re.findall(r"\) BroadcastExchange\nInput .*: (.*)", plans)) == {
        "[studies, place]"
    }


def test_canonical_name_join_splits_skewed_partition(
    spark, tmp_path, setting, many_partitions
):
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    data_dir = write_dataset(tmp_path, studies=None)
    spark.range(0, 90_000, 1, 4).selectExpr(
        "string(id) AS nct_id",
        "if(id = 0, 'VARELO MEDICA', 'Varelo Medica') AS lead_sponsor_name",
    ).write.parquet(f"{data_dir}/studies.parquet")
    studies = (
        Dataset(spark, data_dir).read("studies").select("nct_id", "lead_sponsor_name")
    )
    resolved = JOBS["resolve_sponsor_names"](spark, data_dir)
    result = with_canonical_names(studies, "lead_sponsor_name", resolved)
    assert [row.lead_sponsor_name for row in result.collect()] == [
        "Varelo Medica"
    ] * 90_000
    assert "skew=true" in get_query_plan(result)


def test_load_run_pushes_down_run_prefix_and_shuffles_only_mapped_fields(steps):
    (staging_plan,) = (step for step in steps("load_run") if "line:string" in step)
    bounds = re.search(
        r"GreaterThanOrEqual\(s3_key,(\S+)/.*LessThanOrEqual\(s3_key,(\S+)/",
        staging_plan,
    )
    assert bounds[1] == bounds[2]
    assert "record#" not in re.search("partial_max_by.*", staging_plan)[0]


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_ingest_files", "study_sources"),
        ("stream_status_breakdown", "current_statuses"),
        ("stream_run_readiness", "seen"),
    ],
)
def test_micro_batch_pushes_key_bounds_down_to_state_scan(
    spark, tmp_path, written, name, table
):
    data_dir = write_dataset(tmp_path / "data", landing_lines=None)
    for run_id in "ab":
        written.clear()
        append_landing_batch(
            tmp_path / "data", make_landing_rows(f"{run_id}/1.ndjson", record(run_id))
        )
        JOBS[name](spark, data_dir, str(tmp_path / "state"))
    scans = re.findall(rf"Location: .*/state/{table}/.*\n(.*)", "".join(written))
    assert any(
        re.match(r"PushedFilters: .*GreaterThanOrEqual\(\w+,b", scan) for scan in scans
    )


def test_repaging_shuffles_record_text_twice_without_intermediate_copy(
    spark, steps, monkeypatch
):
    page_plans = []
    monkeypatch.setattr(
        Dataset, "landing_lines", lambda dataset: dataset.read("landing_lines")
    )
    monkeypatch.setattr(
        repage,
        "write_lines",
        lambda lines, *_: page_plans.append(get_query_plan(lines)),
    )
    assert not any("text#" in step for step in steps("repage_latest_records"))
    assert len(re.findall(r"\) Exchange\nInput .*text#", page_plans[0])) == 2


def test_load_writes_only_incoming_rows(spark, small_data, tmp_path):
    store = attach_store(Dataset(spark, small_data), tmp_path)
    lines = landed(spark, make_landing_rows("new.ndjson", record("A", sites="XY")))
    Loader(store, LandingTable(lines)).run("all")
    assert spark.read.parquet(f"{tmp_path}/studies/*").count() == 1
    assert spark.read.parquet(f"{tmp_path}/study_locations/*").count() == 2


def test_snapshot_diff_scans_existing_and_new_rows_once(
    spark, small_data, tmp_path, written
):
    store = attach_store(Dataset(spark, small_data), tmp_path)
    lines = landed(spark, make_landing_rows("new.ndjson", record("A", sites="XY")))
    Loader(store, LandingTable(lines)).run("all")
    written.clear()
    result = diff_snapshots(store.snapshot(1), store.snapshot())
    assert result.count() == 3
    scan_count = "".join([*written, get_query_plan(result)]).count(
        "ReadSchema: struct<nct_id:string,"
    )
    assert scan_count == 2 * len(DATA_TABLES)


def test_store_read_splits_skewed_partition(spark, tmp_path, setting, many_partitions):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    table = Table("sites", {"id": "bigint", "value": "bigint"}, key=("id",))
    sites = spark.range(0, 90_000, 1, 4).selectExpr(
        "if(id % 3 = 0, id, -1) AS id", "id AS value"
    )
    snapshot = Store(spark, tmp_path, [table]).create({"sites": sites})
    result = snapshot.delete(["sites"], spark.range(300)).read("sites")
    assert len(result.collect()) == 90_000 - 100
    assert "skew=true" in get_query_plan(result)
