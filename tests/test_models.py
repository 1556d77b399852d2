"""Tests for model accuracy on the holdout set and for holdout label leakage."""

import shutil
from pathlib import Path

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from studydock.models import features, jobs
from tests.build import multiset, rows, study, write_dataset
from tests.compare import connect

HOLDOUT_CONDITION = "right(nct_id, 1) IN ('3', '7')"


def copy_with_modified_holdout(
    data_dir: str, output_dir: Path, table: str, columns: str
) -> str:
    """Copy the dataset, replacing column values in one table's holdout rows."""
    for source in Path(data_dir).glob("*.parquet"):
        shutil.copyfile(source, output_dir / source.name)
    holdout_sql = f"SELECT * REPLACE ({columns}) FROM {table} WHERE {HOLDOUT_CONDITION}"
    training_sql = f"FROM {table} WHERE NOT {HOLDOUT_CONDITION}"
    connect(data_dir).execute(
        f"COPY ({training_sql} UNION ALL {holdout_sql}) TO '{output_dir}/{table}.parquet'"
    )
    return str(output_dir)


@pytest.mark.parametrize(("scale", "error_share"), [("sf0.01", 0.9), ("sf0.1", 0.8)])
def test_duration_predictions_beat_median_baseline(
    spark, data_root, scale, error_share
):
    data_dir = str(data_root / scale)
    duration_stats = connect(data_dir).sql(
        f"""SELECT count(*) FILTER ({HOLDOUT_CONDITION}),
            median(completion_date - start_date) FILTER (NOT {HOLDOUT_CONDITION})
        FROM studies WHERE overall_status = 'COMPLETED' AND completion_date >= start_date"""
    )
    [(holdout_count, median_days)] = duration_stats.fetchall()
    result = jobs.predict_study_duration(spark, data_dir).toPandas()
    assert len(result) == holdout_count
    assert (result.predicted_days >= 0).all()
    mae = (result.actual_days - result.predicted_days).abs().mean()
    assert mae <= error_share * (result.actual_days - median_days).abs().mean()


@pytest.mark.parametrize(("scale", "least_area"), [("sf0.01", 0.58), ("sf0.1", 0.67)])
def test_termination_risk_meets_minimum_auc(spark, data_root, scale, least_area):
    result = jobs.predict_early_termination(spark, str(data_root / scale)).toPandas()
    n_terminated = result.terminated.sum()
    n_completed = (~result.terminated).sum()
    rank_sum = result.risk.rank()[result.terminated].sum()
    assert (rank_sum - n_terminated * (n_terminated + 1) / 2) / (
        n_terminated * n_completed
    ) >= least_area
    assert result.risk.between(0, 1).all()
    if len(result) >= 1000:
        assert result.risk.mean() == pytest.approx(result.terminated.mean(), abs=0.04)


@pytest.mark.parametrize(("scale", "least_share"), [("sf0.01", 0.35), ("sf0.1", 0.7)])
def test_mesh_suggestions_meet_minimum_precision(spark, data_root, scale, least_share):
    data_dir = str(data_root / scale)
    direct_term_filter = "branch = 'condition' AND is_ancestor IS NOT TRUE"
    labels = set(
        connect(data_dir)
        .sql(f"SELECT nct_id, mesh_id FROM mesh_terms WHERE {direct_term_filter}")
        .fetchall()
    )
    result = rows(jobs.suggest_mesh_terms(spark, data_dir))
    assert all(mesh_id for _, _, mesh_id in result)
    hits = [
        (nct_id, mesh_id) in labels
        for nct_id, is_holdout, mesh_id in result
        if is_holdout
    ]
    assert sum(hits) / len(hits) >= least_share


@pytest.mark.parametrize(
    ("job", "table", "columns"),
    [
        (
            jobs.predict_study_duration,
            "studies",
            "start_date + 3 * (completion_date - start_date)::INTEGER AS completion_date",
        ),
        (
            jobs.predict_early_termination,
            "studies",
            "replace(overall_status, 'COMPLETED', 'TERMINATED') AS overall_status,"
            " 1 AS enrollment_count, 'made up' AS why_stopped",
        ),
        (jobs.suggest_mesh_terms, "mesh_terms", "mesh_id || '-other' AS mesh_id"),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, medium_data, tmp_path, job, table, columns
):
    before, after = (
        {nct_id: prediction for nct_id, _, prediction in rows(job(spark, data_dir))}
        for data_dir in (
            medium_data,
            copy_with_modified_holdout(medium_data, tmp_path, table, columns),
        )
    )
    assert after == (
        before if job is jobs.suggest_mesh_terms else pytest.approx(before, rel=1e-6)
    )


def test_models_predict_with_minimal_training_data(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path,
        studies=[
            study("1", 40),
            study("3", 10),
            study("7", 5, "TERMINATED"),
            {"nct_id": "8"},
        ],
        mesh_terms=[
            {"nct_id": nct_id, "branch": "condition", "mesh_id": f"of {nct_id}"}
            for nct_id in ("1", "3", "0")
        ],
    )
    assert rows(jobs.predict_study_duration(spark, data_dir)) == multiset(
        ("3", 10, 40.0)
    )
    assert rows(jobs.predict_early_termination(spark, data_dir)) == multiset(
        ("3", False, 1 / 3), ("7", True, 1 / 3)
    )
    assert rows(jobs.suggest_mesh_terms(spark, data_dir)) == multiset(
        ("3", True, "of 1"), ("7", False, "of 1"), ("8", False, "of 1")
    )


def test_rare_feature_gets_a_coefficient_despite_many_frequent_features(spark):
    common_features_sql = "transform(sequence(1, 3000), it -> 'common ' || it)"
    training_df = spark.range(60).selectExpr(
        "id < 10 AS outcome",
        f"concat({common_features_sql}, if(outcome, array('rare'), array())) AS traits",
    )
    estimator = LogisticRegression(regParam=0.01, standardization=False, maxIter=10)
    vectorizer, model = features.fit(
        estimator, training_df, F.col("outcome").cast("double")
    ).stages
    assert model.coefficients[vectorizer.vocabulary.index("rare")] > 1
