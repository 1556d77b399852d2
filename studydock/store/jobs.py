"""Jobs that set up and maintain a store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studydock.schemas import DATA_TABLES
from studydock.sources.scratch import Scratch
from studydock.sources.tables import Dataset
from studydock.store import studies, summaries


def create_store(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Create the ten tables from a copy of the dataset and return their row counts.

    Setup runs twice to simulate a redeployment, so the counts also show that it is idempotent.
    """
    dataset = Dataset(spark, data_dir)
    path = store or Scratch(spark).path("store")
    studies.create_store(spark, path, dataset)
    return summaries.count_store_rows(
        studies.create_store(spark, path, dataset).snapshot()
    )


def delete_studies_cascade(
    spark: SparkSession,
    data_dir: str,
    nct_ids: DataFrame | None = None,
    store: str | None = None,
) -> DataFrame:
    """Delete studies (withdrawn ones by default) and their child rows, rewriting the nine tables."""
    before = studies.attach_store(Dataset(spark, data_dir), store).snapshot()
    if nct_ids is None:
        nct_ids = studies.get_withdrawn_studies(before)
    table_names = [table.name for table in DATA_TABLES]
    after = studies.delete_studies(before, nct_ids).compact(table_names).commit()
    counts = summaries.count_rows_by_table(
        table_names, rows_before=before.read, rows_after=after.read
    )
    rows_deleted = F.col("rows_before") - F.col("rows_after")
    return counts.select("table_name", rows_deleted.alias("rows_deleted"), "rows_after")
