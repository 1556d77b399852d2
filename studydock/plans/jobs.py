"""End-to-end jobs over a dataset.

The landing and store paths default to a new folder under the shared checkpoint folder.
"""

from pyspark.sql import DataFrame, SparkSession

from studydock.extract.manifests import Origin
from studydock.extract.repage import repaginate
from studydock.functions.keys import DEFAULT_PREFIX
from studydock.load.loader import Loader
from studydock.plans.refresh import refresh
from studydock.sources.filesystem import Folder
from studydock.sources.landing import LandingFolder
from studydock.sources.scratch import Scratch
from studydock.sources.tables import Dataset
from studydock.store.changes import diff_snapshots
from studydock.store.studies import (
    attach_store,
    create_store,
    delete_studies,
    get_withdrawn_studies,
)
from studydock.store.summaries import count_store_rows


def weekly_refresh(
    spark: SparkSession,
    data_dir: str,
    landing: str | None = None,
    store: str | None = None,
    prefix: str = DEFAULT_PREFIX,
    origin: Origin = Origin(),
) -> DataFrame:
    """Land the fetched pages as files, load those files and report the new state by status."""
    dataset = Dataset(spark, data_dir)
    folder = Folder(spark, landing or Scratch(spark).path("landing"))
    return refresh(
        dataset.api_pages(), folder, attach_store(dataset, store), prefix, origin
    )


def rebuild_from_compact_run(
    spark: SparkSession,
    data_dir: str,
    landing: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Compact all landed runs into one, build a new store from its files and count the rows.

    This is the fast recovery path for a lost store: only one version of each study is loaded.
    """
    compacted = LandingFolder(Folder(spark, landing or Scratch(spark).path("landing")))
    repaginate(Dataset(spark, data_dir).landing_lines(), compacted.root)
    target = create_store(spark, store or Scratch(spark).path("store"))
    Loader(target, compacted).load(compacted.data_files())
    return count_store_rows(target.snapshot())


def store_version_diff(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Load the pending files, delete the withdrawn studies, and return the row-level diff."""
    dataset = Dataset(spark, data_dir)
    target = attach_store(dataset, store)
    landing = dataset.landing()
    start_version = target.version()
    with Scratch(spark) as scratch:
        Loader(target, landing, reports=scratch).load(landing.data_files())
    snapshot = target.snapshot()
    end_version = (
        delete_studies(snapshot, get_withdrawn_studies(snapshot)).commit().version
    )
    return diff_snapshots(target.snapshot(start_version), target.snapshot(end_version))
