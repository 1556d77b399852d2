"""Intermediate tables, stored in the shared checkpoint directory to survive executor loss."""

import tempfile
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from studydock.sources.filesystem import Folder, escape_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to a temporary one if unset."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="studydock-"))
    return spark.sparkContext.getCheckpointDir()


class Scratch(Folder):
    """A new, uniquely named directory under the shared checkpoint directory.

    When used as a context manager, it deletes only its own directory on exit.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(spark, f"{get_checkpoint_dir(spark)}/studydock/{uuid4().hex}")

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write the DataFrame and read it back to truncate its lineage and get size statistics."""
        path = self.path(uuid4().hex)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(escape_glob(path))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info) -> None:
        self._fs.delete(self._at(""), True)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame without cleanup, so a lazily evaluated result can read it later."""
    return Scratch(df.sparkSession).materialize(df)
