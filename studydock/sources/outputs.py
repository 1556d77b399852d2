"""Report output writers. Writing to an existing path raises an error and never overwrites it."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from studydock.session import run_concurrently
from studydock.sources.filesystem import escape_glob


def publish(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Write the DataFrame as 'parquet' or 'json' (one object per line) and read it back."""
    df.write.format(file_format).option("ignoreNullFields", False).save(path)
    return (
        df.sparkSession.read.format(file_format)
        .schema(df.schema)
        .load(escape_glob(path))
    )


def publish_all(
    dfs: Mapping[str, DataFrame], output_dir: str, file_format: str = "parquet"
) -> dict[str, DataFrame]:
    """Publish each DataFrame under its name in the output directory."""

    def publish_one(name: str) -> DataFrame:
        return publish(dfs[name], f"{output_dir}/{name}", file_format)

    spark = next(iter(dfs.values())).sparkSession
    return dict(zip(dfs, run_concurrently(spark, publish_one, dfs), strict=True))
