"""Builders for small test inputs. All studies, sponsors and locations in the tests are synthetic."""

import json
from collections import Counter
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from studydock import schemas

NOON = datetime(2026, 2, 1, 12, tzinfo=UTC)


def make_df(spark: SparkSession, ddl: str, data) -> DataFrame:
    """Create a DataFrame from tuples, or from dicts that may omit columns."""
    return spark.createDataFrame(_to_arrow_table(ddl, data))


def write_dataset(folder: Path, **tables) -> str:
    """Write a dataset with the given rows. Omitted tables are empty; pass None to skip a table."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in schemas.EXPORTED_TABLES:
        if (data := tables.get(table.name, [])) is not None:
            write_rows(folder / f"{table.name}.parquet", table, data)
    return str(folder)


def append_landing_batch(folder: Path, *files: list[tuple]) -> str:
    """Append one batch of landed lines to a dataset."""
    landing_dir = folder / "landing_lines.parquet"
    landing_dir.mkdir(exist_ok=True)
    path = landing_dir / f"wave_{len(list(landing_dir.iterdir()))}.parquet"
    write_rows(path, schemas.LANDING_LINES, [row for file in files for row in file])
    return str(folder)


def write_rows(path: Path, table: schemas.Table, data) -> None:
    pq.write_table(_to_arrow_table(table.ddl, data), path)


def rows(df: DataFrame, *columns: str) -> Counter:
    """Collect a DataFrame as a multiset of tuples, converting list values to tuples."""
    table = (df.select(*columns) if columns else df).toArrow()
    row_tuples = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in row_tuples
    )


def multiset(*items: tuple) -> Counter:
    return Counter(items)


def record(nct_id, status="RECRUITING", sites=(), top=None, **modules) -> dict:
    """Build a study record with the given status, site countries and additional modules."""
    protocol = {
        "identificationModule": {"nctId": nct_id},
        "statusModule": {"overallStatus": status},
        "contactsLocationsModule": {
            "locations": [{"country": country} for country in sites]
        },
        **modules,
    }
    return {"protocolSection": protocol, **(top or {})}


def to_json_line(entry) -> str:
    return entry if isinstance(entry, str) else json.dumps(entry, ensure_ascii=False)


def make_landing_rows(s3_key: str, *entries, landed_at: datetime = NOON) -> list[tuple]:
    """Build the landing_lines rows for one file from records or raw text."""
    return [
        (s3_key, line_no, to_json_line(entry), landed_at)
        for line_no, entry in enumerate(entries, 1)
    ]


def landed(spark: SparkSession, *files: list[tuple]) -> DataFrame:
    return make_df(
        spark, schemas.LANDING_LINES.ddl, [row for file in files for row in file]
    )


def study(nct_id: str, days: int | None = 100, status="COMPLETED", **columns) -> dict:
    """Build a row of the studies table with the given duration in days."""
    start = columns.pop("start_date", date(2020, 1, 1))
    end = start + timedelta(days) if start and days is not None else None
    dates = {"start_date": start, "completion_date": end}
    return {"nct_id": nct_id, "overall_status": status, **dates, **columns}


def _to_arrow_table(ddl: str, data) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in data
    ]
    return pa.Table.from_pylist(row_dicts, schema)
