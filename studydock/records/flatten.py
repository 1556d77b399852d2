"""Flatten parsed records into rows of the studies table and its child tables.

A *nested study* is the intermediate representation: one row with the study's columns, plus an
array of structs for each child table, named after that table.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studydock.functions.dates import granularity, parse_partial_date
from studydock.functions.text import null_if_empty, strip
from studydock.operators.frames import get_latest_by_key
from studydock.records.lines import LINE_KEY, records
from studydock.records.schema import (
    CHILD_LISTS,
    DATE_FIELDS,
    STUDY_FIELDS,
    TRIMMED_FIELDS,
)
from studydock.schemas import Table

STUDY_COLUMNS = tuple(name for name in STUDY_FIELDS if name != "nct_id")
NESTED_COLUMNS = (*STUDY_COLUMNS, *CHILD_LISTS)


def mapped(name: str) -> Column:
    """Build the expression that extracts a nested study column from the parsed `record`."""
    value = F.expr(STUDY_FIELDS.get(name) or CHILD_LISTS[name])
    if name in DATE_FIELDS:
        value = parse_partial_date(value)
    elif name in TRIMMED_FIELDS:
        value = null_if_empty(strip(value))
    return value.alias(name)


def get_latest_studies(
    lines: DataFrame, columns: Iterable[str] = NESTED_COLUMNS
) -> DataFrame:
    """Return each study's latest record as a nested study, with its source file and line number.

    Only the requested columns are extracted. This happens first to avoid shuffling raw text.
    """
    versions = records(lines).select("nct_id", *LINE_KEY, *map(mapped, columns))
    return get_latest_by_key(versions, ["nct_id"], LINE_KEY)


def explode_child_rows(studies: DataFrame, table: Table) -> DataFrame:
    """Explode nested studies into the rows of one child table."""
    return studies.select("nct_id", F.inline(table.name))


def explode_numbered_child_rows(studies: DataFrame, *tables: Table) -> DataFrame:
    """Explode child tables that share a schema, adding `table_name` and a 1-based `position`."""
    rows_by_table = F.create_map(
        *(col for t in tables for col in (F.lit(t.name), F.col(t.name)))
    )
    return (
        studies.select("nct_id", F.explode(rows_by_table).alias("table_name", "rows"))
        .select("nct_id", "table_name", F.posexplode("rows"))
        .select("nct_id", "table_name", (F.col("pos") + 1).alias("position"), "col.*")
    )


def parse_record_dates(lines: DataFrame) -> DataFrame:
    """Return each record's non-null date strings with their granularity and parsed date."""
    return (
        records(lines)
        .select(
            *LINE_KEY, *(F.expr(STUDY_FIELDS[name]).alias(name) for name in DATE_FIELDS)
        )
        .distinct()
        .unpivot(list(LINE_KEY), list(DATE_FIELDS), "field", "raw")
        .filter(F.col("raw").isNotNull())
        .withColumns(
            {"granularity": granularity("raw"), "parsed": parse_partial_date("raw")}
        )
    )
