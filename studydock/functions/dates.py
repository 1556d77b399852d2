"""Date expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_PARTIAL_DATE = r"(?U)\A\s*((?!0000)[0-9]{4}(?:-[0-9]{2}){0,2})\s*\z"


def parse_partial_date(text: Column | str) -> Column:
    """Parse YYYY-MM-DD, YYYY-MM (day 1) or YYYY (1 January); return null for anything else."""
    return F.regexp_extract(text, _PARTIAL_DATE, 1).try_cast("date")


def granularity(text: Column | str) -> Column:
    """Return the date's precision: 'day', 'month', 'year', or 'invalid' if it cannot be parsed."""
    length = F.length(F.regexp_extract(text, _PARTIAL_DATE, 1))
    return (
        F.when(parse_partial_date(text).isNull(), "invalid")
        .when(length == len("YYYY"), "year")
        .when(length == len("YYYY-MM"), "month")
        .otherwise("day")
    )
