"""Registry query filters for an extraction run: one phase and an optional minimum start year."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studydock.functions.text import is_digits, strip

# The phase is spelled differently in records and in the API's search syntax.
PHASE = "PHASE1"
PHASE_FILTER = "AREA[Phase]Phase1"
YEAR_FILTER = "AREA[StartDate]RANGE[%d-01-01,MAX]"

PLAUSIBLE_YEARS = (1900, 2100)


def start_year_bound(raw_year: Column) -> Column:
    """Parse the minimum start year; return null (no bound) unless it is all digits and in range."""
    text = strip(raw_year)
    year = text.try_cast("int")
    return F.when(is_digits(text) & year.between(*PLAUSIBLE_YEARS), year)


def year_warning(raw_year: Column) -> Column:
    """Return a warning message if the year is non-blank but invalid, otherwise null."""
    message = F.format_string(
        "the start year '%s' is invalid, so all years are fetched", raw_year
    )
    return F.when(
        (strip(raw_year) != "") & start_year_bound(raw_year).isNull(), message
    )


def query_filter(raw_year: Column) -> Column:
    """Build the search expression that a run sends to the API."""
    min_year = start_year_bound(raw_year)
    filter_with_year = F.format_string(f"{PHASE_FILTER} AND {YEAR_FILTER}", min_year)
    return F.when(min_year.isNotNull(), filter_with_year).otherwise(PHASE_FILTER)


def starts_in_scope(start_date: Column, min_year: Column) -> Column:
    """Check that the date is in or after `min_year`. Null dates pass only if there is no bound."""
    min_date = F.make_date(min_year, F.lit(1), F.lit(1))
    return min_year.isNull() | (start_date.isNotNull() & (start_date >= min_date))


def select_cohort(
    studies: DataFrame,
    phases: DataFrame,
    phase: str = PHASE,
    start_year: int | str | None = None,
) -> DataFrame:
    """Return stored studies matching the phase and start year filters, each with all its phases."""
    min_year = start_year_bound(F.lit(start_year).cast("string"))
    date_matches = studies.filter(starts_in_scope(F.col("start_date"), min_year))
    phase_lists = phases.groupBy("nct_id").agg(
        F.sort_array(F.collect_set("phase")).alias("phases")
    )
    phase_matches = phase_lists.filter(F.array_contains("phases", phase))
    return date_matches.join(phase_matches, "nct_id").select(
        "nct_id", "start_date", "phases"
    )
