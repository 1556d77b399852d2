"""Per-study profiles and eligibility parsing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studydock.functions.text import WHITE_SPACE, null_if_empty, strip
from studydock.operators.frames import union_with_label
from studydock.sources.tables import TableProvider

ADULT_AGE = 18
OLDER_ADULT_AGE = 65

# Conversion factors from each age unit to years, as (numerator, denominator).
AGE_UNITS = {
    "year": (1, 1),
    "month": (1, 12),
    "week": (7, 365.25),
    "day": (1, 365.25),
    "hour": (1, 365.25 * 24),
    "minute": (1, 365.25 * 24 * 60),
}

_AGE = rf"(?i)\A([0-9]{{1,6}}) ({'|'.join(AGE_UNITS)})s?\z"

_HEADING = r"(?i)(inclusion|exclusion) criteria:?(?:\n|\z)"
_BULLET = rf"\A(?:[*\u2022-]|[0-9]+[.)])[{WHITE_SPACE}]+"


def age_in_years(age_col: str) -> Column:
    """Convert an age such as '18 Years' or '6 months' to years; null for 'N/A' and other text."""
    amount = F.regexp_extract(strip(age_col), _AGE, 1).try_cast("double")
    unit = F.lower(F.regexp_extract(strip(age_col), _AGE, 2))
    years = (
        F.when(unit == name, amount * num / den)
        for name, (num, den) in AGE_UNITS.items()
    )
    return F.coalesce(*years)


def parse_age_ranges(studies: DataFrame) -> DataFrame:
    """Parse age limits into years and flag eligible age groups; invalid limits are unbounded."""
    min_age = F.col("min_age_years")
    max_age = F.col("max_age_years")
    return studies.select(
        "nct_id",
        age_in_years("minimum_age").alias("min_age_years"),
        age_in_years("maximum_age").alias("max_age_years"),
    ).withColumns(
        {
            "admits_children": min_age.isNull() | (min_age < ADULT_AGE),
            "admits_older_adults": max_age.isNull() | (max_age >= OLDER_ADULT_AGE),
        }
    )


def criteria(studies: DataFrame) -> DataFrame:
    """Split eligibility text into one row per line, removing blanks, headings and bullet markers.

    `kind` comes from the nearest preceding heading, or is 'unspecified' if there is none. The text
    is split into sections at its headings within each row, which avoids a shuffle.
    """

    def parse_section(lines: Column) -> Column:
        heading = null_if_empty(
            F.lower(F.regexp_extract(lines[0], rf"\A{_HEADING}", 1))
        )
        kind = F.coalesce(heading, F.lit("unspecified")).alias("kind")
        body_lines = F.filter(
            lines, lambda line: (line != "") & ~line.rlike(rf"\A{_HEADING}")
        )
        return F.transform(
            body_lines,
            lambda line: F.struct(
                kind, F.regexp_replace(line, _BULLET, "").alias("criterion")
            ),
        )

    trimmed = F.transform(F.split("eligibility_criteria", "\n"), strip)
    sections = F.split(F.array_join(trimmed, "\n"), rf"\n(?={_HEADING})")
    parsed = F.transform(
        F.transform(sections, lambda section: F.split(section, "\n")), parse_section
    )
    exploded = studies.select("nct_id", F.posexplode(F.flatten(parsed)))
    return exploded.select("nct_id", (F.col("pos") + 1).alias("position"), "col.*")


def profiles(tables: TableProvider) -> DataFrame:
    """Denormalize studies with sorted, distinct child values and site and primary outcome counts.

    The child tables are unioned rather than joined to avoid fan-out, and values are deduplicated
    before being collected into arrays.
    """
    collaborators = tables.read("study_sponsors").filter(
        F.col("sponsor_type") == "collaborator"
    )
    array_sources = {
        "phases": tables.read("study_phases").select("nct_id", "phase"),
        "conditions": tables.read("study_conditions").select(
            "nct_id", "condition_name"
        ),
        "interventions": tables.read("study_interventions").select("nct_id", "name"),
        "collaborators": collaborators.select("nct_id", "name"),
        "countries": tables.read("study_locations").select("nct_id", "country"),
    }
    primary_outcomes = tables.read("study_outcomes").filter(
        F.col("outcome_type") == "primary"
    )
    sources = {
        **array_sources,
        "primary_outcomes": primary_outcomes.select("nct_id", "outcome_type"),
    }
    values = union_with_label(
        "source", {name: df.toDF("nct_id", "value") for name, df in sources.items()}
    )

    def when_source(source: str, column: str) -> Column:
        return F.when(F.col("source") == source, F.col(column))

    child_aggregates = (
        values.groupBy("nct_id", "source", "value")
        .count()
        .groupBy("nct_id")
        .agg(
            *(
                F.sort_array(F.collect_list(when_source(name, "value"))).alias(name)
                for name in array_sources
            ),
            F.sum(when_source("countries", "count")).alias("sites"),
            F.sum(when_source("primary_outcomes", "count")).alias("primary_outcomes"),
        )
    )
    studies = tables.read("studies").select("nct_id", "brief_title", "overall_status")
    joined = studies.join(child_aggregates, "nct_id", "left").fillna(0)
    return joined.withColumns(
        {name: F.coalesce(name, F.array()) for name in array_sources}
    )
