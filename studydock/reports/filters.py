"""Filters that select the studies included in the duration reports."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import MAXYEAR
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studydock.reports.overview import in_years
from studydock.sources.tables import TableProvider


def duration() -> Column:
    """Return the number of days from a study's start date to its completion date."""
    return F.datediff("completion_date", "start_date")


def has_valid_duration() -> Column:
    """Return a predicate for completed studies with a non-negative duration."""
    return (F.col("overall_status") == "COMPLETED") & (duration() >= 0)


def timed_studies(studies: DataFrame) -> DataFrame:
    """Filter to completed studies with a valid duration and add `duration_days`."""
    return studies.filter(has_valid_duration()).withColumn("duration_days", duration())


@dataclass(frozen=True)
class DurationFilters:
    """Filters for the duration reports. A study must match every filter that is set.

    `year` is the completion year. `multicountry` requires sites in more than one country and
    overrides `country`. Studies with a null `healthy_volunteers` match neither value of that
    filter.
    """

    year: int | None = None
    country: str | None = None
    multicountry: bool = False
    healthy_volunteers: bool | None = None

    @classmethod
    def from_controls(
        cls,
        year: int | None = None,
        country: str | None = None,
        multicountry: bool = False,
        with_volunteers: bool = False,
        without_volunteers: bool = False,
    ) -> Self:
        """Build filters from dashboard controls. The volunteer toggles cancel if both are set."""
        healthy_volunteers = (
            with_volunteers if with_volunteers != without_volunteers else None
        )
        country = None if multicountry else country
        return cls(year or None, country or None, multicountry, healthy_volunteers)

    @classmethod
    def from_request(cls, filters: object) -> Self:
        """Parse filters from a request's decoded JSON, ignoring values of the wrong type.

        The year may also be a string of digits; any other non-empty string raises ValueError.
        """
        params = filters if isinstance(filters, Mapping) else {}

        def get_param[T](name: str, expected_type: type[T]) -> T | None:
            return params[name] if type(params.get(name)) is expected_type else None

        year = get_param("year", int) or None
        if year_str := get_param("year", str):
            if not (year_str.isascii() and year_str.isdigit()):
                raise ValueError(f"The year filter must be a number, not {year_str!r}.")
            year = int(year_str)
        multicountry = bool(get_param("multicountry", bool))
        country = None if multicountry else get_param("country", str) or None
        return cls(year, country, multicountry, get_param("healthy_volunteers", bool))

    def apply(self, tables: TableProvider) -> DataFrame:
        """Return matching studies with a valid duration.

        `study_locations` is read only when `country` or `multicountry` is set.
        """
        studies = timed_studies(tables.read("studies"))
        if self.year is not None:
            studies = studies.filter(_completed_in(self.year))
        if self.healthy_volunteers is not None:
            studies = studies.filter(
                F.col("healthy_volunteers") == self.healthy_volunteers
            )
        if self.multicountry or self.country:
            studies = studies.join(
                self._in_place(tables.read("study_locations")), "nct_id"
            )
        return studies

    def _in_place(self, locations: DataFrame) -> DataFrame:
        """Return the distinct `nct_id` values that match the location filter.

        Rows are partially aggregated before the shuffle.
        """
        if self.multicountry:
            is_multicountry = (F.min("country") != F.max("country")).alias("several")
            return (
                locations.groupBy("nct_id")
                .agg(is_multicountry)
                .filter("several")
                .select("nct_id")
            )
        return (
            locations.filter(F.col("country") == self.country)
            .select("nct_id")
            .distinct()
        )


def _completed_in(year: int) -> Column:
    return (
        in_years("completion_date", year, year) if 0 < year <= MAXYEAR else F.lit(False)
    )
