"""Registry of the report service's sixteen reports, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from studydock.reports import durations, overview
from studydock.reports.filters import DurationFilters
from studydock.sources.tables import TableProvider

type Report = tuple[Callable[..., DataFrame], tuple[str, ...]]

# Maps each report name to its builder function and input tables.
OVERVIEW_REPORTS: dict[str, Report] = {
    "summary_stats": (overview.summary_stats, ("studies",)),
    "status_breakdown": (overview.status_breakdown, ("studies",)),
    "studies_by_year": (overview.studies_by_year, ("studies",)),
    "sponsor_class": (overview.sponsor_class, ("studies",)),
    "top_conditions": (overview.top_conditions, ("study_conditions",)),
    "top_countries": (overview.top_countries, ("study_locations",)),
    "fda_regulated": (overview.fda_regulated, ("studies",)),
    "intervention_types": (overview.intervention_types, ("study_interventions",)),
    "recent_studies": (overview.recent_studies, ("studies",)),
    "enrollment_distribution": (overview.enrollment_distribution, ("studies",)),
    "countries_completed": (
        overview.countries_completed,
        ("studies", "study_locations"),
    ),
}

# These builders take the filtered studies as their first argument, then the listed tables.
DURATION_REPORTS: dict[str, Report] = {
    "duration_summary": (durations.summary, ()),
    "duration_histogram": (durations.histogram, ()),
    "duration_by_year": (durations.by_year, ()),
    "duration_by_sponsor": (durations.by_sponsor, ()),
    "duration_studies": (durations.longest, ("study_locations",)),
}

REPORT_NAMES = sorted([*OVERVIEW_REPORTS, *DURATION_REPORTS])


class UnknownReport(ValueError):
    """Raised when the report name is missing or unknown; `available` lists the valid names."""

    available = REPORT_NAMES

    def __init__(self, name: str | None):
        reason = f"Unknown report {name!r}" if name else "No report named"
        super().__init__(f"{reason}. Available: {', '.join(self.available)}.")


def run_report(
    tables: TableProvider,
    name: str | None,
    filters: DurationFilters = DurationFilters(),
) -> DataFrame:
    """Run a report by name. The filters apply to the duration reports only."""
    if name in OVERVIEW_REPORTS:
        build_report, input_tables = OVERVIEW_REPORTS[name]
        return build_report(*map(tables.read, input_tables))
    if name in DURATION_REPORTS:
        build_report, input_tables = DURATION_REPORTS[name]
        return build_report(filters.apply(tables), *map(tables.read, input_tables))
    raise UnknownReport(name)
