"""Build the data for the two dashboards: one JSON output per panel.

When read from a snapshot of the store, all panels stay consistent during concurrent loads.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studydock.operators.frames import union_with_label
from studydock.reports import durations
from studydock.reports.catalog import run_report
from studydock.reports.filters import DurationFilters
from studydock.sources.outputs import publish_all
from studydock.sources.scratch import Scratch
from studydock.sources.tables import TableProvider

# Maps each (label, count) panel of the overview dashboard to its source report.
OVERVIEW_PANELS = {
    "status": "status_breakdown",
    "year": "studies_by_year",
    "sponsor_class": "sponsor_class",
    "intervention_type": "intervention_types",
    "condition": "top_conditions",
    "country": "top_countries",
    "enrollment": "enrollment_distribution",
}

_SUMMARY_CARDS = ("avg", "median", "min", "max")


def overview(tables: TableProvider, output_dir: str) -> DataFrame:
    """Write the overview panels and recent studies table; return (panel, label, value)."""
    cards = run_report(tables, "summary_stats").drop("not_yet_recruiting")
    panels = {"cards": cards.unpivot([], None, "label", "value")}
    panels |= {
        panel: run_report(tables, report) for panel, report in OVERVIEW_PANELS.items()
    }
    recent = run_report(tables, "recent_studies")
    published = publish_all({**panels, "recent": recent}, output_dir, "json")

    def normalize_panel(panel: str) -> DataFrame:
        return (
            published[panel]
            .toDF("label", "value")
            .selectExpr("string(label) AS label", "value")
        )

    return union_with_label(
        "panel", {panel: normalize_panel(panel) for panel in panels}
    )


def duration(
    tables: TableProvider, output_dir: str, filters: DurationFilters
) -> DataFrame:
    """Write the five duration panels for the given filters, plus the filter controls' options.

    Returns the panels as (panel, label, studies, days).
    """
    filtered_studies = filters.apply(tables).select(*durations.STUDY_COLUMNS)
    with Scratch(filtered_studies.sparkSession) as scratch:
        studies = scratch.materialize(filtered_studies)
        outputs = {
            "summary": durations.summary(studies),
            "histogram": durations.histogram(studies),
            "year": durations.by_year(studies),
            "sponsor": durations.by_sponsor(studies),
            "longest": durations.longest(studies, tables.read("study_locations")),
            "country_control": run_report(tables, "countries_completed"),
            "year_control": durations.completion_years(DurationFilters().apply(tables)),
        }
        published = publish_all(outputs, output_dir, "json")

    cards = (
        F.round(f"{stat}_duration_days").cast("int").alias(stat)
        for stat in _SUMMARY_CARDS
    )
    summary = published["summary"].select("total_studies", *cards)
    published["summary"] = summary.unpivot("total_studies", None, "card", "days")
    panel_columns = {
        "summary": ("card", "total_studies", "days"),
        "histogram": ("bucket", "count", "sort_key"),
        "year": ("string(year)", "studies", "avg_duration_days"),
        "sponsor": ("sponsor_class", "studies", "avg_duration_days"),
        "longest": ("nct_id", "1L", "duration_days"),
    }
    panels = {
        panel: published[panel].selectExpr(*columns).toDF("label", "studies", "days")
        for panel, columns in panel_columns.items()
    }
    return union_with_label("panel", panels)
