"""Time-based study analyses: status history, monthly activity and survival curves."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studydock.operators.ordering import merge_consecutive_rows
from studydock.records.flatten import mapped
from studydock.records.lines import LINE_KEY, records
from studydock.reports.durations import sponsor_class
from studydock.reports.filters import duration
from studydock.reports.overview import CHARTED_YEARS

ONGOING_STATUSES = ("RECRUITING", "ACTIVE_NOT_RECRUITING", "ENROLLING_BY_INVITATION")


def build_status_history(lines: DataFrame) -> DataFrame:
    """Collapse each study's landed records, in file order, into intervals of unchanged status."""
    statuses = (
        records(lines).select("nct_id", *LINE_KEY, mapped("overall_status")).distinct()
    )
    return merge_consecutive_rows(
        statuses, "nct_id", LINE_KEY, "overall_status"
    ).select(
        "nct_id",
        F.col("spell").cast("int"),
        "overall_status",
        F.col("start.s3_key").alias("from_key"),
        F.col("next_start.s3_key").alias("to_key"),
        F.col("rows").alias("records"),
    )


def compute_monthly_activity(
    studies: DataFrame, years: tuple[int, int] = CHARTED_YEARS
) -> DataFrame:
    """Count started, ended and active studies, and sum active enrollment, per month in `years`.

    Withdrawn studies are excluded because they never ran. Each study becomes a start and an end
    event regardless of its duration, so running totals are computed over one row per month.
    """
    first_year, last_year = years
    num_months = 12 * (last_year - first_year + 1)

    def to_month_index(date_col: str) -> Column:
        """Return months since January of `first_year`, clamping earlier dates to -1."""
        return F.greatest(
            12 * (F.year(date_col) - first_year) + F.month(date_col) - 1, F.lit(-1)
        )

    valid_studies = studies.filter(
        (duration() >= 0) & ~F.col("overall_status").eqNullSafe("WITHDRAWN")
    )
    event_months = F.array(
        to_month_index("start_date"), to_month_index("completion_date")
    )
    events = valid_studies.select(
        "enrollment_count", F.posexplode(event_months).alias("is_end", "number")
    )
    calendar = studies.sparkSession.range(0, num_months, 1, 1).selectExpr(
        "int(id) AS number"
    )
    is_start = F.col("is_end") == 0
    is_end = F.col("is_end") == 1
    monthly_changes = (
        events.filter(F.col("number") < num_months)
        .unionByName(calendar, allowMissingColumns=True)
        .groupBy("number")
        .agg(
            F.count_if(is_start).alias("started"),
            F.count_if(is_end).alias("ended"),
            F.sum(F.when(is_start, F.col("enrollment_count"))).alias("joined"),
            F.sum(F.when(is_end, F.col("enrollment_count"))).alias("left"),
        )
        .fillna(0)
    )

    def running_total(inflow_col: str, outflow_col: str) -> Column:
        """Return cumulative inflow through this month minus cumulative outflow before it."""
        return F.sum(F.col(inflow_col) - F.col(outflow_col)).over(
            Window.orderBy("number")
        ) + F.col(outflow_col)

    activity = monthly_changes.select(
        F.add_months(F.lit(date(first_year, 1, 1)), F.col("number")).alias("month"),
        "started",
        "ended",
        running_total("started", "ended").alias("running"),
        running_total("joined", "left").alias("enrollment"),
    )
    return activity.filter(F.year("month") >= first_year)


def compute_survival_curves(studies: DataFrame, as_of: date) -> DataFrame:
    """Compute Kaplan-Meier survival curves of study duration in days, per sponsor class.

    Terminated studies are censored at their end date, and ongoing ones at `as_of`, the status
    snapshot date. The windows run over one row per class and duration, not one per study.
    """
    status = F.col("overall_status")
    observed_days = F.when(status.isin("COMPLETED", "TERMINATED"), duration()).when(
        status.isin(*ONGOING_STATUSES), F.datediff(F.lit(as_of), "start_date")
    )
    exit_counts = (
        studies.filter(observed_days >= 0)
        .groupBy(sponsor_class(), observed_days.alias("days"))
        .agg(
            F.count("*").alias("exits"),
            F.count_if(status == "COMPLETED").alias("completed"),
        )
    )
    class_window = Window.partitionBy("sponsor_class")
    at_risk = F.sum("exits").over(class_window.orderBy(F.desc("days")))
    survival_factor = 1 - F.col("completed") / F.col("at_risk")
    return (
        exit_counts.select(
            "sponsor_class", "days", at_risk.alias("at_risk"), "completed"
        )
        .filter(F.col("completed") > 0)
        .withColumn(
            "still_running",
            F.product(survival_factor).over(class_window.orderBy("days")),
        )
    )
