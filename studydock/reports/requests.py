"""Parse, validate and answer logged report service requests in bulk."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studydock.functions.json import Json, with_json
from studydock.functions.text import is_digits, null_if_empty
from studydock.operators.skew import salted_join
from studydock.reports.catalog import DURATION_REPORTS, REPORT_NAMES
from studydock.sources.scratch import materialize

# HTTP status code for each request outcome.
STATUS_CODES = {
    "preflight": 200,
    "invalid_body": 400,
    "missing_query": 400,
    "unknown_query": 200,
    "bad_filter": 500,
    "ok": 200,
}

_BODY = Json.document("request")
_FILTERS = _BODY["filters"]

# Replaces a requested year that overflows an int; matches no study.
_INVALID_YEAR_SENTINEL = 2**31 - 1


def decode(requests: DataFrame) -> DataFrame:
    """Add `outcome`, `query_name` and the parsed body to each request. Supports streaming input."""
    method = F.upper(F.coalesce("http_method", F.lit("GET")))
    is_post = method == "POST"
    body = F.when(is_post, F.coalesce(null_if_empty("body"), F.lit("{}")))
    requested_query = F.when(is_post, F.expr(_BODY["query"].filled_text)).when(
        method != "OPTIONS", null_if_empty("query_param")
    )
    query_name = F.col("query_name")
    is_invalid_year = ~is_digits(F.expr(_FILTERS["year"].filled_text))
    outcome = (
        F.when(method == "OPTIONS", "preflight")
        .when(is_post & ~F.expr(_BODY.is_object), "invalid_body")
        .when(query_name.isNull(), "missing_query")
        .when(~query_name.isin(REPORT_NAMES), "unknown_query")
        .when(query_name.isin(*DURATION_REPORTS) & is_invalid_year, "bad_filter")
        .otherwise("ok")
    )
    parsed = with_json(requests, body, "request").withColumn(
        "query_name", requested_query
    )
    return parsed.withColumn("outcome", outcome)


def route(requests: DataFrame) -> DataFrame:
    """Return one row per request with its outcome, HTTP status and report name."""
    codes = F.create_map(
        *(F.lit(part) for item in STATUS_CODES.items() for part in item)
    )
    status_code = codes[F.col("outcome")].alias("status_code")
    return (
        decode(requests)
        .select("request_id", "outcome", status_code, "query_name")
        .distinct()
    )


def answer_summaries(requests: DataFrame, summaries: DataFrame) -> DataFrame:
    """Join each valid duration_summary POST to its result from `cube.build_summaries`.

    Studies are aggregated only once, regardless of the number of requests.
    """
    posts = _get_duration_requests(requests.filter(F.upper("http_method") == "POST"))
    summary_requests = posts.filter(F.col("query_name") == "duration_summary")
    responses = summary_requests.join(summaries, "filters", "left").drop(
        "filters", "query_name"
    )
    return responses.fillna(0, ["total_studies"])


def answer_panels(requests: DataFrame, panels: DataFrame) -> DataFrame:
    """Join each valid non-summary duration request to its rows from `cube.panels`.

    Only POST requests can include filters. An empty result is one row with a null label and
    0 studies.
    """
    panel_requests = materialize(
        _get_duration_requests(requests).filter(
            F.col("query_name") != "duration_summary"
        )
    )
    responses = salted_join(panel_requests, panels, ["filters", "query_name"], "left")
    return responses.select("request_id", *panels.drop("filters").columns).fillna(
        0, ["studies"]
    )


def _get_duration_requests(requests: DataFrame) -> DataFrame:
    """Return the valid duration requests, deduplicated, with their `filters`.

    `filters` is a struct so that unset (null) filters compare equal in joins.
    """
    decoded = decode(requests)
    valid = decoded.filter(
        F.col("query_name").isin(*DURATION_REPORTS) & (F.col("outcome") == "ok")
    )
    return valid.select("request_id", "query_name", _requested_filters()).distinct()


def _requested_filters() -> Column:
    """Convert request filters to a cube join key, mirroring `DurationFilters.from_request`."""
    year = _FILTERS["year"]
    # Spark reads an integer beyond 64 bits as a decimal of 19 or more digits.
    is_integer = F.expr(year.type).rlike(r"\A(BIGINT|DECIMAL\((19|[23][0-9]),0\))")
    year_int = F.coalesce(F.expr(year.coerced("int")), F.lit(_INVALID_YEAR_SENTINEL))
    has_year = F.expr(year.filled_text).isNotNull() | (is_integer & (year_int != 0))
    is_multicountry = F.coalesce(F.expr(_FILTERS["multicountry"].flag), F.lit(False))
    return F.struct(
        F.when(has_year, year_int).alias("year"),
        F.expr(_FILTERS["healthy_volunteers"].flag).alias("healthy_volunteers"),
        F.when(~is_multicountry, F.expr(_FILTERS["country"].filled_text)).alias(
            "country"
        ),
        is_multicountry.alias("multicountry"),
    ).alias("filters")
