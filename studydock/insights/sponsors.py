"""Lead sponsor scorecards and collaboration graph analyses."""

from uuid import uuid4

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studydock.operators import graph
from studydock.operators.overlap import count_partners
from studydock.operators.skew import salted_join
from studydock.reports.filters import duration, has_valid_duration
from studydock.reports.overview import study_countries
from studydock.sources.scratch import materialize

# Studies whose lead and collaborator counts both exceed this are not expanded into pairwise edges.
MAX_PAIRED_SIDE = 16

# Bit flags for a sponsor's roles in a study.
_LEAD, _COLLABORATOR, _BOTH = 1, 2, 3


def build_sponsor_scorecard(studies: DataFrame, locations: DataFrame) -> DataFrame:
    """Rank lead sponsors by study count, with outcomes, median duration and country count."""
    sponsor_col = "lead_sponsor_name"
    status = F.col("overall_status")
    sponsored_studies = studies.filter(F.col(sponsor_col).isNotNull())
    metrics = sponsored_studies.groupBy(sponsor_col).agg(
        F.count("*").alias("studies"),
        F.count_if(status == "COMPLETED").alias("completed"),
        F.count_if(status == "TERMINATED").alias("terminated"),
        F.count_if((status == "COMPLETED") & F.col("has_results")).alias(
            "with_results"
        ),
        F.percentile(F.when(has_valid_duration(), duration()), 0.5).alias(
            "median_duration_days"
        ),
    )
    # Force a sort-merge join: based on compressed file size, Spark would broadcast millions of rows.
    country_counts = (
        study_countries(locations)
        .join(sponsored_studies.hint("merge"), "nct_id")
        .groupBy(sponsor_col)
        .agg(F.count_distinct("country").alias("countries"))
    )
    # N studies yield fewer than sqrt(2N) distinct counts, which bounds the window and broadcast.
    histogram = metrics.groupBy("studies").count()
    num_ranked_higher = F.sum("count").over(Window.orderBy(F.desc("studies"))) - F.col(
        "count"
    )
    ranks = histogram.select("studies", (num_ranked_higher + 1).alias("place"))
    joined = metrics.join(country_counts.hint("merge"), sponsor_col, "left").join(
        F.broadcast(ranks), "studies"
    )
    return joined.select(
        sponsor_col, "place", *metrics.columns[1:], "countries"
    ).fillna(0, ["countries"])


def find_sponsor_networks(sponsors: DataFrame) -> DataFrame:
    """Return each sponsor's connected component (labeled by its minimum name) and partner count.

    Two sponsors are partners if one leads a study in which the other collaborates.
    """
    nodes = _get_study_sponsor_nodes(sponsors)
    # A study's sponsors are all connected, so one edge per sponsor is enough to find components.
    components = graph.connected_components(nodes.selectExpr("node AS a", "first AS b"))
    role_links = _build_role_links(nodes)
    partner_counts = count_partners(
        role_links.filter("receives").selectExpr("relay AS group", "node AS item"),
        role_links.filter("sends").selectExpr("relay AS group", "node AS partner"),
    )
    self_loops = (
        nodes.filter(F.col("role") == _BOTH)
        .selectExpr("node", "1 AS itself")
        .distinct()
    )
    return (
        sponsors.select(F.col("name").alias("node"))
        .distinct()
        .join(components, "node", "left")
        .join(partner_counts.toDF("node", "met"), "node", "left")
        .join(self_loops, "node", "left")
        .selectExpr(
            "node AS name",
            "coalesce(component, node) AS network",
            "coalesce(size, 1) AS network_size",
            "coalesce(met, 0) - coalesce(itself, 0) AS partners",
        )
    )


def compute_pagerank(sponsors: DataFrame) -> DataFrame:
    """Compute PageRank for sponsors with a partner, weighting edges by shared study count."""
    nodes = _get_study_sponsor_nodes(sponsors)
    is_large = F.least("leads", "collaborators") > MAX_PAIRED_SIDE
    leads = nodes.filter(~is_large & (F.col("role") != _COLLABORATOR))
    collaborators = nodes.filter(~is_large & (F.col("role") != _LEAD))
    edges = (
        leads.selectExpr("nct_id", "node AS lead")
        .join(collaborators, "nct_id")
        .filter("lead != node")
        .groupBy(
            F.least("lead", "node").alias("a"), F.greatest("lead", "node").alias("b")
        )
        .agg(F.count_distinct("nct_id").alias("weight"))
    )
    large_study_nodes = nodes.filter(is_large)
    relays = (
        None if large_study_nodes.isEmpty() else _build_role_links(large_study_nodes)
    )
    return graph.page_rank(edges, relays).withColumnRenamed("node", "name")


def _get_study_sponsor_nodes(sponsors: DataFrame) -> DataFrame:
    """Return (nct_id, node, role) for the sponsors of studies with at least one collaboration."""
    sponsor_type = F.col("sponsor_type")
    role = F.col("role")
    role_flag = F.when(sponsor_type == "lead", _LEAD).when(
        sponsor_type == "collaborator", _COLLABORATOR
    )
    nodes = (
        sponsors.filter(role_flag.isNotNull())
        .groupBy("nct_id", F.col("name").alias("node"))
        .agg(F.bit_or(role_flag).alias("role"))
    )
    study_stats = nodes.groupBy("nct_id").agg(
        F.count_if(role != _COLLABORATOR).alias("leads"),
        F.count_if(role != _LEAD).alias("collaborators"),
        F.min("node").alias("first"),
        F.max("node").alias("last"),
    )
    collaborative_studies = study_stats.filter(
        "leads > 0 AND collaborators > 0 AND first != last"
    )
    return materialize(
        salted_join(nodes, collaborative_studies.drop("last"), ["nct_id"])
    )


def _build_role_links(nodes: DataFrame) -> DataFrame:
    """Encode each study's edges as (relay, node, sends, receives) rows without expanding pairs.

    A relay is an intermediate node, one per study and role. Its receivers are the sponsors in that
    role, and its senders are their partners.
    """
    roles = nodes.withColumn("other", F.explode(F.lit([_LEAD, _COLLABORATOR, _BOTH])))
    return roles.select(
        F.concat_ws(" ", F.lit(uuid4().hex), "other", "nct_id").alias("relay"),
        "node",
        (F.col("role").bitwiseOR(F.col("other")) == _BOTH).alias("sends"),
        (F.col("role") == F.col("other")).alias("receives"),
    )
