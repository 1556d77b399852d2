"""Predict a study's MeSH condition heading from its titles, summary and condition names.

For each feature (a full condition name, or a token from one field), the model stores the most
frequent co-occurring heading and its precision. Predictions use weighted voting, favouring
high-precision features. The model is a table with one row per feature (`clue`), applied by a join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studydock.functions.text import normalize_text
from studydock.models.features import is_holdout
from studydock.operators.frames import get_mode_by_key
from studydock.operators.overlap import get_top_partners
from studydock.sources.scratch import Scratch, materialize

# Votes are weighted by precision to this power, so one strong feature outweighs many weak ones.
VOTE_WEIGHT_EXPONENT = 4


def predict_headings(
    studies: DataFrame, conditions: DataFrame, terms: DataFrame
) -> DataFrame:
    """Predict one heading for each unlabelled study and each labelled holdout study.

    Studies with no known features fall back to the most frequent heading in the training set.
    """
    has_label = F.col("mesh_id").isNotNull()
    is_direct = (F.col("branch") == "condition") & ~F.col("is_ancestor").eqNullSafe(
        True
    )
    direct_terms = (
        terms.filter(is_direct & has_label).select("nct_id", "mesh_id").distinct()
    )
    with Scratch(studies.sparkSession) as scratch:
        labels = scratch.materialize(
            studies.select("nct_id").join(direct_terms, "nct_id", "left")
        )
        train_df = labels.filter(has_label & ~is_holdout())
        inference_df = labels.filter(~has_label | is_holdout())
        to_predict = inference_df.select(
            "nct_id", has_label.alias("held_out")
        ).distinct()

        features = scratch.materialize(_extract_features(studies, conditions))
        model = scratch.materialize(_train_heading_model(features, train_df))
        votes = features.join(to_predict, "nct_id", "left_semi").join(model, "clue")
        top_headings = get_mode_by_key(votes, ["nct_id"], "mesh_id", F.col("vote"))

        fallback = (
            get_mode_by_key(train_df, [], "mesh_id", F.lit(1))
            .select("mesh_id")
            .scalar()
        )
        prediction = F.coalesce("mesh_id", fallback).alias("mesh_id")
        return materialize(
            to_predict.join(top_headings, "nct_id", "left").select(
                *to_predict.columns, prediction
            )
        )


def _extract_features(studies: DataFrame, conditions: DataFrame) -> DataFrame:
    """Extract each study's distinct text features as 64-bit hashes."""
    title_features = _words("title", F.concat_ws(" ", "brief_title", "official_title"))
    text_features = F.concat(
        title_features, _words("summary", F.coalesce("brief_summary", F.lit("")))
    )
    name = F.col("condition_name")
    name_features = F.array_append(
        _words("condition", name), F.xxhash64(F.lit("name"), normalize_text(name))
    )
    return (
        conditions.select("nct_id", F.explode(name_features).alias("clue"))
        .distinct()
        .unionByName(studies.select("nct_id", F.explode(text_features).alias("clue")))
    )


def _words(field: str, text: Column) -> Column:
    tokens = F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)
    )
    return F.transform(tokens, lambda token: F.xxhash64(F.lit(field), token))


def _train_heading_model(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the most frequent heading and the `vote` weight for each feature."""
    top_headings = get_top_partners(
        features.toDF("group", "item"), labels.toDF("group", "partner"), limit=1
    )
    feature_counts = (
        features.join(labels, "nct_id", "left_semi").groupBy("clue").count()
    )
    smoothed_precision = F.col("hits") / (F.col("count") + 1)
    # Decimal sums do not depend on row order, which keeps tie-breaking deterministic.
    vote_weight = F.pow(smoothed_precision, VOTE_WEIGHT_EXPONENT).cast("decimal(13,12)")
    model = top_headings.toDF("clue", "place", "mesh_id", "hits").join(
        feature_counts, "clue"
    )
    return model.select("clue", "mesh_id", vote_weight.alias("vote"))
