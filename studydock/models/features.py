"""Features for the study models, derived from study design, sponsor, sites and subject.

Status, end date and results are excluded to prevent target leakage.
"""

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studydock.sources.scratch import materialize

# Studies whose ID ends in one of these digits are held out from training for evaluation.
HOLDOUT_ID_SUFFIXES = ("3", "7")

STUDY_DESIGN_COLUMNS = (
    "study_type",
    "allocation",
    "intervention_model",
    "primary_purpose",
    "masking",
    "healthy_volunteers",
    "sex",
    "lead_sponsor_class",
    "responsible_party_type",
    "has_dmc",
    "is_fda_regulated_drug",
    "is_fda_regulated_device",
)

# The maximum vector size: keep every feature and let regularization shrink the rare ones.
_MAX_FEATURES = 2**31 - 1


def is_holdout() -> Column:
    return F.substring("nct_id", -1, 1).isin(*HOLDOUT_ID_SUFFIXES)


def log2_bucket(count: Column) -> Column:
    """Bucket a count on a log2 scale: 0, 1, 2-3, 4-7 and so on."""
    return F.when(count >= 0, F.ceil(F.log2(count + 1.0)))


def build_train_test_sets(
    studies: DataFrame,
    locations: DataFrame,
    terms: DataFrame,
    outcome: Column,
    **extra_features: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets, each with columns `nct_id`, `outcome` and `traits`.

    `traits` holds categorical features as strings like 'masking=NONE'. Null is treated as its own
    category, and categories unseen in training are ignored.
    """
    site_counts = locations.groupBy("nct_id").agg(
        F.count("*").alias("sites"), F.count_distinct("country").alias("countries")
    )
    heading_token = F.concat_ws("=", F.lit("heading"), "branch", "mesh_id")
    headings = (
        terms.filter(F.col("is_ancestor") & F.col("mesh_id").isNotNull())
        .groupBy("nct_id")
        .agg(F.collect_set(heading_token).alias("headings"))
    )
    feature_cols = {
        **{name: F.col(name) for name in STUDY_DESIGN_COLUMNS},
        "start_year": F.year("start_date"),
        "sites": log2_bucket(F.col("sites")),
        "countries": log2_bucket(F.col("countries")),
        **extra_features,
    }
    tokens = F.array(
        *(F.concat_ws("=", F.lit(name), col) for name, col in feature_cols.items())
    )
    joined = studies.join(site_counts, "nct_id", "left").join(
        headings, "nct_id", "left"
    )
    features_df = materialize(
        joined.select(
            "nct_id",
            outcome.alias("outcome"),
            F.concat(tokens, F.coalesce("headings", F.array())).alias("traits"),
        )
    )
    return features_df.filter(~is_holdout()), features_df.filter(is_holdout())


def fit(estimator: Estimator, train_df: DataFrame, label: Column) -> PipelineModel:
    """Fit an estimator on a multi-hot encoding of the `traits` column."""
    vectorizer = CountVectorizer(
        inputCol="traits", outputCol="features", vocabSize=_MAX_FEATURES, binary=True
    )
    return Pipeline(stages=[vectorizer, estimator]).fit(
        train_df.withColumn("label", label)
    )
