"""Predict study duration and early termination."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studydock.models import features
from studydock.reports.filters import timed_studies

# L2 regularization strengths. Divided by the training set size, so they weaken as the data grows.
DURATION_REGULARIZATION = 5.0
TERMINATION_REGULARIZATION = 8.0

# Added before the log transform so that zero-day durations do not dominate the fit.
DAYS_OFFSET = 60.0


def predict_duration(
    studies: DataFrame, locations: DataFrame, terms: DataFrame
) -> DataFrame:
    """Train on completed studies and return actual and predicted days for the holdout set.

    Uses ridge regression on log duration, so feature effects are multiplicative and predictions
    estimate the median. Predictions are clipped to the range of the training durations.
    """
    enrollment = features.log2_bucket(F.col("enrollment_count"))
    train_df, test_df = features.build_train_test_sets(
        timed_studies(studies),
        locations,
        terms,
        F.col("duration_days"),
        enrollment=enrollment,
    )
    actual = F.col("outcome")
    train_size, min_days, max_days = train_df.agg(
        F.count("*"), F.min(actual), F.max(actual)
    ).first()
    if min_days == max_days:
        predicted = F.lit(float(max_days or 0))
    else:
        ridge = LinearRegression(
            regParam=DURATION_REGULARIZATION / train_size, standardization=False
        )
        test_df = features.fit(ridge, train_df, F.log(actual + DAYS_OFFSET)).transform(
            test_df
        )
        unclipped = F.round(F.exp("prediction") - DAYS_OFFSET, 1)
        predicted = F.least(F.greatest(unclipped, F.lit(min_days)), F.lit(max_days))
    return test_df.select(
        "nct_id", actual.alias("actual_days"), predicted.alias("predicted_days")
    )


def predict_termination(
    studies: DataFrame, locations: DataFrame, terms: DataFrame
) -> DataFrame:
    """Train on ended studies and return actual outcome and predicted risk for the holdout set.

    Uses logistic regression. Enrollment is excluded to prevent target leakage: it is revised when
    a study stops early. If either class is missing from the training set, every study gets the
    Laplace-smoothed termination rate.
    """
    status = F.col("overall_status")
    ended = studies.filter(status.isin("COMPLETED", "TERMINATED"))
    train_df, test_df = features.build_train_test_sets(
        ended, locations, terms, status == "TERMINATED"
    )
    actual = F.col("outcome")
    train_size, terminated_count = train_df.agg(
        F.count("*"), F.count_if(actual)
    ).first()
    if terminated_count in (0, train_size):
        risk = F.lit((terminated_count + 1) / (train_size + 2))
    else:
        reg_param = TERMINATION_REGULARIZATION / train_size
        logistic = LogisticRegression(
            regParam=reg_param, standardization=False, tol=1e-4
        )
        test_df = features.fit(logistic, train_df, actual.cast("double")).transform(
            test_df
        )
        risk = F.round(vector_to_array(F.col("probability"))[1], 6)
    return test_df.select("nct_id", actual.alias("terminated"), risk.alias("risk"))
