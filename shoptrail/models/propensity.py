"""Predict whether a session will convert from its first events."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.analytics.clean import sequence_by_session
from shoptrail.functions import pages
from shoptrail.functions.time import utc_literal
from shoptrail.operators.skew import HotKeys
from shoptrail.storage.scratch import materialize

INITIAL_EVENT_COUNT = 3
ORIGIN_FEATURES = ("utm_source", "utm_medium", "device_type")
EVENT_INPUTS = ("page_url_path", *ORIGIN_FEATURES)

_STAGES = tuple(f"stage_{i + 1}" for i in range(INITIAL_EVENT_COUNT))
_FEATURES = (*_STAGES, "last_move", *ORIGIN_FEATURES)


def build_early_session_features(
    events: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Build labeled features from the first three events of sessions not converted by then."""

    def value_at(position: int, column: str) -> Column:
        return F.max(F.when(F.col("number") == position, F.col(column)))

    return (
        sequence_by_session(
            events, ["event_timestamp", "stage", *EVENT_INPUTS], hot_keys
        )
        .position("number")
        .rows()
        .groupBy("click_id")
        .agg(
            F.min("event_timestamp").alias("started_at"),
            F.bool_or(pages.is_conversion_page()).alias("converted"),
            *(
                value_at(position, "stage").alias(name)
                for position, name in enumerate(_STAGES, 1)
            ),
            *(value_at(1, name).alias(name) for name in ORIGIN_FEATURES),
        )
        .where(" AND ".join(f"{stage} != 'confirmation'" for stage in _STAGES))
        .withColumn("last_move", F.concat_ws(">", *_STAGES[-2:]))
    )


def conversion_propensity(
    events: DataFrame, cutoff: datetime, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Fit a logistic regression on sessions started before ``cutoff`` and score the rest."""
    features = materialize(build_early_session_features(events, hot_keys))
    is_train = F.col("started_at") < utc_literal(cutoff)
    holdout = features.where(~is_train)
    # All features are categorical, so train on count-weighted groups instead of single sessions.
    train = materialize(
        features.where(is_train)
        .groupBy(*_FEATURES, F.col("converted").cast("double").alias("label"))
        .count()
    )
    if train.isEmpty():
        return holdout.select("click_id", "converted", F.lit(0.5).alias("score"))

    hasher = FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=1 << 13
    )
    estimator = LogisticRegression(
        family="binomial", weightCol="count", regParam=0.003, maxIter=50, tol=1e-4
    )
    predictions = estimator.fit(hasher.transform(train)).transform(
        hasher.transform(holdout)
    )
    score = vector_to_array(F.col("probability"))[1]
    return predictions.select("click_id", "converted", score.alias("score"))
