"""Cluster sessions into behavioral segments by event count, page views and duration."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.time import seconds_between
from shoptrail.storage.scratch import materialize

NUM_SEGMENTS = 5


def compute_session_metrics(events: DataFrame) -> DataFrame:
    """Compute each session's event count, funnel page counts and duration from clean events."""
    duration = seconds_between(F.min("event_timestamp"), F.max("event_timestamp"))
    return events.groupBy("click_id").agg(
        F.count("*").alias("events"),
        F.count_if(F.col("stage") == "product").alias("product_views"),
        F.count_if(F.col("stage") == "cart").alias("cart_views"),
        F.count_if(F.col("stage") == "confirmation").alias("confirmations"),
        duration.cast("double").alias("duration_seconds"),
    )


def segment_sessions(
    events: DataFrame, k: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Return each session's metrics and k-means segment.

    Metrics are log-transformed and standardized, so that a bot outlier does not get its own cluster
    and no single metric dominates the distance.
    """
    sessions = materialize(compute_session_metrics(events))
    log_cols = [F.log1p(name) for name in sessions.columns[1:]]
    stats = sessions.agg(
        *(
            F.struct(F.avg(col), F.stddev_pop(col), F.min(col) < F.max(col))
            for col in log_cols
        )
    ).first()
    scaled_cols = [
        (col - mean) / std
        for col, (mean, std, has_variance) in zip(log_cols, stats)
        if has_variance
    ]
    if not scaled_cols:
        return sessions.withColumn("segment", F.lit(0))

    features = sessions.withColumn("features", array_to_vector(F.array(*scaled_cols)))
    model = KMeans(k=k, seed=seed, maxIter=50, tol=0.01, predictionCol="segment").fit(
        features
    )
    return model.transform(features).drop("features")
