"""Cluster companies into strategic groups by size and diversification."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.analytics.markets import compute_diversification
from sectorscope.scratch import checkpoint


def segment_companies(
    activity_revenue: DataFrame, num_segments: int, seed: int
) -> DataFrame:
    """Assign a `segment` to each company in one year's activity revenue, using k-means.

    The three standardised features are log revenue, log activity count and the revenue share of the
    company's largest activity.
    """
    companies = checkpoint(
        compute_diversification(activity_revenue).select(
            "registry_code", "revenue", "activities", "top_share"
        )
    )
    features = [F.log("revenue"), F.log("activities"), F.col("top_share")]
    count, means, stddevs = companies.agg(
        F.count("*"),
        F.array(*map(F.avg, features)),
        F.array(*map(F.stddev_pop, features)),
    ).first()
    if count == 0:
        return companies.withColumn("segment", F.lit(0))
    scaled_features = [
        (feature - mean) / (stddev or 1.0)
        for feature, mean, stddev in zip(features, means, stddevs)
    ]
    training = companies.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(
        k=num_segments, seed=seed, maxIter=40, tol=0.005, predictionCol="segment"
    ).fit(training)
    return model.transform(training).drop("features")
