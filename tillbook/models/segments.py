"""Customer segmentation using k-means on recency, frequency and order value."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.customers import compute_rfm_metrics

_RFM_COLUMNS = ("recency_days", "frequency", "gross_total")


def customer_segments(
    orders: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each customer's recency, frequency, gross total and zero-based `segment_no`.

    The metrics are long-tailed, so they are log-transformed and standardised before clustering.
    """
    customers = compute_rfm_metrics(orders, "gross_amount", "gross_total")
    log_features = [F.log1p(name) for name in _RFM_COLUMNS]
    means, stddevs = customers.agg(
        F.array(*map(F.avg, log_features)), F.array(*map(F.stddev_pop, log_features))
    ).first()
    if not any(stddevs):
        return customers.withColumn("segment_no", F.lit(0))

    scaled = [
        (feature - mean) / (stddev or 1)
        for feature, mean, stddev in zip(log_features, means, stddevs)
    ]
    customer_features = customers.withColumn(
        "features", array_to_vector(F.array(*scaled))
    )
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment_no"
    )
    return kmeans.fit(customer_features).transform(customer_features).drop("features")
