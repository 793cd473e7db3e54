"""Customer segmentation based on how often each behavioural flag is triggered."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywarden.workspace import saved, saved_with, get_shared_folder

SHARE_COLUMNS = {
    "night_share": "night_transaction_flag",
    "foreign_share": "foreign_transaction_flag",
    "high_amount_share": "high_amount_flag",
    "online_share": "online_transaction_flag",
}


def segment_customers(
    features: DataFrame, num_segments: int = 5, min_payments: int = 5
) -> DataFrame:
    """Return each customer's four ``SHARE_COLUMNS`` and k-means ``segment``.

    Customers with fewer than ``min_payments`` scored payments are excluded. Shares are ratios of
    small counts, so many customers have identical values. Clustering therefore runs on the
    distinct points, each weighted by its customer count.
    """
    profiles = (
        features.groupBy("customer_id")
        .agg(
            F.count("*").alias("payment_count"),
            *(
                F.avg(flag_col).alias(share_col)
                for share_col, flag_col in SHARE_COLUMNS.items()
            ),
        )
        .filter(F.col("payment_count") >= min_payments)
    )
    profiles = saved(profiles, "customer-shares")
    assembler = VectorAssembler(inputCols=list(SHARE_COLUMNS), outputCol="point")
    with get_shared_folder(features.sparkSession).scratch("segments") as scratch:
        points = profiles.groupBy(*SHARE_COLUMNS).count()
        points, num_points = saved_with(points, F.count("*"), "points", within=scratch)
        if num_points < 2:
            return profiles.withColumn("segment", F.lit(0))
        # The fit fails if initialisation finds fewer than k centres; initSteps=k ensures enough.
        k = min(num_segments, num_points)
        kmeans = KMeans(k=k, initSteps=k, maxIter=50, tol=1e-3, seed=0)
        kmeans.setParams(
            featuresCol="point", weightCol="count", predictionCol="segment"
        )
        model = kmeans.fit(assembler.transform(points))
    return model.transform(assembler.transform(profiles)).drop("point")
