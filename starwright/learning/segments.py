"""Customer segmentation."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, datediff, greatest, lit, log1p

from starwright.plans.star import Star
from starwright.reports.customers import buying_habits
from starwright.session import run_in_parallel
from starwright.settings import DEFAULT_SETTINGS, Settings
from starwright.sources.scratch import materialize

RFM_FEATURES = ("recency_days", "sale_count", "spend")


def segment_customers(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    num_segments: int = 5,
    num_runs: int = 3,
) -> DataFrame:
    """Segment customers with purchases by recency, frequency and spend (RFM) using k-means.

    Features are log-transformed and standardized so that neither spend nor a few very large accounts dominate.
    K-means can converge to a poor local optimum, so the lowest-cost model of ``num_runs`` seeded runs is used.
    """
    recency = datediff(lit(settings.report_day + timedelta(1)), "last_sale_date")
    habits_df = buying_habits(Star(spark, source_dir, settings)).withColumn(
        "recency_days", recency
    )
    rfm_df = materialize(habits_df.select("customer_id", *RFM_FEATURES))
    if rfm_df.isEmpty():
        return rfm_df.withColumn("segment_no", lit(1))

    log_df = rfm_df.withColumn(
        "traits",
        array_to_vector(array(*(log1p(greatest(c, lit(0))) for c in RFM_FEATURES))),
    )
    scaled_df = (
        StandardScaler(inputCol="traits", outputCol="features", withMean=True)
        .fit(log_df)
        .transform(log_df)
    )
    # The default block solver fails when all customers have identical features.
    estimators = (
        KMeans(k=num_segments, seed=seed, tol=0.01, maxIter=50, solver="row")
        for seed in range(num_runs)
    )
    fit_tasks = [partial(estimator.fit, scaled_df) for estimator in estimators]
    best_model = min(
        run_in_parallel(spark, fit_tasks), key=lambda model: model.summary.trainingCost
    )
    return best_model.transform(scaled_df).selectExpr(
        *rfm_df.columns, "prediction + 1 AS segment_no"
    )
