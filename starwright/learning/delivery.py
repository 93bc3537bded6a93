"""Predict shipment delivery times."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, expr, isnotnull, lit, log, when

from starwright.functions.dates import timestamp_ntz_literal
from starwright.functions.measures import row_count
from starwright.functions.shipping import delivery_hours
from starwright.functions.text import text_key
from starwright.operators.grouping import first_per_key, skew_safe_join
from starwright.plans.shipments import get_first_destinations, shipped_orders
from starwright.plans.star import Star
from starwright.settings import DEFAULT_SETTINGS, Settings
from starwright.sources.scratch import materialize

# Durations outside this range are data errors. With no training data, every prediction falls back to the baseline.
MIN_HOURS, MAX_HOURS = 1, 240
BASELINE_DELIVERY_HOURS = 72

FEATURES = (
    "carrier",
    "method",
    "destination_key",
    "weekday",
    "time_of_week",
    "route_length",
)

# Number of feature hashing buckets, which keeps the model size independent of the number of carriers and cities.
MODEL_SIZE = 2**14

# Regularization strength: a carrier or city with about this many orders has its observed effect shrunk by half.
PRIOR_ORDERS = 2


def predict_delivery_hours(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    predict_from: date = date(2025, 4, 1),
) -> DataFrame:
    """Train on orders shipped before ``predict_from`` and predict delivery hours for those shipped on or after it.

    Carrier, method, destination and time of week have multiplicative effects on delivery time, so the model is a
    ridge regression on log hours. It uses only features that are known at shipping time.
    """
    orders_df = _build_order_features(Star(spark, source_dir, settings))
    is_before_cutoff = col("shipped_at") < timestamp_ntz_literal(predict_from)
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=MODEL_SIZE
    )
    # Aggregate orders with identical features into one weighted row, which gives the same fit from far fewer rows.
    grouped_orders = orders_df.where(
        is_before_cutoff & isnotnull("actual_hours")
    ).groupBy(*FEATURES)
    train_df = hasher.transform(
        grouped_orders.agg(avg(log("actual_hours")).alias("label"), row_count("orders"))
    )
    train_df = materialize(train_df.drop(*FEATURES))
    scoring_df = orders_df.where(~is_before_cutoff)

    (train_order_count,) = train_df.agg(F.sum("orders")).first()
    if train_order_count:
        ridge = LinearRegression(
            weightCol="orders",
            regParam=PRIOR_ORDERS / train_order_count,
            standardization=False,
            maxIter=30,
            tol=1e-4,
        )
        predictions_df = (
            ridge.fit(train_df)
            .transform(hasher.transform(scoring_df))
            .withColumn("hours", exp("prediction"))
        )
    else:
        predictions_df = scoring_df.withColumn(
            "hours", lit(float(BASELINE_DELIVERY_HOURS))
        )
    return predictions_df.selectExpr(
        "shipment_order_id",
        "actual_hours",
        f"least(greatest(hours, {MIN_HOURS}), {MAX_HOURS}) AS predicted_hours",
    )


def _build_order_features(star: Star) -> DataFrame:
    valid_routes_df = star.sources["routes"].where(
        col("estimated_hours").between(MIN_HOURS, MAX_HOURS)
    )
    first_routes_df = first_per_key(
        valid_routes_df.drop("origin", "destination"), ["carrier_id"], ["route_id"]
    )
    destinations_df = get_first_destinations(star.sources)
    orders_df = shipped_orders(star.sources, star.calendar).join(
        destinations_df, "shipment_order_id", "left"
    )
    hours = delivery_hours()
    return skew_safe_join(orders_df, first_routes_df, "carrier_id", "left").select(
        "shipment_order_id",
        "shipped_at",
        when(hours.between(MIN_HOURS, MAX_HOURS), hours).alias("actual_hours"),
        expr("string(carrier_id) AS carrier"),
        text_key("ship_method").alias("method"),
        "destination_key",
        expr("string(weekday(date(shipped_at))) AS weekday"),
        expr(
            "string(weekday(date(shipped_at)) * 4 + hour(shipped_at) div 6) AS time_of_week"
        ),
        expr(
            f"coalesce(ln(estimated_hours / {BASELINE_DELIVERY_HOURS}), 0) AS route_length"
        ),
    )
