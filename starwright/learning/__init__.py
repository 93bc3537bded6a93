"""Machine learning models trained on warehouse data: regression, classification, segmentation and forecasting."""

from starwright.learning.categories import classify_product_category
from starwright.learning.delivery import predict_delivery_hours
from starwright.learning.demand import forecast_category_demand
from starwright.learning.segments import segment_customers

__all__ = [
    "classify_product_category",
    "forecast_category_demand",
    "predict_delivery_hours",
    "segment_customers",
]
