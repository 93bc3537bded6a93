"""Reports that run on a built warehouse or directly on the source extracts."""

from starwright.reports.inventory import (
    inventory_daily,
    month_end_stock,
    stock_at_sale,
    stock_turnover,
    stockout_spells,
)
from starwright.reports.sales import (
    category_growth,
    customer_postal_rollup,
    employee_ranking,
    sales_by_weekday,
    sales_cube,
    sales_geography_rollup,
    sales_time_rollup,
)

__all__ = [
    "category_growth",
    "customer_postal_rollup",
    "employee_ranking",
    "inventory_daily",
    "month_end_stock",
    "sales_by_weekday",
    "sales_cube",
    "sales_geography_rollup",
    "sales_time_rollup",
    "stock_at_sale",
    "stock_turnover",
    "stockout_spells",
]
