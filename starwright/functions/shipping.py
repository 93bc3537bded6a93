"""Column expressions for shipment status codes, delivery times and shipping costs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from starwright.functions.columns import ColumnOrName
from starwright.functions.dates import hours_between
from starwright.functions.text import map_lookup, text_equals
from starwright.model import rules
from starwright.model.rules import ShippingRate
from starwright.model.specs import MONEY


def encode_status(
    status: ColumnOrName,
    codes: Mapping[str, int] = rules.FACT_STATUS_CODES,
    default: int | None = rules.DEFAULT_STATUS_CODE,
) -> Column:
    """Map a status name to its code, or to ``default`` if it is unknown or null."""
    return map_lookup(status, codes, default)


def delivery_time() -> Column:
    """Return ``delivered_at`` if the order's status is delivered, otherwise null."""
    return when(text_equals("ship_status", rules.DELIVERED), col("delivered_at"))


def delivery_hours() -> Column:
    """Return the whole hours from shipping to delivery (possibly negative), or null if undelivered."""
    return hours_between("shipped_at", delivery_time())


def is_express() -> Column:
    """Check whether the shipping method is express. Returns false for a null method."""
    return text_equals("ship_method", rules.EXPRESS)


def shipping_rate(
    method: ColumnOrName = "ship_method",
    rate_card: Mapping[str, ShippingRate] = rules.RATE_CARD,
    default: ShippingRate = rules.STANDARD_RATE,
) -> dict[str, Column]:
    """Look up the ``base_rate`` and ``hourly_rate`` columns for a shipping method."""
    return {
        "base_rate": map_lookup(
            method, {name: rate.base for name, rate in rate_card.items()}, default.base
        ),
        "hourly_rate": map_lookup(
            method,
            {name: rate.per_hour for name, rate in rate_card.items()},
            default.per_hour,
        ),
    }


def shipping_cost() -> Column:
    """Compute the cost from the ``shipping_rate`` and route columns. Returns null if ``estimated_hours`` is null."""
    return expr("base_rate + hourly_rate * bigint(estimated_hours)").cast(
        MONEY.simpleString()
    )
