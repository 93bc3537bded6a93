"""Synthetic source extracts for a shop, small enough to compute every expected result by hand.

Ana has two customer accounts, each with a purchase of a table and an electronics product. A third sale references a
customer found only in a later snapshot, and one sale line references a product found only in `product_changes`.
"""

from datetime import datetime
from decimal import Decimal

MONDAY = datetime(2025, 1, 6, 10)
MAY_DAY = datetime(2025, 5, 1, 10)
FEBRUARY = datetime(2025, 2, 1)
APRIL = datetime(2025, 4, 1)
JULY = datetime(2025, 7, 1)
RAN_OUT = datetime(2025, 4, 30, 10)
RESTOCKED = datetime(2025, 6, 2, 10)

CUSTOMER_ANA = (1, "Ana", "ana@example.com", "(1) 555-01", None, "bogota", "01")

SHOP_TABLES = {
    "products": [
        (1, "Mesa", "Roble", "muebles", Decimal(1000)),
        (2, "Mesas", None, "Electronica", Decimal(500)),
        (3, "MESA ", None, None, Decimal(200)),
    ],
    "product_changes": [
        (1, 1, "Mesa", "Roble", "Oficina", Decimal(1200), FEBRUARY, FEBRUARY),
        (2, 4, "Silla", None, "muebles", Decimal(300), MAY_DAY, MAY_DAY),
    ],
    "customers": [
        CUSTOMER_ANA,
        (2, None, "ANA@example.com", None, None, "Cali", "02"),
        (3, "Luis", None, None, None, "Cali", None),
    ],
    "customer_snapshots": [
        (1, APRIL, *CUSTOMER_ANA),
        (2, APRIL, 8, "Zoe", None, None, None, "Cali", None),
    ],
    "suppliers": [(1, "Norte", None, None, None)],
    "employees": [(1, "Eva", "Vendedor", None, None, None)],
    "carriers": [(1, "Veloz", None, None, None)],
    "routes": [(1, 1, "Bodega", "Cali", 24), (2, 9, "Cali", "Bogotá", 200)],
    "sale_headers": [
        (1, MONDAY, 1, 1, Decimal(2500)),
        (2, MAY_DAY, 2, 1, Decimal(999)),
        (3, MAY_DAY, 8, 1, Decimal(1000)),
    ],
    "sale_details": [
        (1, 1, 1, 2, Decimal(1000), MONDAY),
        (1, 1, 1, 2, Decimal(1000), MONDAY),
        (2, 1, 2, 1, Decimal(500), MONDAY),
        (3, 2, 1, 1, Decimal(1100), MAY_DAY),
        (4, 2, 2, 1, Decimal(500), MAY_DAY),
        (5, 2, 4, 1, Decimal(300), MAY_DAY),
        (6, 3, 1, 1, Decimal(1000), MAY_DAY),
    ],
    "stock_readings": [
        (1, 1, -3, RAN_OUT, RAN_OUT),
        (2, 1, 5, RESTOCKED, RESTOCKED),
        (3, 1, 2000, RESTOCKED, RESTOCKED),
        (4, 7, None, RESTOCKED, RESTOCKED),
    ],
    "shipment_orders": [
        (
            1,
            1,
            datetime(2025, 1, 7, 10),
            "Entregado",
            "Express",
            1,
            datetime(2025, 1, 9, 10),
        ),
        (2, 2, datetime(2025, 6, 29, 10), "Retrasado", None, 1, None),
    ],
    "shipment_details": [(1, 1, "Cali", "02"), (2, 2, "Bogotá", "01")],
}
