"""The retailer's business rules as constants. Labels stay in Spanish because they appear in reports."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class SpellingRule:
    """Normalize text to ``standard`` if it matches a lowercase ``contains`` substring or ``equals`` value."""

    standard: str
    contains: tuple[str, ...] = ()
    equals: tuple[str, ...] = ()


@dataclass(frozen=True)
class RepairRule:
    """Set ``column`` to the SQL expression ``value`` in rows matching the SQL condition ``when``."""

    column: str
    when: str
    value: str


@dataclass(frozen=True)
class ShippingRate:
    """A shipping rate: a base fee plus a charge per estimated hour."""

    base: int
    per_hour: int


COUNTRY = "Colombia"

# Fixed-date public holidays, as (month, day).
HOLIDAYS = ((1, 1), (5, 1), (7, 20), (12, 25))

# Format string for quarter labels: quarter number, then year.
QUARTER_LABEL = "Trimestre %d de %d"

# Business key prefix for each entity.
KEY_PREFIXES = {
    "product": "P-",
    "customer": "C-",
    "employee": "E-",
    "supplier": "PR-",
    "carrier": "T-",
}

# Region of each major city, with a fallback for all other locations.
REGIONS = {
    "Bogotá": "Andina",
    "Medellín": "Andina",
    "Cali": "Pacífica",
    "Barranquilla": "Caribe",
    "Cartagena": "Caribe",
}
OTHER_REGION = "Otra"

# Shipment statuses, as (code, name, description).
SHIPMENT_STATUSES = (
    (1, "En preparación", "El pedido está siendo preparado para su envío"),
    (2, "En tránsito", "El pedido se encuentra en ruta hacia su destino"),
    (3, "Entregado", "El pedido ha sido entregado satisfactoriamente al cliente"),
    (4, "Retrasado", "El envío está experimentando demoras"),
    (5, "Cancelado", "El envío ha sido cancelado"),
)
STATUS_CODES = {name: code for code, name, _ in SHIPMENT_STATUSES}
DEFAULT_STATUS_CODE = 1
DELIVERED = "Entregado"
CANCELLED = "Cancelado"

# Statuses mapped in the shipment fact table; all others load with the default code.
FACT_STATUS_CODES = {
    name: STATUS_CODES[name] for name in ("En preparación", "En tránsito", "Entregado")
}

# Shipping rates by method, with a fallback for unlisted methods.
EXPRESS = "Express"
RATE_CARD = {EXPRESS: ShippingRate(base=20_000, per_hour=1_000)}
STANDARD_RATE = ShippingRate(base=10_000, per_hour=500)

# Normalization rules for product categories. The first matching rule wins.
CATEGORY_SPELLING_RULES = (
    SpellingRule("Electrónicos", contains=("lectron",)),
    SpellingRule("Electrodomésticos", contains=("lectrod",)),
    SpellingRule("Muebles", contains=("mueb", "mobil")),
    SpellingRule("Celulares", contains=("celul", "movil", "móvil", "phone")),
    SpellingRule("Computadores", contains=("comp", "laptop", "pc")),
)

# Normalization rules for city names. The first matching rule wins.
CITY_SPELLING_RULES = (
    SpellingRule("Bogotá", contains=("bogot", "bta")),
    SpellingRule("Medellín", contains=("medell",)),
    SpellingRule("Cali", contains=("santiago de cali",), equals=("cali",)),
    SpellingRule("Barranquilla", contains=("barranq",)),
    SpellingRule("Cartagena", contains=("cartag",)),
)

# Formatting characters in phone numbers.
PHONE_PUNCTUATION = " -()."

# Replacements for out-of-range values. Rules apply in order, each to the output of the previous one.
PRICE_REPAIRS = (
    RepairRule(
        "price",
        when="price < 1000 AND lower(rtrim(category)) = 'electrónicos'",
        value="50000",
    ),
    RepairRule("price", when="price > 10000000", value="5000000"),
)
STOCK_REPAIRS = (
    RepairRule("quantity", when="quantity < 0", value="0"),
    RepairRule("quantity", when="quantity > 1000", value="100"),
)
DURATION_REPAIRS = (
    RepairRule("estimated_hours", when="estimated_hours > 168", value="72"),
    RepairRule(
        "actual_hours",
        when="actual_hours NOT BETWEEN 1 AND 240",
        value="estimated_hours",
    ),
)

# Default values for missing customer attributes.
CUSTOMER_DEFAULTS = {
    "customer_name": "Desconocido",
    "email": "N/A",
    "phone": "N/A",
    "address": "Desconocido",
    "city": "Desconocido",
    "postal_code": "N/A",
}

# Product attributes tracked for change detection and history.
TRACKED_PRODUCT_COLUMNS = ("product_name", "description", "category", "price")

# Plausible (min, max) range for the mean sale line total.
MEAN_TOTAL_BOUNDS = (10_000, 10_000_000)
