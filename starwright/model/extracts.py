"""Source table specs: twelve order database extracts that feed the warehouse, plus four snapshot tables."""

from starwright.model.specs import BIGINT, INT, MONEY, TEXT, TIMESTAMP, Field, TableSpec

PRODUCTS = TableSpec(
    "products",
    "The product catalog as it stood at the full load.",
    (
        Field("product_id", BIGINT),
        Field("product_name", TEXT),
        Field("description", TEXT),
        Field("category", TEXT),
        Field("price", MONEY),
    ),
    key=("product_id",),
)

PRODUCT_CHANGES = TableSpec(
    "product_changes",
    "Later inserts and updates of products, each with the whole row after the change.",
    (
        Field("change_id", BIGINT),
        *PRODUCTS.fields,
        Field("changed_at", TIMESTAMP),
        Field("received_at", TIMESTAMP),
    ),
    key=("change_id",),
    has_copies=True,
)

CUSTOMERS = TableSpec(
    "customers",
    "Customer accounts.",
    (
        Field("customer_id", BIGINT),
        Field("customer_name", TEXT),
        Field("email", TEXT),
        Field("phone", TEXT),
        Field("address", TEXT),
        Field("city", TEXT),
        Field("postal_code", TEXT),
    ),
    key=("customer_id",),
)

SUPPLIERS = TableSpec(
    "suppliers",
    "Suppliers.",
    (
        Field("supplier_id", BIGINT),
        Field("supplier_name", TEXT),
        Field("contact", TEXT),
        Field("phone", TEXT),
        Field("address", TEXT),
    ),
    key=("supplier_id",),
)

EMPLOYEES = TableSpec(
    "employees",
    "Employees, among them the sellers.",
    (
        Field("employee_id", BIGINT),
        Field("employee_name", TEXT),
        Field("job_title", TEXT),
        Field("email", TEXT),
        Field("phone", TEXT),
        Field("hired_at", TIMESTAMP),
    ),
    key=("employee_id",),
)

CARRIERS = TableSpec(
    "carriers",
    "Shipping companies.",
    (
        Field("carrier_id", BIGINT),
        Field("carrier_name", TEXT),
        Field("contact", TEXT),
        Field("phone", TEXT),
        Field("email", TEXT),
    ),
    key=("carrier_id",),
)

ROUTES = TableSpec(
    "routes",
    "The one-way legs that the carriers run.",
    (
        Field("route_id", BIGINT),
        Field("carrier_id", BIGINT, references=CARRIERS),
        Field("origin", TEXT),
        Field("destination", TEXT),
        Field("estimated_hours", INT),
    ),
    key=("route_id",),
)

SALE_HEADERS = TableSpec(
    "sale_headers",
    "Sales, with the total that the till recorded.",
    (
        Field("sale_id", BIGINT),
        Field("sold_at", TIMESTAMP),
        Field("customer_id", BIGINT, references=CUSTOMERS),
        Field("employee_id", BIGINT, references=EMPLOYEES),
        Field("sale_total", MONEY),
    ),
    key=("sale_id",),
)

SALE_DETAILS = TableSpec(
    "sale_details",
    "Sale lines.",
    (
        Field("sale_line_id", BIGINT),
        Field("sale_id", BIGINT, references=SALE_HEADERS),
        Field("product_id", BIGINT, references=PRODUCTS),
        Field("quantity", INT),
        Field("unit_price", MONEY),
        Field("received_at", TIMESTAMP),
    ),
    key=("sale_line_id",),
    has_copies=True,
)

STOCK_READINGS = TableSpec(
    "stock_readings",
    "Counts of a product's stock, at irregular times.",
    (
        Field("inventory_id", BIGINT),
        Field("product_id", BIGINT, references=PRODUCTS),
        Field("quantity", INT),
        Field("updated_at", TIMESTAMP),
        Field("received_at", TIMESTAMP),
    ),
    key=("inventory_id",),
    has_copies=True,
)

SHIPMENT_ORDERS = TableSpec(
    "shipment_orders",
    "Shipments in their latest state.",
    (
        Field("shipment_order_id", BIGINT),
        Field("sale_id", BIGINT, references=SALE_HEADERS),
        Field("shipped_at", TIMESTAMP),
        Field("ship_status", TEXT),
        Field("ship_method", TEXT),
        Field("carrier_id", BIGINT, references=CARRIERS),
        Field("delivered_at", TIMESTAMP),
    ),
    key=("shipment_order_id",),
)

SHIPMENT_DETAILS = TableSpec(
    "shipment_details",
    "The parcel addresses of the shipments.",
    (
        Field("shipment_detail_id", BIGINT),
        Field("shipment_order_id", BIGINT, references=SHIPMENT_ORDERS),
        Field("city", TEXT),
        Field("postal_code", TEXT),
    ),
    key=("shipment_detail_id",),
)

EXTRACTS = {
    spec.name: spec
    for spec in (
        PRODUCTS,
        PRODUCT_CHANGES,
        CUSTOMERS,
        SUPPLIERS,
        EMPLOYEES,
        CARRIERS,
        ROUTES,
        SALE_HEADERS,
        SALE_DETAILS,
        STOCK_READINGS,
        SHIPMENT_ORDERS,
        SHIPMENT_DETAILS,
    )
}


def _snapshots(entity: str, extract: TableSpec) -> TableSpec:
    return TableSpec(
        f"{entity}_snapshots",
        f"Later full exports of the {extract.name}. A member that has left is just absent from one.",
        (
            Field("snapshot_row_id", BIGINT),
            Field("snapshot_at", TIMESTAMP),
            *extract.fields,
        ),
        key=("snapshot_row_id",),
    )


SNAPSHOTS = {
    spec.name: spec
    for spec in (
        _snapshots("customer", CUSTOMERS),
        _snapshots("supplier", SUPPLIERS),
        _snapshots("employee", EMPLOYEES),
        _snapshots("carrier", CARRIERS),
    )
}

# All tables a source folder can contain. Snapshot tables are required only by the jobs that read them.
SOURCE_TABLES = EXTRACTS | SNAPSHOTS
