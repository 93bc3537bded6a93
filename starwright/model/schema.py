"""Star schema definition: eight dimension tables and three fact tables."""

from pyspark.sql.types import DataType, StructField, StructType

from starwright.model.rules import COUNTRY
from starwright.model.specs import (
    BIGINT,
    BOOLEAN,
    DATE,
    INT,
    LOAD_TIME,
    MONEY,
    MONEY_SUM,
    TEXT,
    TIMESTAMP,
    Field,
    TableSpec,
)

# Default number of hash buckets for tables updated by key. Can be overridden in the settings.
NUM_BUCKETS = 8

CREATED_AT = Field(
    "created_at",
    TIMESTAMP,
    "When the member was first loaded",
    required=True,
    default=LOAD_TIME,
)
MODIFIED_AT = Field("modified_at", TIMESTAMP, "When a load last changed the member")
IS_ACTIVE = Field(
    "is_active", BOOLEAN, "Whether the member is in use", required=True, default=True
)
AUDIT_FIELDS = (CREATED_AT, MODIFIED_AT, IS_ACTIVE)

LOADED_AT = Field(
    "loaded_at", TIMESTAMP, "When the row was loaded", required=True, default=LOAD_TIME
)
MONTH_START = Field(
    "month_start", DATE, "First day of the row's month, which names its folder"
)

ADDRESS = Field("address", TEXT, "Street address")
CONTACT = Field("contact", TEXT, "Person to ask for", max_length=255)
EMAIL = Field("email", TEXT, "Email address", max_length=255)
PHONE = Field("phone", TEXT, "Phone number", max_length=50)
POSTAL_CODE = Field(
    "postal_code", TEXT, "Postal code, with its leading zeros", max_length=20
)

SALES_TOTALS = (
    Field("line_count", BIGINT, "Sale lines", required=True),
    Field("units", BIGINT, "Units sold"),
    Field("revenue", MONEY_SUM, "Sum of the line totals"),
)


def accumulator_fields(totals: tuple[Field, ...]) -> tuple[Field, ...]:
    """Return the running total fields plus the state fields that make batch replays idempotent."""
    previous_totals_type = StructType(
        [StructField(total.name, total.type) for total in totals]
    )
    return (
        *totals,
        Field(
            "last_batch", INT, "The latest batch that added to the row", required=True
        ),
        Field("earlier", previous_totals_type, "The totals before that batch"),
    )


def raw(column: str) -> str:
    """Return the name of the column that holds the original source value when cleansing changes it."""
    return f"raw_{column}"


def _raw_value_fields(**types: DataType) -> list[Field]:
    return [
        Field(raw(name), dtype, f"The source's {name}, if cleansing changed it")
        for name, dtype in types.items()
    ]


def _identity_fields(entity: str) -> tuple[Field, ...]:
    return (
        Field(
            f"{entity}_id",
            BIGINT,
            f"Id of the {entity} in the order database",
            required=True,
        ),
        Field(
            f"{entity}_key",
            TEXT,
            "Business key: a prefix and the id",
            required=True,
            max_length=50,
        ),
        Field(
            f"{entity}_name",
            TEXT,
            f"Name of the {entity}",
            required=True,
            max_length=255,
        ),
    )


DIM_DATE = TableSpec(
    "dim_date",
    "Calendar days, in the hierarchy year, quarter, month, week, day.",
    (
        Field("date_key", INT, "Number of the day, from 1", required=True),
        Field("date", DATE, "The day", required=True),
        Field("year_no", INT, "Year", required=True),
        Field("quarter_no", INT, "Quarter, 1 to 4", required=True),
        Field("month_no", INT, "Month, 1 to 12", required=True),
        Field("month_name", TEXT, "Name of the month", required=True, max_length=20),
        Field(
            "week_no",
            INT,
            "Week: 1 on 1 January, one more on each later Sunday",
            required=True,
        ),
        Field("day_no", INT, "Day of the month", required=True),
        Field("weekday_no", INT, "Day of the week, Sunday being 1", required=True),
        Field(
            "weekday_name",
            TEXT,
            "Name of the day of the week",
            required=True,
            max_length=20,
        ),
        Field(
            "is_holiday",
            BOOLEAN,
            "Whether the day is a public holiday",
            required=True,
            default=False,
        ),
        Field(
            "quarter_label",
            TEXT,
            "Quarter and year, for display",
            required=True,
            max_length=20,
        ),
    ),
    key=("date_key",),
)

DIM_PRODUCT = TableSpec(
    "dim_product",
    "Products, with their category and current list price.",
    (
        *_identity_fields("product"),
        Field("description", TEXT, "Catalog text"),
        Field("category", TEXT, "Category", required=True, max_length=100),
        Field("price", MONEY, "Current list price", required=True),
        *AUDIT_FIELDS,
        *_raw_value_fields(category=TEXT, price=MONEY),
    ),
    key=("product_id",),
    buckets=NUM_BUCKETS,
)

DIM_CUSTOMER = TableSpec(
    "dim_customer",
    "Customer accounts, with how and where to reach them.",
    (
        *_identity_fields("customer"),
        EMAIL,
        PHONE,
        ADDRESS,
        Field("city", TEXT, "City", max_length=100),
        POSTAL_CODE,
        Field("country", TEXT, "Country", max_length=100, default=COUNTRY),
        *AUDIT_FIELDS,
        Field(
            "is_inferred",
            BOOLEAN,
            "Whether the member began as a placeholder for a sale",
            default=False,
        ),
        Field("completed_at", TIMESTAMP, "When a placeholder got its account's values"),
        Field(
            "stand_ins",
            TEXT,
            "The columns that a merge filled for want of a value, separated by commas",
        ),
        *_raw_value_fields(email=TEXT, phone=TEXT, city=TEXT),
    ),
    key=("customer_id",),
    buckets=NUM_BUCKETS,
)

DIM_EMPLOYEE = TableSpec(
    "dim_employee",
    "Employees, with their job title.",
    (
        *_identity_fields("employee"),
        Field("job_title", TEXT, "Job title", required=True, max_length=100),
        EMAIL,
        PHONE,
        Field("hired_at", TIMESTAMP, "When the employee was hired"),
        *AUDIT_FIELDS,
    ),
    key=("employee_id",),
    buckets=1,
)

DIM_SUPPLIER = TableSpec(
    "dim_supplier",
    "Suppliers. No fact refers to them yet.",
    (*_identity_fields("supplier"), CONTACT, PHONE, ADDRESS, *AUDIT_FIELDS),
    key=("supplier_id",),
    buckets=NUM_BUCKETS,
)

DIM_CARRIER = TableSpec(
    "dim_carrier",
    "Shipping companies.",
    (*_identity_fields("carrier"), CONTACT, PHONE, EMAIL, *AUDIT_FIELDS),
    key=("carrier_id",),
    buckets=1,
)

DIM_LOCATION = TableSpec(
    "dim_location",
    "Places that parcels leave from or go to, in the hierarchy country, region, city.",
    (
        Field("location_id", BIGINT, "Surrogate key", required=True),
        Field("city", TEXT, "City or depot", required=True, max_length=100),
        POSTAL_CODE,
        Field(
            "country", TEXT, "Country", required=True, max_length=100, default=COUNTRY
        ),
        Field("region", TEXT, "Region of the city", max_length=100),
        Field("batch_no", INT, "The batch of candidates that brought the location"),
        *AUDIT_FIELDS,
    ),
    key=("location_id",),
)

DIM_SHIPMENT_STATUS = TableSpec(
    "dim_shipment_status",
    "The states that a shipment can be in.",
    (
        Field("status_id", INT, "Status code", required=True),
        Field("status_name", TEXT, "Name of the status", required=True, max_length=50),
        Field("description", TEXT, "What the status means", max_length=255),
        CREATED_AT,
        MODIFIED_AT,
    ),
    key=("status_id",),
)

FACT_SALES = TableSpec(
    "fact_sales",
    "What was sold, to whom, by whom and for how much.",
    (
        Field(
            "sale_line_id",
            BIGINT,
            "Id of the line in the order database",
            required=True,
        ),
        Field("sale_id", BIGINT, "Id of the sale in the order database"),
        Field("date_key", INT, "Day of the sale", references=DIM_DATE),
        Field("product_id", BIGINT, "Product sold", references=DIM_PRODUCT),
        Field("customer_id", BIGINT, "Buyer", references=DIM_CUSTOMER),
        Field("employee_id", BIGINT, "Seller", references=DIM_EMPLOYEE),
        Field("quantity", INT, "Units sold", required=True),
        Field("unit_price", MONEY, "Price charged per unit", required=True),
        Field("discount", MONEY, "Discount on the line", default=0),
        Field("total", MONEY, "Quantity times unit price", required=True),
        LOADED_AT,
        Field("sold_at", TIMESTAMP, "Time of the sale, for point-in-time lookups"),
        MONTH_START,
    ),
    key=("sale_line_id",),
    grain="A nivel de línea de detalle de venta",
    partition_by=("month_start",),
    cluster_by=("product_id", "customer_id"),
    lookup_by=("product_id", "customer_id"),
)

FACT_INVENTORY = TableSpec(
    "fact_inventory",
    "Units in stock per product over time.",
    (
        Field(
            "inventory_id",
            BIGINT,
            "Id of the reading in the order database",
            required=True,
        ),
        Field("date_key", INT, "Day of the reading", references=DIM_DATE),
        Field("product_id", BIGINT, "Product counted", references=DIM_PRODUCT),
        Field("quantity", INT, "Units on hand", required=True),
        LOADED_AT,
        Field(
            "updated_at", TIMESTAMP, "Time of the reading, for ordering within a day"
        ),
        *_raw_value_fields(quantity=INT),
        MONTH_START,
    ),
    key=("inventory_id",),
    grain="A nivel de producto-fecha",
    partition_by=("month_start",),
    cluster_by=("product_id",),
    lookup_by=("product_id",),
)

FACT_SHIPMENTS = TableSpec(
    "fact_shipments",
    "Shipments with their cost and duration, repeated per sale line, address, route and location.",
    (
        Field(
            "shipment_order_id",
            BIGINT,
            "Id of the shipment in the order database",
            required=True,
        ),
        Field("sale_line_id", BIGINT, "Id of the sale line shipped", required=True),
        Field("shipment_detail_id", BIGINT, "Id of the parcel address", required=True),
        Field("route_id", BIGINT, "Id of the carrier's route", required=True),
        Field(
            "origin_id",
            BIGINT,
            "Where the route starts",
            required=True,
            references=DIM_LOCATION,
        ),
        Field(
            "destination_id",
            BIGINT,
            "Where the parcel goes",
            required=True,
            references=DIM_LOCATION,
        ),
        Field("ship_date_key", INT, "Day of shipping", references=DIM_DATE),
        Field(
            "estimated_date_key",
            INT,
            "Day the route should deliver",
            references=DIM_DATE,
        ),
        Field("delivery_date_key", INT, "Day of delivery", references=DIM_DATE),
        Field("product_id", BIGINT, "Product shipped", references=DIM_PRODUCT),
        Field("customer_id", BIGINT, "Buyer", references=DIM_CUSTOMER),
        Field("carrier_id", BIGINT, "Shipping company", references=DIM_CARRIER),
        Field(
            "status_id", INT, "Status of the shipment", references=DIM_SHIPMENT_STATUS
        ),
        Field("ship_method", TEXT, "Shipping method", max_length=50),
        Field("estimated_hours", INT, "Hours that the route should take"),
        Field("actual_hours", INT, "Whole hours from shipping to delivery"),
        Field("cost", MONEY, "Cost of the whole shipment on this route"),
        LOADED_AT,
        *_raw_value_fields(estimated_hours=INT, actual_hours=INT),
        MONTH_START,
    ),
    key=(
        "shipment_order_id",
        "sale_line_id",
        "shipment_detail_id",
        "route_id",
        "origin_id",
        "destination_id",
    ),
    grain="A nivel de envío individual",
    partition_by=("month_start",),
    cluster_by=("status_id", "product_id", "customer_id"),
    lookup_by=("product_id", "customer_id"),
)

CUSTOMER_MERGES = TableSpec(
    "customer_merges",
    "The accounts that were merged into another since the customers' last full load.",
    (
        *DIM_CUSTOMER.pick("customer_id"),
        Field("survivor_id", BIGINT, "The account that took it over", required=True),
    ),
    key=("customer_id",),
)

DIMENSIONS = (
    DIM_DATE,
    DIM_PRODUCT,
    DIM_CUSTOMER,
    DIM_EMPLOYEE,
    DIM_SUPPLIER,
    DIM_CARRIER,
    DIM_LOCATION,
    DIM_SHIPMENT_STATUS,
)
FACTS = (FACT_SALES, FACT_INVENTORY, FACT_SHIPMENTS)

# Each fact table's reporting date key, and the measure summed for its control totals.
FACT_DATE_KEYS = {
    "fact_sales": "date_key",
    "fact_inventory": "date_key",
    "fact_shipments": "ship_date_key",
}
FACT_AMOUNT_COLUMNS = {
    "fact_sales": "total",
    "fact_inventory": "quantity",
    "fact_shipments": "cost",
}

# In load order: each table comes after the tables it references.
STAR_TABLES = {spec.name: spec for spec in DIMENSIONS + FACTS}

# Primary source extract for each table. The date and shipment status dimensions have none.
PRIMARY_SOURCES = {
    "dim_product": "products",
    "dim_customer": "customers",
    "dim_employee": "employees",
    "dim_supplier": "suppliers",
    "dim_carrier": "carriers",
    "dim_location": "shipment_details",
    "fact_sales": "sale_details",
    "fact_inventory": "stock_readings",
    "fact_shipments": "shipment_orders",
}
