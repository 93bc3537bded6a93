"""Jobs that report, delete and quarantine rows that violate foreign keys or other constraints."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from starwright.functions.columns import non_null_array
from starwright.functions.measures import coalesce_zero
from starwright.model import rules
from starwright.model.extracts import EXTRACTS
from starwright.model.schema import (
    FACT_INVENTORY,
    FACT_SALES,
    FACT_SHIPMENTS,
    FACTS,
    PRIMARY_SOURCES,
    MONTH_START,
    STAR_TABLES,
)
from starwright.model.specs import ForeignKey, TableSpec
from starwright.operators import constraints
from starwright.operators.checks import outcome_of
from starwright.operators.constraints import enforce_constraints, violates
from starwright.operators.frames import literal_table, union_with_table_name, union_all
from starwright.operators.integrity import (
    orphan_flag_name,
    count_foreign_key_violations,
    flag_orphan_keys,
    flag_orphans,
    find_orphan_rows,
    find_orphan_keys,
)
from starwright.plans.facts import (
    build_dated_readings,
    build_deduplicated_sales,
    join_lines_to_headers,
)
from starwright.plans.shipments import shipped_orders
from starwright.plans.star import Star
from starwright.session import run_in_parallel
from starwright.settings import DEFAULT_SETTINGS, Settings
from starwright.sources.scratch import materialize

# A fact row is an orphan if any of these columns references a missing dimension member.
ORPHAN_COLUMNS = ("product_id", "customer_id")

# Expressions that identify a row of each fact table in the orphan reports.
ROW_ID_EXPRS = {
    "fact_sales": ["sale_line_id AS source_id"],
    "fact_inventory": ["inventory_id AS source_id"],
    "fact_shipments": ["sale_line_id AS source_id", "shipment_order_id"],
}
ORPHAN_REPORT_SCHEMA = (
    "table_name string, source_id bigint, shipment_order_id bigint, column_name string, key_value bigint,"
    " parent_table string, note string"
)
VIOLATION_COLUMNS = ("column_name", "key_value", "parent_table")

# Violation message in the stored orphan report, formatted with the foreign key column and the parent table.
ORPHAN_MESSAGE_TEMPLATE = "{} no existe en {}"

# Fact tables as loaded without dimension key checks. Shipments are joined only as far as the order's sale lines.
UNCHECKED_FACTS = {
    "fact_sales": FACT_SALES.variant("unchecked_sales"),
    "fact_inventory": FACT_INVENTORY.variant("unchecked_inventory"),
    "fact_shipments": TableSpec(
        "unchecked_shipments",
        "Each shipment order with each line of its sale.",
        (
            *FACT_SHIPMENTS.pick(
                "shipment_order_id", "sale_line_id", "ship_date_key", *ORPHAN_COLUMNS
            ),
            MONTH_START,
        ),
        key=("shipment_order_id", "sale_line_id"),
        partition_by=("month_start",),
    ),
}


def get_orphan_foreign_keys(fact: TableSpec) -> list[ForeignKey]:
    """Return the fact table's foreign keys that are checked for orphans."""
    return [key for key in fact.foreign_keys() if key.column in ORPHAN_COLUMNS]


def build_unchecked_facts(star: Star) -> dict[str, DataFrame]:
    """Build the ``UNCHECKED_FACTS``. Dates must be within the calendar, but other dimension keys aren't checked."""
    sources, calendar = star.sources, star.calendar
    lines_df = sources.raw("sale_details")
    headers_df = star.headers()
    return {
        "fact_sales": build_deduplicated_sales(lines_df, headers_df, calendar),
        "fact_inventory": build_dated_readings(sources["stock_readings"], calendar),
        "fact_shipments": join_lines_to_headers(lines_df, headers_df).join(
            shipped_orders(sources, calendar), "sale_id"
        ),
    }


def remove_orphans(star: Star, violation_counts: Sequence[Row] | None = None) -> bool:
    """Write the stored facts' orphan rows to ``orphan_report``, then delete them. Returns whether any were found.

    Most loads produce no orphans, so the distinct key values are checked first, which is far cheaper than
    joining every row. Pass ``violation_counts`` to reuse the result of ``count_foreign_key_violations``.
    """
    keys = [
        key
        for fact in _filter_loaded_specs(star, FACTS)
        for key in get_orphan_foreign_keys(fact)
    ]
    if violation_counts is None:
        violation_counts = count_foreign_key_violations(star, keys).collect()
    violated_columns = {
        (row.table_name, row.column_name)
        for row in violation_counts
        if row.unknown_keys
    }
    keys = [key for key in keys if (key.table, key.column) in violated_columns]
    orphan_dfs = (
        find_orphan_rows(star[key.table], star, key)
        .selectExpr(
            f"'{key.table}' AS table_name", *ROW_ID_EXPRS[key.table], *VIOLATION_COLUMNS
        )
        .withColumn("note", lit(ORPHAN_MESSAGE_TEMPLATE.format(key.column, key.parent)))
        for key in keys
    )
    star.warehouse.save(
        "orphan_report",
        union_all([literal_table(star.spark, [], ORPHAN_REPORT_SCHEMA), *orphan_dfs]),
    )
    for table in {key.table for key in keys}:
        _delete_orphan_rows(star, STAR_TABLES[table])
    return bool(keys)


def orphan_report(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the fact rows that would reference a missing product or customer if loaded without key checks.

    Each foreign key is checked once, in its source extract. Only the few orphaned lines and headers go through
    the fact joins and deduplication.
    """
    star = Star(spark, source_dir, settings)
    sources, calendar = star.sources, star.calendar
    product_fk, customer_fk = get_orphan_foreign_keys(FACT_SALES)
    lines_df = sources.raw("sale_details")
    headers_df = star.headers()
    orphan_lines_df = find_orphan_rows(lines_df, star, product_fk)
    orphan_headers_df = find_orphan_rows(headers_df, star, customer_fk)
    sales_df = union_all(
        [
            orphan_lines_df.join(headers_df, "sale_id"),
            lines_df.join(orphan_headers_df, "sale_id"),
        ]
    )
    with_orders_df = sales_df.join(
        shipped_orders(sources, calendar).select("sale_id", "shipment_order_id"),
        "sale_id",
        "left",
    )
    fact_conditions = {
        FACT_SALES.name: calendar.covers("sold_at"),
        FACT_SHIPMENTS.name: isnotnull("shipment_order_id"),
    }
    table_name_col = explode(
        array(*(when(condition, table) for table, condition in fact_conditions.items()))
    )
    sales_orphans_df = (
        with_orders_df.withColumn("table_name", table_name_col)
        .where("table_name IS NOT NULL")
        .selectExpr(
            "table_name",
            "sale_line_id AS source_id",
            f"if(table_name = '{FACT_SHIPMENTS.name}', shipment_order_id, NULL) AS shipment_order_id",
            *VIOLATION_COLUMNS,
        )
    )
    readings_df = find_orphan_rows(
        build_dated_readings(sources.raw("stock_readings"), calendar), star, product_fk
    )
    inventory_orphans_df = readings_df.selectExpr(
        f"'{FACT_INVENTORY.name}' AS table_name",
        *ROW_ID_EXPRS[FACT_INVENTORY.name],
        *VIOLATION_COLUMNS,
    )
    return union_all([sales_orphans_df, inventory_orphans_df]).distinct()


def purge_orphans(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Delete rows that reference a missing product or customer from the stored and unchecked fact tables.

    Null keys are not treated as orphans. The unchecked fact tables are those loaded without dimension key
    checks. They are loaded first if missing, and their remaining rows are returned.
    """
    star = Star(spark, source_dir, settings)
    if _filter_loaded_specs(star, FACTS):
        remove_orphans(star)
    unchecked_dfs = build_unchecked_facts(star)

    def purge_table(table: str, spec: TableSpec) -> DataFrame:
        if not star.warehouse.has(spec.name):
            star.store(spec, unchecked_dfs[table])
        _delete_orphan_rows(star, spec)
        return star.warehouse.read(spec).selectExpr(
            *ROW_ID_EXPRS[table], *(key.column for key in get_orphan_foreign_keys(spec))
        )

    remaining_dfs = run_in_parallel(
        spark, [partial(purge_table, *item) for item in UNCHECKED_FACTS.items()]
    )
    return union_with_table_name(dict(zip(UNCHECKED_FACTS, remaining_dfs))).select(
        "table_name", "source_id", "shipment_order_id", *ORPHAN_COLUMNS
    )


def check_foreign_keys(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the violations of each foreign key in the extracts. Null keys count as violations."""
    keys = [key for extract in EXTRACTS.values() for key in extract.foreign_keys()]
    counts_df = count_foreign_key_violations(
        Star(spark, source_dir, settings).sources, keys
    )
    return counts_df.selectExpr("*", "null_keys + unknown_keys AS affected").withColumn(
        "outcome", outcome_of("affected")
    )


def check_star_keys(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Validate all fifteen foreign keys of the stored fact tables. As in SQL, null keys are allowed."""
    star = Star(spark, source_dir, settings)
    star.load_missing(STAR_TABLES.values())
    counts_df = count_foreign_key_violations(
        star, [key for fact in FACTS for key in fact.foreign_keys()]
    )
    return counts_df.withColumn("outcome", outcome_of("unknown_keys"))


def enforce_dimension_constraints(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Validate the five entity extracts against their dimensions' not-null and length constraints.

    Each extract is saved as ``screened_<table>``, split into accepted and quarantined rows. Returns one row per
    violation.
    """
    star = Star(spark, source_dir, settings)

    def validate_entity(entity: str) -> DataFrame:
        dimension = STAR_TABLES[f"dim_{entity}"]
        table = PRIMARY_SOURCES[dimension.name]
        flagged_df = enforce_constraints(
            star.sources[table], dimension, star, check_key=False
        )
        rejected_df = star.warehouse.save_screened(
            f"screened_{table}", flagged_df, size("violations") > 0
        )
        return rejected_df.selectExpr(
            f"'{table}' AS table_name",
            f"{entity}_id AS member_id",
            "inline(violations)",
        )

    return union_all(
        run_in_parallel(
            spark, [partial(validate_entity, entity) for entity in rules.KEY_PREFIXES]
        )
    )


def enforce_fact_constraints(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Validate the incoming stock readings, including duplicates, against the inventory fact's constraints.

    The readings are saved as ``screened_stock_readings``, split into accepted and quarantined rows. Returns the
    quarantined rows with one flag per constraint.
    """
    star = Star(spark, source_dir, settings)
    # Dates outside the calendar get key 0, which matches no date. Null timestamps get a null key, which is allowed.
    date_key = when(
        isnotnull("updated_at"), coalesce_zero(star.calendar.date_key("updated_at"))
    )
    incoming_df = star.sources.raw("stock_readings").withColumn("date_key", date_key)
    violation_flags = {
        "repeated_key": violates("inventory_id", constraints.REPEATED_KEY),
        "null_quantity": violates("quantity", constraints.NOT_NULL),
        "unknown_product": violates("product_id", constraints.UNKNOWN_PARENT),
        "unknown_date": violates("date_key", constraints.UNKNOWN_PARENT),
    }
    flagged_df = enforce_constraints(incoming_df, FACT_INVENTORY, star)
    rejected_df = star.warehouse.save_screened(
        "screened_stock_readings", flagged_df, size("violations") > 0
    )
    return rejected_df.withColumns(violation_flags).select(
        "inventory_id", "product_id", "quantity", *violation_flags
    )


def quarantine_sale_lines(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Quarantine the sale lines that the sales fact would drop, recording every rejection reason.

    The lines are saved as ``screened_sale_lines``, split into accepted and quarantined rows. Returns the latter.
    """
    star = Star(spark, source_dir, settings)
    product_fk, customer_fk, employee_fk = FACT_SALES.foreign_keys(
        "product_id", "customer_id", "employee_id"
    )

    def is_null_or_orphan(key: ForeignKey) -> Column:
        return isnull(key.column) | col(orphan_flag_name(key))

    headers_df = flag_orphan_keys(
        star.headers(), star, [customer_fk, employee_fk]
    ).select(
        "sale_id",
        coalesce(~star.calendar.covers("sold_at"), lit(True)).alias("bad_date"),
        is_null_or_orphan(customer_fk).alias("unknown_customer"),
        is_null_or_orphan(employee_fk).alias("unknown_employee"),
    )
    rejection_rules = {
        "no_header": isnull("bad_date"),
        "bad_date": col("bad_date"),
        "unknown_product": is_null_or_orphan(product_fk),
        "unknown_customer": col("unknown_customer"),
        "unknown_employee": col("unknown_employee"),
        "null_quantity": isnull("quantity"),
        "null_price": isnull("unit_price"),
    }
    reasons = non_null_array(
        when(condition, reason) for reason, condition in rejection_rules.items()
    ).alias("reasons")
    lines_df = star.sources["sale_details"]
    flagged_df = (
        flag_orphan_keys(lines_df, star, [product_fk])
        .join(headers_df, "sale_id", "left")
        .select(*lines_df.columns, reasons)
    )
    rejected_df = star.warehouse.save_screened(
        "screened_sale_lines", flagged_df, size("reasons") > 0
    )
    return rejected_df.select("sale_line_id", "sale_id", "product_id", "reasons")


def _filter_loaded_specs(star: Star, specs: Iterable[TableSpec]) -> list[TableSpec]:
    return [spec for spec in specs if star.warehouse.is_loaded(spec.name)]


def _delete_orphan_rows(star: Star, fact: TableSpec) -> int:
    keys = get_orphan_foreign_keys(fact)
    fact_df = star.warehouse.read(fact)
    orphan_key_dfs = [materialize(find_orphan_keys(fact_df, star, key)) for key in keys]
    return star.warehouse.delete(
        fact, partial(flag_orphans, parents=star, keys=keys), only=orphan_key_dfs
    )
