"""Jobs that build and maintain the warehouse."""

from starwright.jobs.calendar import extend_calendar
from starwright.jobs.integrity import (
    check_foreign_keys,
    check_star_keys,
    enforce_dimension_constraints,
    enforce_fact_constraints,
    orphan_report,
    purge_orphans,
    quarantine_sale_lines,
)
from starwright.jobs.late_data import (
    backfill_late_sales,
    maintain_sales_summary,
    retry_late_products,
)
from starwright.jobs.loading import (
    cluster_facts,
    create_star_schema,
    export_sales_flat,
    load_dim_customer,
    load_dim_location,
    load_dim_product,
    load_dim_supplier,
    load_dimensions,
    load_fact_inventory,
    load_fact_sales,
    load_fact_shipments,
    load_facts,
    stage_source_tables,
    write_clustered_sales,
)
from starwright.jobs.lookups import lookup_member_facts
from starwright.jobs.nightly import run_nightly_loads
from starwright.jobs.publishing import publish_named_tables
from starwright.jobs.staged_copies import sync_staged_copies

__all__ = [
    "backfill_late_sales",
    "check_foreign_keys",
    "check_star_keys",
    "cluster_facts",
    "create_star_schema",
    "enforce_dimension_constraints",
    "enforce_fact_constraints",
    "export_sales_flat",
    "extend_calendar",
    "load_dim_customer",
    "load_dim_location",
    "load_dim_product",
    "load_dim_supplier",
    "load_dimensions",
    "load_fact_inventory",
    "load_fact_sales",
    "load_fact_shipments",
    "load_facts",
    "lookup_member_facts",
    "maintain_sales_summary",
    "orphan_report",
    "publish_named_tables",
    "purge_orphans",
    "quarantine_sale_lines",
    "retry_late_products",
    "run_nightly_loads",
    "stage_source_tables",
    "sync_staged_copies",
    "write_clustered_sales",
]
