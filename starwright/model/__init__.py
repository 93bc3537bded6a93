"""Declarative definitions of the source tables, star schema and business rules. Nothing here runs Spark."""
