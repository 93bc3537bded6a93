"""Declarative table specifications: columns, keys, constraints and storage layout."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
MONEY = DecimalType(18, 2)
MONEY_SUM = DecimalType(38, 2)
TEXT = StringType()
TEXT_ARRAY = ArrayType(TEXT)
TIMESTAMP = TimestampNTZType()

# Sentinel column default that resolves to the timestamp of the load writing the row.
LOAD_TIME = "<load time>"


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints."""

    name: str
    type: DataType
    description: str | None = None
    required: bool = False
    max_length: int | None = None
    default: str | int | bool | None = None
    references: TableSpec | None = None


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from ``table.column`` to the unique column ``parent.parent_column``."""

    table: str
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema, keys and storage layout.

    Attributes:
        key: Primary key columns.
        grain: Documented grain of the table, i.e. what one row represents.
        has_copies: Whether duplicate rows may arrive. If so, rows with the same key are identical.
        partition_by: Partition columns, from coarsest to finest. The last one determines the others.
        buckets: For tables without partition columns, the number of bucket directories, assigned by
            hashing the first key column. An update rewrites only the affected buckets.
        cluster_by: Columns used in lookups. Clustering sorts the rows of each file by these columns.
        lookup_by: One or two ``cluster_by`` columns also queried alone. Clustering keeps their per-file cardinality low.
    """

    name: str
    description: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    grain: str | None = None
    has_copies: bool = False
    partition_by: tuple[str, ...] = ()
    buckets: int = 0
    cluster_by: tuple[str, ...] = ()
    lookup_by: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        undeclared = {
            *self.key,
            *self.partition_by,
            *self.cluster_by,
            *self.lookup_by,
        } - set(self.columns)
        if undeclared:
            raise ValueError(
                f"{self.name} has no column {', '.join(sorted(undeclared))}"
            )
        if self.partition_by and self.buckets:
            raise ValueError(
                f"{self.name} can have partition columns or buckets, not both"
            )
        if any(
            field.type not in (DATE, INT) for field in self.pick(*self.partition_by)
        ):
            raise ValueError(
                f"{self.name} can be partitioned only by dates and integers"
            )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @cached_property
    def schema(self) -> StructType:
        """The Spark schema. Constraints are stored as column metadata because data files can't enforce them."""
        return StructType(
            [StructField(f.name, f.type, metadata=self._rules(f)) for f in self.fields]
        )

    def pick(self, *columns: str) -> tuple[Field, ...]:
        """Return the named fields, for reuse in another table spec."""
        return tuple(self.fields[self.columns.index(column)] for column in columns)

    def foreign_keys(self, *columns: str) -> list[ForeignKey]:
        """Return the foreign keys on the given columns, or all foreign keys if none are given."""
        keys_by_column = {
            field.name: ForeignKey(
                self.name, field.name, field.references.name, field.references.key[0]
            )
            for field in self.fields
            if field.references
        }
        return [keys_by_column[column] for column in columns or keys_by_column]

    def variant(
        self, name: str, *extra_fields: Field, **overrides: object
    ) -> TableSpec:
        """Return a copy of this spec with a new name, ``extra_fields`` appended and ``overrides`` applied."""
        return replace(self, name=name, fields=self.fields + extra_fields, **overrides)

    def _rules(self, field: Field) -> dict[str, object]:
        """Build a field's metadata. Every key is set, even if empty, so none is inherited from a source column."""
        layouts = dict.fromkeys(self.cluster_by, "cluster") | dict.fromkeys(
            self.partition_by, "partition"
        )
        parent = field.references
        return {
            "table": self.name,
            "table_comment": self.description,
            "comment": field.description,
            "primary_key": field.name in self.key,
            "required": field.required,
            "max_length": field.max_length,
            "default_value": field.default,
            "parent_table": parent and parent.name,
            "parent_column": parent and parent.key[0],
            "layout": layouts.get(field.name),
        }
