"""Read extracts with schema drift or malformed records without silently losing or altering values."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.streaming import DataStreamReader

TEXT_FORMATS = ("csv", "json")

RAW_RECORD = "raw_record"
SOURCE_FILE = "source_file"

# The decimal precision that Spark uses for each integer type.
_MAX_DIGITS_BY_TYPE = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 20}


def is_widening_cast(from_type: DataType, to_type: DataType) -> bool:
    """Return whether an integer or decimal ``from_type`` can be cast losslessly to ``to_type``."""
    if to_type in _MAX_DIGITS_BY_TYPE:
        return (
            from_type in _MAX_DIGITS_BY_TYPE
            and _MAX_DIGITS_BY_TYPE[from_type] <= _MAX_DIGITS_BY_TYPE[to_type]
        )
    from_type = (
        DecimalType(_MAX_DIGITS_BY_TYPE[from_type], 0)
        if from_type in _MAX_DIGITS_BY_TYPE
        else from_type
    )
    if not isinstance(from_type, DecimalType) or not isinstance(to_type, DecimalType):
        return False
    return (
        from_type.scale <= to_type.scale
        and from_type.precision - from_type.scale <= to_type.precision - to_type.scale
    )


def read_records(
    reader: DataFrameReader | DataStreamReader,
    location: str,
    file_format: str,
    schema: StructType,
) -> DataFrame:
    """Read one row per record with its ``source_file``. Malformed records have ``raw_record`` set and null values.

    Spark parses only the columns a query uses, so malformed records are detected reliably only if all columns
    are materialized together.
    """
    if file_format in TEXT_FORMATS:
        read_schema = StructType([*schema, StructField(RAW_RECORD, StringType())])
        records_df = reader.load(
            location,
            file_format,
            read_schema,
            mode="PERMISSIVE",
            columnNameOfCorruptRecord=RAW_RECORD,
        )
    else:
        records_df = reader.load(location, file_format, schema).withColumn(
            RAW_RECORD, lit(None).cast("string")
        )
    value_cols = (
        when(isnull(RAW_RECORD), col(column)).alias(column) for column in schema.names
    )
    return records_df.select(
        *value_cols, RAW_RECORD, col("_metadata.file_path").alias(SOURCE_FILE)
    )
