"""Declared schemas of the raw tables and a reader that applies them.

The stored schema is compared with the declared one, so a job fails at once on
a renamed column or a changed type instead of reading nulls. Columns that are
not declared are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Column names of the raw migration extract, in file order, with their source spelling.
EXTRACT_COLUMNS = [
    "Col1", "Col2", "col3", "col4", "col5", "col6", "col7", "col8",
    "col9", "col10", "col11", "col12", "col13", "col14", "col15", "col16",
]

SCHEMAS: dict[str, StructType] = {
    # Call graph: subscribers are vertices, call records are edges.
    "subscribers": _schema(("id", LongType()), ("name", StringType()), ("call_count", LongType())),
    "calls": _schema(
        ("call_id", LongType()),
        ("src", LongType()),
        ("dst", LongType()),
        ("relationship", LongType()),
        ("started_at", TimestampType()),
        ("received_at", TimestampType()),
    ),
    # Social graph: members are vertices, links are edges.
    "members": _schema(
        ("id", StringType()), ("name", StringType()), ("age", LongType()), ("joined_at", TimestampType())
    ),
    "links": _schema(
        ("src", StringType()),
        ("dst", StringType()),
        ("relationship", StringType()),
        ("created_at", TimestampType()),
    ),
    # Raw migration extract: every column is text as delivered.
    "extract_rows": _schema(*[(name, StringType()) for name in EXTRACT_COLUMNS]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the declared columns of raw table ``name``; fail if one is missing or of another type."""
    stored = spark.read.parquet(table_path(data_dir, name))
    types = {field.name: field.dataType for field in stored.schema}
    changed = [
        f"{field.name} ({types[field.name].simpleString() if field.name in types else 'missing'}, not {field.dataType.simpleString()})"
        for field in SCHEMAS[name]
        if types.get(field.name) != field.dataType
    ]
    if changed:
        raise ValueError(f"table {name!r} has another layout than declared: {', '.join(changed)}")
    return stored.select(SCHEMAS[name].names)
