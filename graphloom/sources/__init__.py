"""Readers and writers: Parquet, delimited text and relational databases."""
from graphloom.sources.jdbc import read_connector_query, read_jdbc_query, write_jdbc_overwrite
from graphloom.sources.tables import SCHEMAS, read_table

__all__ = [
    "SCHEMAS",
    "read_connector_query",
    "read_jdbc_query",
    "read_table",
    "write_jdbc_overwrite",
]
