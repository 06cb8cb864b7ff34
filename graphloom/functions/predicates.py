"""Predicates given either as SQL text or as a Column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(predicate: str | Column) -> Column:
    """Turn a SQL predicate string (``"age > 30"``) or a Column into a Column."""
    if isinstance(predicate, Column):
        return predicate
    if isinstance(predicate, str):
        return F.expr(predicate)
    raise TypeError(f"predicate must be SQL text or a Column, not {type(predicate).__name__}")
