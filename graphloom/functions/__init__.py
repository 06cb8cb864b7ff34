"""Column-level building blocks shared by operators."""
from graphloom.functions.predicates import as_column

__all__ = ["as_column"]
