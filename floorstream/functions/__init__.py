"""Shared column expressions, built only from native Spark functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, struct

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning Column inputs unchanged."""
    return F.col(col) if isinstance(col, str) else col


def struct_of(**fields: ColumnOrName) -> Column:
    """Build a struct from named fields. Structs compare field by field, with nulls first."""
    return struct(*(as_column(value).alias(name) for name, value in fields.items()))


def is_true(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return condition.eqNullSafe(True)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator so it is evaluated only once.

    Predicate pushdown inlines a regular column's expression into every downstream filter on it,
    but can't inline a generator's output. The result must be used as a top-level column.
    """
    return explode(array(expr))
