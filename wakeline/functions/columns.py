"""Helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, col, explode, transform

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row however often ``body`` references it.

    Spark does not eliminate common subexpressions inside filters or conditional branches, which is
    costly when the expression parses a document.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def once(value: Column) -> Column:
    """Wrap an expensive expression in a single-row generator so it is evaluated only once.

    Predicate pushdown inlines a projection's expressions into every downstream filter. The optimizer
    cannot push those filters through a generator.
    """
    return explode(array(value))


def eval_once_drop_nulls(value: Column) -> Column:
    """Like :func:`once`, but drop rows where ``value`` is null."""
    return explode(array_compact(array(value)))
