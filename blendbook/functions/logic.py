"""Predicates and conditional expressions with no built-in Spark equivalent."""

import math
import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def all_not_null(*columns: str) -> Column:
    return all_of(col(column).isNotNull() for column in columns)


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return coalesce(condition, lit(False))


def map_lookup(key: Column, mapping: Mapping) -> Column:
    """Look up `key` in `mapping`, returning null if it is missing."""
    return coalesce(
        *(when(key == map_key, value) for map_key, value in mapping.items())
    )


def is_finite(column: str) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity. Nulls propagate."""
    return (col(column) > -math.inf) & (col(column) < math.inf)
