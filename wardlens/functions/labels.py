"""Small static lookups, inlined into the query plan to avoid a join."""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant(value: Any, data_type: str) -> Column:
    """Build a single literal from a list or dict, avoiding a JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def first_match(cases: list[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN that returns the value of the first true condition, else ``default``."""
    if not cases:
        return F.lit(default)
    case_expr = F.when(*cases[0])
    for condition, value in cases[1:]:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def map_values(column: str, mapping: Mapping[Any, Any], default: Any = None) -> Column:
    """Look up a column's values in ``mapping``. Null and unmapped values return ``default``."""
    source = F.col(column)
    return first_match(
        [(source == key, value) for key, value in mapping.items()], default
    )


def bucketize(value: Column, upper_bounds: Mapping[float, str], default: str) -> Column:
    """Return the label of the first bound above ``value``, else ``default`` (also for null)."""
    return first_match(
        [(value < bound, label) for bound, label in upper_bounds.items()], default
    )
