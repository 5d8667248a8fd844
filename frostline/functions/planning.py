"""Helpers that keep query plans small by evaluating expensive expressions once and compacting array literals."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, from_json, lit


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so the optimizer does not inline it into every downstream filter that uses it."""
    return explode(array(expr))


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a constant string array from JSON, since ``lit`` makes several JVM calls per element."""
    return from_json(lit(json.dumps(list(values))), "array<string>")
