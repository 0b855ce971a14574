"""Incident code tables: category (``ic``) and magnitude (``ty``) labels.

Decoding is a literal-map lookup, constant-folded by Catalyst and evaluated
inside whole-stage codegen.  A code matches only when it is a JSON number
numerically equal to a table key, so ``6.0`` is Jam while ``"6"``, ``true``,
fractions and out-of-range numbers get the invalid label.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadfeed.functions import json as J

# Incident category labels by code, 0-12, as published by the incident feed.
CATEGORY_LABELS = {
    0: "Unknown",
    1: "Accident",
    2: "Fog",
    3: "Dangerous Conditions",
    4: "Rain",
    5: "Ice",
    6: "Jam",
    7: "Lane Closed",
    8: "Road Closed",
    9: "Road Works",
    10: "Wind",
    11: "Flooding",
    12: "Detour",
}
INVALID_CATEGORY = "Invalid Category"

# Incident magnitude (severity) labels by code, 0-4.
MAGNITUDE_LABELS = {
    0: "Unknown",
    1: "Minor",
    2: "Moderate",
    3: "Major",
    4: "Undefined",
}
INVALID_MAGNITUDE = "Invalid Magnitude"


def _lookup(code: Column, table: dict[int, str], default: str) -> Column:
    mapping = F.create_map(*[F.lit(x) for x in chain.from_iterable(table.items())])
    d = J.number(code)
    key = F.when((d == F.floor(d)) & (d >= 0) & (d <= max(table)), d.cast("int"))
    return F.coalesce(F.try_element_at(mapping, key), F.lit(default))


def category(code: Column) -> Column:
    """Label of an ``ic`` variant leaf."""
    return _lookup(code, CATEGORY_LABELS, INVALID_CATEGORY)


def magnitude(code: Column) -> Column:
    """Label of a ``ty`` variant leaf."""
    return _lookup(code, MAGNITUDE_LABELS, INVALID_MAGNITUDE)
