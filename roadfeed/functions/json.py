"""JSON access on Spark VARIANT values.

Bodies are parsed once with ``try_parse_json`` into a VARIANT column and
every later lookup is a ``try_variant_get`` on that binary value, so a body
is never re-parsed per field.  VARIANT keeps the distinctions the feeds need:
an absent key is SQL NULL while a key holding JSON ``null`` is a (non-NULL)
variant null, and the JSON type of a leaf stays visible.

Typed ``variant_get`` casts coerce (``"6"`` becomes 6, ``2.5`` becomes 2), so
the typed readers below first check the JSON type of the leaf.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# schema_of_variant() names of JSON numbers; JSON has no other numeric kinds.
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let the session read objects that repeat a key, taking its last value as JSON readers
    do; by default Spark refuses the whole text.  Spark looks at the setting when a query runs."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse(body: Column) -> Column:
    """Body text to VARIANT; NULL when the text is not JSON."""
    return F.try_parse_json(body)


def node(v: Column, path: str = "$") -> Column:
    """The value at ``path`` as VARIANT: SQL NULL when absent, variant null for JSON null."""
    return F.try_variant_get(v, path, "variant")


def has(v: Column, path: str) -> Column:
    """True when the key at ``path`` exists, even when it holds JSON null."""
    return node(v, path).isNotNull()


def json_type(x: Column) -> Column:
    """JSON type name of a scalar leaf (BIGINT, DECIMAL(2,1), STRING, BOOLEAN, VOID, ...)."""
    return F.schema_of_variant(x)


def is_json_null(x: Column) -> Column:
    return F.coalesce(F.is_variant_null(x), F.lit(False))


def is_object(x: Column) -> Column:
    """True when the value is a JSON object (cast to an empty-ish struct succeeds)."""
    return F.try_variant_get(x, "$", "struct<__probe:int>").isNotNull()


def as_array(x: Column) -> Column:
    """ARRAY<VARIANT> when the value is a JSON array, else NULL (JSON null included)."""
    return F.try_variant_get(x, "$", "array<variant>")


def is_number(x: Column) -> Column:
    return F.coalesce(json_type(x).rlike(_NUMBER_TYPES), F.lit(False))


def is_text(x: Column) -> Column:
    return F.coalesce(json_type(x) == F.lit("STRING"), F.lit(False))


def number(x: Column) -> Column:
    """The value as DOUBLE when it is a JSON number; NULL for text, booleans, null or absence."""
    return F.when(is_number(x), F.try_variant_get(x, "$", "double"))


def integral(x: Column) -> Column:
    """The value as BIGINT when it is an integral JSON number (``2.0`` counts); else NULL."""
    d = number(x)
    return F.when(d == F.floor(d), F.try_variant_get(x, "$", "bigint"))


def text(x: Column) -> Column:
    """JSON strings as is, other JSON values as their JSON text, NULL for JSON null or absence.

    Numbers are written in canonical form (a parsed ``6.0`` is written ``6``).
    """
    return (
        F.when(x.isNull() | is_json_null(x), F.lit(None).cast("string"))
        .when(is_text(x), F.try_variant_get(x, "$", "string"))
        .otherwise(F.to_json(x))
    )


def string_only(x: Column) -> Column:
    """The value when it is a JSON string, else NULL."""
    return F.when(is_text(x), F.try_variant_get(x, "$", "string"))
