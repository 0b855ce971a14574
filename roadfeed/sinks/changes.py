"""Keyed tables kept as plain Parquet files that only grow.

A change appends the new content of its keys; readers take the newest content of each
key.  Adding a change twice alters nothing, so a batch repeated after a stop needs no
care, and changes may arrive in any order where their own columns say which is newer.
Rows lie in one folder per part (a day, or a bucket of keys), so reading a few keys
opens few files.  To shorten a long history, write what the reader returns as a new table.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 64


def bucket(keys: list[str]) -> Column:
    """The part of a key in tables that have no natural one."""
    return F.pmod(F.xxhash64(*keys), F.lit(BUCKETS))


def _part(by: Column) -> Column:
    return F.concat(F.lit("p"), by.cast("string"))  # the letter keeps folder names text


def append(rows: DataFrame, path: str, by: Column) -> None:
    """Add ``rows`` to the parts that ``by`` names."""
    rows.withColumn("part", _part(by)).write.mode("append").partitionBy("part").parquet(path)


def read(spark: SparkSession, path: str, near: DataFrame | None = None, by: Column | None = None) -> DataFrame | None:
    """All changes, or those in the parts of the rows in ``near``; None before the first one."""
    try:
        table = spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
    if near is not None:  # a few days, or the buckets
        table = table.where(F.col("part").isin([r[0] for r in near.select(_part(by)).distinct().collect()]))
    return table.drop("part")


def newest(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The newest row of each key by the columns of ``order``."""
    rest = [c for c in rows.columns if c not in keys]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.struct(*order)).alias("row")).select(*keys, "row.*")


def replace_groups(rows: DataFrame, changed: DataFrame, keys: list[str], path: str, by: Column | None = None) -> None:
    """Make ``rows`` all that the keys in ``changed`` hold; a key without rows becomes empty."""
    rest = [c for c in rows.columns if c not in keys]
    held = rows.groupBy(*keys).agg(F.collect_list(F.struct(*rest)).alias("held"))
    replace_held(changed.select(*keys).distinct().join(held, keys, "left"), keys, path, by)


def replace_held(groups: DataFrame, keys: list[str], path: str, by: Column | None = None) -> None:
    """:func:`replace_groups` for groups whose rows already are an array, ``held``, beside their key."""
    append(groups.withColumn("changed_at", F.lit(time.time_ns())), path, bucket(keys) if by is None else by)


def groups(spark: SparkSession, path: str, keys: list[str]) -> DataFrame | None:
    """The rows that :func:`replace_groups` left; None before the first change."""
    table = read(spark, path)
    return None if table is None else newest(table, keys, ["changed_at"]).select(*keys, F.inline("held"))
