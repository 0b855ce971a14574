"""Checking an archive of written objects against the responses they come from.

Objects are listed and read by tasks, a region's or city's folder each, and compared
by a digest of their parsed records.  The archive is only read.
"""

from __future__ import annotations

import csv
import gzip
import hashlib
import io
import json
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadfeed.functions.text import INCIDENT_OBJECT_DIR, WEATHER_OBJECT_DIR
from roadfeed.sinks.objects import filesystem, stored_keys
from roadfeed.sinks.tables import qualified

RECORDS = "n bigint, digest string"
LONGEST_FIELD = 2**31 - 1  # characters; the csv module takes far fewer by default


def _feed() -> Column:
    """The feed whose objects are named like this; null for other files."""
    key = F.col("object_key")
    return F.when(key.startswith(WEATHER_OBJECT_DIR), "forecast").when(key.contains(INCIDENT_OBJECT_DIR), "incident")


def records(key: str, text: str) -> list:
    """The records of an object: CSV rows below the header, or JSON values."""
    if ".csv" in key:
        csv.field_size_limit(LONGEST_FIELD)
        header, *rows = csv.reader(io.StringIO(text, newline=""), strict=True)
        if any(len(r) != len(header) for r in rows):
            raise ValueError("a row has other columns than the header")
        return [dict(zip(header, r)) for r in rows]
    return [json.loads(line) for line in text.split("\n")]


def summary(key: str, text: str) -> tuple[int, str]:
    """How many records an object has, and a digest that equal records in equal order share."""
    found = records(key, text)
    return len(found), hashlib.sha256(json.dumps(found, sort_keys=True).encode()).hexdigest()


def _due(objects: DataFrame) -> DataFrame:
    @F.pandas_udf(RECORDS)
    def summarise(keys: pd.Series, texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([summary(k, t) for k, t in zip(keys, texts)], columns=["n", "digest"])

    return objects.select("object_key", summarise("object_key", "content").alias("due"))


def _stored(spark: SparkSession, store: str) -> DataFrame:
    root = qualified(spark, store)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, base = filesystem(root)
        for batch in batches:
            rows = []
            for key in batch["object_key"]:
                with fs.open_input_stream(f"{base.rstrip('/')}/{key}", compression=None) as stored:
                    data = stored.read()
                try:
                    n, digest = summary(key, gzip.decompress(data).decode())
                except (ValueError, csv.Error, EOFError, OSError, zlib.error):  # a damaged object, not a failed read
                    n, digest = None, None
                rows.append((key, n, digest))
            yield pd.DataFrame(rows, columns=["object_key", "n", "digest"]).astype({"n": "Int64"})

    whole = stored_keys(spark, store).where(_feed().isNotNull() & ~F.col("object_key").endswith(".tmp"))  # unfinished writes are no objects
    return whole.repartition("object_key").mapInPandas(read, f"object_key string, {RECORDS}").select(
        "object_key", F.struct("n", "digest").alias("stored")
    )


def audit(objects: DataFrame, store: str) -> DataFrame:
    """One row per object of the archive at ``store`` that isn't as ``objects`` (``object_key, content``) has it.

    ``problem`` is ``missing``, ``left_over``, ``unreadable`` or ``outdated``.
    """
    both = _due(objects).join(_stored(objects.sparkSession, store), "object_key", "full")
    problem = (
        F.when(F.col("stored").isNull(), "missing").when(F.col("due").isNull(), "left_over")
        .when(F.col("stored.digest").isNull(), "unreadable").when(F.col("stored.digest") != F.col("due.digest"), "outdated")
    )
    return both.select(
        _feed().alias("feed"), "object_key", problem.alias("problem"), F.col("due.n").alias("n_due"), F.col("stored.n").alias("n_stored")
    ).where(F.col("problem").isNotNull())
