"""What the feeds' bodies consist of: the paths of all values and their JSON types."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadfeed.functions import json as J
from roadfeed.operators.envelopes import body_state

TYPES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}


def paths(body: str) -> Counter:
    """How often each (path, type) occurs: ``$`` for the body, ``.key`` and ``[]`` for each step down."""
    found, todo = Counter(), [("$", json.loads(body))]
    while todo:
        path, value = todo.pop()
        found[path, TYPES[type(value)]] += 1
        if isinstance(value, dict):
            todo += [(f"{path}.{key}", x) for key, x in value.items()]
        elif isinstance(value, list):
            todo += [(f"{path}[]", x) for x in value]
    return found


def value_types(env: DataFrame, feed: str) -> DataFrame:
    """``feed, path, type, n_values, n_envelopes, first_seen, last_seen`` over successful responses.

    Only counts leave the tasks.  An envelope that was landed twice counts once.
    """
    J.accept_repeated_keys(env.sparkSession)
    read = env.where("status = 200").withColumn("v", J.parse(F.col("body")))
    objects = read.where(body_state(F.col("body"), F.col("v")) == "object").select("envelope_id", "fetched_at", "body")

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (i, at, path, kind, n) for i, at, body in zip(batch["envelope_id"], batch["fetched_at"], batch["body"])
                for (path, kind), n in paths(body).items()
            ]
            yield pd.DataFrame(rows, columns=["envelope_id", "fetched_at", "path", "type", "n"])

    each = objects.mapInPandas(walk, "envelope_id bigint, fetched_at timestamp, path string, type string, n bigint")
    once = each.groupBy("envelope_id", "path", "type").agg(F.max("n").alias("n"), F.max("fetched_at").alias("fetched_at"))
    return once.groupBy("path", "type").agg(
        F.sum("n").alias("n_values"), F.count(F.lit(1)).alias("n_envelopes"),
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
    ).select(F.lit(feed).alias("feed"), "path", "type", "n_values", "n_envelopes", "first_seen", "last_seen")
