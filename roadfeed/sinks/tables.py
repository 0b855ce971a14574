"""Reject tables and strict mode, and where paths are stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadfeed.functions.time import utc_day
from roadfeed.operators.envelopes import redacted_error
from roadfeed.session import written


def strict(parsed: DataFrame) -> DataFrame:
    """Fail the job on the first rejected envelope (used as the job's input)."""
    msg = F.concat(
        F.lit("rejected envelope "), F.col("envelope_id").cast("string"), F.lit(": "), F.col("reason")
    )
    return parsed.where(F.assert_true(F.col("accepted"), msg).isNull())


def checked(parsed: DataFrame, feed: str, target: str) -> DataFrame:
    """What a reject table and a reject report need of parsed envelopes, written by one pass over the bodies."""
    error = redacted_error(feed, F.col("error")).alias("error")
    return written(parsed.select("envelope_id", target, "fetched_at", "status", error, "accepted", "reason"), f"{feed}_checked")


def quarantine(parsed: DataFrame, feed: str, target: str, path: str) -> DataFrame:
    """Write rejected envelopes with their reason (API keys removed from error
    text), partitioned by fetch day; rewriting a day replaces only that day."""
    rejected = (
        parsed.select(
            "envelope_id",
            F.col(target).alias("target"),
            "fetched_at",
            "status",
            "reason",
            redacted_error(feed, F.col("error")).alias("error"),
            utc_day(F.col("fetched_at")).alias("day"),
        )
        .dropDuplicates(["envelope_id"])
        .where(F.col("reason").isNotNull())
    )
    (
        rejected.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )
    return rejected.sparkSession.read.parquet(path)


def _stored(spark, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def path_exists(spark, path: str) -> bool:
    """True when ``path`` exists in the storage that Spark reads it from."""
    storage, target = _stored(spark, path)
    return storage.exists(target)


def is_file(spark, path: str) -> bool:
    """True when ``path`` is a single file in the storage that Spark reads it from."""
    storage, target = _stored(spark, path)
    return storage.exists(target) and storage.getFileStatus(target).isFile()


def qualified(spark, path: str) -> str:
    """``path`` with the scheme of the storage that Spark reads it from, for readers that don't know Spark's default."""
    storage, target = _stored(spark, path)
    return storage.makeQualified(target).toString()
