"""Exact deduplication that no group of copies can overload.

Copies are combined in three steps, all grouped aggregations on (digest, full
text), so two texts are never taken for equal because their digests are:

1. each input partition combines its own copies before anything is shuffled,
2. the partial groups meet under (salt, digest, text), the salt spreading one
   large group over many tasks,
3. the few winners per salt are combined under (digest, text).

Of equal texts the row with the largest id stays.  A null text counts as empty.
Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadfeed.session import written

SALTS = 32


def _body(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _combined(rows: DataFrame, winner: Column) -> DataFrame:
    """One row per distinct text of ``rows`` (salt, digest, text and what ``winner`` reads)."""
    salted = rows.groupBy("salt", "digest", "text").agg(F.max(winner).alias("winner"), F.count(F.lit(1)).alias("n"))
    return salted.groupBy("digest", "text").agg(F.max("winner").alias("winner"), F.sum("n").alias("n"))


def unique_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns as they came.

    Rows that tie on the id are told apart by their other columns, so exactly
    one row of each group stays even when rows repeat.  Columns other than the
    text must be orderable.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (id_col, text_col)]
    row = F.struct(
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").isNotNull().alias("has_text"),
        *[c.alias(f"c{i}") for i, c in enumerate(others)],
    )
    text = _body(F.col(f"`{text_col}`"))
    rows = docs.select(
        row.alias("row"), text.alias("text"), _digest(text).alias("digest"),
        F.pmod(F.xxhash64(row), F.lit(salts)).alias("salt"),
    )
    names = [c for c in docs.columns if c not in (id_col, text_col)]
    back = {id_col: F.col("winner.id"), text_col: F.when(F.col("winner.has_text"), F.col("text"))}
    back |= {c: F.col(f"winner.c{i}") for i, c in enumerate(names)}
    return _combined(rows, F.col("row")).select(*[back[c].alias(c) for c in docs.columns])


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS,
                digest=_digest) -> DataFrame:
    """One row per row of ``docs``: ``id, keep_id, group_size, kept, digest``.

    ``keep_id`` is the id of the row that stays.  Of rows that repeat both id
    and text, one is marked as kept.  The groups are joined back by digest
    alone; only when several texts share a digest do their rows carry the text
    into the join as well.
    """
    text = _body(F.col(f"`{text_col}`"))
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), text.alias("text"), digest(text).alias("digest"))
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(salts)))
    groups = _combined(salted, F.col("id")).select(
        "digest", "text", F.col("winner").alias("keep_id"), F.col("n").alias("group_size")
    )
    # Texts themselves are only kept for digests that stand for more than one of them.
    by_digest = written(
        groups.groupBy("digest").agg(
            F.count(F.lit(1)).alias("texts"), F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size")
        ),
        "copy_groups",
    )
    # Rows that repeat id and digest are alike in every output column but one, so they are counted, not listed.
    single = by_digest.where("texts = 1").drop("texts")
    out = _marked(rows.groupBy("id", "digest").agg(F.count(F.lit(1)).alias("rows")).join(single, "digest"))
    shared = by_digest.where("texts > 1").select("digest")
    if not shared.isEmpty():
        clashing = groups.join(shared, "digest", "left_semi")
        listed = rows.join(shared, "digest", "left_semi").groupBy("id", "digest", "text").agg(F.count(F.lit(1)).alias("rows"))
        out = out.unionByName(_marked(listed.join(clashing, ["digest", "text"])))
    return out


def _marked(counted: DataFrame) -> DataFrame:
    """Each counted row as often as it occurred; the first with the winning id is kept."""
    copy = F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))).alias("copy")
    return counted.select("id", "keep_id", "group_size", "digest", copy).select(
        "id", "keep_id", "group_size",
        (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"), "digest",
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the equal document that stays, and the size of its group."""
    return copy_groups(spark.read.parquet(f"{folder}/documents.parquet")).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )
