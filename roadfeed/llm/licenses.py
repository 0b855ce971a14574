"""Finding licence names and notices in text by diagonal voting.

Each known wording (a *template*) is a short list of words.  All rolling word
pairs of all documents are joined to the pairs of the templates.  A matching pair
votes for the diagonal ``document position - template position``: a verbatim
occurrence puts all its votes on one diagonal, an edited one spreads them over
neighbouring diagonals, which are merged.  A span is then verified: enough different
places of the template must be in it, each counted once however often its words are
repeated, and names must match completely.  Merging only close neighbours bounds a
span's length by its template's.

The join also compares the words themselves, so equal hashes alone never count.
The templates are a fixed small table and are broadcast; only matches are
shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class Template(NamedTuple):
    label: str
    words: str
    name: bool  # a licence's name, which must match word for word


# Names of licences, and the opening words of their published notices.
TEMPLATES = (
    Template("mit", "mit license", True),
    Template("apache", "apache license", True),
    Template("gpl", "general public license", True),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", False),
    Template("apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", False),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", False),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", False),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license", False),
    Template("cc", "this work is licensed under a creative commons attribution", False),
)
SLACK = 3  # words that an edited notice may have more or fewer before one of its parts
COVERAGE = 0.6  # share of a notice's word pairs that must be there


def _words(text: Column) -> Column:
    # U+212A is the one character outside ASCII that lower() turns into an ASCII letter.
    lowered = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("\u212a"), F.lit("\u212b")))
    return F.filter(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")


def _template_pairs(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    rows = []
    for i, t in enumerate(templates):
        parts = t.words.split()
        rows += [(i, t.label, t.name, len(parts), at, f"{a} {b}") for at, (a, b) in enumerate(zip(parts, parts[1:]))]
    table = spark.createDataFrame(rows, "template int, label string, name boolean, size int, at int, words string")
    return table.withColumn("hash", F.xxhash64("words"))


def license_spans(docs: DataFrame, text_col: str = "text", templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Each row of ``docs`` as ``row`` (without its text), with ``n_words`` and ``spans``.

    ``spans`` lists ``(label, name, start, words, coverage)``: the first word,
    how many words the span has, and the share of the template found in it.
    Null and empty texts have no words and no spans; repeated rows have results of
    their own, and texts may be of any length.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    texts = docs.select(
        F.monotonically_increasing_id().alias("key"), F.struct(F.lit(0).alias("_"), *kept).alias("row"), _words(F.col(f"`{text_col}`")).alias("words")
    )
    pairs = F.transform("words", lambda w, i: F.concat_ws(" ", w, F.get("words", i + 1)))
    # A null pair in front keeps every document in the result.
    listed = texts.select("key", "row", F.size("words").cast("long").alias("n_words"), F.posexplode(F.concat(F.array(F.lit(None).cast("string")), pairs)).alias("place", "pair"))
    known = F.broadcast(_template_pairs(docs.sparkSession, templates))
    hits = (
        listed.withColumn("pair_hash", F.xxhash64("pair"))
        .join(known, (F.col("pair_hash") == F.col("hash")) & (F.col("pair") == F.col("words")), "left")
        .where(F.col("pair").isNull() | F.col("template").isNotNull())
        .withColumn("diagonal", F.col("place") - 1 - F.col("at"))
    )
    template = ["template", "label", "name", "size"]
    votes = hits.groupBy("key", *template, "diagonal").agg(
        F.first("row").alias("row"), F.first("n_words").alias("n_words"), F.collect_set("at").alias("found"),
        F.min("place").alias("first"), F.max("place").alias("last"),
    )
    # Names stand so far apart on this scale that no two of them are merged.
    spot = F.col("diagonal") * F.when(F.col("name"), 2 * SLACK + 1).otherwise(1)
    along = Window.partitionBy("key", "template").orderBy("spot")
    near, nearest = along.rangeBetween(-SLACK, SLACK), along.rangeBetween(-2 * SLACK, 2 * SLACK)
    merged = (
        votes.withColumn("spot", spot)
        .withColumns({"found": F.array_distinct(F.flatten(F.collect_list("found").over(near))),
                      "first": F.min("first").over(near), "last": F.max("last").over(near)})
        .withColumn("coverage", F.size("found") / (F.col("size") - 1))
        # Each diagonal of a span gathers its neighbours; the one that finds most stands for it.
        .withColumn("best", F.max(F.struct("coverage", -F.col("spot"))).over(nearest))
        .where(F.col("template").isNull() | (F.col("best") == F.struct("coverage", -F.col("spot"))))
    )
    enough = F.col("template").isNotNull() & (F.col("coverage") >= F.when(F.col("name"), 1.0).otherwise(COVERAGE))
    span = F.struct("label", "name", (F.col("first") - 1).cast("long").alias("start"), (F.col("last") - F.col("first") + 2).cast("long").alias("words"), "coverage")
    return merged.groupBy("key").agg(
        F.first("row").alias("row"), F.first("n_words").alias("n_words"), F.sort_array(F.collect_list(F.when(enough, span))).alias("spans")
    ).drop("key")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and notices in every document.

    ``n_base`` counts the places where a licence is named, ``first_word`` and
    ``last_word`` are the smallest and largest of them; ``labels`` also has what
    notices add, and ``score`` is the best coverage of any template.
    """
    found = license_spans(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    names = F.filter("spans", lambda s: s["name"])
    starts = F.transform(names, lambda s: s["start"])
    joined = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return found.select(
        F.col("row.doc_id").alias("doc_id"), "n_words", F.size(names).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined(names).alias("base_labels"), joined(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["coverage"])), F.lit(0.0)).alias("score"),
    )
