"""Drawing documents that resemble a target collection, by importance weights.

A text's features are its words, or its words and word pairs, each hashed into one of a
fixed number of buckets.  A bucket that is more frequent in the target than in the
documents gains, others lose; a document's weight is the sum over its features.  Adding
Gumbel noise to the weights and keeping the highest draws without replacement, in
proportion to the importance of each document.

Most features are frequent ones.  A head vocabulary of the most frequent words, with the
checksum reached after each, and of the most frequent pairs, with their buckets, goes to
every task; all other features are hashed where they occur.  Both ways give the same
bucket, so the vocabulary decides the speed, never the result.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadfeed.llm.ranking import numbered
from roadfeed.llm.words import words
from roadfeed.session import written

BUCKETS = 10_000
HEAD = 20_000  # words, and as many pairs, that are sent to every task
_ROOM = 400_000  # features that a task counts at once while it looks for frequent ones


class _States(dict):
    """Checksums after each word; words outside the head are computed anew."""

    def __missing__(self, word: bytes) -> int:
        return zlib.crc32(word)


class _Pairs(dict):
    """Buckets of word pairs; a pair outside the head goes on from its first word's checksum."""

    def __init__(self, known: dict, states: _States, buckets: int):
        super().__init__(known)
        self.states, self.buckets = states, buckets

    def __missing__(self, pair: tuple[bytes, bytes]) -> int:
        return zlib.crc32(b" " + pair[1], self.states[pair[0]]) % self.buckets


class Head(NamedTuple):
    """The frequent features: words with their checksums, pairs with their buckets."""

    words: dict[bytes, int]
    pairs: dict[tuple[bytes, bytes], int]


def _texts(rows: DataFrame, text_col: str) -> DataFrame:
    return rows.select(F.col(f"`{text_col}`").cast("binary").alias("text"))


def frequent_features(rows: DataFrame, text_col: str, longest: int, head: int = HEAD, buckets: int = BUCKETS) -> Head:
    """About the ``head`` most frequent words and pairs over all of ``rows``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = [Counter() for _ in range(longest)]
        for batch in batches:
            for text in batch["text"]:
                found = words(text)
                seen[0].update(found)
                if longest > 1:
                    seen[1].update(zip(found, found[1:]))
                for i, counter in enumerate(seen):
                    if len(counter) > _ROOM:
                        seen[i] = Counter(dict(counter.most_common(_ROOM // 4)))
        for i, counter in enumerate(seen):
            top = counter.most_common(head)
            features = [f if i == 0 else b" ".join(f) for f, _ in top]
            if top:  # Arrow can't take an empty column of bytes from pandas
                yield pd.DataFrame({"size": i + 1, "feature": features, "n": [n for _, n in top]})

    counted = _texts(rows, text_col).mapInPandas(count, "size int, feature binary, n long")
    totals = written(counted.groupBy("size", "feature").agg(F.sum("n").alias("n")), "frequent_features")

    def top(size: int) -> list[bytes]:
        rows = totals.where(F.col("size") == size).orderBy(F.desc("n"), "feature").limit(head).collect()
        return [bytes(r["feature"]) for r in rows]

    pairs = {tuple(f.split(b" ")): zlib.crc32(f) % buckets for f in top(2)} if longest > 1 else {}
    return Head({word: zlib.crc32(word) for word in top(1)}, pairs)


def _hasher(head: Head, longest: int, buckets: int):
    """A function from words to the buckets of all their features."""
    states = _States(head.words)
    pairs = _Pairs(head.pairs, states, buckets)

    def hashed(found: list[bytes]) -> np.ndarray:
        single = np.fromiter(map(states.__getitem__, found), np.int64, len(found)) % buckets
        if longest == 1 or len(found) < 2:
            return single
        return np.concatenate([single, np.fromiter(map(pairs.__getitem__, zip(found, found[1:])), np.int64, len(found) - 1)])

    return hashed


def bucket_totals(rows: DataFrame, head: Head, text_col: str = "text", longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``rows`` fall into each bucket."""
    sent = rows.sparkSession.sparkContext.broadcast(tuple(head))

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashed, totals = _hasher(Head(*sent.value), longest, buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                totals += np.bincount(hashed(words(text)), minlength=buckets)
        used = np.flatnonzero(totals)
        yield pd.DataFrame({"bucket": used, "n": totals[used]})

    parts = _texts(rows, text_col).mapInPandas(add, "bucket long, n long")
    totals = np.zeros(buckets, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row per bucket at most
        totals[row["bucket"]] = row["n"]
    return totals


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of each bucket's smoothed share in the target over
    that in the source, rounded down."""
    size, s_all, t_all = len(source), float(source.sum()), float(target.sum())
    ratios = [(t + 1.0) * (s_all + size) / ((s + 1.0) * (t_all + size)) for s, t in zip(source.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int, least_words: int = 20, seed: str = "0",
             longest: int = 1, buckets: int = BUCKETS, head: int = HEAD, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id, n_words, n_features, weight, score, rank``.

    Of the N documents with at least ``least_words`` words, the floor(percent * N / 100)
    with the highest scores are drawn and ranked from 1; the rank of all others is null.
    Ties go to the smaller id.  A null or empty text has no features and weight 0, and so
    does every document when both collections are empty.  Repeated rows get equal scores
    and ranks of their own.  The noise of a document depends on ``seed`` and its id alone.
    ``longest`` is 1 for words or 2 for words and pairs; texts may be of any length.
    """
    frequent = frequent_features(docs, text_col, longest, head, buckets)
    gain = gains(bucket_totals(docs, frequent, text_col, longest, buckets), bucket_totals(target, frequent, text_col, longest, buckets))
    sent = docs.sparkSession.sparkContext.broadcast((*frequent, gain))

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        *known, gain = sent.value
        hashed = _hasher(Head(*known), longest, buckets)
        for texts in batches:
            rows = []
            for text in texts:
                found = words(text)
                features = hashed(found)
                rows.append((len(found), len(features), int(gain[features].sum())))
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "weight"], dtype="int64")

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))
    weighed = written(
        docs.select(F.col(f"`{id_col}`").alias("id"), weigh(F.col(f"`{text_col}`").cast("binary")).alias("w"))
        .select("id", "w.*").withColumn("score", F.col("weight") + noise),
        "weights",
    )
    eligible = F.col("n_words") >= least_words
    draw = percent * weighed.where(eligible).count() // 100
    ranked = numbered(weighed, [eligible.desc(), F.desc("score"), F.asc("id")], "ranked")
    return ranked.withColumn("rank", F.when(F.col("place") < draw, F.col("place") + 1)).drop("place")


def drawn_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its likeness to the benchmark texts; the tenth part that is drawn has a rank."""
    docs, target = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    ranked = resample(docs, target, percent=10, least_words=20, seed="2024")
    return ranked.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank", "n_words")
