"""Language identification by fusing text with what a page says about itself.

Bayes' rule over the languages of a labelled sample plus *no language*:

* text: byte-trigram likelihoods of the whole text (naive Bayes, tempered because
  overlapping trigrams repeat each other's evidence),
* the declared markup language, right with a known reliability,
* the address suffix, where a country suffix speaks for a language,
* the host: a prior from the languages of its texts, smoothed towards those of its
  domain, which are smoothed towards those of the whole table.

The host counts come from grouped aggregation over all rows.  Missing evidence says
nothing.  Text that is likelier under a uniform model than under any language
counts as no language and is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadfeed.session import written

SAMPLE_ROWS = 2_000  # labelled rows, about, that the text model is fitted on, shared equally by the languages
LANGUAGE_ROWS = 20  # rows of each language, about, however many languages there are; all of them where it has fewer
BUCKET_BITS = 16  # of the trigram hash
MODEL_BITS = 22  # of the model's size: with more than 64 languages, each has fewer buckets
TEMPER = 0.1
DECLARED_RIGHT = 0.9
SUFFIX_RIGHT = 0.7
HOST_WEIGHT = 10.0  # rows that the wider level counts as
NONE = "none"

# Country suffixes and the language most of their pages are in.
SUFFIX_LANGUAGE = {
    "at": "de", "de": "de", "ar": "es", "cl": "es", "co": "es", "es": "es", "mx": "es", "pe": "es", "fr": "fr",
    "au": "en", "ie": "en", "nz": "en", "uk": "en", "us": "en", "it": "it", "nl": "nl", "pl": "pl", "pt": "pt", "br": "pt",
}


class TextModel(NamedTuple):
    languages: list[str]  # the last one is NONE
    log_odds: np.ndarray  # trigram bucket x language, against the uniform model


def _buckets(text: bytes, bits: int) -> np.ndarray:
    """Numbers of the byte trigrams of ``text`` in lower case, with a space at either end."""
    x = np.frombuffer(b" " + text.lower() + b" ", np.uint8).astype(np.uint32)
    return (x[:-2] * 0x9E3779B1 + x[1:-1] * 0x85EBCA6B + x[2:] * 0xC2B2AE35) >> np.uint32(32 - bits)


def fit(docs: DataFrame, text_col: str = "text", label_col: str = "lang", sample_rows: int = SAMPLE_ROWS) -> TextModel:
    """Trigram frequencies of every language that labels a text, over a bounded sample of each.

    The sampled texts are read whole, and counted by tasks that have a language each.
    """
    labelled = docs.select(F.col(f"`{label_col}`").alias("label"), F.col(f"`{text_col}`").alias("text")).dropna()
    rows = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    languages = sorted(rows)
    each = max(LANGUAGE_ROWS, sample_rows / max(1, len(rows)))
    bits = max(8, min(BUCKET_BITS, MODEL_BITS - len(rows).bit_length()))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for label, text in zip(batch["label"], batch["text"]):
                numbers = np.bincount(_buckets(text.encode("utf-8", "replace"), bits), minlength=1 << bits)
                found[label] = found.get(label, 0) + numbers
        if found:  # Arrow can't take an empty column of bytes from pandas
            yield pd.DataFrame({"label": list(found), "n": [n.astype("<i8").tobytes() for n in found.values()]})

    sample = labelled.sampleBy("label", {x: min(1.0, each / n) for x, n in rows.items()}, seed=1)
    counts = np.full((1 << bits, len(languages) + 1), 0.5, np.float32)
    for row in sample.repartition("label").mapInPandas(count, "label string, n binary").toLocalIterator():
        counts[:, languages.index(row["label"])] += np.frombuffer(row["n"], "<i8")
    counts[:, -1] = 1
    return TextModel([*languages, NONE], np.log(counts / counts.sum(axis=0, dtype=np.float64) * len(counts)).astype(np.float32))


def text_evidence(model: TextModel, text: str | None) -> np.ndarray:
    """Tempered log likelihood of each language; all zero for an empty text."""
    if not text:
        return np.zeros(len(model.languages))
    bits = len(model.log_odds).bit_length() - 1
    return TEMPER * model.log_odds[_buckets(text.encode("utf-8", "replace"), bits)].sum(axis=0, dtype=np.float64)


def _said(model: TextModel, language: str | None, right: float) -> np.ndarray | float:
    """Log likelihood of a statement that the language is ``language``."""
    if language not in model.languages:
        return 0.0
    others = (1 - right) / (len(model.languages) - 1)
    return np.log([right if x == language else others for x in model.languages])


def _text_scores(model, text: Column) -> Column:
    """``text_evidence`` of a text; null where it has no word."""
    @F.pandas_udf("array<double>")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([text_evidence(model.value, t) if t and t.strip() else None for t in texts], dtype=object)

    return score(text)


def _verdict(model, scores: Column, declared: Column, suffix: Column, prior: Column) -> Column:
    @F.pandas_udf("language string, confidence double")
    def fuse(texts: pd.Series, declared: pd.Series, suffixes: pd.Series, priors: pd.Series) -> pd.DataFrame:
        known = model.value
        out = []
        for text, said, suffix, prior in zip(texts, declared, suffixes, priors):
            score = (0.0 if text is None else text) + _said(known, said if said in known.languages else said and said[:2].lower(), DECLARED_RIGHT)
            score = score + _said(known, SUFFIX_LANGUAGE.get(suffix), SUFFIX_RIGHT) + np.zeros(len(known.languages))
            if prior is not None:
                score = score + np.log(prior)
            chance = np.exp(score - score.max())
            best = int(chance.argmax())
            out.append((NONE if text is None else known.languages[best], float(chance[best] / chance.sum())))
        return pd.DataFrame(out, columns=["language", "confidence"])

    return fuse(scores, declared, suffix, prior)


def _host_priors(judged: DataFrame, languages: list[str]) -> DataFrame:
    """``host, prior``: one probability per language."""
    share = lambda own, wider, total: F.zip_with(own, wider, lambda n, p: (n + p * HOST_WEIGHT) / (total + HOST_WEIGHT))
    total = lambda counts: F.aggregate(counts, F.lit(0.0), lambda a, n: a + n)
    summed = lambda source: F.array(*[F.sum(source(i, x)).cast("double") for i, x in enumerate(languages)]).alias("n")
    hosts = written(
        judged.where(F.col("host").isNotNull()).groupBy("host", "domain").agg(summed(lambda _, x: (F.col("verdict.language") == x).cast("int"))),
        "host_languages",
    )
    domains = written(hosts.groupBy("domain").agg(summed(lambda i, _: F.col("n")[i])), "domain_languages")
    everywhere = domains.agg(summed(lambda i, _: F.col("n")[i])).first()["n"]
    rows = sum(x or 0 for x in everywhere)
    base = F.array(*[F.lit(((x or 0) + 1) / (rows + len(languages))) for x in everywhere])
    wider = domains.select("domain", share(F.col("n"), base, total(F.col("n"))).alias("wider"))
    return hosts.join(wider, F.col("wider").isNotNull() & hosts["domain"].eqNullSafe(wider["domain"])).select(
        "host", share(F.col("n"), F.col("wider"), total(F.col("n"))).alias("prior")
    )


def identify(rows: DataFrame, model: TextModel, text: Column, declared: Column | None = None, host: Column | None = None,
             keep: list[str] | None = None) -> DataFrame:
    """Each row of ``rows`` as ``row`` with ``language, confidence, accepted``.

    ``row`` holds the columns ``keep``, or all.  ``host`` may be a host name or any other
    name of a source.  A row is accepted when a language won and is likelier than all others
    together; null, empty and blank texts are not.  Texts may be of any length; repeated rows
    are judged alike.  Each text is scored once: the scores are written with the rows and
    read both for the host priors and for the verdict.
    """
    none = F.lit(None).cast("string")
    known = rows.sparkSession.sparkContext.broadcast(model)
    host = F.lower(none if host is None else host)
    evidence = written(rows.select(
        F.struct(*[F.col(f"`{c}`") for c in (rows.columns if keep is None else keep)]).alias("row"), _text_scores(known, text).alias("scores"),
        (none if declared is None else declared).alias("declared"),
        host.alias("host"), F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("domain"), F.regexp_extract(host, r"\.([a-z]{2})$", 1).alias("suffix"),
    ), "language_scores")
    judge = lambda prior: _verdict(known, F.col("scores"), F.col("declared"), F.col("suffix"), prior).alias("verdict")
    alone = evidence.select("host", "domain", judge(F.lit(None).cast("array<double>")))
    judged = evidence.join(written(_host_priors(alone, model.languages), "host_priors"), "host", "left").select("row", judge(F.col("prior")))
    return judged.select(
        "row", "verdict.*", ((F.col("verdict.language") != NONE) & (F.col("verdict.confidence") > 0.5)).alias("accepted")
    )


def identify_documents(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``identify`` for documents: ``lang`` is what they declare and ``source`` where they come from."""
    return identify(docs, fit(docs), F.col("text"), F.col("lang"), F.col("source"), keep)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, and whether it is accepted as being in one."""
    found = identify_documents(spark.read.parquet(f"{folder}/documents.parquet"), ["doc_id", "lang"])
    return found.select(F.col("row.doc_id").alias("doc_id"), F.col("row.lang").alias("declared"), "language", F.round("confidence", 6).alias("confidence"), "accepted")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every web page from its text, markup, address and host.

    The text model is fitted on the labelled documents.
    """
    model = fit(spark.read.parquet(f"{folder}/documents.parquet"))
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    visible = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<[^>]*>|&[#\w]+;", " ")
    declared = F.nullif(F.regexp_extract("html", r"(?i)<html[^>]*\blang=[\"']?([a-z]+)", 1), F.lit(""))
    host = F.nullif(F.regexp_extract("url", r"^[a-zA-Z]+://([^/:?#]+)", 1), F.lit(""))
    found = identify(pages, model, visible, declared, host, ["page_id", "url"])
    return found.select(F.col("row.page_id").alias("page_id"), F.col("row.url").alias("url"), "language", F.round("confidence", 6).alias("confidence"), "accepted")
