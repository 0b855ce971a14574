"""Scanning text for secrets behind a trigram index.

For each rule's pattern a Boolean query over trigrams is derived: strings that a
match must contain, joined by *and* along a sequence and by *or* over alternatives.
Each batch of texts gets an inverted index of the trigrams that the queries name;
intersecting and uniting postings gives the texts worth a look, and the pattern
itself decides.  Rules without a mandatory trigram scan every text.
"""

from __future__ import annotations

import re
from re import _constants as op
from re import _parser as parser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MOST_STRINGS = 64  # alternatives that are spelled out before a query gives up on them
SPANS = "array<struct<start:long,rank:int,end:long,kind:string>>"


class Rule(NamedTuple):
    kind: str
    pattern: str
    least: int = 1  # characters that ``group`` must have
    group: int = 0


# Published formats of credentials.  The first three are listed and counted on their own.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]+", 24),
)
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN (?:RSA |EC |OPENSSH )?PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)


# A query is None (any text may match), a trigram, or ("and" | "or", parts).
def _both(*parts):
    known = list(dict.fromkeys(p for p in parts if p is not None))
    return None if not known else known[0] if len(known) == 1 else ("and", tuple(known))


def _either(parts):
    parts = list(dict.fromkeys(parts))
    return None if None in parts or not parts else parts[0] if len(parts) == 1 else ("or", tuple(parts))


def _of_strings(strings: set[str]):
    """Some of ``strings`` is in the text."""
    return _either([_both(*(s[i : i + 3] for i in range(len(s) - 2))) for s in sorted(strings)])


def _analysed(tokens) -> tuple[set[str] | None, object]:
    """All strings a sequence can match if they are few, else None and what it requires."""
    strings, needs = {""}, []
    for kind, value in tokens:
        part, need = {""}, None
        if kind is op.LITERAL:
            part = {chr(value).lower()}
        elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
            part = {chr(v).lower() for _, v in value}
        elif kind is op.SUBPATTERN:
            part, need = _analysed(value[-1])
        elif kind is op.BRANCH:
            each = [_analysed(x) for x in value[1]]
            part = None if any(s is None for s, _ in each) else set().union(*(s for s, _ in each))
            need = _either([_of_strings(s) if s is not None else n for s, n in each]) if part is None else None
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT):
            low, high, inner = value
            one, need = _analysed(inner)
            if (low, high) == (0, 1) and one is not None:
                part = one | {""}
            else:
                part, need = None, (_of_strings(one) if one is not None else need) if low else None
        elif kind is not op.AT:
            part = None
        longer = {a + b for a in strings for b in part} if part is not None and len(strings) * len(part) <= MOST_STRINGS else None
        if longer is None:
            needs += [_of_strings(strings), need if part is None else _of_strings(part)]
            strings = {""}
        else:
            strings = longer
    if needs:
        return None, _both(*needs, _of_strings(strings))
    return strings, None


def trigram_query(pattern: str):
    """What any match of ``pattern`` contains, lower-cased; None if that is nothing certain."""
    strings, needs = _analysed(parser.parse(pattern))
    return needs if strings is None else _of_strings(strings)


def _trigrams(query) -> set[str]:
    return set() if query is None else {query} if isinstance(query, str) else set().union(*map(_trigrams, query[1]))


def _codes(data: bytes) -> np.ndarray:
    x = np.frombuffer(data, np.uint8).astype(np.int32)
    return x[:-2] << 16 | x[1:-1] << 8 | x[2:]


def postings(texts: list[str], trigrams: set[str]) -> dict[str, np.ndarray]:
    """For each of ``trigrams`` the numbers of the texts that have it in either case."""
    wanted = np.zeros(1 << 24, bool)
    number = {t: int(_codes(t.encode("latin-1"))[0]) for t in trigrams}
    wanted[list(number.values())] = True
    found: dict[int, list[int]] = {n: [] for n in number.values()}
    for i, text in enumerate(texts):
        codes = _codes(text.encode("utf-8", "replace").lower())
        for code in np.unique(codes[wanted[codes]]).tolist():
            found[code].append(i)
    return {t: np.array(found[n], np.int64) for t, n in number.items()}


def candidates(query, index: dict[str, np.ndarray], texts: int) -> np.ndarray:
    """Texts that satisfy ``query``."""
    if query is None:
        return np.arange(texts)
    if isinstance(query, str):
        return index[query]
    parts = [candidates(q, index, texts) for q in query[1]]
    join = np.intersect1d if query[0] == "and" else np.union1d
    out = parts[0]
    for part in parts[1:]:
        out = join(out, part)
    return out


def scan(texts: list[str], rules: tuple[Rule, ...]) -> list[list[dict]]:
    """All secrets of each text, by start, then in the rules' order."""
    queries = [trigram_query(r.pattern) for r in rules]
    index = postings(texts, set().union(*map(_trigrams, queries)))
    found: list[list[dict]] = [[] for _ in texts]
    for rank, (rule, query) in enumerate(zip(rules, queries)):
        pattern = re.compile(rule.pattern, re.ASCII)
        for i in candidates(query, index, len(texts)).tolist():
            found[i] += [
                {"start": m.start(), "rank": rank, "end": m.end(), "kind": rule.kind}
                for m in pattern.finditer(texts[i]) if m.end(rule.group) - m.start(rule.group) >= rule.least
            ]
    return [sorted(spans, key=lambda s: (s["start"], s["rank"])) for spans in found]


def secret_spans(text: Column, rules: tuple[Rule, ...] = BASE_RULES + FORMAT_RULES) -> Column:
    """``(start, rank, end, kind)`` of every secret, in characters, end exclusive; none for null."""

    @F.pandas_udf(SPANS)
    def each(texts: pd.Series) -> pd.Series:
        return pd.Series(scan([t or "" for t in texts], rules), dtype=object)

    return each(text)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each basic kind a document has, and where all of them stand."""
    kinds = [r.kind for r in BASE_RULES]
    found = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", secret_spans(F.col("text")).alias("spans"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["rank"] < len(kinds))
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in kinds], F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )
