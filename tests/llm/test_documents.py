"""Document operators against plain Python on small odd rows."""

import json
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadfeed.llm import decontaminate, exact_dedup, language, licenses, packing, resample, secrets, simhash
from tests.llm import plain
from tests.llm.conftest import DOCS


def test_license_names_match_word_for_word(docs):
    found = licenses.license_spans(docs).select("row.doc_id", "n_words", F.filter("spans", lambda s: s["name"]).alias("names")).collect()
    got = Counter(
        (r.doc_id, r.n_words, len(r.names), min((s.start for s in r.names), default=None), max((s.start for s in r.names), default=None),
         ",".join(sorted({s.label for s in r.names}))) for r in found
    )
    assert got == Counter((i, *plain.license_names(t)) for i, t, _ in DOCS)


def test_edited_license_notice_is_one_span(spark):
    notice = next(t.words for t in licenses.TEMPLATES if t.label == "bsd").split()
    text = " ".join(["intro"] * 5 + notice[:8] + ["really"] + notice[8:] + ["outro"])
    [row] = licenses.license_spans(spark.createDataFrame([(text,)], "text string")).collect()
    [span] = row.spans
    assert (span.label, span.start, span.words) == ("bsd", 5, len(notice) + 1) and 0.8 < span.coverage < 1


def test_repeated_phrases_are_no_notice(spark):
    notice = next(t.words for t in licenses.TEMPLATES if t.label == "cc")
    texts = ["creative commons and " * 5, "creative commons and " * 50_000, "creative commons and " * 20 + notice]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, text string")
    found = {r.row.n: r.spans for r in licenses.license_spans(rows).collect()}
    assert (found[0], found[1]) == ([], [])
    [span] = found[2]
    assert (span.label, span.coverage) == ("cc", 1.0) and span.words <= len(notice.split()) + 2 * licenses.SLACK


def test_tasks_without_rows(spark):
    rows = spark.createDataFrame([("en", "one two three")] * 3, "lang string, text string").repartition(9)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # would merge the empty tasks
    try:
        assert language.fit(rows).languages == ["en", "none"]
        assert resample.frequent_features(rows, "text", 2).pairs.keys() == {(b"one", b"two"), (b"two", b"three")}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_many_languages_have_a_small_model(spark):
    rows = spark.range(6000).selectExpr("concat('l', id % 3000) lang", "concat('text ', id % 3000) text")
    model = language.fit(rows)
    assert len(model.languages) == 3001 and model.log_odds.nbytes < 32 << 20


ITEMS = [("a", "the quick brown fox jumps over the lazy dog and runs"), ("b", "short item"), ("c", None), ("d", "?!"), ("a", "no id here")]


@pytest.mark.parametrize("block_words", [2_000_000, 4])
def test_benchmark_windows_are_found_in_any_number_of_blocks(spark, docs, block_words):
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    found = decontaminate.contamination(docs, items, block_words=block_words).collect()
    got = Counter((r.row.doc_id, r.n_words, sum(s.end - s.start for s in r.spans), tuple(r["items"])) for r in found)
    want = plain.contamination([t for _, t, _ in DOCS], ITEMS)
    assert got == Counter((i, w, h, tuple(items)) for (i, _, _), (w, h, items) in zip(DOCS, want))
    clean = decontaminate.clean_documents(docs, items)
    assert clean.columns == docs.columns
    assert clean.count() == sum(h == 0 for _, h, _ in want)


def test_index_finds_what_a_scan_finds():
    rng = np.random.default_rng(3)
    for _ in range(30):
        text = np.append(rng.integers(0, 4, 300), 0).astype(np.int32)
        index = decontaminate.build_index(text, 3)
        windows = np.unique(rng.integers(1, 4, (20, 3)), axis=0)
        row, position = decontaminate.search(index, windows)
        want = [(r, i) for r, w in enumerate(windows.tolist()) for i in range(len(text) - 2) if text[i : i + 3].tolist() == w]
        assert sorted(zip(row.tolist(), position.tolist())) == want


def test_no_benchmark_items(spark, docs):
    none = spark.createDataFrame([], "item_id string, text string")
    assert decontaminate.clean_documents(docs, none).count() == len(DOCS)


@pytest.mark.parametrize("digest", [exact_dedup._digest, lambda text: F.length(text).cast("string")])
def test_copies_are_grouped_by_text_whatever_the_digest(docs, digest):
    groups, winners = {}, set()
    for i, t, _ in DOCS:
        groups.setdefault(t or "", []).append(i)
    want = []
    for i, t, _ in DOCS:
        keep = max((x for x in groups[t or ""] if x is not None), default=None)
        kept = i == keep and (t or "") not in winners
        winners |= {t or ""} if kept else set()
        want.append((i, keep, len(groups[t or ""]), kept))
    got = exact_dedup.copy_groups(docs, digest=digest).select("id", "keep_id", "group_size", "kept").collect()
    assert Counter(map(tuple, got)) == Counter(want)


def test_unique_rows_keep_their_columns(docs):
    left = exact_dedup.unique_rows(docs)
    assert left.columns == docs.columns
    texts = [r.text or "" for r in left.collect()]
    assert sorted(texts) == sorted({t or "" for _, t, _ in DOCS})
    assert left.where("text is null or text = ''").first().doc_id == 4


def test_fingerprints_and_groups(docs):
    known = [(i if i is not None else 10**9, plain.fingerprint(t)) for i, t, _ in DOCS]
    want = [(i, p, c) for (i, p), c in zip(known, plain.near_components(known))]
    found = simhash.near_duplicates(docs.fillna({"doc_id": 10**9})).collect()
    assert Counter((r.id, r.print % 2**64, r.component) for r in found) == Counter(want)
    left = simhash.unique_documents(docs)
    assert left.columns == docs.columns and left.count() == len({c for _, _, c in want})


def test_near_duplicates_with_text_ids_and_one_id_for_different_texts(spark):
    rows = [("a", "one two three four five six"), ("b", "one two three four five six"), ("a", "quite another text of some length"), ("c", None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    assert {(r.id, r.component) for r in simhash.near_duplicates(docs).collect()} == {("a", "a"), ("b", "a"), ("c", "c"), (None, "c")}
    left = [r.text or "" for r in simhash.unique_documents(docs).collect()]
    assert sorted(left) == ["", rows[0][1], rows[2][1]]


@pytest.mark.parametrize("shard_rows", [simhash.SHARD_ROWS, 40])
def test_no_near_fingerprint_is_missed(spark, shard_rows):
    """Random fingerprints and dense clusters around some, also when shards are cut into pieces."""
    rng = random.Random(7)
    prints = {rng.getrandbits(64) for _ in range(300)}
    for p in list(prints)[:5]:
        prints |= {p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))) for _ in range(120)}
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    links = simhash.links(spark.createDataFrame([(p,) for p in signed], "print long"), shard_rows=shard_rows).collect()
    assert len(links) < 16 * len(prints)
    parent = {p: p for p in signed}

    def top(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for a, b in links:
        parent[top(a)] = top(b)
    want = plain.near_components([(i, p) for i, p in enumerate(p % 2**64 for p in signed)])
    first = {}
    assert [first.setdefault(top(p), i) for i, p in enumerate(signed)] == want


def test_packed_ids_equal_encoding_whole_texts(docs, tokenizers):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{tokenizers}/byte_bpe_50k.json")
    pieces = packing.pack(docs, f"{tokenizers}/byte_bpe_50k.tiktoken", sequence_tokens=64).collect()
    assert all(p.length & (p.length - 1) == 0 and p.length <= 64 and len(p.ids) == 4 * p.length == 4 << p.bucket for p in pieces)
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    parts = {}
    for p in sorted(pieces, key=lambda p: p.sequence_id):
        parts.setdefault(p.id, []).append(p)
    for doc, found in parts.items():
        text = next(t for i, t, _ in DOCS if i == doc)
        copies = sum(i == doc for i, _, _ in DOCS)
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in found])
        assert ids.tolist() == (tokenizer.encode(text or "", add_special_tokens=False).ids + [1]) * copies


def test_large_ids_are_packed_exactly(spark, tokenizers):
    ids = [2**53 + 1, None, 2**53 + 3]
    rows = spark.createDataFrame([(i, "") for i in ids], "doc_id long, text string").coalesce(1)
    assert {r.id for r in packing.pack(rows, f"{tokenizers}/byte_bpe_50k.tiktoken").collect()} == set(ids)


@pytest.mark.parametrize("text", [
    " " * 1_200_000 + "x", "a" + "\n" * 1_200_000, "a" * 1_200_000, "q" + " " * 20_000 + "<|endoftext|> y<|endoftext|>",
    "\x1c" * 20_000 + " " * 20_000 + "\x1d" + "\x85" * 20_000 + "9",
])
def test_ids_of_very_long_runs_and_of_the_end_mark(text, tokenizers):
    from tokenizers import Tokenizer

    want = Tokenizer.from_file(f"{tokenizers}/byte_bpe_50k.json").encode(text, add_special_tokens=False).ids
    assert packing.load_vocabulary(f"{tokenizers}/byte_bpe_50k.tiktoken").encode(text).tolist() == want


def test_secrets_behind_the_index(docs):
    found = docs.select("doc_id", secrets.secret_spans(F.col("text"), secrets.BASE_RULES).alias("spans")).collect()
    for r in found:
        text = [t for i, t, _ in DOCS if i == r.doc_id][0]
        kinds = Counter(s.kind for s in r.spans)
        assert (kinds["assign"], kinds["access"], kinds["hex"]) == plain.secrets(text)[:3]


def test_trigram_queries():
    assert secrets.trigram_query("[0-9a-f]+") is None
    assert secrets.trigram_query("AKIA[A-Z0-9]+") == ("and", ("aki", "kia"))
    query = json.dumps(secrets.trigram_query("(?:api_?key|token)=x"))
    assert all(t in query for t in ("pik", "i_k", "tok", "n=x"))
    assert secrets.trigram_query("ab?c*") is None
    assert secrets.trigram_query("(abc)+x?(?:def)*") == "abc"


def test_language_from_held_out_text(spark, medium):
    """Fitted on a sample, right on nearly all other documents by text alone."""
    docs = spark.read.parquet(f"{medium}/documents.parquet").where("length(text) > 100")
    model = language.fit(docs, sample_rows=200)
    found = language.identify(docs, model, F.col("text")).select("row.lang", "language").toPandas()
    assert (found["lang"] == found["language"]).mean() > 0.97


def test_a_rare_language_is_known_in_a_large_table(spark):
    """Made-up texts: three Greek ones among 30,000 in English."""
    many = spark.range(30_000).select(F.concat(F.lit("the road is closed at exit "), "id").alias("text"), F.lit("en").alias("lang"), F.lit("a").alias("source"))
    rare = spark.createDataFrame([(f"ο δρόμος είναι κλειστός στην έξοδο {i} και η κυκλοφορία είναι αργή", "el", "b") for i in range(3)], many.schema)
    found = language.identify_documents(many.union(rare)).where("row.lang = 'el'").collect()
    assert [(r.language, r.accepted) for r in found] == [("el", True)] * 3


def test_language_evidence_decides_short_texts_and_blank_ones_are_rejected(spark, medium):
    model = language.fit(spark.read.parquet(f"{medium}/documents.parquet"))
    rows = spark.createDataFrame(
        [("a", "en", "x.example.fr"), ("a", "fr", "x.example.fr"), (None, "fr", None), (" ", "en", "y.org"), ("", None, None)],
        "text string, declared string, host string",
    )
    found = {(r.row.text, r.row.declared): (r.language, r.accepted) for r in language.identify(rows, model, F.col("text"), F.col("declared"), F.col("host")).collect()}
    assert found["a", "fr"][0] == "fr"
    assert not any(found[k][1] for k in ((None, "fr"), (" ", "en"), ("", None)))


def test_empty_tables(spark, docs, tokenizers):
    none = docs.limit(0)
    assert licenses.license_spans(none).count() == 0
    assert exact_dedup.unique_rows(none).count() == exact_dedup.copy_groups(none).count() == 0
    assert simhash.unique_documents(none).count() == 0
    assert packing.pack(none, f"{tokenizers}/byte_bpe_50k.tiktoken").count() == 0
    assert language.identify_documents(none.withColumn("source", F.lit("a"))).count() == 0
