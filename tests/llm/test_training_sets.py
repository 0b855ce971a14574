"""Conversation repair, whole-document packing and importance resampling against plain Python."""

import hashlib
import math
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from roadfeed.llm import bestfit, repair, resample
from tests.llm import plain
from tests.llm.conftest import DOCS

# ------------------------------------------------------------------ repair

LEGAL = {"": "", "s": "u", "u": "a", "a": "u"}


def every_repair(kinds, most):
    """The cheapest cost and the first edits of that cost, by trying all edits."""
    best = (math.inf, "")

    def go(i, cost, edits, roles):
        nonlocal best
        if (cost, edits) > best and cost >= best[0] or cost > most:
            return
        if i == len(kinds) and roles[-1:] in ("", "a"):
            best = min(best, (cost, edits))
        following = "a" if roles[-1:] == "u" else "u"
        go(i, cost + 2, edits + "I", roles + following)
        if i == len(kinds):
            return
        role, fault = kinds[i]
        go(i + 1, cost + 3, edits + "D", roles)
        if fault not in "bd":
            if role == following or role == "s" and not roles:
                go(i + 1, cost + (fault == "t"), edits + "K", roles + role)
            go(i + 1, cost + 2 + (fault == "t"), edits + "R", roles + following)

    go(0, 0, "", "")
    return best


def test_edits_are_the_cheapest_of_all():
    kinds = ["s-", "u-", "a-", "ut", "at", "--", "ub", "ad"]
    rng = random.Random(5)
    cases = [c for n in range(3) for c in product(kinds, repeat=n)] + [rng.choices(kinds, k=rng.randint(3, 6)) for _ in range(150)]
    for case in cases:
        cost, edits, roles = repair.cheapest_edits([(k, 1) for k in case])
        assert (cost, edits) == every_repair(case, cost), case
        assert len(edits) == len(roles)


@pytest.mark.parametrize("turns", [5000, 12_345])
def test_long_runs_equal_single_turns(turns):
    runs = [("s-", 1), ("ut", turns), ("a-", 3), ("ub", turns // 2)]
    singles = [(kind, 1) for kind, n in runs for _ in range(n)]
    assert repair.cheapest_edits(runs) == repair.cheapest_edits(singles)


# Made-up turns: gaps, blanks, repeats, unknown roles, null values and equal numbers.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
    (2, 0, "user", "One?"), (2, 3, "user", "Two"), (2, 3, "user", "Two"), (2, 7, "assistant", " \t"),
    (3, None, None, None), (4, 5, "tool", "x" * 70_000 + "."), (4, None, "user", "Yes. \n"),
    (None, 2**60 + 1, "user", "No id."), (None, 2**60 + 3, "assistant", "Right."), (5, 1, "assistant", ""),
]


def test_conversations_are_repaired(spark):
    turns = spark.createDataFrame([(*t, "extra", 1) for t in TURNS], "conv_id long, turn long, role string, text string, place string, id int")
    audits, repaired = repair.repair(turns.repartition(3))
    got = {r.id: r for r in audits.collect()}
    left = defaultdict(list)
    for r in sorted(repaired.collect(), key=lambda r: r.place):
        left[r.id].append((r.role, r.text))
    assert len(got) == len({t[0] for t in TURNS})
    assert (got[1].cost, got[1].audit, left[1]) == (0, "KKK", [t[2:] for t in TURNS[:3]])
    # the repeated turn and the blank one go; "Two" lacks its end and answers "One?"
    assert (got[2].gaps, got[2].blank, got[2].duplicate, got[2].truncated, got[2].illegal) == (5, 1, 1, 1, 2)
    assert (got[2].cost, got[2].audit, left[2]) == (9, "KRDD", [("user", "One?"), ("assistant", "Two")])
    assert (got[3].gaps, got[3].audit, left[3]) == (0, "D", [])
    assert (got[4].audit, left[4]) == ("KR", [("user", "Yes. \n"), ("assistant", "x" * 70_000 + ".")])
    assert (got[None].gaps, got[None].audit, len(left[None])) == (1, "KK", 2)
    assert (got[5].blank, got[5].cost) == (1, 3)


def test_no_conversations(spark):
    audits, repaired = repair.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert (audits.count(), repaired.count()) == (0, 0)


# ----------------------------------------------------------------- packing


@pytest.fixture(scope="module")
def words_file(tokenizers):
    return os.path.join(tokenizers, "word_bpe_49k.json")


def test_ids_are_those_of_the_library(words_file):
    encoder = bestfit.WordEncoder(words_file)
    # Made-up texts with marks, accents, odd spaces, controls and long words.
    texts = [t or "" for _, t, _ in DOCS] + [
        "<|endoftext|>", "a<|startoftext|>B <|ENDOFTEXT|> Hello's we'LL", "été İstanbul ΣΑΣ ﬁn 123٣٤ ½",
        "x y z\x1cq\x85r", "—“don't”—,;", "\x00\x01", "日本語 текст ok🙂!!", "KK", "ab" * 5000, "a̸= ≠",
    ]
    for text in texts * 2:
        want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() == want, text


def test_pieces_hold_every_id_once(spark, docs, words_file):
    pieces = bestfit.fill_sequences(bestfit.token_pieces(docs, words_file, sequence_tokens=64), 64).collect()
    encoder, by_doc, by_sequence = bestfit.WordEncoder(words_file), defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.id].append(p)
        by_sequence[p.sequence_id].append(p)
    texts = defaultdict(list)
    for i, text, _ in DOCS:
        texts[i].append(encoder.encode((text or "").encode()) + bytes(4))
    for i, found in by_doc.items():
        copies = len(texts[i])
        found.sort(key=lambda p: p.start)
        assert b"".join(bytes(p.ids) for p in found[::copies]) == texts[i][0]
        assert [(p.piece, p.start) for p in found[::copies]] == [(n, 64 * n) for n in range(len(found) // copies)]
    assert by_doc.keys() == texts.keys()
    for found in by_sequence.values():
        found.sort(key=lambda p: p.offset)
        assert [p.offset for p in found] == [sum(q.length for q in found[:n]) for n in range(len(found))]
        assert sum(p.length for p in found) <= 64
    assert len(by_sequence) <= -(-sum(p.length for p in pieces) // 64) + 1


def test_trades_empty_sequences():
    rng = random.Random(1)
    better = 0
    for _ in range(300):
        room = 100
        lengths = []
        for _ in range(40):  # forty full sequences, cut at random
            a, b = sorted(rng.sample(range(1, room), 2))
            lengths += [a, b - a, room - b]
        first, packed = bestfit._best_fit(lengths, room), bestfit.pack_lengths(lengths, room)
        assert sorted(i for b in packed for i in b) == list(range(len(lengths)))
        assert all(sum(lengths[i] for i in b) <= room for b in packed)
        assert 40 <= len(packed) <= len(first)
        better += len(packed) < len(first)
    assert better


def test_nothing_to_pack(spark, words_file):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert bestfit.fill_sequences(bestfit.token_pieces(none, words_file)).count() == 0


# -------------------------------------------------------------- resampling


def plain_resample(docs, target, percent, least, seed, longest, buckets):
    def features(text):
        ws = plain.words(text)
        return [" ".join(ws[i : i + n]) for n in range(1, longest + 1) for i in range(len(ws) - n + 1)]

    def bucket(feature):
        return zlib.crc32(feature.encode()) % buckets

    s = Counter(bucket(f) for _, t in docs for f in features(t))
    t = Counter(bucket(f) for _, text in target for f in features(text))
    S, T = s.total(), t.total()
    gain = [math.floor(1000 * math.log((t[b] + 1) * (S + buckets) / ((s[b] + 1) * (T + buckets)))) for b in range(buckets)]
    rows = []
    for i, text in docs:
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[bucket(f)] for f in features(text))
        rows.append([i, len(features(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(plain.words(text))])
    able = sorted((r for r in rows if r[4] >= least), key=lambda r: (-r[3], r[0] is not None, r[0]))
    ranks = {id(r): n + 1 for n, r in enumerate(able[: percent * len(able) // 100])}
    return Counter((*r[:4], ranks.get(id(r))) for r in rows)


@pytest.mark.parametrize("longest,head", [(1, 20_000), (1, 3), (2, 5), (2, 20_000)])
def test_weights_and_ranks(spark, docs, longest, head):
    items = [(0, "the quick brown fox"), (1, None), (2, "word1 of1 word2")]
    target = spark.createDataFrame(items, "item_id long, text string")
    found = resample.resample(docs, target, 60, 3, "seed", longest, 50, head)
    got = Counter((r.id, r.n_features, r.weight, r.score, r["rank"]) for r in found.collect())
    assert got == plain_resample([d[:2] for d in DOCS], items, 60, 3, "seed", longest, 50)


def test_nothing_to_draw(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resample.resample(none, none, 10).count() == 0
