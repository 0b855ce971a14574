"""Finding benchmark passages in documents with an FM-index per shard of text.

A benchmark item is cut into windows of consecutive words; any document word
inside an occurrence of a window is *hit*.  Each batch of documents is a shard
with its own FM-index over word numbers: all windows are searched backwards
together through the ranks of a wavelet matrix, occurrences are located from
sampled suffix positions, and overlapping occurrences merge into removal spans.

Words that no item uses cannot be part of an occurrence.  They only break the
text, so the index holds the runs of item words long enough for some window.

The windows go to the tasks in blocks of at most ``BLOCK_WORDS`` words; each block
is one more step over the same rows, without a shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadfeed.llm.words import words

WINDOW_WORDS = 10
BLOCK_WORDS = 2_000_000
SAMPLE_EVERY = 8
FOUND = "n_words long, spans array<struct<start:long,end:long>>, items array<string>"


class FmIndex(NamedTuple):
    """Suffixes of a text of word numbers above zero; zeros separate its runs."""

    before: np.ndarray  # for each word number, how many suffixes start with a smaller one
    planes: list[tuple[np.ndarray, int]]  # wavelet matrix, highest bit first: ones before each place, zeros in all
    last: np.ndarray  # the word in front of each suffix
    sampled: np.ndarray  # the suffix positions kept, else -1


def _suffix_array(text: np.ndarray) -> np.ndarray:
    """Suffix order by prefix doubling; each separator is a symbol of its own, so runs end comparisons."""
    gaps = text == 0
    rank = np.where(gaps, np.cumsum(gaps) - 1, text.astype(np.int64) + gaps.sum())
    width = 1
    while True:
        later = np.zeros_like(rank)
        later[:-width] = rank[width:] + 1
        values, rank = np.unique(rank * (later.max() + 1) + later, return_inverse=True)
        if len(values) == len(rank):
            order = np.empty_like(rank)
            order[rank] = np.arange(len(rank))
            return order
        width *= 2


def build_index(text: np.ndarray, top: int) -> FmIndex:
    """Index of ``text``, which ends with a separator; word numbers go up to ``top``."""
    order = _suffix_array(text)
    last = text[order - 1]
    before = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=top + 1))))
    planes, level = [], last
    for bit in reversed(range(int(top).bit_length())):
        ones = (level >> bit) & 1 == 1
        planes.append((np.concatenate(([0], np.cumsum(ones))), int(len(ones) - ones.sum())))
        level = np.concatenate((level[~ones], level[ones]))
    # The start of a run is always sampled: a walk never crosses a separator.
    kept = (order % SAMPLE_EVERY == 0) | (last == 0)
    return FmIndex(before, planes, last, np.where(kept, order, -1))


def _rank(index: FmIndex, word: np.ndarray, place: np.ndarray) -> np.ndarray:
    """How often ``word`` stands in front of the first ``place`` suffixes."""
    start = np.zeros_like(place)
    for bit, (ones, zeros) in zip(reversed(range(len(index.planes))), index.planes):
        up = (word >> bit) & 1 == 1
        start, place = (np.where(up, zeros + ones[x], x - ones[x]) for x in (start, place))
    return place - start


def search(index: FmIndex, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All occurrences of the rows of ``windows`` (equally long): row numbers and text positions."""
    row = np.arange(len(windows))
    low, high = np.zeros(len(windows), np.int64), np.full(len(windows), len(index.last), np.int64)
    for step in reversed(range(windows.shape[1])):
        word = windows[row, step]
        low, high = (index.before[word] + _rank(index, word, x) for x in (low, high))
        found = low < high
        row, low, high = row[found], low[found], high[found]
    count = high - low
    row = np.repeat(row, count)
    place = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
    position, steps = np.empty_like(place), 0
    walking = np.arange(len(place))
    while len(walking):
        known = index.sampled[place]
        done = known >= 0
        position[walking[done]] = known[done] + steps
        walking, place, steps = walking[~done], place[~done], steps + 1
        word = index.last[place]
        place = index.before[word] + _rank(index, word, place)
    return row, position


class Windows(NamedTuple):
    """Distinct windows of a block of items, by length, and the items of each."""

    numbers: dict[bytes, int]
    by_length: dict[int, tuple[np.ndarray, list[list[str]]]]


def item_windows(items: list[tuple[str | None, bytes | None]], window_words: int) -> Windows:
    numbers: dict[bytes, int] = {}
    owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
    for item, text in items:
        coded = [numbers.setdefault(w, len(numbers) + 1) for w in words(text)]
        width = min(window_words, len(coded))
        for i in range(len(coded) - width + 1 if coded else 0):
            owners[tuple(coded[i : i + width])].update(() if item is None else (item,))
    lengths = defaultdict(list)
    for window in owners:
        lengths[len(window)].append(window)
    return Windows(numbers, {n: (np.array(ws), [sorted(owners[w]) for w in ws]) for n, ws in lengths.items()})


def find(texts: list[bytes | None], windows: Windows) -> list[tuple[int, list[tuple[int, int]], list[str]]]:
    """For each text its number of words, the merged spans of hit words, and the items found."""
    coded = [np.fromiter(map(windows.numbers.get, ws, repeat(0)), np.int32) for ws in map(words, texts)]
    sizes = np.array([len(c) for c in coded], np.int64)
    nothing = [(int(n), [], []) for n in sizes]
    if not windows.by_length:
        return nothing
    # A separator follows each text; runs of item words shorter than any window are left out.
    text = np.concatenate([part for c in coded for part in (c, np.zeros(1, np.int32))] or [np.zeros(1, np.int32)])
    starts = np.cumsum(sizes + 1) - sizes - 1
    gaps = np.flatnonzero(text == 0)
    run = np.diff(gaps, prepend=-1)  # a run and its separator
    kept = np.repeat(run > min(windows.by_length), run)
    places, text = np.flatnonzero(kept), text[kept]
    if not len(text):
        return nothing
    index = build_index(text, len(windows.numbers))
    edges, items = np.zeros(len(text) + 1, np.int64), defaultdict(set)
    for width, (numbered, owners) in windows.by_length.items():
        row, position = search(index, numbered)
        np.add.at(edges, position, 1)
        np.add.at(edges, position + width, -1)
        document = np.searchsorted(starts, places[position], "right") - 1
        for at, window in np.unique(np.stack((document, row)), axis=1).T.tolist():
            items[at].update(owners[window])
    hit = places[np.cumsum(edges[:-1]) > 0]
    breaks = np.flatnonzero(np.diff(hit) > 1)
    spans = defaultdict(list)
    if len(hit):
        first, end = hit[np.concatenate(([0], breaks + 1))], hit[np.concatenate((breaks, [len(hit) - 1]))] + 1
        for at, a, b in zip((np.searchsorted(starts, first, "right") - 1).tolist(), first.tolist(), end.tolist()):
            spans[at].append((a - int(starts[at]), b - int(starts[at])))
    return [(n, spans.get(i, []), sorted(items.get(i, ()))) for i, (n, _, _) in enumerate(nothing)]


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, block_words: int) -> Iterator[list[tuple]]:
    """The items in blocks of about ``block_words`` words."""
    items = benchmark.select(F.col(f"`{id_col}`").cast("string").alias("id"), F.col(f"`{text_col}`").cast("binary").alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + total // (4 * block_words)
    block = F.pmod(F.xxhash64("id", "text"), F.lit(blocks))
    for i in range(blocks):
        yield [(r.id, None if r.text is None else bytes(r.text)) for r in items.where(block == i).collect()]


def contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id: str = "item_id", item_text: str = "text",
                  window_words: int = WINDOW_WORDS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Each row of ``docs`` as ``row``, with ``n_words``, removal ``spans`` (word numbers, end
    exclusive) and the ``items`` found, as strings.

    Null texts have no words.  Items without words are never found; a null item id
    adds its spans but no entry in ``items``.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    out = docs.select(
        row, F.col(f"`{text_col}`").cast("binary").alias("text"), F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<start:long,end:long>>").alias("spans"), F.array().cast("array<string>").alias("items"),
    )
    for items in _blocks(benchmark, item_id, item_text, block_words):
        out = _search_block(out, docs.sparkSession.sparkContext.broadcast(item_windows(items, window_words)))
    return out.drop("text")


def _search_block(rows: DataFrame, block) -> DataFrame:
    @F.pandas_udf(FOUND)
    def look(texts: pd.Series, spans: pd.Series, items: pd.Series) -> pd.DataFrame:
        found = find(list(texts), block.value)
        joined = [_merged([*new, *((s["start"], s["end"]) for s in old)]) for (_, new, _), old in zip(found, spans)]
        return pd.DataFrame({
            "n_words": [n for n, _, _ in found],
            "spans": [[{"start": a, "end": b} for a, b in s] for s in joined],
            "items": [sorted({*new, *old}) for (_, _, new), old in zip(found, items)],
        })

    return rows.select("row", "text", look("text", "spans", "items").alias("found")).select("row", "text", "found.*")


def clean_documents(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` in which no benchmark window occurs."""
    return contamination(docs, benchmark, **options).where(F.size("spans") == 0).select("row.*")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its words, those hit by benchmark windows, and the items they come from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    hits = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select(
        F.col("row.doc_id").alias("doc_id"), "n_words", hits.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )
