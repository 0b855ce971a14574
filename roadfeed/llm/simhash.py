"""Near-duplicate groups by SimHash fingerprints and BK-trees.

A fingerprint has a bit set where more than half of a text's word shingles have
it set in their 64-bit hash.  Two texts are linked when their fingerprints differ
in at most ``radius`` bits; groups are the connected components.

Search: cut the 64 bits into ``radius + 2`` blocks.  Fingerprints within the
radius agree on at least two whole blocks, so all partners of a fingerprint meet
it in the shard of some pair of blocks.  Each shard is searched with a BK-tree
(children keyed by their integer distance to the parent), following only edges
within the radius.  The trees are never collected: a shard's rows are shuffled to
the task that builds its tree.  A shard larger than ``SHARD_ROWS`` is cut into
pieces and each pair of pieces gets a tree of its own, so memory stays bounded
and no partner is lost.  A tree's task reports one link per fingerprint towards
its local group, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadfeed.operators.graph import connected_components
from roadfeed.session import written

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
SHARD_ROWS = 20_000
VISITS = 2_000_000  # tree nodes that one step of a search may look at together
HASHES = 100_000  # shingle hashes whose bits are counted together


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the lower-cased (A-Z) words between white space.

    Fewer words than a shingle form one shingle; no words give zero.
    """
    parts = (text or b"").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    ends = np.cumsum(lengths + 1) - 1
    width = min(shingle_words, len(parts))
    first, last = (ends - lengths)[: len(parts) - width + 1].tolist(), ends[width - 1 :].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(first), HASHES):
        hashes = [digest(joined[a:b], SEED) for a, b in zip(first[i : i + HASHES], last[i : i + HASHES])]
        packed = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(packed, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(first), bitorder="little").view("<i8")[0])


def _fingerprints(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def each(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return each(text.cast("binary"))


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)


def grow_trees(tree: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """BK-trees over ``prints``, one for each value of ``tree``.

    Returns the root of every item, and all edges sorted by key
    (``parent * 65 + distance``) with the child each leads to.
    """
    root = np.empty(len(prints), np.int64)
    keys, children = [], []
    rest, slot = np.arange(len(prints)), np.unique(tree, return_inverse=True)[1].astype(np.int64)
    top = True
    while len(rest):
        # The first item of every slot becomes its node; the others go on to the slot below it.
        slots, first, inverse = np.unique(slot, return_index=True, return_inverse=True)
        nodes = rest[first]
        above = nodes[inverse]
        if top:
            root[rest] = above
        else:
            keys.append(slots)
            children.append(nodes)
        below = np.ones(len(rest), bool)
        below[first] = False
        rest, above, top = rest[below], above[below], False
        slot = above * 65 + _distance(prints[rest], prints[above])
    if not keys:
        return root, np.empty(0, np.int64), np.empty(0, np.int64)
    key, child = np.concatenate(keys), np.concatenate(children)
    order = np.argsort(key)
    return root, key[order], child[order]


def _join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label`` after joining the groups of a[i] and b[i] for all i."""
    while len(a):
        la, lb = label[a], label[b]
        apart = la != lb
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(label, np.maximum(la, lb), np.minimum(la, lb))
        while not np.array_equal(label, shorter := label[label]):
            label = shorter
    return label


def near_groups(tree: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """For each item the first item of its group: same tree, linked within ``radius``."""
    root, keys, children = grow_trees(tree, prints)
    label = np.arange(len(prints))
    size = np.bincount(root, minlength=len(prints))[root]
    step = np.cumsum(size) // VISITS
    for queries in np.split(np.arange(len(prints)), np.flatnonzero(np.diff(step)) + 1):
        query, node = queries, root[queries]
        while len(query):
            away = _distance(prints[query], prints[node])
            near = away <= radius
            label = _join(label, query[near], node[near])
            low = np.searchsorted(keys, node * 65 + np.maximum(away - radius, 0))
            count = np.searchsorted(keys, node * 65 + np.minimum(away + radius, 64), "right") - low
            query = np.repeat(query, count)
            node = children[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]
    return label


def _block_masks(radius: int) -> list[int]:
    """Masks of all pairs of the ``radius + 2`` blocks, as signed 64-bit numbers."""
    cuts = np.linspace(0, 64, radius + 3).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(blocks, 2))]


def _sharded(classes: DataFrame, radius: int, shard_rows: int) -> DataFrame:
    """``classes`` once for each pair of blocks, with the shard and the pieces that a large shard has."""
    shards = F.explode(F.array(*[
        F.struct(F.lit(i).alias("pair"), F.col("print").bitwiseAND(F.lit(m)).alias("bits"))
        for i, m in enumerate(_block_masks(radius))
    ])).alias("shard")
    rows = classes.select("print", shards)
    counts = rows.groupBy("shard").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    pieces = F.ceil(F.col("rows") / shard_rows).cast("int")
    sized = rows.join(written(counts.where(F.col("rows") > shard_rows).select("shard", pieces.alias("pieces")), "large_shards"), "shard", "left")
    own = F.pmod(F.xxhash64("print"), F.col("pieces")).cast("int")
    other = F.explode(F.when(F.col("pieces").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("pieces") - 1)))
    return sized.select("shard", "print", F.coalesce(own, F.lit(0)).alias("own"), other.alias("other")).select(
        F.xxhash64("shard", F.least("own", "other"), F.greatest("own", "other")).alias("tree"), "print"
    )


def links(classes: DataFrame, radius: int = RADIUS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Links ``src, dst`` that connect all distinct ``print`` that differ in at most ``radius`` bits."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame()
        for batch in _with_end(batches):
            rows = held if batch is None else pd.concat([held, batch], ignore_index=True)
            if not len(rows):
                continue
            tree = rows["tree"].to_numpy()
            # The last tree may go on in the next batch.
            whole = len(rows) if batch is None else int(np.searchsorted(tree, tree[-1]))
            held, rows, tree = rows.iloc[whole:], rows.iloc[:whole], tree[:whole]
            _, inverse, size = np.unique(tree, return_inverse=True, return_counts=True)
            shared = size[inverse] > 1
            prints = rows["print"].to_numpy()[shared]
            group = near_groups(tree[shared], prints, radius)
            linked = group != np.arange(len(group))
            yield pd.DataFrame({"src": prints[linked], "dst": prints[group[linked]]})

    dealt = _sharded(classes, radius, shard_rows).repartition("tree").sortWithinPartitions("tree")
    return dealt.mapInPandas(search, "src long, dst long").distinct()


def _with_end(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
                    radius: int = RADIUS) -> DataFrame:
    """One row per row of ``docs``: ``id, mark, print, component, group``.

    ``component`` is the smallest id that links lead to; ids may be of any
    orderable type.  ``mark`` hashes the text and tells rows of one id apart.
    ``group`` is the smallest fingerprint that links lead to: groups stay apart
    even when different texts bear the same id.  A null text counts as empty;
    empty texts share fingerprint zero and are linked like any others.  Null ids
    are passed over when the smallest id is chosen.
    """
    text = F.col(f"`{text_col}`")
    prints = written(
        docs.select(F.col(f"`{id_col}`").alias("id"), F.xxhash64(text).alias("mark"), _fingerprints(text, shingle_words).alias("print")),
        "fingerprints",
    )
    classes = written(prints.groupBy("print").agg(F.min("id").alias("id")), "fingerprint_classes")
    groups = connected_components(classes.select(F.col("print").alias("id")), links(classes, radius))
    grouped = classes.join(groups.withColumnRenamed("id", "print").withColumnRenamed("component", "group"), "print")
    smallest = grouped.groupBy("group").agg(F.min("id").alias("component"))
    found = grouped.join(smallest, "group").select("print", "component", "group")
    return prints.join(found, "print").select("id", "mark", "print", "component", "group")


def unique_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
                     radius: int = RADIUS) -> DataFrame:
    """The rows of ``docs`` without near duplicates: the smallest id of each group stays."""
    groups = near_duplicates(docs, id_col, text_col, shingle_words, radius)
    first = groups.groupBy("group").agg(F.min(F.struct("id", "mark")).alias("first"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select(row, F.col(f"`{id_col}`").alias("id"), F.xxhash64(F.col(f"`{text_col}`")).alias("mark"))
    same = F.col("first.id").eqNullSafe(F.col("id")) & (F.col("first.mark") == F.col("mark"))
    return rows.join(first, same, "left_semi").dropDuplicates(["id", "mark"]).select("row.*")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the smallest document id of its near-duplicate group."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
