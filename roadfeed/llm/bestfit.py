"""Packing whole documents into as few training sequences as possible.

Documents are cut only where they are longer than a sequence.  Their pieces are dealt
into groups of bounded size, and each group is packed by one task: first every piece, the
longest ones first, goes where it leaves the least room; then underfull sequences trade.
The fullest one takes a longer piece from an emptier one and gives nothing, one piece or
two pieces back, which raises the sum of squared fills, until the emptiest sequences have
nothing left.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from roadfeed.session import written

SEQUENCE_TOKENS = 2048
END_ID = 0
GROUP_PIECES = 20_000
_REMEMBERED = 1_000_000  # words whose ids a task keeps

# How the vocabulary splits lower-case text between white space, as long as every character
# above ASCII is a letter.
_PARTS = re.compile(rb"'s|'t|'re|'ve|'m|'ll|'d|[a-z\x80-\xff]+|[0-9]|[^a-z0-9\x80-\xff]+")
# The vocabulary writes a byte as its character, or from U+0100 on where that can't be seen.
_SEEN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_NAMES = {b: 0x100 + n for n, b in enumerate(sorted(set(range(256)) - set(_SEEN)))}


class WordEncoder(dict):
    """Ids of texts by a vocabulary that never joins characters across white space.

    The ids of each word between white space are remembered, so frequent words cost a
    lookup.  Marks such as ``<|endoftext|>`` get their own ids, as the library gives by
    default; words that may hold one keep their case until they are encoded.
    """

    def __init__(self, vocabulary_file: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(vocabulary_file)
        self.model, self.normalize = self.tokenizer.model, self.tokenizer.normalizer.normalize_str

    def _part(self, part: bytes) -> bytes | None:
        """The ids of one part of a word; None where characters above ASCII aren't all letters."""
        if not part.isascii():
            text = self.normalize(part.decode())
            if not text.isalpha():
                return None
            part = text.encode()
        ids = self[part] = array("I", [t.id for t in self.model.tokenize(part.decode("latin-1").translate(_BYTE_NAMES))]).tobytes()
        return ids

    def __missing__(self, word: bytes) -> bytes:
        parts = _PARTS.findall(word) if b"<|" not in word else [word]
        if len(parts) == 1 and parts[0].isalpha():
            return self._part(word)
        ids = []
        for part in parts:
            found = self.get(part) or (None if b"<|" in part else self._part(part))
            if found is None:
                ids = [array("I", self.tokenizer.encode(word.decode(), add_special_tokens=False).ids).tobytes()]
                break
            ids.append(found)
        self[word] = b"".join(ids)
        return self[word]

    def encode(self, text: bytes) -> bytes:
        """The ids of UTF-8 ``text`` as unsigned 32-bit numbers."""
        if len(self) > _REMEMBERED:
            self.clear()
        found = [w if b"<|" in w else w.lower() for w in text.split()] if b"<|" in text else text.lower().split()
        return b"".join(map(self.__getitem__, found))


def token_pieces(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text",
                 sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row per piece: ``id, piece, start, length, ids``.

    Each document ends with ``end_id``, so a null or empty text gives one piece of one
    token.  ``ids`` are little-endian unsigned 32-bit numbers, ``start`` counts the
    document's ids before the piece.  Repeated rows give repeated pieces.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = WordEncoder(vocabulary_file), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"], batch["text"]):
                ids = encoder.encode(text or b"") + end
                for piece, at in enumerate(range(0, len(ids), 4 * sequence_tokens)):
                    part = ids[at : at + 4 * sequence_tokens]
                    rows.append((doc, piece, at // 4, len(part) // 4, part))
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids"]).astype({"id": batch["id"].dtype})

    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("binary").alias("text"))
    kind = rows.schema["id"].dataType
    # Numbers travel as text: pandas holds a column of them with nulls as floats, which round large ids.
    carried = "string" if isinstance(kind, NumericType) else kind.simpleString()
    pieces = rows.withColumn("id", F.col("id").cast(carried)).mapInPandas(cut, f"id {carried}, piece int, start long, length long, ids binary")
    return pieces.withColumn("id", F.col("id").cast(kind))


def _best_fit(lengths: list[int], room: int) -> list[list[int]]:
    """Pieces by number, longest first, each where it leaves the least room."""
    bins, by_room, rooms = [], {}, 0  # ``rooms`` has a bit for each room that some bin has
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        length = lengths[item]
        fitting = rooms >> length
        if fitting:
            left = length + (fitting & -fitting).bit_length() - 1
            place = by_room[left].pop()
            if not by_room[left]:
                rooms ^= 1 << left
        else:
            left, place = room, len(bins)
            bins.append([])
        bins[place].append(item)
        left -= length
        if left:
            by_room.setdefault(left, []).append(place)
            rooms |= 1 << left
    return bins


class _Donors:
    """The pieces of the sequences that may still give some away, by length."""

    def __init__(self):
        self.items: dict[int, dict[int, int]] = {}  # length: {piece: its bin}
        self.lengths = 0  # a bit for each length at hand

    def add(self, item: int, length: int, place: int) -> None:
        self.items.setdefault(length, {})[item] = place
        self.lengths |= 1 << length

    def remove(self, item: int, length: int) -> None:
        same = self.items[length]
        del same[item]
        if not same:
            self.lengths ^= 1 << length

    def longest(self, most: int) -> int:
        return (self.lengths & ((1 << (most + 1)) - 1)).bit_length() - 1


def _offers(items: list[int], lengths: list[int]) -> dict[int, tuple[int, ...]]:
    """What a sequence can give back: nothing, one piece or two, one choice per total length."""
    one = {lengths[i]: (i,) for i in items}
    by_length: dict[int, list[int]] = {}
    for i in items:
        by_length.setdefault(lengths[i], []).append(i)
    sizes = sorted(by_length)
    two = {}
    for n, a in enumerate(sizes):
        if len(by_length[a]) > 1:
            two[2 * a] = tuple(by_length[a][:2])
        for b in sizes[n + 1 :]:
            two[a + b] = (by_length[a][0], by_length[b][0])
    return two | one | {0: ()}


def _trade(bins: list[list[int]], lengths: list[int], room: int) -> list[list[int]]:
    """One pass over the underfull bins, fullest first, each taking from emptier ones."""
    fills = [sum(lengths[i] for i in b) for b in bins]
    donors = _Donors()
    queue = []
    for place, fill in enumerate(fills):
        if fill < room:
            queue.append((-fill, place))
            for i in bins[place]:
                donors.add(i, lengths[i], place)
    heapq.heapify(queue)
    done = [fill == room for fill in fills]
    while queue:
        fill, place = heapq.heappop(queue)
        if done[place] or -fill != fills[place]:
            continue  # the bin changed since; it is queued again with its new fill
        done[place] = True
        for i in bins[place]:
            donors.remove(i, lengths[i])
        while gap := room - fills[place]:
            gain, taken, given = max(
                ((donors.longest(size + gap) - size, size, items) for size, items in _offers(bins[place], lengths).items()),
                key=lambda o: (o[0], -len(o[2])), default=(0, 0, ()),
            )
            if gain <= 0:
                break
            length = taken + gain
            item, other = next(iter(donors.items[length].items()))
            donors.remove(item, length)
            bins[other].remove(item)
            bins[place].append(item)
            for i in given:
                bins[place].remove(i)
                bins[other].append(i)
                donors.add(i, lengths[i], other)
            fills[place] += gain
            fills[other] -= gain
            heapq.heappush(queue, (-fills[other], other))
    return [b for b in bins if b]


def pack_lengths(lengths: list[int], room: int = SEQUENCE_TOKENS) -> list[list[int]]:
    """Numbers of the pieces that share each sequence; no length exceeds ``room``."""
    bins, fewest = _best_fit(lengths, room), -(-sum(lengths) // room)

    def squared(bins: list[list[int]]) -> int:
        return sum(sum(lengths[i] for i in b) ** 2 for b in bins)

    before = -1
    while len(bins) > fewest and (now := squared(bins)) > before:
        before, bins = now, _trade(bins, lengths, room)
    return bins


def fill_sequences(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` (with a ``length`` of 1 to ``sequence_tokens``) with ``sequence_id`` and ``offset``.

    All other columns pass through as they are.  Pieces are dealt evenly over the groups,
    whatever documents they come from; a group leaves at most a few sequences less than
    full.  Sequences are numbered with gaps.
    """
    pieces = written(pieces, "pieces")
    groups = max(1, -(-pieces.count() // group_pieces))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        group = pa.Table.from_batches(parts)
        lengths = group["length"].to_pylist()
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        first = TaskContext.get().partitionId() << 32
        for number, items in enumerate(pack_lengths(lengths, sequence_tokens)):
            at = 0
            for i in items:
                sequence[i], offset[i] = first + number, at
                at += lengths[i]
        filled = group.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
        yield from filled.to_batches(max_chunksize=10_000)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return pieces.repartition(groups).mapInArrow(fill, f"{schema}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed whole, with a checksum of each piece's ids; the vocabulary lies in ``$TOKENIZER_DIR``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    narrow = pieces.select(F.col("id").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return fill_sequences(narrow)
