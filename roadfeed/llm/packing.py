"""Packing documents into training sequences of power-of-two lengths.

A document of n tokens is cut by the binary digits of n: as many pieces of the
full length as fit, then one piece for each one-bit of the rest, longest first.
Every piece is a sequence of its own, so no sequence crosses documents and none
needs padding.  ``bucket`` is the binary logarithm of the length: a loader reads
one bucket at a time and gets equal lengths.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

SEQUENCE_TOKENS = 2048
END_ID = 1
# How the vocabulary's published rules split text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


END_OF_TEXT = "<|endoftext|>"  # one id wherever a text spells it, the one after the last rank


def _long_space(marks: list[str]) -> re.Pattern:
    """Long runs of white space, each to be encoded by itself.

    The rules above step back through white space, which fails on a run of a million.  A run
    is one piece but for its last character, which goes with what follows unless that is one
    of ``marks``; the class is Unicode white space, without the separators that Python adds to it.
    """
    return re.compile(rf"([^\S\x1c-\x1f]{{10000,}}(?=[^\S\x1c-\x1f]|{'|'.join(map(re.escape, marks))}|\Z))")


class Vocabulary(NamedTuple):
    text: object  # encodes by the published rules
    space: object  # encodes a run of white space whole
    long_space: re.Pattern

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text`` as little-endian unsigned 32-bit numbers."""
        parts = self.long_space.split(text)
        ids = [
            self.space.encode_to_numpy(part) if i % 2 else self.text.encode_to_numpy(part, allowed_special="all")
            for i, part in enumerate(parts)
        ]
        return np.concatenate(ids).astype("<u4")

    def byte_lengths(self) -> np.ndarray:
        """The length in bytes of each id's token."""
        return np.array([len(self.text.decode_single_token_bytes(i)) for i in range(self.text.n_vocab)])


def load_vocabulary(ranks_file: str, marks: tuple[str, ...] = ()) -> Vocabulary:
    """The byte-level vocabulary of a file of base64 tokens and their ranks.

    ``marks`` are further strings that have one id each, after that of ``END_OF_TEXT``.
    """
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    whole = {mark: len(ranks) + i for i, mark in enumerate([END_OF_TEXT, *marks])}
    return Vocabulary(
        tiktoken.Encoding("text", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=whole),
        tiktoken.Encoding("space", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={}),
        _long_space(list(whole)),
    )


def piece_lengths(tokens: int, longest: int = SEQUENCE_TOKENS) -> list[int]:
    """Powers of two that add up to ``tokens``, longest first; ``longest`` is a power of two."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text",
         sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row per piece: ``id, start, length, ids, doc_tokens, bucket, sequence_id, offset``.

    ``ids`` are little-endian unsigned 32-bit numbers; ``start`` counts the document's
    ids before the piece.  Each document ends with ``end_id``, so a null or empty
    text still gives one piece of one token.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary, end = load_vocabulary(ranks_file), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"], batch["text"]):
                ids, start = vocabulary.encode(text or "").tobytes() + end, 0
                for length in piece_lengths(len(ids) // 4, sequence_tokens):
                    rows.append((doc, start, length, ids[4 * start : 4 * (start + length)], len(ids) // 4, length.bit_length() - 1))
                    start += length
            yield pd.DataFrame(rows, columns=["id", "start", "length", "ids", "doc_tokens", "bucket"]).astype({"id": batch["id"].dtype})

    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    kind = rows.schema["id"].dataType
    # Numbers travel as text: pandas holds a column of them with nulls as floats, which round large ids.
    carried = "string" if isinstance(kind, NumericType) else kind.simpleString()
    pieces = rows.withColumn("id", F.col("id").cast(carried)).mapInPandas(cut, f"id {carried}, start long, length long, ids binary, doc_tokens long, bucket int")
    return pieces.withColumns({"id": F.col("id").cast(kind), "sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed, with a checksum of each piece's ids; the vocabulary lies in ``$TOKENIZER_DIR``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return pieces.select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "bucket"
    )
