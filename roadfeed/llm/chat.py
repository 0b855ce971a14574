"""Formatting conversations for training, with a loss mask from token offsets.

A conversation is rendered whole, ``<|turn|>role<|text|>text<|end|>`` per turn, and
encoded once with character offsets.  The spans of the assistant's texts and of the
tokens are both sorted, so binary search finds the tokens of each text.  The three
control strings are special tokens: no other token reaches across them, and the mask
covers the assistant's texts exactly.

Roles and texts may contain control strings.  They are escaped by one backslash
between ``<`` and ``|`` (strings that already have backslashes there get one more),
which ``parse`` takes back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadfeed.llm.packing import load_vocabulary

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"
FORMATTED = "formatted string, ids array<int>, starts array<int>, ends array<int>, loss array<struct<first:int,last:int>>"
_OPENING = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    return _OPENING.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


class Rendered(NamedTuple):
    text: str
    learned: list[tuple[int, int]]  # character spans of the texts that the loss covers


def render(turns: list[tuple[str, str]]) -> Rendered:
    parts, learned, at = [], [], 0
    for role, text in turns:
        head, body = TURN + escape(role) + TEXT, escape(text)
        if role == LEARNED_ROLE:
            learned.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return Rendered("".join(parts), learned)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns that ``render`` was given."""
    turns = []
    for turn in formatted.split(TURN)[1:]:
        role, text = turn.split(TEXT)
        turns.append((unescape(role), unescape(text[: -len(END)])))
    return turns


def character_offsets(text: str, token_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The characters where each token starts and ends, from the tokens' lengths in bytes.

    Tokens that share the bytes of one character all cover it.
    """
    ends = np.cumsum(token_bytes)
    begun = np.cumsum((np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80)  # characters begun up to each byte
    return (begun[ends - token_bytes] - 1).astype(np.int32), begun[ends - 1].astype(np.int32)


def token_ranges(learned: list[tuple[int, int]], starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """For each sorted character span the tokens ``first`` to ``last`` (exclusive) inside it."""
    spans = np.array(learned, np.int64).reshape(-1, 2)
    first, last = np.searchsorted(starts, spans[:, 0]), np.searchsorted(ends, spans[:, 1], "right")
    return [(a, b) for a, b in zip(first.tolist(), last.tolist()) if a < b]


def format_conversations(turns: DataFrame, ranks_file: str, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: ``id, formatted, ids, starts, ends, loss``.

    ``starts`` and ``ends`` are the tokens' character offsets; ``loss`` lists the token
    ranges to learn.  Turns are ordered by ``turn_col``, ties by role and text, so
    repeated rows give the same result in any order.  Null roles and texts are empty;
    rows without an id form one conversation.
    """
    said = lambda c: F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(""))
    turn = F.struct(F.col(f"`{turn_col}`").alias("turn"), said(role_col).alias("role"), said(text_col).alias("text"))
    whole = turns.groupBy(F.col(f"`{id_col}`").alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    @F.pandas_udf(FORMATTED)
    def encode(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        vocabulary = load_vocabulary(ranks_file, (TURN, TEXT, END))
        token_bytes = vocabulary.byte_lengths()
        for roles, texts in batches:
            rows = []
            for conversation in zip(roles, texts):
                text, learned = render(list(zip(*conversation)))
                ids = vocabulary.encode(text)
                starts, ends = character_offsets(text, token_bytes[ids])
                loss = [{"first": a, "last": b} for a, b in token_ranges(learned, starts, ends)]
                rows.append((text, ids.astype(np.int32), starts, ends, loss))
            yield pd.DataFrame(rows, columns=["formatted", "ids", "starts", "ends", "loss"])

    return whole.select("id", encode("turns.role", "turns.text").alias("made")).select("id", "made.*")


def learned_text(formatted: str, starts: np.ndarray, ends: np.ndarray, loss: list[tuple[int, int]]) -> str:
    """The text under the loss mask, without escapes."""
    return "".join(unescape(formatted[starts[a] : ends[b - 1]]) for a, b in loss)
