"""Repairing the turn structure of conversations with the cheapest edits.

A repaired conversation has an optional system turn, then user and assistant turns in
pairs, or no turn at all.  Turns may be kept, given the role user or assistant, or
deleted, and empty turns may be inserted; each edit has a cost.

What a turn allows depends on its role and its fault alone, so a conversation is a short
list of runs of equal turns.  One turn is a min-plus matrix over the four states that a
conversation can be in, a run a power of it.  Binary powers are computed once per kind of
turn; they carry the costs from the end of a conversation to the start of every run, and
the edits are then chosen turn by turn along the cheapest way.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from roadfeed.llm.ranking import numbered
from roadfeed.session import written

# Costs of the edits, named by their initials: delete, insert, keep, rerole.
DELETE, INSERT, KEEP, REROLE = 3, 2, 0, 2
TRUNCATED = 1  # added for a truncated turn that isn't deleted

SPACE = r"\x20\x09-\x0D"
NEVER = 1 << 60
START, SYSTEM, USER, ASSISTANT = range(4)  # what the last turn was
_NEXT = (USER, USER, ASSISTANT, USER)  # the role that a new or reroled turn takes
_ROLE_NAMES = {"u": "user", "a": "assistant"}
_CHUNK = 4096

Vector = tuple[int, ...]


def _steps(kind: str, state: int) -> list[tuple[str, int, int]]:
    """The edits of one turn in a state, in the order of their initials: name, cost, next state."""
    role, fault = kind
    steps = [("D", DELETE, state)]
    if fault in "bd":  # blank or duplicate
        return steps
    extra = TRUNCATED if fault == "t" else 0
    after = _NEXT[state]
    own = {"s": SYSTEM if state == START else None, "u": USER, "a": ASSISTANT}.get(role)
    if own == after or (own == SYSTEM and state == START):
        steps.append(("K", KEEP + extra, own))
    if own != after:
        steps.append(("R", REROLE + extra, after))
    return steps


def _times(a: tuple[Vector, ...], b: tuple[Vector, ...]) -> tuple[Vector, ...]:
    """Min-plus product."""
    columns = list(zip(*b))
    return tuple(tuple(min(x + y for x, y in zip(row, col)) for col in columns) for row in a)


def _apply(a: tuple[Vector, ...], costs: Vector) -> Vector:
    return tuple(min(x + y for x, y in zip(row, costs)) for row in a)


def _inserts() -> tuple[Vector, ...]:
    """The cheapest insertions from each state to each other one; two reach every role."""
    rows = []
    for state in range(4):
        row, at = [NEVER] * 4, state
        for n in range(3):
            row[at] = min(row[at], n * INSERT)
            at = _NEXT[at]
        rows.append(tuple(row))
    return tuple(rows)


_INSERTS = _inserts()
_END = _apply(_INSERTS, (0, NEVER, NEVER, 0))


@cache
def _power(kind: str, exponent: int) -> tuple[Vector, ...]:
    """The transition over 2 ** exponent turns of a kind, with insertions before each."""
    if exponent:
        half = _power(kind, exponent - 1)
        return _times(half, half)
    step = [[NEVER] * 4 for _ in range(4)]
    for state in range(4):
        for _, cost, after in _steps(kind, state):
            step[state][after] = min(step[state][after], cost)
    return _times(_INSERTS, tuple(map(tuple, step)))


def _before(kind: str, turns: int, costs: Vector) -> Vector:
    """Costs to the end from before ``turns`` turns of a kind, given those from after them."""
    for exponent in range(turns.bit_length()):
        if turns >> exponent & 1:
            costs = _apply(_power(kind, exponent), costs)
    return costs


def cheapest_edits(runs: list[tuple[str, int]]) -> tuple[int, str, str]:
    """The cost, the edits and the roles they leave for runs of (kind of turn, length).

    A kind is the initial of the role and that of the fault: blank, duplicate, truncated
    or none.  Edits are initials in the order of the turns; of several cheapest ways the
    first in the order of their text is taken.  Roles are ``s``, ``u``, ``a``, and ``-`` for
    a deleted turn.
    """
    costs = [_END]
    for kind, turns in reversed(runs):
        costs.append(_before(kind, turns, costs[-1]))
    state, edits, roles = START, [], []

    def insert() -> None:
        nonlocal state
        state = _NEXT[state]
        edits.append("I")
        roles.append("-sua"[state])

    for (kind, turns), after in zip(runs, reversed(costs[:-1])):
        for done in range(0, turns, _CHUNK):
            size = min(_CHUNK, turns - done)
            left = [_before(kind, turns - done - size, after)]
            for _ in range(size):
                left.append(_apply(_power(kind, 0), left[-1]))
            for i in range(size, 0, -1):
                now, then = left[i], left[i - 1]
                while DELETE + then[state] != now[state] and INSERT + now[_NEXT[state]] == now[state]:
                    insert()
                name, _, state = next(s for s in _steps(kind, state) if s[1] + then[s[2]] == now[state])
                edits.append(name)
                roles.append("-" if name == "D" else "-sua"[state])
    while state not in (START, ASSISTANT):
        insert()
    return costs[-1][START], "".join(edits), "".join(roles)


def repair(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
           text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The audits and the repaired turns of all conversations in ``turns``.

    Audits have one row per conversation: ``id, n_turns, gaps, blank, duplicate, truncated,
    illegal, cost, audit``.  ``gaps`` counts the turn numbers missing between the first and
    the last, ``illegal`` the neighbouring roles that may not follow each other.  A turn
    counts for its first fault only: blank, said before in the same role, or ended without
    ``.``, ``!`` or ``?``.

    Repaired turns have ``id, place, role, text, edit``, where ``place`` orders the turns of
    a conversation and inserted turns have an empty text.

    Turns are taken in the order of their number, null first, then role and text.  A null
    role or text is blank; a null id is a conversation of its own.  Repeated rows are
    duplicates.  Turns of one conversation are dealt over many tasks for all work on
    texts; one task walks over its roles and faults.
    """
    rows = turns.select(
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{turn_col}`").alias("turn"),
        F.coalesce(F.col(f"`{role_col}`"), F.lit(" ")).alias("role"), F.coalesce(F.col(f"`{text_col}`"), F.lit(" ")).alias("text"),
    )
    order = [F.asc("id"), F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")]
    rows = written(numbered(rows, order, "turns").withColumn("said", F.sha2(F.col("text").cast("binary"), 256)), "numbered_turns")
    first = rows.groupBy("id", "role", "said").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = (
        F.when(~F.col("text").rlike(f"[^{SPACE}]"), "b")
        .when(F.col("first").isNull(), "d")
        .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), "t")
        .otherwise("-")
    )
    initial = F.substring("role", 1, 1)
    kinds = rows.join(first, "place", "left").select(
        "id", "place", F.col("turn").cast("long").cast("string").alias("turn"),
        F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("-"), fault).alias("kind"),
    )
    kind = rows.schema["id"].dataType
    # Numbers travel as text: pandas holds a column of them with nulls as floats, which round large ids.
    carried = "string" if isinstance(kind, NumericType) else kind.simpleString()
    sorted_kinds = kinds.withColumn("id", F.col("id").cast(carried)).repartition("id").sortWithinPartitions("id", "place")

    def audit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def stream():
            for batch in batches:
                ids = [None if pd.isna(i) else i for i in batch["id"]]
                yield from zip(ids, batch["place"], batch["turn"], batch["kind"])

        found = []
        for conversation, group in groupby(stream(), key=lambda row: row[0]):
            runs, faults, n, illegal, start, last = [], dict.fromkeys("bdt-", 0), 0, 0, None, None
            low = high = turn = None
            distinct = 0
            for _, place, number, symbol in group:
                if start is None:
                    start = place
                elif last + symbol[0] not in ("su", "ua", "au"):
                    illegal += 1
                n, last = n + 1, symbol[0]
                faults[symbol[1]] += 1
                if number is not None and number != turn:
                    turn, high, distinct = number, int(number), distinct + 1
                    low = high if low is None else low
                if runs and runs[-1][0] == symbol:
                    runs[-1][1] += 1
                else:
                    runs.append([symbol, 1])
            gaps = 0 if low is None else high - low + 1 - distinct
            found.append((conversation, start, n, gaps, faults["b"], faults["d"], faults["t"], illegal, *cheapest_edits(runs)))
            if len(found) == 1000:
                yield pd.DataFrame(found, columns=names)
                found = []
        yield pd.DataFrame(found, columns=names)

    names = ["id", "start", "n_turns", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "roles"]
    audits = written(
        sorted_kinds.mapInPandas(audit, f"id {carried}, {', '.join(f'{c} long' for c in names[1:9])}, audit string, roles string"),
        "audits",
    )

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns, part = ["id", "place", "source", "edit", "new_role"], []
        for batch in batches:
            for conversation, start, edits, roles in zip(batch["id"], batch["start"], batch["audit"], batch["roles"]):
                taken = 0
                for i, (edit, role) in enumerate(zip(edits, roles)):
                    if edit != "D":
                        part.append((conversation, i, -1 if edit == "I" else start + taken, edit, _ROLE_NAMES.get(role)))
                    taken += edit != "I"
                    if len(part) == 10_000:
                        yield pd.DataFrame(part, columns=columns)
                        part = []
        yield pd.DataFrame(part, columns=columns)

    edits = audits.select("id", "start", "audit", "roles").mapInPandas(
        expand, f"id {carried}, place long, source long, edit string, new_role string"
    )
    said = rows.select(F.col("place").alias("source"), "role", "text")
    repaired = edits.join(said, "source", "left").select(
        F.col("id").cast(kind).alias("id"), "place",
        F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("new_role")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), "edit",
    )
    return audits.withColumn("id", F.col("id").cast(kind)).drop("start", "roles"), repaired
