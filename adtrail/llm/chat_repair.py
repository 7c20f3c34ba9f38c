"""Repair of chats with missing, repeated, cut off or misplaced turns.

A sound chat is empty, or has an optional system turn and then pairs of a user and an
assistant turn.  The cheapest edits that make a chat sound are found by interval parsing.
The grammar's symbols are pairs of states (p, q): turns that lead a chat from p to q.
Its rules are in Chomsky normal form, (p, q) -> (p, r) (r, q), and a single turn is kept,
given another role or deleted.  The cell of a span holds for each symbol the least
(cost, audit), the audit being the edits' initials; inserted turns may follow any span.

Spans grow by joining neighbours, so their length doubles each time.  As the symbols tell
all that a span needs to know of its surroundings, each way to cut a span gives the same
cell, and one way is enough.  The work thus grows with the turns, and a chat of any length
is parsed in pieces by many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.llm.frames import saved

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1

START, SYSTEM, USER, ASSISTANT = range(4)

#: The state after a turn, by the state before it and the initial of the turn's role.
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}

SOUND_ENDS = (START, ASSISTANT)

WHITE = " \t\n\v\f\r"

#: The most turns that are parsed, stored and repaired as one piece.
PIECE = 256

Cells = dict[tuple[int, int], tuple[int, str]]


def join_spans(left: Cells, right: Cells) -> Cells:
    """The cells of two neighbouring spans taken as one."""
    best: Cells = {}
    for (p, r), (cost, audit) in left.items():
        for q in range(4):
            if (r, q) in right:
                more, rest = right[r, q]
                found = cost + more, audit + rest
                if (p, q) not in best or found < best[p, q]:
                    best[p, q] = found
    return best


def _inserted() -> Cells:
    """The empty span with any turns inserted into it."""
    one = {(p, p): (0, "") for p in range(4)} | {
        (p, q): (INSERT, "I") for (p, role), q in NEXT.items() if role != "s"}
    while (more := join_spans(one, one)) != one:
        one = more
    return one


INSERTED = _inserted()


@lru_cache(maxsize=64)
def _turn(kind: str) -> Cells:
    """The cells of one turn: its role's initial, a capital if it is cut off, or x if it must go."""
    cells: Cells = {(p, p): (DELETE, "D") for p in range(4)}
    if kind != "x":
        extra = TRUNCATED if kind.isupper() else 0
        for (p, role), q in NEXT.items():
            if role == kind.lower():
                cells[p, q] = KEEP + extra, "K"
            elif role != "s":
                cells[p, q] = min(cells.get((p, q), (99, "")), (REROLE + extra, "R"))
    return join_spans(cells, INSERTED)


def join_all(spans: Iterable[Cells]) -> Cells:
    """The cells of a whole row of spans, from short to long."""
    spans = list(spans)
    while len(spans) > 1:
        pairs = [join_spans(a, b) for a, b in zip(spans[::2], spans[1::2])]
        spans = pairs + spans[2 * len(pairs):]
    return spans[0] if spans else INSERTED


@lru_cache(maxsize=4096)
def parse(kinds: str) -> Cells:
    """The cells of a piece, given its turns' kinds."""
    return join_all(map(_turn, kinds))


def cheapest(spans: Iterable[Cells]) -> tuple[int, str]:
    """(cost, audit) of the best repair of a whole chat."""
    cells = join_spans(INSERTED, join_all(spans))
    return min(cells[START, q] for q in SOUND_ENDS if (START, q) in cells)


@dataclass
class _Piece:
    """Neighbouring turns of one chat."""

    chat: object
    number: int
    kinds: str = ""
    turns: list[dict | None] = field(default_factory=list)
    blank: int = 0
    duplicate: int = 0
    truncated: int = 0
    illegal: int = 0
    first_role: str | None = None
    last_role: str | None = None
    first_turn: int | None = None
    last_turn: int | None = None
    distinct_turns: int = 0

    def add(self, turn: int | None, role: str, text: str, again: bool) -> None:
        end = text.rstrip(WHITE)[-1:]
        if not end:
            self.blank += 1
        elif again:
            self.duplicate += 1
        elif end not in ".!?":
            self.truncated += 1
        gone = not end or again
        initial = role[:1]
        kind = initial if initial in ("s", "u", "a") else "o"
        self.kinds += "x" if gone else kind if end in ".!?" else kind.upper()
        self.turns.append(None if gone else {"role": role, "text": text})
        if self.last_role is not None:
            self.illegal += self.last_role + initial not in ("su", "ua", "au")
        else:
            self.first_role = initial
        self.last_role = initial
        if turn is not None and turn != self.last_turn:
            self.distinct_turns += 1
            self.last_turn = turn
            self.first_turn = turn if self.first_turn is None else self.first_turn


PIECE_FIELDS = ("part int, number long, kinds string, turns array<struct<role:string,text:string>>, blank long, "
                "duplicate long, truncated long, illegal long, first_role string, last_role string, first_turn long, "
                "last_turn long, distinct_turns long, cells array<struct<p:int,q:int,cost:long,audit:string>>")


def _columns(rows: list[dict], chat_type: pa.DataType, types: dict[str, pa.DataType]) -> pa.RecordBatch:
    types = {"chat": chat_type, **types}
    return pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], t) for c, t in types.items()], names=list(types))


_TEXT, _LONG, _INT = pa.string(), pa.int64(), pa.int32()
_PIECE_TYPES = {
    "part": _INT, "number": _LONG, "kinds": _TEXT, "turns": pa.list_(pa.struct([("role", _TEXT), ("text", _TEXT)])),
    **dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), _LONG), "first_role": _TEXT, "last_role": _TEXT,
    **dict.fromkeys(("first_turn", "last_turn", "distinct_turns"), _LONG),
    "cells": pa.list_(pa.struct([("p", _INT), ("q", _INT), ("cost", _LONG), ("audit", _TEXT)]))}


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted turns (chat, turn, role, text, copies, again) to parsed pieces."""
    part, number, piece, kind = TaskContext.get().partitionId(), 0, None, None

    def row(p: _Piece) -> dict:
        cells = [{"p": a, "q": b, "cost": cost, "audit": audit} for (a, b), (cost, audit) in parse(p.kinds).items()]
        return {**vars(p), "part": part, "cells": cells}
    for rows in batches:
        done, kind = [], rows.schema.field("chat").type
        for chat, turn, role, text, copies, again in zip(*[c.to_pylist() for c in rows.columns]):
            for copy in range(copies):
                if piece is None or chat != piece.chat or len(piece.kinds) >= PIECE:
                    if piece:
                        done.append(row(piece))
                    piece, number = _Piece(chat, number), number + 1
                piece.add(turn, role, text, again or copy > 0)
                if len(done) >= 1000:
                    yield _columns(done, kind, _PIECE_TYPES)
                    done = []
        yield _columns(done, kind, _PIECE_TYPES)
    if piece:
        yield _columns([row(piece)], kind, _PIECE_TYPES)


PLAN_TYPES = {"part": _INT, "number": _LONG, "edits": _TEXT, "state": _INT, "place": _LONG, "first": pa.bool_(),
              **dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), _LONG), "audit": _TEXT}
PLAN_FIELDS = ("part int, number long, edits string, state int, place long, first boolean, gaps long, blank long, "
               "duplicate long, truncated long, illegal long, cost long, audit string")


def _walk(kinds: str, edits: str, state: int) -> Iterator[tuple[str, int | None, int]]:
    """(edit, place of the turn or None if inserted, state after it) along a piece."""
    place = 0
    for edit in edits:
        if edit == "K":
            state = NEXT[state, kinds[place].lower()]
        elif edit in "IR":
            state = ASSISTANT if state == USER else USER
        yield edit, None if edit == "I" else place, state
        place += edit != "I"


def _decide(pieces: list[dict]) -> Iterator[dict]:
    """How to edit each piece of one chat, and what is wrong with the chat."""
    cost, audit = cheapest({(c["p"], c["q"]): (c["cost"], c["audit"]) for c in p["cells"]} for p in pieces)
    total = {c: sum(p[c] for p in pieces) for c in ("blank", "duplicate", "truncated", "illegal")}
    turns, last_turn, last_role = 0, None, None
    for p in pieces:
        if last_role is not None:
            total["illegal"] += last_role + p["first_role"] not in ("su", "ua", "au")
        last_role = p["last_role"]
        if p["distinct_turns"]:
            turns += p["distinct_turns"] - (p["first_turn"] == last_turn)
            last_turn = p["last_turn"]
    first_turn = next((p["first_turn"] for p in pieces if p["distinct_turns"]), None)
    total |= {"gaps": last_turn - first_turn + 1 - turns if turns else 0, "cost": cost}
    start, state, place = 0, START, 0
    for nth, p in enumerate(pieces):
        end, left = start, len(p["kinds"])
        # Inserted turns belong to the piece before them, at the very start to the first.
        while end < len(audit) and (left or audit[end] == "I"):
            left -= audit[end] != "I"
            end += 1
        edits = audit[start:end]
        yield {"chat": p["chat"], "part": p["part"], "number": p["number"], "edits": edits, "state": state, "place": place,
               "first": nth == 0, "audit": audit if nth == 0 else None, **total}
        for _, _, state in _walk(p["kinds"], edits, state):
            pass
        start, place = end, place + len(edits) - edits.count("D")


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces without their texts, those of a chat together and in order, to what is done with them."""
    held: list[dict] = []
    kind = None
    for rows in batches:
        done, kind = [], rows.schema.field("chat").type
        for piece in rows.to_pylist():
            if held and piece["chat"] != held[0]["chat"]:
                done.extend(_decide(held))
                held = []
            held.append(piece)
        yield _columns(done, kind, PLAN_TYPES)
    if held:
        yield _columns(list(_decide(held)), kind, PLAN_TYPES)


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces with their edits to the turns of the repaired chats."""
    for rows in batches:
        done = []
        for piece in rows.to_pylist():
            place = piece["place"]
            for edit, nth, state in _walk(piece["kinds"], piece["edits"], piece["state"]):
                if edit == "D":
                    continue
                turn = piece["turns"][nth] if edit != "I" else {"text": ""}
                role = turn["role"] if edit == "K" else "assistant" if state == ASSISTANT else "user"
                done.append({"chat": piece["chat"], "place": place, "edit": edit, "role": role, "text": turn["text"]})
                place += 1
        yield _columns(done, rows.schema.field("chat").type, {"place": _LONG, "edit": _TEXT, "role": _TEXT, "text": _TEXT})


def repair_chats(turns: DataFrame, id_column: str = "conv_id") -> tuple[DataFrame, DataFrame]:
    """(findings, messages) for the columns id, turn, role and text of ``turns``.

    Findings, one row per chat: gaps, turn numbers missing between the least and the
    greatest; blank, duplicate (role and text seen earlier in the chat) and truncated
    (no end mark) turns, each by its first fault; illegal, neighbours whose roles can't
    follow one another; cost and audit of the repair.  Messages are the repaired chats:
    place (from 0), edit (K, R or I), role and text.  A chat of which nothing is left has none.

    Turns follow their numbers, NULL first, equal numbers by role and text.  A NULL role or
    text counts as a space.  Ids may be NULL.  Cut off turns stay as they are.
    """
    blank = F.lit(" ")
    kind = turns.schema[id_column].dataType.simpleString()
    rows = turns.select(F.col(id_column).alias("chat"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce(F.col("role").cast("string"), blank).alias("role"),
                        F.coalesce(F.col("text").cast("string"), blank).alias("text"))
    said = F.xxhash64("role", "text").alias("said")
    at = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")
    # Where a turn was said first, for those that come again under another number.
    repeated = rows.select("chat", said, at.alias("at")).groupBy("chat", "said") \
        .agg(F.min("at").alias("earliest"), F.max("at").alias("latest")).where("earliest <> latest") \
        .select(F.col("chat").alias("_chat"), F.col("said").alias("_said"), "earliest")
    single = rows.groupBy("chat", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies")).withColumn("said", said)
    marked = saved(single.join(repeated, single["chat"].eqNullSafe(repeated["_chat"]) & (single["said"] == repeated["_said"]), "left")
                   .select("chat", "turn", "role", "text", "copies", F.coalesce(at > F.col("earliest"), F.lit(False)).alias("again")))
    order = [F.asc("chat"), F.asc_nulls_first("turn"), F.asc("role")]
    pieces = saved(marked.repartitionByRange(*order, F.substring("text", 1, 64).asc()).sortWithinPartitions(*order, "text")
                   .mapInArrow(_cut, f"chat {kind}, {PIECE_FIELDS}"))
    plan = saved(pieces.drop("turns").repartition("chat").sortWithinPartitions("chat", "part", "number")
                 .mapInArrow(_plan, f"chat {kind}, {PLAN_FIELDS}"))
    findings = plan.where("first").select(F.col("chat").alias(id_column), "gaps", "blank", "duplicate", "truncated",
                                          "illegal", "cost", "audit")
    messages = pieces.select("chat", "part", "number", "kinds", "turns") \
        .join(plan.select("part", "number", "edits", "state", "place"), ["part", "number"]) \
        .select("chat", "kinds", "turns", "edits", "state", "place") \
        .mapInArrow(_apply, f"chat {kind}, place long, edit string, role string, text string")
    return findings, messages.withColumnRenamed("chat", id_column)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chat, digest, kind = None, None, None
    for rows in batches:
        done, kind = [], rows.schema.field("chat").type
        for own, role, text in zip(*[rows.column(c).to_pylist() for c in ("chat", "role", "text")]):
            if digest is None or own != chat:
                if digest:
                    done.append({"chat": chat, "sha256": digest.hexdigest()})
                chat, digest = own, hashlib.sha256(f"{role}:{text}".encode())
            else:
                digest.update(f"\n{role}:{text}".encode())
        yield _columns(done, kind, {"sha256": _TEXT})
    if digest:
        yield _columns([{"chat": chat, "sha256": digest.hexdigest()}], kind, {"sha256": _TEXT})


def chat_digests(messages: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """(id column, sha256) of each chat's lines ``role:text``, joined by line feeds; texts stream by one at a time."""
    kind = messages.schema[id_column].dataType.simpleString()
    return messages.select(F.col(id_column).alias("chat"), "place", "role", "text").repartition("chat") \
        .sortWithinPartitions("chat", "place").mapInArrow(_digest, f"chat {kind}, sha256 string") \
        .withColumnRenamed("chat", id_column)
