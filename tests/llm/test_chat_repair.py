"""Chat repair against a search through all edits; the chats are made up for the tests."""

import hashlib
import itertools
import random
from functools import lru_cache

import pytest

from adtrail.llm import chat_repair
from adtrail.llm.chat_repair import chat_digests, repair_chats

WHITE = " \t\n\v\f\r"


def sound_roles(length):
    """The role initials of each sound chat of this length."""
    return ["ua" * (length // 2)] if length % 2 == 0 else ["s" + "ua" * (length // 2)] if length > 1 else []


@lru_cache(None)
def best_edits(turns):
    """(cost, audit, roles) over all edits of (role initial, must go, truncated) turns."""
    found = []
    for edits in itertools.product("KRD", repeat=len(turns)):
        if any(gone and e != "D" for e, (_, gone, _) in zip(edits, turns)):
            continue
        for inserts in itertools.product(range(3), repeat=len(turns) + 1):
            audit = "I" * inserts[0] + "".join(e + "I" * n for e, n in zip(edits, inserts[1:]))
            left = "?" * inserts[0] + "".join(
                {"K": t[0], "R": "?", "D": ""}[e] + "?" * n for e, t, n in zip(edits, turns, inserts[1:]))
            cost = sum({"K": 0, "R": 2, "D": 3}[e] + (t[2] and e != "D") for e, t in zip(edits, turns)) + 2 * sum(inserts)
            for roles in sound_roles(len(left)):
                if all(a == b or a == "?" and b != "s" for a, b in zip(left, roles)):
                    found.append((cost, audit, roles))
    return min(found)


def expected(rows):
    rows = sorted((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for t, r, x in rows)
    turns, seen, faults = [], set(), {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, _, role, text in rows:
        last = text.rstrip(WHITE)[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        turns.append((role[:1] or "-", fault in ("blank", "duplicate"), fault == "truncated"))
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    numbers = {t for known, t, _, _ in rows if known}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    cost, audit, roles = best_edits(tuple(turns))
    lines, place = [], 0
    for edit in audit:
        role, text = (rows[place][2:] if edit != "I" else ("", ""))
        place += edit != "I"
        if edit != "D":
            made = {"u": "user", "a": "assistant"}.get(roles[len(lines)])
            lines.append(f"{role if edit == 'K' else made}:{text}")
    return (gaps, *faults.values(), illegal, cost, audit), lines


@pytest.mark.parametrize("piece", [2, 256])
def test_repair_equals_a_search_through_all_edits(spark, monkeypatch, piece):
    monkeypatch.setattr(chat_repair, "PIECE", piece)
    rand = random.Random(piece)
    texts = ["Yes.", "No!", "And then", "", None, " \n", "é?", "Yes. \t", "Why"]
    chats = {None: [(1, "user", "Hm."), (2, "assistant", "Yes.")]}
    for chat in range(150):
        chats[chat] = [(rand.choice([None, turn, turn, turn, 2]), rand.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""]),
                        rand.choice(texts)) for turn in range(rand.randrange(1, 5))]
    rows = [(chat, *turn) for chat, turns in chats.items() for turn in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    findings, messages = repair_chats(table)
    found = {r[0]: tuple(r)[1:] for r in findings.collect()}
    digests = dict(map(tuple, chat_digests(messages).collect()))
    lines = {}
    for r in messages.orderBy("place").collect():
        assert r.place == len(lines.setdefault(r.conv_id, []))
        lines[r.conv_id].append(f"{r.role}:{r.text}")
    for chat, turns in chats.items():
        facts, repaired = expected(turns)
        assert (chat, found[chat], lines.get(chat, [])) == (chat, facts, repaired)
        assert digests.get(chat) == (hashlib.sha256("\n".join(repaired).encode()).hexdigest() if repaired else None)


def test_a_chat_of_many_turns_is_parsed_in_pieces(spark):
    rows = [(7, n, ["user", "assistant"][n % 2], f"Turn {n}.") for n in range(3000)] + [(7, 5000, "user", "Turn 0.")] * 900
    findings, messages = repair_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4))
    assert [tuple(r) for r in findings.collect()] == [(7, 2000, 0, 900, 0, 900 - 1, 2700, "K" * 3000 + "D" * 900)]
    assert messages.count() == 3000
    assert repair_chats(findings.limit(0).selectExpr("conv_id", "cost AS turn", "audit AS role", "audit AS text"))[0].count() == 0
