"""Conversation repair against an exhaustive search, on conversations made up here."""

import hashlib
import random
import sys
from collections import defaultdict
from functools import cache
from itertools import pairwise

import pytest

from ledgerrisk.llm.conversation_repair import END, backwards, opening_vector, repair_conversations, repair_reports

SCHEMA = "conv_id long, turn long, role string, text string, place long"
SPACE = " \t\n\x0b\x0c\r"


def cheapest(rows: list[tuple]) -> tuple[int, str, str]:
    """(cost, audit, repaired text) of the least repair, by trying every edit at every row."""
    seen, faults = set(), []
    for _, role, text in rows:
        faults.append("blank" if not text.strip(SPACE) else "duplicate" if (role, text) in seen else
                      "truncated" if text.strip(SPACE)[-1] not in ".!?" else None)
        seen.add((role, text))
    follows = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}

    @cache
    def solve(place: int, state: str, inserted: int) -> tuple:
        options = [(0, "", ())] if place == len(rows) and state in ("", "a") else []
        if inserted < 2:
            for role in ("user", "assistant"):
                if (state, role[0]) in follows:
                    cost, audit, kept = solve(place, role[0], inserted + 1)
                    options.append((cost + 5, "I" + audit, (role + ":", *kept)))
        if place < len(rows):
            _, role, text = rows[place]
            cost, audit, kept = solve(place + 1, state, 0)
            options.append((cost + 2, "D" + audit, kept))
            if faults[place] not in ("blank", "duplicate"):
                extra = 5 if faults[place] else 0
                for edit, new, own in (("K", role, 0), ("R", "user", 1), ("R", "assistant", 1)):
                    if (state, new[:1]) in follows and new[:1] in "sua":
                        cost, audit, kept = solve(place + 1, new[:1], 0)
                        options.append((cost + own + extra, edit + audit, (f"{new}:{text}", *kept)))
        return min(options, default=(10**9, "", ()))

    sys.setrecursionlimit(20_000)  # one level for each row
    cost, audit, kept = solve(0, "", 0)
    return cost, audit, hashlib.sha256("\n".join(kept).encode()).hexdigest(), *(faults.count(f) for f in ("blank", "duplicate", "truncated"))


def expected(rows: list[tuple]) -> dict:
    conversations = defaultdict(list)
    for conversation, turn, role, text, *_ in rows:
        conversations[conversation].append((turn, role or "", text or ""))
    found = {}
    for conversation, own in conversations.items():
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
        turns = {t for t, *_ in own if t is not None}
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(own))
        found[conversation] = (max(turns) - min(turns) + 1 - len(turns) if turns else 0, illegal, *cheapest(own))
    return found


def reports(turns) -> dict:
    return {r.conv_id: (r.gaps, r.illegal, r.cost, r.audit, r.repaired_sha256, r.blank, r.duplicate, r.truncated)
            for r in repair_reports(repair_conversations(turns)).collect()}


def made_up(seed: int, conversations: int, longest: int) -> list[tuple]:
    draw = random.Random(seed)
    rows = []
    for conversation in range(conversations):
        for turn in range(draw.randint(1, longest)):
            role = ("user", "assistant")[turn % 2] if draw.random() < 0.6 else draw.choice(["system", "user", "assistant", "tool", "", None])
            text = draw.choice(["Yes.", "No!", "Why?", "cut of", "", " \n", None, f"{turn} is fine. ", f"{turn} more", "ünï　"])
            rows.append((conversation, draw.choice([turn, turn, turn, 3 * turn, None]), role, text, 0))
            if draw.random() < 0.1:
                rows.append(rows[-1])
    return rows


def test_repairs_are_the_cheapest(spark):
    rows = made_up(1, 300, 9) + [(None, 1, "user", "Without an id.", 0), (None, 2, "assistant", "Fine.", 0)]
    assert reports(spark.createDataFrame(rows, SCHEMA)) == expected(rows)


@pytest.fixture
def small_ranges(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_long_conversations_are_stitched(spark, small_ranges):
    """Two conversations hold most rows, so each spans several ranges; one has a hot group of copies."""
    rows = [(7, turn, role, text, 0) for _, turn, role, text, _ in made_up(2, 60, 9)]
    rows = [(7, place, role, text, 0) for place, (_, _, role, text, _) in enumerate(rows)]
    rows += [(8, place, "system", f"{place} alone.", 0) for place in range(150)] + [(9, 5, "user", "Again.", 0)] * 150
    rows += made_up(3, 5, 6)
    assert reports(spark.createDataFrame(rows, SCHEMA).repartition(5)) == expected(rows)


def test_fix_up_stops_where_vectors_agree():
    codes = bytes(random.Random(4).randrange(12) for _ in range(500))
    guess, true = END, (0, 3, 1, 5)
    opening = backwards(codes, guess)[0]
    assert opening_vector(codes, true, guess, opening) == backwards(codes, true)[0]


def test_empty_table(spark):
    assert reports(spark.createDataFrame([], SCHEMA)) == {}
