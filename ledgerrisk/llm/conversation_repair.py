"""Repairs damaged conversations with the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by user and
assistant turns in alternation.  The edits of each row are found by a Viterbi
search over four states: what the last turn kept so far is.  Costs run from the
end of a conversation to its start, and the edits are then traced forwards.

Rows are sorted into ranges of equal size, so a long conversation is spread over
many tasks.  Its pieces are searched side by side, each from a guessed vector of
costs.  Fix-up passes then repeat a piece with the vector that the next one
really starts with, and stop in it as soon as old and new vectors differ only by
a constant, since all earlier decisions are then the same.  Mostly that takes a
few rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerrisk.config import materialize
from ledgerrisk.llm.storage import stored

Vector = tuple[int, int, int, int]

#: States: nothing kept yet, a system turn last, a user turn last, an assistant turn last.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: State after a user or assistant turn is added, and that turn's role.
ADDED = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
#: Cost of completing a conversation by state: a system turn needs two more turns, a user turn one.
END: Vector = (0, 2 * INSERT, INSERT, 0)

# A row's code is three times its kind of role plus 1 if it must be deleted or 2 if it is truncated.
KINDS = ["s", "u", "a"]
_OPENS = {0: {NOTHING: SYSTEM}, 1: {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, 2: {USER: ASSISTANT}, 3: {}}

EDITS = ("conv_id long, place long, edit string, copies long, role string, text string, turn long, initial string, fault string, cost long")
REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")

Batches = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _choices(state: int, code: int, after: Vector) -> dict[str, tuple[int, int]]:
    """For each edit that uses up a row: the cost from here on and the next state."""
    kind, fault = divmod(code, 3)
    found = {"D": (DELETE + after[state], state)}
    if fault != 1:
        extra = TRUNCATED if fault == 2 else 0
        if state in _OPENS[kind]:
            found["K"] = extra + after[_OPENS[kind][state]], _OPENS[kind][state]
        found["R"] = extra + REROLE + after[ADDED[state]], ADDED[state]
    return found


@lru_cache(maxsize=1 << 16)
def before(code: int, after: Vector) -> Vector:
    """Costs ahead of a row from those behind it, less their minimum."""
    own = [min(cost for cost, _ in _choices(state, code, after).values()) for state in range(4)]
    user, assistant = min(own[USER], INSERT + own[ASSISTANT]), min(own[ASSISTANT], INSERT + own[USER])
    costs = (min(own[NOTHING], INSERT + user), min(own[SYSTEM], INSERT + user), user, assistant)
    return tuple(cost - min(costs) for cost in costs)


@lru_cache(maxsize=1 << 16)
def trace(state: int, code: int, after: Vector) -> tuple[str, int]:
    """The least of the cheapest edits at a row, insertions ahead of it included, and the state behind it."""
    edits = ""
    while True:
        choices = {s: _choices(s, code, after) for s in {state, ADDED[state], ADDED[ADDED[state]]}}
        best = {s: min(cost for cost, _ in c.values()) for s, c in choices.items()}
        added = INSERT + min(best[ADDED[state]], INSERT + best[ADDED[ADDED[state]]])
        least = min(best[state], added)
        options = {edit: then for edit, (cost, then) in choices[state].items() if cost == least}
        if added == least:
            options["I"] = ADDED[state]
        edit = min(options)
        edits, state = edits + edit, options[edit]
        if edit != "I":
            return edits, state


def backwards(codes: bytes, after: Vector) -> list[Vector]:
    """The costs behind each row and, as the first item, ahead of them all."""
    vectors = [after]
    for code in reversed(codes):
        vectors.append(before(code, vectors[-1]))
    return vectors[::-1]


def opening_vector(codes: bytes, after: Vector, guessed: Vector | None = None, guessed_opening: Vector | None = None) -> Vector:
    """The costs ahead of all rows; ends early where those of an earlier guess differ only by a constant."""
    for code in reversed(codes):
        if after == guessed:
            return guessed_opening
        after = before(code, after)
        guessed = guessed and before(code, guessed)
    return after


# ---- the pieces of conversations at the edges of the sorted ranges

_EDGES = "piece long, conv_id long, codes binary"


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[int | None, int, int]]:
    """(conversation, first row, row after the last) of consecutive rows of one conversation."""
    start = 0
    ids = batch.column(batch.schema.get_field_index("conv_id")).to_pylist()
    for place in range(1, len(ids) + 1):
        if place == len(ids) or ids[place] != ids[start]:
            yield ids[start], start, place
            start = place


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The codes of the first and the last conversation of a range; these may go on in the next ranges."""
    pieces: list[tuple[int | None, list[bytes]]] = []
    for batch in batches:
        codes = bytes(batch.column(1).to_pylist())
        for conversation, start, end in _runs(batch):
            if not pieces or pieces[-1][0] != conversation:
                pieces[1:] = [(conversation, [])] if pieces else []
                pieces = pieces or [(conversation, [])]
            pieces[-1][1].append(codes[start:end])
    if pieces:
        first = 2 * TaskContext.get().partitionId()
        yield pa.RecordBatch.from_arrays([
            pa.array([first, first + 1][: len(pieces)], pa.int64()), pa.array([c for c, _ in pieces], pa.int64()),
            pa.array([b"".join(codes) for _, codes in pieces], pa.binary())], ["piece", "conv_id", "codes"])


def _on_pieces(edges: DataFrame, wanted: dict[int, tuple], solve: Callable[..., tuple]) -> dict[int, tuple]:
    """``solve(codes, *wanted[piece])`` for each wanted piece, four numbers each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(row["piece"], solve(row["codes"], *wanted[row["piece"]])) for row in batch.to_pylist() if row["piece"] in wanted]
            yield pa.RecordBatch.from_pydict({"piece": pa.array([p for p, _ in rows], pa.int64()),
                                              "found": pa.array([list(v) for _, v in rows], pa.list_(pa.int64()))})
    return {r.piece: tuple(r.found) for r in edges.select("piece", "codes").mapInArrow(run, "piece long, found array<long>").collect()}


def _states_behind(codes: bytes, after: Vector) -> tuple[int, ...]:
    vectors, reached = backwards(codes, after)[1:], list(range(4))
    for code, vector in zip(codes, vectors):
        reached = [trace(state, code, vector)[1] for state in reached]
    return tuple(reached)


def _stitch(edges: DataFrame) -> tuple[dict[int, Vector], dict[int, int]]:
    """For pieces of conversations that go on in the next range the costs behind them; for those that began earlier their first state.

    The Spark driver keeps a few numbers for each range.
    """
    pieces = sorted((r.piece, r.conv_id) for r in edges.select("piece", "conv_id").collect())
    following = {piece: after for (piece, own), (after, other) in pairwise(pieces) if own == other and piece // 2 != after // 2}
    behind = dict.fromkeys(following, END)
    continued = set(following.values())
    wanted = {piece: (behind.get(piece, END),) for piece in continued}
    opening: dict[int, Vector] = {}
    while wanted:
        opening |= _on_pieces(edges, wanted, opening_vector)
        changed = {piece: opening[after] for piece, after in following.items() if opening[after] != behind[piece]}
        wanted = {piece: (vector, behind[piece], opening[piece]) for piece, vector in changed.items() if piece in continued}
        behind |= changed
    states: dict[int, int] = {}
    if following:
        reached = _on_pieces(edges, {piece: (vector,) for piece, vector in behind.items()}, _states_behind)
        for piece in sorted(following):
            states[following[piece]] = reached[piece][states.get(piece, NOTHING)]
    return behind, states


# ---- edits

def _edit_rows(rows: list[dict], after: Vector | None, state: int) -> Iterator[dict]:
    """The edits of one conversation, or of a piece of it if ``after`` gives the costs behind it."""
    codes = bytes(row["code"] for row in rows)
    for row, vector in zip(rows, backwards(codes, after or END)[1:], strict=True):
        edits, end = trace(state, row["code"], vector)
        for _ in edits[:-1]:
            state = ADDED[state]
            yield {"edit": "I", "copies": 1, "role": ROLES[state], "text": "", "cost": INSERT}
        edit, extra = edits[-1], TRUNCATED if row["code"] % 3 == 2 else 0
        kept = {"D": {"cost": DELETE}, "K": {"role": row["role"], "text": row["text"], "cost": extra},
                "R": {"role": ROLES.get(end), "text": row["text"], "cost": extra + REROLE}}[edit]
        source = {"turn": row["turn"], "initial": row["role"][:1]}
        yield {**source, "edit": edit, "copies": 1, "fault": row["fault"], **kept}
        if row["copies"] > 1:  # all other copies are blank or duplicates too
            fault = "blank" if row["fault"] == "blank" else "duplicate"
            yield {**source, "edit": "D", "copies": row["copies"] - 1, "fault": fault, "cost": DELETE * (row["copies"] - 1)}
        state = end
    while after is None and state not in (NOTHING, ASSISTANT):
        state = ADDED[state]
        yield {"edit": "I", "copies": 1, "role": ROLES[state], "text": "", "cost": INSERT}


def _edit(behind: dict[int, Vector], states: dict[int, int]) -> Batches:
    schema = to_arrow_schema(StructType.fromDDL(EDITS))

    def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, list[dict]]]:
        rows: list[dict] = []
        for batch in batches:
            for conversation, start, end in _runs(batch):
                if rows and rows[0]["conv_id"] != conversation:
                    yield rows[0]["conv_id"], rows
                    rows = []
                rows += batch.slice(start, end - start).to_pylist()
        if rows:
            yield rows[0]["conv_id"], rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        place, edits, size = part << 40, [], 0
        found = conversations(batches)
        now, piece = next(found, None), 2 * part
        while now is not None:
            following = next(found, None)
            # Only the last conversation of a range can go on in the next one, and only the first can have begun earlier.
            after, state = behind.get(piece) if following is None else None, states.get(piece, NOTHING) if piece == 2 * part else NOTHING
            for edit in _edit_rows(now[1], after, state):
                edits.append({"conv_id": now[0], "place": place, **edit})
                place, size = place + 1, size + len(edit.get("text") or "")
                if len(edits) >= 5000 or size > 1 << 22:
                    yield pa.RecordBatch.from_pylist(edits, schema=schema)
                    edits, size = [], 0
            now, piece = following, 2 * part + 1
        if edits:
            yield pa.RecordBatch.from_pylist(edits, schema=schema)
    return run


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation, from rows (conv_id, turn, role, text).

    Rows count in the order of turn, null first, then role and text.  A row's
    fault is ``blank`` (only white space), else ``duplicate`` (an earlier row of
    the conversation has the same role and text), else ``truncated`` (no ``.``,
    ``!`` or ``?`` at the end).  Edits are K (keep), R (give the row the role
    user or assistant), D (delete; blank and duplicate rows must go) and I
    (insert an empty user or assistant turn).  Keeping is free and the others
    cost 1, 2 and 5; a truncated row that stays costs 5 more.  Of equally cheap
    repairs, the one whose edits come first in the alphabet is taken.

    Returns one row per edit, ordered by ``place`` within a conversation:
    conv_id, edit, copies (rows that it stands for), the role and text that
    result, cost, and the source row's turn, initial (of its role) and fault.
    Null roles and texts are empty, and rows without a conv_id form one
    conversation.  An empty table gives an empty result.
    """
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    finished = F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    keys = ["conv_id", "turn", "role", "digest"]
    distinct = stored(rows.withColumn("digest", F.unhex(F.sha2("text", 256))).groupBy(*keys)
                      .agg(F.count("*").alias("copies"), F.any_value("text").alias("text")), "distinct-turns")
    # min skips nulls, but a null turn comes first.
    first = F.when(F.count("turn") == F.count("*"), F.min("turn")).alias("turn")
    firsts = distinct.groupBy("conv_id", "role", "digest").agg(first)
    same = [F.col(f"rows.{key}").eqNullSafe(F.col(f"firsts.{key}")) for key in keys]
    marked = distinct.alias("rows").join(firsts.alias("firsts"), same, "left").select("rows.*", F.col("firsts.digest").isNull().alias("seen"))
    fault = F.when(blank, "blank").when(F.col("seen"), "duplicate").when(~finished, "truncated")
    kind = F.coalesce(*(F.when(F.substring("role", 1, 1) == initial, number) for number, initial in enumerate(KINDS)), F.lit(len(KINDS)))
    code = 3 * kind + F.when(F.col("fault").isin("blank", "duplicate"), 1).when(F.col("fault") == "truncated", 2).otherwise(0)
    # The start of a text is enough to cut ranges, and keeps the sample that Spark draws for them small.
    order = ["conv_id", "turn", "role", F.substring("text", 1, 64)]
    ordered = materialize(marked.withColumn("fault", fault).select("conv_id", code.alias("code"), "turn", "role", "text", "copies", "fault")
                          .repartitionByRange(*order).sortWithinPartitions("conv_id", "turn", "role", "text"))
    edges = stored(ordered.select("conv_id", "code").mapInArrow(_edges, _EDGES), "conversation-edges")
    return stored(ordered.mapInArrow(_edit(*_stitch(edges)), EDITS), "conversation-edits")


# ---- reports

class _Report:
    """Adds up one conversation from its edits in order, so only its audit grows with it."""

    def __init__(self, conversation: int | None):
        self.conversation, self.audit, self.text = conversation, [], hashlib.sha256()
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.cost = self.illegal = self.turns = self.written = 0
        self.first = self.last = self.initial = None

    def add(self, edit: dict) -> None:
        self.audit.append(edit["edit"] * edit["copies"])
        self.cost += edit["cost"]
        if edit["edit"] != "D":
            self.text.update((b"\n" if self.written else b"") + f"{edit['role']}:{edit['text']}".encode("utf-8", "surrogatepass"))
            self.written += 1
        if edit["edit"] == "I":
            return
        if edit["fault"]:
            self.faults[edit["fault"]] += edit["copies"]
        own = edit["initial"]
        self.illegal += self.initial is not None and self.initial + own not in ("su", "ua", "au")
        self.illegal += edit["copies"] - 1
        self.initial = own
        if edit["turn"] is not None and edit["turn"] != self.last:
            self.first, self.last = edit["turn"] if self.first is None else self.first, edit["turn"]
            self.turns += 1

    def row(self) -> dict:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return {"conv_id": self.conversation, "gaps": gaps, **self.faults, "illegal": self.illegal, "cost": self.cost,
                "audit": "".join(self.audit), "repaired_sha256": self.text.hexdigest()}


def _report() -> Batches:
    schema = to_arrow_schema(StructType.fromDDL(REPORT))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done = None, []
        for batch in batches:
            for start in range(0, len(batch), 1000):
                for edit in batch.slice(start, 1000).to_pylist():
                    if now is None or now.conversation != edit["conv_id"]:
                        done += [now.row()] if now else []
                        now = _Report(edit["conv_id"])
                    now.add(edit)
                if done:
                    yield pa.RecordBatch.from_pylist(done, schema=schema)
                    done = []
        if now:
            yield pa.RecordBatch.from_pylist([now.row()], schema=schema)
    return run


def repair_reports(edits: DataFrame) -> DataFrame:
    """One row per conversation from :func:`repair_conversations`: its faults, the cost, the audit and the repaired text's digest.

    ``gaps`` counts turn numbers that are missing between the first and the last,
    ``illegal`` neighbouring rows whose roles may not follow each other.  The
    digest is SHA-256 of the repaired turns as ``role:text`` with line feeds in
    between.  As that has to be read in order, one task reads a conversation, in
    batches and without keeping it.
    """
    return edits.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(_report(), REPORT)
