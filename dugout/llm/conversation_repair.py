"""Repair of conversations whose turns don't alternate as they should.

A conversation may open with a system turn; after it, user and assistant take
turns in pairs.  This role grammar is read by a generalised LR parser: where a
turn doesn't fit, the parser follows every way to delete it, to give it
another role, or to insert an empty turn before it.  All readings share one
graph of stacks.  Stacks with the same top accept the same turns from there on,
so of equal tops only the reading with the smallest (cost, audit) goes on.

What a stretch of turns does to each possible top is a small table, and tables
of neighbouring stretches combine.  Conversations are therefore cut wherever
Spark's range partitions end, and a very long one is parsed by many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm.stored import stored

#: Stack tops.  A finished pair is reduced at once, with the pairs before it.
START, SYSTEM, USER, PAIR = TOPS = ("start", "system", "user", "pair")
#: What the parser does with a turn, by the stack's top and the first letter of the turn's role.
SHIFT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (PAIR, "u"): USER, (USER, "a"): PAIR}
#: The role that an inserted or changed turn takes: the only one of the two that fits.
NEXT_ROLE = {START: "user", SYSTEM: "user", PAIR: "user", USER: "assistant"}
#: Costs of the edits, whose initials make up the audit.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
#: What closes an unfinished conversation.
CLOSING = {START: "", SYSTEM: "II", USER: "I", PAIR: ""}

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Turns that are digested as one string.
_BLOCK = 1000

_PATHS = "array<struct<entry string, leave string, cost long, audit string>>"
_SEGMENT = ("conv_id long, segment int, run int, row_ids array<long>, first_initial string, last_initial string, illegal long, "
            f"first_turn long, last_turn long, turns long, blank long, duplicate long, truncated long, paths {_PATHS}")
_REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "pieces array<struct<segment int, run int, audit string, before long, opened boolean>>")


class Move(NamedTuple):
    """One step of the parser over a turn, with the turns inserted before it."""

    top: str
    leave: str
    cost: int
    edits: str


class Repair(NamedTuple):
    """``report`` has one row per conversation, ``turns`` the repaired turns."""

    report: DataFrame
    turns: DataFrame


@cache
def moves(initial: str, fault: str) -> tuple[Move, ...]:
    """Every useful way past a turn: the best for each pair of stack tops before and after it."""
    best: dict[tuple[str, str], Move] = {}
    for before in TOPS:
        top, inserted = before, 0
        while inserted <= 2:
            found = [(top, DELETE, "D")]
            if fault not in ("blank", "duplicate"):
                extra = TRUNCATED if fault == "truncated" else 0
                found.append((SHIFT[top, NEXT_ROLE[top][0]], REROLE + extra, "R"))
                if (top, initial) in SHIFT:
                    found.append((SHIFT[top, initial], KEEP + extra, "K"))
            for leave, cost, edit in found:
                move = Move(before, leave, cost + INSERT * inserted, "I" * inserted + edit)
                known = best.get((before, leave))
                if known is None or (move.cost, move.edits) < (known.cost, known.edits):
                    best[before, leave] = move
            top, inserted = SHIFT[top, NEXT_ROLE[top][0]], inserted + 1
    return tuple(best.values())


class Stacks:
    """The stacks that one top leads to, over a stretch of turns."""

    def __init__(self, entry: str):
        self.entry = entry
        # cost so far, and the place of each reading's audit among all of them in alphabetical order
        self.tops = {entry: (0, 0)}
        self.steps: list[dict[str, Move]] = []

    def read(self, initial: str, fault: str) -> None:
        """Take every move over the next turn and merge stacks with equal tops.

        Audits up to the same turn all end in that turn's edit, so none begins
        another, and comparing their places and the new edits compares them.
        """
        best: dict[str, tuple[int, int, str, Move]] = {}
        for move in moves(initial, fault):
            if move.top in self.tops:
                cost, place = self.tops[move.top]
                reading = (cost + move.cost, place, move.edits, move)
                if move.leave not in best or reading[:3] < best[move.leave][:3]:
                    best[move.leave] = reading
        order = sorted(best, key=lambda top: best[top][1:3])
        self.tops = {top: (best[top][0], place) for place, top in enumerate(order)}
        self.steps.append({top: reading[3] for top, reading in best.items()})

    def paths(self) -> list[dict]:
        """Cost and audit of the best reading that leaves at each top."""
        found = []
        for leave, (cost, _) in self.tops.items():
            top, edits = leave, []
            for step in reversed(self.steps):
                edits.append(step[top].edits)
                top = step[top].top
            found.append({"entry": self.entry, "leave": leave, "cost": cost, "audit": "".join(reversed(edits))})
        return found


class Segment:
    """The turns of one conversation in one task."""

    def __init__(self, conv_id: int | None, run: int, entries: tuple[str, ...]):
        self.row = {"conv_id": conv_id, "segment": TaskContext.get().partitionId(), "run": run, "row_ids": [], "first_initial": None,
                    "last_initial": None, "illegal": 0, "first_turn": None, "last_turn": None, "turns": 0, "blank": 0, "duplicate": 0,
                    "truncated": 0}
        self.stacks = [Stacks(entry) for entry in entries]

    def read(self, row_id: int, turn: int | None, initial: str, fault: str) -> None:
        row = self.row
        row["row_ids"].append(row_id)
        if row["first_initial"] is None:
            row["first_initial"] = initial
        else:
            row["illegal"] += clash(row["last_initial"], initial)
        row["last_initial"] = initial
        if turn is not None and turn != row["last_turn"]:
            row["first_turn"] = turn if row["first_turn"] is None else row["first_turn"]
            row["last_turn"] = turn
            row["turns"] += 1
        if fault:
            row[fault] += 1
        for stacks in self.stacks:
            stacks.read(initial, fault)

    def summary(self) -> dict:
        return self.row | {"paths": [path for stacks in self.stacks for path in stacks.paths()]}


def clash(before: str, after: str) -> bool:
    """Whether two neighbouring turns break the order of roles, by their initials."""
    return before + after not in ("su", "ua", "au")


def _parse(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Read the turns of a task in order; one row for each conversation in it."""
    segment, done, runs = None, [], 0
    for batch in batches:
        for conv_id, *turn in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "row_id", "turn", "initial", "fault")), strict=True):
            if segment is None or segment.row["conv_id"] != conv_id:
                if segment is not None:
                    done.append(segment.summary())
                # only the first conversation of a task may have begun in an earlier one
                segment = Segment(conv_id, runs, TOPS if runs == 0 else (START,))
                runs += 1
            segment.read(*turn)
        if len(done) > 1000:
            yield pa.RecordBatch.from_pylist(done, schema)
            done = []
    if segment is not None:
        done.append(segment.summary())
    yield pa.RecordBatch.from_pylist(done, schema)


def join_segments(conv_id: int | None, segments: list[dict]) -> dict:
    """The cheapest reading of a whole conversation from the tables of its segments, in order."""
    total = {"conv_id": conv_id, **{c: sum(s[c] for s in segments) for c in ("blank", "duplicate", "truncated", "illegal")}}
    total["illegal"] += sum(clash(a["last_initial"], b["first_initial"]) for a, b in zip(segments, segments[1:], strict=False))
    numbered = [s for s in segments if s["turns"]]
    distinct = sum(s["turns"] for s in numbered) - sum(
        a["last_turn"] == b["first_turn"] for a, b in zip(numbered, numbered[1:], strict=False))
    total["gaps"] = numbered[-1]["last_turn"] - numbered[0]["first_turn"] + 1 - distinct if numbered else 0

    tops: dict[str, tuple[int, tuple[str, ...]]] = {START: (0, ())}
    for segment in segments:
        after: dict[str, tuple[int, tuple[str, ...]]] = {}
        for path in segment["paths"]:
            if path["entry"] in tops:
                cost, audits = tops[path["entry"]]
                reading = (cost + path["cost"], (*audits, path["audit"]))
                after[path["leave"]] = min(after.get(path["leave"], reading), reading)
        tops = after
    cost, audits = min((cost + INSERT * len(CLOSING[top]), (*audits, CLOSING[top])) for top, (cost, audits) in tops.items())
    audits = (*audits[:-2], audits[-2] + audits[-1])
    total["cost"], total["audit"] = cost, "".join(audits)
    # an odd number of turns opens with a system turn, which is always a kept one
    opened, before, pieces = (len(total["audit"]) - total["audit"].count("D")) % 2 == 1, 0, []
    for segment, audit in zip(segments, audits, strict=True):
        pieces.append({"segment": segment["segment"], "run": segment["run"], "audit": audit, "before": before, "opened": opened})
        before += len(audit) - audit.count("D")
    return total | {"pieces": pieces}


def _join(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pylist([join_segments(r["conv_id"], r["segments"]) for r in batch.to_pylist()], schema)


def _apply(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """One row for each turn that is left: where it stands, and its new role if it has one."""
    for batch in batches:
        for piece in batch.to_pylist():
            rows, position, turns = iter(piece["row_ids"]), piece["before"], []
            for edit in piece["audit"]:
                row_id = None if edit == "I" else next(rows)
                if edit != "D":
                    role = None if edit == "K" else "assistant" if (position - piece["opened"]) % 2 else "user"
                    turns.append({"conv_id": piece["conv_id"], "position": position, "edit": edit, "row_id": row_id, "new_role": role})
                    position += 1
            for i in range(0, len(turns), 10_000):
                yield pa.RecordBatch.from_pylist(turns[i:i + 10_000], schema)


def _in_arrow(df: DataFrame, step, schema: str) -> DataFrame:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(lambda batches: step(batches, arrow), schema)


def repair_conversations(conversations: DataFrame) -> Repair:
    """Find faulty turns of ``conversations`` (conv_id, turn, role, text) and the cheapest edits that mend the order of roles.

    Turns are read by number, those without one first, equal ones as they are
    stored.  The first that applies is a turn's fault: blank (nothing but white
    space), duplicate (role and text were seen earlier in the conversation) or
    truncated (doesn't end in a full stop, an exclamation or a question mark).
    Blank and duplicate turns are deleted.

    ``report``: conv_id, gaps (missing turn numbers), blank, duplicate,
    truncated, illegal (neighbours whose roles can't follow each other), cost
    and audit (the initials of Keep, Rerole, Delete and Insert in order; of
    equally cheap ones the first in the alphabet).  ``turns``: conv_id,
    position (from 0), edit, role and text.

    Null roles and texts read as empty; rows without a conv_id form one
    conversation; repeated rows are duplicates; a conversation may end up
    without turns; other columns are ignored; no rows give no conversations.
    """
    rows = stored(conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
                  .withColumn("row_id", F.monotonically_increasing_id()), "conversation-turns")
    # texts stay behind until the edits are known
    bare = F.rtrim("text", F.lit(WHITE_SPACE))
    marks = rows.select("row_id", "conv_id", "turn", "role", F.md5("text").alias("digest"), F.when(bare == "", "blank").when(
        ~F.right(bare, F.lit(1)).isin(".", "!", "?"), "truncated").alias("fault"))
    first = marks.groupBy("conv_id", "role", "digest").agg(
        F.min(F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", "row_id")).alias("first")).select(
        F.col("first.row_id").alias("row_id"), F.lit(True).alias("is_first"))
    marked = marks.join(first, "row_id", "left").select(
        "conv_id", "row_id", F.col("turn").cast("long").alias("turn"), F.substring("role", 1, 1).alias("initial"),
        F.when(F.col("fault") == "blank", "blank").when(F.col("is_first").isNull(), "duplicate").otherwise(F.coalesce("fault", F.lit("")))
        .alias("fault"))
    order = ["conv_id", "turn", "row_id"]
    segments = stored(_in_arrow(marked.repartitionByRange(*order).sortWithinPartitions(*order), _parse, _SEGMENT), "conversation-segments")
    joined = stored(_in_arrow(segments.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        *[c for c in segments.columns if c not in ("conv_id", "row_ids")]))).alias("segments")), _join, _REPORT), "conversation-repairs")
    pieces = joined.select("conv_id", F.explode("pieces").alias("piece")).select("conv_id", "piece.*")
    left = _in_arrow(pieces.join(segments.select("segment", "run", "row_ids"), ["segment", "run"]), _apply,
                     "conv_id long, position long, edit string, row_id long, new_role string")
    turns = left.join(rows.select("row_id", "role", "text"), "row_id", "left").select(
        "conv_id", "position", "edit", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return Repair(joined.drop("pieces"), turns)


def _digest(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The digest of each conversation's lines, read block by block."""
    current, digest, done = None, None, []
    for batch in batches:
        for conv_id, lines in zip(batch.column("conv_id").to_pylist(), batch.column("lines").to_pylist(), strict=True):
            if digest is None or conv_id != current:
                if digest is not None:
                    done.append({"conv_id": current, "repaired_sha256": digest.hexdigest()})
                current, digest = conv_id, hashlib.sha256(lines.encode())
            else:
                digest.update(b"\n" + lines.encode())
    if digest is not None:
        done.append({"conv_id": current, "repaired_sha256": digest.hexdigest()})
    yield pa.RecordBatch.from_pylist(done, schema)


def digest_turns(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, as conv_id and repaired_sha256.

    Lines travel in blocks, and a digest holds one of them at a time, however
    long the conversation is.
    """
    line = F.struct("position", F.concat("role", F.lit(":"), "text").alias("line"))
    blocks = turns.groupBy("conv_id", F.floor(F.col("position") / _BLOCK).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list(line))["line"], "\n").alias("lines"))
    return _in_arrow(blocks.repartition("conv_id").sortWithinPartitions("conv_id", "block"), _digest, "conv_id long, repaired_sha256 string")


def summarize_repairs(repair: Repair) -> DataFrame:
    """The report with the digest of the repaired turns (that of nothing where none are left)."""
    # a conversation has one row on either side
    digests = digest_turns(repair.turns).withColumnRenamed("conv_id", "repaired")
    return repair.report.join(digests, F.col("conv_id").eqNullSafe(F.col("repaired")), "left").drop("repaired").withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
