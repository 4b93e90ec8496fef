"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation has an optional system turn, then pairs of a user and an
assistant turn, or nothing at all. ``cheapest_edits`` finds the cheapest way there by
depth-first branch and bound over one character a turn. Texts take no part in it: Spark
describes every turn first, and joins its text to the edits afterwards.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from primeledger.llm import texts  # its functions reach the executors by value
from primeledger.sources.writers import keep

#: What an edit costs; a cut-off turn that stays costs ``CUT_OFF`` more.
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5

#: Where a conversation stands: at its start, or after a turn of that role.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that may follow, and where the conversation then stands.
FOLLOWS = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
COMPLETE = (START, ASSISTANT)

LEGAL_PAIRS = {"su", "ua", "au"}
SCRIPT = ("conv_id long, place int, edit string, role string, row long, fault string, cost int, "
          "illegal boolean, skipped long")
WHITE_SPACE = " \t\n\v\f\r"


def _steps(turn: str, state: int) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, next state) of what can be done with a turn, edits in ASCII order.

    A turn is its role's initial, in upper case if it is cut off, or ``-`` if it must go.
    """
    role, after = FOLLOWS[state]
    yield "D", DELETE, state
    if turn != "-":
        extra = CUT_OFF if turn.isupper() else 0
        if turn.lower() == role[0]:
            yield "K", KEEP + extra, after
        elif turn.lower() == "s" and state == START:
            yield "K", KEEP + extra, SYSTEM
        yield "R", REROLE + extra, after


def _bounds(turns: str) -> list[list[int]]:
    """For each suffix of the turns and each state, the least that repairing the suffix costs."""
    rest = [0 if s in COMPLETE else INSERT * (1 if s == USER else 2) for s in range(4)]
    bounds = [rest]
    for turn in reversed(turns):
        here = [min(cost + rest[after] for _, cost, after in _steps(turn, s)) for s in range(4)]
        for _ in range(2):  # two insertions lead back to the same state
            here = [min(here[s], INSERT + here[FOLLOWS[s][1]]) for s in range(4)]
        bounds.append(here)
        rest = here
    return bounds[::-1]


def cheapest_edits(turns: str) -> tuple[int, str]:
    """The least cost of a repair, and the ASCII-least of its audits: the edits' initials in order.

    The stack holds prefixes of audits, the least on top, so complete audits come up in
    ASCII order. A prefix is dropped when its cost and the bound of what is left exceed
    the incumbent's cost, or when an earlier prefix reached the same turn and state as
    cheaply. No bound exceeds what a repair needs, so an empty stack proves the incumbent.
    """
    bounds = _bounds(turns)
    best, audit = bounds[0][START] + 1, None
    reached: dict[tuple[int, int], int] = {}
    stack = [(0, START, 0, None)]
    while stack:
        i, state, cost, path = stack.pop()
        if cost + bounds[i][state] >= best or reached.get((i, state), best) <= cost:
            continue
        reached[i, state] = cost
        if i == len(turns) and state in COMPLETE:
            best, audit = cost, path
            continue
        after = [("I", INSERT, FOLLOWS[state][1], i)]
        if i < len(turns):
            after += [(edit, price, to, i + 1) for edit, price, to in _steps(turns[i], state)]
        for edit, price, to, j in sorted(after, reverse=True):
            stack.append((j, to, cost + price, (path, edit)))
    edits = []
    while audit:
        audit, edit = audit
        edits.append(edit)
    return best, "".join(reversed(edits))


def _script(conv_id: int, rows: Iterator[tuple], search: Callable) -> Iterator[tuple]:
    """The edits of one conversation from its turns in order, as rows of ``SCRIPT``."""
    seen, numbers, turns, faults, legal, skips = set(), array("q"), [], [], [], []
    before, last = "", None
    for _, turn, role, number, end, digest in rows:
        fault = "blank" if not end else "duplicate" if digest in seen else "truncated" if end not in ".!?" else None
        seen.add(digest)
        initial = role[:1] or " "
        turns.append("-" if fault in ("blank", "duplicate") else
                     (initial if initial in "sua" else "o").upper() if fault else initial if initial in "sua" else "o")
        legal.append(not before or before + initial in LEGAL_PAIRS)
        skips.append(turn - last - 1 if last is not None and turn is not None and turn > last else 0)
        before, last = initial, turn if turn is not None else last
        numbers.append(number)
        faults.append(fault)
    _, audit = search("".join(turns))
    i, state = 0, START
    for place, edit in enumerate(audit):
        role, after = FOLLOWS[state]
        if edit == "I":
            yield conv_id, place, edit, role, None, None, INSERT, False, 0
            state = after
            continue
        cost = {"K": KEEP, "R": REROLE, "D": DELETE}[edit] + (CUT_OFF if edit != "D" and faults[i] else 0)
        yield conv_id, place, edit, role if edit == "R" else None, numbers[i], faults[i], cost, not legal[i], skips[i]
        if edit != "D":
            state = SYSTEM if edit == "K" and turns[i] in "sS" else after
        i += 1


def repair(turns: DataFrame) -> DataFrame:
    """The edits that repair every conversation, one row per edit, with what each leaves behind.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; turns are taken in order of ``turn``,
    nulls first, then of role and text. ``place`` numbers the edits of a conversation,
    ``edit`` is K(eep), R(erole), D(elete) or I(nsert). ``role`` and ``text`` are those of
    the repaired turn, null where it was deleted. ``fault`` is the turn's first of blank,
    duplicate (role and text came before) and truncated (no end mark), ``illegal`` says
    that its role can't follow the one before it, and ``skipped`` how many turn numbers
    are missing before it. Null roles and texts count as one space. A task holds about 100
    bytes for each turn of one conversation, never its texts.
    """
    plain = keep(turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                              F.coalesce("text", F.lit(" ")).alias("text"))
                 .withColumn("row", F.monotonically_increasing_id()))
    end = F.right(F.rtrim(F.col("text"), F.lit(WHITE_SPACE)), F.lit(1))
    noted = (plain.select("conv_id", "turn", "role", "row", end.alias("end"),
                          F.unhex(F.md5(F.concat("role", F.lit("\n"), "text"))).alias("digest"),
                          F.substring("text", 1, 32).alias("_start"))
             .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "_start", "digest").drop("_start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int32()), ("edit", pa.string()), ("role", pa.string()),
                            ("row", pa.int64()), ("fault", pa.string()), ("cost", pa.int32()),
                            ("illegal", pa.bool_()), ("skipped", pa.int64())])

        def packed(edits: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*edits), schema.types)], schema=schema)

        search = lru_cache(maxsize=10_000)(cheapest_edits)  # most conversations look like others
        held = []
        for conv_id, own in groupby(rows, lambda r: r[0]):
            for edit in _script(conv_id, own, search):
                held.append(edit)
                if len(held) == 10_000:
                    yield packed(held)
                    held = []
        if held:
            yield packed(held)

    edits = noted.mapInArrow(run, SCRIPT)
    left = plain.select("row", F.col("role").alias("_role"), "text")
    # insertions have no row; numbers of their own spread them over the tasks
    numbered = F.coalesce("row", -1 - F.abs(F.hash("conv_id", "place").cast("long")))
    stays = F.col("edit") != "D"
    return (edits.withColumn("row", numbered).join(left, "row", "left")
            .select("conv_id", "place", "edit",
                    F.when(stays, F.coalesce("role", "_role")).alias("role"),
                    F.when(F.col("edit") == "I", F.lit("")).when(stays, F.col("text")).alias("text"),
                    "fault", "cost", "illegal", "skipped"))


def summarise(edits: DataFrame) -> DataFrame:
    """One row per conversation from its edits: faults by kind, cost, audit and a digest of the repaired turns."""
    def faults(kind: str):
        return F.count_if(F.col("fault") == kind).alias(kind)

    line = F.when(F.col("edit") != "D", F.concat("role", F.lit(":"), "text"))
    ordered = F.array_sort(F.collect_list(F.struct("place", "edit", line.alias("line"))))
    return edits.groupBy("conv_id").agg(
        F.sum("skipped").alias("gaps"), faults("blank"), faults("duplicate"), faults("truncated"),
        F.count_if("illegal").alias("illegal"), F.sum("cost").cast("long").alias("cost"), ordered.alias("e")
    ).select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
             F.array_join("e.edit", "").alias("audit"),
             F.sha2(F.array_join("e.line", "\n"), 256).alias("repaired_sha256"))
