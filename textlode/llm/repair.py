"""Repair of damaged conversations: the cheapest edits that give a proper order of roles.

A proper conversation is empty, or has at most one system turn, followed by pairs of a user and an
assistant turn. Each turn is kept, given another role or deleted, and empty turns may be inserted.
Blank turns and repetitions must go. Each conversation is repaired by a depth-first branch-and-bound
search: an explicit stack of partial repairs, a lower bound for the turns still to come, the best
repair so far, and a table that drops a partial repair when an earlier one has reached the same turn
and role as cheaply. Of equally cheap repairs, the one whose edits come first in ASCII order wins.

Defined results: turns are ordered by number, those without one first, then by role and text; a null
role or text counts as an empty string, a role that starts with none of s, u and a fits nowhere, and a
null conversation id is an id like others. A conversation's repair is one sequence, so its turns
meet in one task, whose memory grows with the longest conversation only. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textlode.llm.tables import SPACES

#: What each edit costs; a truncated turn that stays costs one more.
RENAME, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: Which role may follow: nothing yet, a system turn, a user turn, an assistant turn.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
ROLES = {"u": "user", "a": "assistant"}


def steps(turn: str, last: str) -> Iterator[tuple[str, int, str]]:
    """`(edit, cost, role)` of each way to deal with a turn behind the role `last`.

    A turn is its role's initial, in capitals if its text is truncated, or `-` if it must go.
    """
    yield "D", DELETE, last
    if turn != "-":
        cut = TRUNCATED * turn.isupper()
        if turn.lower() in FOLLOWS[last]:
            yield "K", cut, turn.lower()
        yield "R", RENAME + cut, FOLLOWS[last][-1]


def suffix_bounds(turns: str) -> list[dict[str, float]]:
    """The least that the turns from each place on can cost, by the role before them."""
    bounds = [dict.fromkeys(FOLLOWS, inf) for _ in range(len(turns) + 1)]
    bounds[-1] |= dict.fromkeys(COMPLETE, 0)
    for at in range(len(turns), -1, -1):
        here = bounds[at]
        if at < len(turns):
            here |= {last: min(cost + bounds[at + 1][role] for _, cost, role in steps(turns[at], last)) for last in FOLLOWS}
        for _ in FOLLOWS:  # an inserted turn may be followed by another
            here |= {last: min(here[last], INSERT + here[FOLLOWS[last][-1]]) for last in FOLLOWS}
    return bounds


@lru_cache(maxsize=100_000)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """`(cost, edits)` of the best repair: K keeps a turn, R renames its role, D deletes it, I inserts one."""
    bounds = suffix_bounds(turns)
    best: tuple[float, str] = (inf, "")
    reached: dict[tuple[int, str], tuple[float, str]] = {}
    stack: list[tuple[int, str, int, str]] = [(0, "", 0, "")]
    while stack:
        at, last, cost, edits = stack.pop()
        if (cost + bounds[at][last], edits) >= best or (cost, edits) >= reached.get((at, last), (inf, "")):
            continue
        reached[at, last] = cost, edits
        if at == len(turns) and last in COMPLETE:
            best = cost, edits
            continue
        after = [(at, FOLLOWS[last][-1], cost + INSERT, edits + "I")]
        if at < len(turns):
            after += [(at + 1, role, cost + more, edits + edit) for edit, more, role in steps(turns[at], last)]
        # The most promising branch comes off the stack first; of equals, the one first in ASCII order.
        stack += sorted(after, key=lambda n: (n[2] + bounds[n[0]][n[1]], n[3]), reverse=True)
    return int(best[0]), best[1]


def apply_edits(turns: list[dict], edits: str) -> list[dict]:
    """The repaired turns."""
    rest, last, repaired = iter(turns), "", []
    for edit in edits:
        turn = {"role": "", "text": ""} if edit == "I" else next(rest)
        if edit == "D":
            continue
        last = turn["role"][0] if edit == "K" else FOLLOWS[last][-1]
        repaired.append({"role": turn["role"] if edit == "K" else ROLES[last], "text": turn["text"]})
    return repaired


def find_faults(turns: DataFrame) -> DataFrame:
    """Add each turn's first fault: `blank`, `duplicate`, `truncated` or null; null roles and texts become empty."""
    words = F.rtrim("text", F.lit(SPACES))
    filled = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    # Dealt out by conversation first, the window and the grouping after it need no shuffle of their own.
    together = filled.repartition("conv_id")
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = F.when(words == "", "blank").when(earlier, "duplicate").when(~F.right(words, F.lit(1)).isin(*".!?"), "truncated")
    return together.withColumn("fault", fault)


def _code() -> Column:
    """A turn as one character, as `steps` reads it."""
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    return F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)


def repair(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, and the cheapest repair with its edits and turns.

    `gaps` counts the turn numbers missing between the first and the last, and `illegal` the
    neighbours whose roles don't follow each other in a proper conversation, both before the repair.
    """
    coded = find_faults(turns).withColumn("code", _code())
    turn = F.struct("turn", "role", "text", F.when(F.col("fault") == "duplicate", 1).otherwise(0).alias("again"), "code")
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    found = coded.groupBy("conv_id").agg(*map(count, ("blank", "duplicate", "truncated")), F.sort_array(F.collect_list(turn)).alias("turns"))
    numbers = F.array_compact(F.array_distinct("turns.turn"))
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0))
    initials = F.transform("turns", lambda t: F.substring(t["role"], 1, 1))
    pairs = F.zip_with(F.slice(initials, 1, F.size("turns") - 1), F.slice(initials, 2, F.size("turns")), lambda a, b: F.concat(a, b))
    illegal = F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au")))
    return _repaired(found.withColumns({"gaps": gaps.cast("long"), "illegal": illegal.cast("long")}))


def _repaired(found: DataFrame) -> DataFrame:
    names = [c for c in found.columns if c != "turns"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = batch.column("turns").to_pylist()
            costs, edits = zip(*(cheapest_edits("".join(t["code"] for t in ts)) for ts in turns), strict=True)
            repaired = pa.array(map(apply_edits, turns, edits), pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))
            kept = [batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(costs, pa.int64()), pa.array(edits), repaired], [*names, "cost", "audit", "repaired"])

    kept = ", ".join(f"{c} long" for c in names)
    return found.select(*names, "turns").mapInArrow(run, f"{kept}, cost long, audit string, repaired array<struct<role:string,text:string>>")
