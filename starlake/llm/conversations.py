"""Repair of conversations whose turns went missing, were doubled, emptied, cut short or mislabelled.

A sound conversation is empty, or an optional system turn and then pairs of a user's and an assistant's
turn. The cheapest edits that lead there are a shortest path through a lattice: so many turns read, in
such a place of that pattern. The search runs from both ends at once until the two sides have met on
every path of least cost.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlake.llm.tables import numbered, saved

VISIBLE = r"[^\x20\x09-\x0D]"
#: Cost of each edit: delete, insert an empty turn, keep, give another role. DELETE must be chosen for
#: blank and repeated turns; a truncated turn that stays costs TRUNCATED more.
DELETE, INSERT, KEEP, REROLE, TRUNCATED = 3, 2, 0, 2, 1
#: Places in the pattern: nothing yet, after the system's, a user's and an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that an inserted or relabelled turn takes at each place, which is also the place after it.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ENDS = (START, ASSISTANT)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Turns of one conversation whose numbers are so close are numbered in one task.
TURNS_AT_ONCE = 4096

Node = tuple[int, int]


def moves(roles: str, faults: str, node: Node) -> Iterator[tuple[str, int, Node]]:
    """Edits possible at a node, in the order of their initials: (initial, cost, node after it).

    ``roles`` holds the initial of each turn's role, ``faults`` b (blank), d (duplicate), t (truncated) or a space.
    """
    at, place = node
    if at < len(roles):
        yield "D", DELETE, (at + 1, place)
    yield "I", INSERT, (at, NEXT[place])
    if at < len(roles) and faults[at] not in "bd":
        more = TRUNCATED if faults[at] == "t" else 0
        if place == START and roles[at] == "s":
            yield "K", KEEP + more, (at + 1, SYSTEM)
        elif roles[at] == "ua"[NEXT[place] - USER]:
            yield "K", KEEP + more, (at + 1, NEXT[place])
        yield "R", REROLE + more, (at + 1, NEXT[place])


@lru_cache(maxsize=1 << 14)
def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """Least cost of a repair and its edits' initials; of equally cheap ones the first in ASCII order."""
    size = len(roles)

    def backwards(node: Node) -> Iterator[tuple[str, int, Node]]:
        for at in range(max(0, node[0] - 1), node[0] + 1):
            for place in range(4):
                for initial, cost, after in moves(roles, faults, (at, place)):
                    if after == node:
                        yield initial, cost, (at, place)

    sides = [lambda node: moves(roles, faults, node), backwards]
    reached: list[dict[Node, int]] = [{(0, START): 0}, {(size, end): 0 for end in ENDS}]
    heaps = [[(0, node) for node in side] for side in reached]
    done: list[dict[Node, int]] = [{}, {}]
    best = inf
    while True:
        tops = [heap[0][0] if heap else inf for heap in heaps]
        if sum(tops) > best:
            break  # every path of cost ``best`` has been crossed by now, not only the first one found
        side = int(tops[1] < tops[0])
        cost, node = heapq.heappop(heaps[side])
        if node in done[side]:
            continue
        done[side][node] = cost
        best = min(best, cost + reached[1 - side].get(node, inf))
        for _, more, other in sides[side](node):
            if cost + more < reached[side].get(other, inf):
                reached[side][other] = cost + more
                heapq.heappush(heaps[side], (cost + more, other))

    ahead, behind = done
    # Nodes of the forward side from which a crossing can be reached at least cost.
    leads = {node for node, cost in ahead.items() if cost + behind.get(node, inf) == best}
    leads |= {node for node, cost in ahead.items() if any(cost + more + behind.get(after, inf) == best for _, more, after in moves(roles, faults, node))}
    leads |= {(size, end) for end in ENDS if ahead.get((size, end)) == best}
    open_ = list(leads)
    while open_:
        node = open_.pop()
        for _, more, before in backwards(node):
            if before not in leads and ahead.get(before, inf) + more == ahead[node]:
                leads.add(before)
                open_.append(before)
    node, spent, audit = (0, START), 0, []
    while not (spent == best and node[0] == size and node[1] in ENDS):
        for initial, more, after in moves(roles, faults, node):
            if spent + more + behind.get(after, inf) == best or (after in leads and ahead[after] == spent + more):
                break
        audit.append(initial)
        node, spent = after, spent + more
    return int(best), "".join(audit)


def edited(audit: str, roles: str) -> list[tuple[str, int | None, str | None]]:
    """The turns after the edits: (edit, number of the turn it comes from, new role), nulls where there is none."""
    out, at, place = [], 0, START
    for edit in audit:
        if edit != "D":
            place = SYSTEM if edit == "K" and place == START and roles[at] == "s" else NEXT[place]
            out.append((edit, None if edit == "I" else at, None if edit == "K" else ROLES[place]))
        at += edit != "I"
    return out


def repair_conversations(turns: DataFrame, *, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation, and its turns after the cheapest repair.

    The first table has one row per conversation: id, gaps (turn numbers missing between the least and the
    greatest), blank, duplicate and truncated (turns by their first fault), illegal (neighbours whose roles
    cannot follow each other), cost, and audit (the initials of the edits). The second has the repaired turns:
    id, place (from 0), role, text and edit.

    Turns are ordered by number, those without one first, then by role and text. A blank turn has no visible
    character (so have null texts), a duplicate has the role and text of an earlier one, and a truncated one
    does not end in a full stop, question or exclamation mark. Rows without an id are one conversation.
    """
    key = F.struct(F.col(id_col).alias("id")).alias("conv")
    rows = turns.select(key, F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    part = F.coalesce(F.expr(f"turn div {TURNS_AT_ONCE}"), F.lit(-(1 << 63)))
    rows = saved(rows.withColumn("part", part), "turns")
    rows = numbered(rows, "conv", "part", ["turn", "role", "text"], "at").drop("part")
    copy = F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy("at")) > 1
    initial = F.substring("role", 1, 1)
    fault = (
        F.when(~F.coalesce("text", F.lit("")).rlike(VISIBLE), "b")
        .when(copy, "d")
        .when(~F.substring(F.btrim("text", F.lit(" \t\n\x0b\x0c\r")), -1, 1).isin(".", "!", "?"), "t")
        .otherwise(" ")
    )
    rows = saved(rows.withColumn("fault", fault).withColumn("initial", F.when(initial.isin("s", "u", "a"), initial).otherwise("-")), "numbered-turns")

    ordered = F.array_sort(F.collect_list(F.struct("at", "initial", "fault")))
    whole = rows.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == name[0]).alias(name) for name in ("blank", "duplicate", "truncated")),
        ordered.alias("codes"),
    )
    whole = whole.withColumns({c: F.array_join(F.transform("codes", lambda x: x[f]), "") for c, f in (("roles", "initial"), ("faults", "fault"))})

    @F.pandas_udf("illegal long, cost long, audit string, turns array<struct<edit: string, at: int, role: string>>")
    def repair(roles: pd.Series, faults: pd.Series) -> pd.DataFrame:
        out = []
        for r, f in zip(roles, faults):
            cost, audit = cheapest_edits(r, f)
            out.append((sum(a + b not in ("su", "ua", "au") for a, b in zip(r, r[1:])), cost, audit, edited(audit, r)))
        return pd.DataFrame(out, columns=["illegal", "cost", "audit", "turns"])

    found = saved(whole.withColumn("found", repair.asNondeterministic()("roles", "faults")), "repairs")
    report = found.select(F.col("conv.id").alias(id_col), "gaps", "blank", "duplicate", "truncated", "found.illegal", "found.cost", "found.audit")
    places = found.select("conv", F.posexplode("found.turns").alias("place", "new")).select("conv", "place", "new.*").withColumnRenamed("role", "new_role")
    repaired = places.join(rows.select("conv", "at", "role", "text"), ["conv", "at"], "left")
    # A turn that stays has its own text, even a null one; only an inserted turn is given an empty one.
    text = F.when(F.col("edit") == "I", F.lit("")).otherwise(F.col("text"))
    return report, repaired.select(F.col("conv.id").alias(id_col), "place", F.coalesce("new_role", "role").alias("role"), text.alias("text"), "edit")
