"""Repair of chat transcripts whose turns are lost, repeated or out of role.

A conversation to train on has an optional system turn, then user and assistant
turns in pairs.  Its rows are read by a generalised LR parser of that grammar that
may also edit: keep a row, give it another role, delete it, or insert an empty
turn.  All stacks that the edits so far can lead to are followed at once; of equal
stacks only the cheapest stays, and of equally cheap ones the one whose edits come
first in the alphabet.

Rows are prepared in parts of a bounded number of turns.  The parser itself sees
two letters for each row, so a conversation's texts never have to meet in one task.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigsense.llm.tables import SPACE

PART_TURNS = 256
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

# The grammar: a conversation is nothing or P, and P is "ua", "sua" or P "ua".  These
# are all stacks that can become one, read from the bottom.
STACKS = ("", "s", "u", "su", "P", "Pu")
WHOLE = ("ua", "sua", "Pua")
DONE = ("", "P")
# Any stack can go on like any other one for no more than this.
WORTH_KEEPING = 7

Stack = tuple[str, int]  # symbols and cost
Edits = tuple[str, str]  # letters of the edits, and the role that each leaves ("-" if deleted)


def shift(stack: str, role: str) -> str | None:
    """The stack after one more role, reduced; None if the grammar forbids it."""
    longer = stack + role
    if longer in WHOLE:
        return "P"
    return longer if longer in STACKS else None


def with_inserts(stack: str) -> list[tuple[str, str]]:
    """The stacks that inserted turns lead to, each with the fewest inserted roles."""
    found = {stack: ""}
    queue = [stack]
    for at in queue:
        for role in "ua":
            after = shift(at, role)
            if after is not None and after not in found:
                found[after] = found[at] + role
                queue.append(after)
    return list(found.items())


class RoleParser:
    """Finds the cheapest edits of conversations.

    A frontier holds all stacks of one moment, in the alphabetical order of the
    edits behind them, with what each costs more than the cheapest.  There are few
    frontiers, so the step from one to the next is worked out once."""

    def __init__(self) -> None:
        self.known: dict[tuple[tuple[Stack, ...], str], tuple[tuple[Stack, ...], list[tuple[int, Edits]], int]] = {}

    def step(self, frontier: tuple[Stack, ...], row: str) -> tuple[tuple[Stack, ...], list[tuple[int, Edits]], int]:
        """The frontier after a row (its role's and its fault's letter), where each
        of its stacks comes from, and the cost that all have in common."""
        role, fault = row
        best: dict[str, tuple[int, int, str, str]] = {}
        for n, (stack, cost) in enumerate(frontier):
            for ready, inserted in with_inserts(stack):
                spent = cost + INSERT * len(inserted)
                options = [("D", "-", ready, DELETE)]
                if fault not in "bd":
                    extra = TRUNCATED if fault == "t" else 0
                    options += [("K", role, shift(ready, role), extra)]
                    options += [("R", new, shift(ready, new), REROLE + extra) for new in "ua"]
                for edit, left, after, price in options:
                    if after is not None:
                        option = (spent + price, n, "I" * len(inserted) + edit, inserted + left)
                        best[after] = min(option, best.get(after, option))
        least = min(cost for cost, *_ in best.values())
        # Edits that cover the same rows never begin one another, so their order
        # is that of their beginnings, then that of what was added.
        order = sorted((n, edits, roles, stack, cost) for stack, (cost, n, edits, roles) in best.items()
                       if cost <= least + WORTH_KEEPING)
        return (tuple((stack, cost - least) for *_, stack, cost in order),
                [(n, (edits, roles)) for n, edits, roles, *_ in order], least)

    def repair(self, rows: list[str]) -> tuple[int, list[Edits]]:
        """The lowest cost of making ``rows`` a conversation, and the edits at each
        row; those after the last row follow as one more item."""
        frontier, total, origins = (("", 0),), 0, []
        for row in rows:
            key = (frontier, row)
            if key not in self.known:
                self.known[key] = self.step(frontier, row)
            frontier, origin, cost = self.known[key]
            total += cost
            origins.append(origin)
        cost, n, inserted = min((cost + INSERT * len(inserted), n, inserted) for n, (stack, cost) in enumerate(frontier)
                                for ready, inserted in with_inserts(stack) if ready in DONE)
        edits = [("I" * len(inserted), inserted)]
        for origin in reversed(origins):
            n, made = origin[n]
            edits.append(made)
        return total + cost, edits[::-1]


PLAN = "cost long, illegal long, parts array<struct<edits:string,roles:string>>"


def _plans(marks: Column) -> Column:
    """Edits for conversations given as the letters of their rows, part by part."""
    parser = RoleParser()

    @F.arrow_udf(PLAN)
    def plan(conversations: pa.Array) -> pa.Array:
        out = []
        for parts in conversations.to_pylist():
            letters = "".join(parts)
            rows = [letters[i:i + 2] for i in range(0, len(letters), 2)]
            roles = letters[::2]
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False))
            cost, edits = parser.repair(rows)
            planned, start = [], 0
            for n, part in enumerate(parts):
                end = start + len(part) // 2 if n + 1 < len(parts) else len(edits)
                planned.append({"edits": "".join(e for e, _ in edits[start:end]),
                                "roles": "".join(r for _, r in edits[start:end])})
                start = end
            out.append({"cost": cost, "illegal": illegal, "parts": planned})
        return pa.array(out, pa.struct([("cost", pa.int64()), ("illegal", pa.int64()), ("parts", pa.list_(
            pa.struct([("edits", pa.string()), ("roles", pa.string())])))]))
    return plan(marks)


def _turns(rows: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """The rows with their conversation, part and content.  A null role or text is one space."""
    role, text = (F.coalesce(rows[f"`{c}`"].cast("string"), F.lit(" ")) for c in (role_col, text_col))
    turn = rows[f"`{turn_col}`"].cast("long")
    return rows.select(
        # In a struct, null equals null, so rows without an id are a conversation too.
        F.struct(rows[f"`{conv_col}`"].alias("id")).alias("conv"),
        F.coalesce(F.floor(turn / PART_TURNS), F.lit(-1 << 60)).alias("part"), turn.alias("turn"), role.alias("role"),
        F.sha2(F.concat_ws(":", F.length(role), role, text), 256).alias("digest"), text.alias("text"))


def plan_repairs(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """What is wrong with each conversation and the cheapest way to repair it.

    Columns: ``conv_col``; gaps (turn numbers missing between the first and last);
    blank, duplicate and truncated (rows by their first fault: no text, role and
    text seen before, no full stop, question or exclamation mark at the end);
    illegal (neighbouring rows whose roles can not follow each other); cost; audit
    (the edits' initials in order: Keep, Rerole, Delete, Insert); and parts (part,
    edits, roles), which :func:`apply_repairs` needs.

    Rows are taken by turn, those without a turn first, and rows of one turn by
    role.  Blank and duplicate rows are always deleted.  Other columns are ignored."""
    last = F.regexp_extract("text", rf"([^{SPACE}])[{SPACE}]*\z", 1)
    fault = F.when(last == "", "b").when(~last.isin(".", "!", "?"), "t").otherwise("-")
    initial = F.substring("role", 1, 1)
    small = _turns(rows, conv_col, turn_col, role_col, text_col).select(
        "conv", "part", F.struct("turn", "role", "digest", F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
                                 .alias("initial"), fault.alias("fault")).alias("row"))
    parts = small.groupBy("conv", "part").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    # Texts that an earlier part has are few, and none in conversations of one part.
    places = small.select("conv", "part", F.col("row.digest").alias("digest")).distinct()
    first = places.groupBy("conv", "digest").agg(F.min("part").alias("first"), F.max("part").alias("last")) \
        .where("first < last")
    seen = places.join(first, ["conv", "digest"]).where("part > first") \
        .groupBy("conv", "part").agg(F.collect_list("digest").alias("seen"))

    def letters(row, i):
        again = (F.array_position("rows.digest", row["digest"]) <= i) | F.coalesce(
            F.array_contains("seen", row["digest"]), F.lit(False))
        return F.concat(row["initial"], F.when((row["fault"] != "b") & again, "d").otherwise(row["fault"]))

    marked = parts.join(seen, ["conv", "part"], "left").select(
        "conv", "part", F.array_join(F.transform("rows", letters), "").alias("marks"),
        F.size(F.array_distinct(F.filter("rows.turn", lambda t: t.isNotNull()))).alias("turns"),
        F.array_min("rows.turn").alias("least"), F.array_max("rows.turn").alias("most"))
    whole = marked.groupBy("conv").agg(
        F.sort_array(F.collect_list(F.struct("part", "marks"))).alias("parts"),
        F.coalesce(F.max("most") - F.min("least") + 1 - F.sum("turns"), F.lit(0)).alias("gaps"))
    found = whole.select("conv", "gaps", "parts", _plans(F.col("parts.marks")).alias("plan"))
    marks = F.array_join("parts.marks", "")
    return found.select(
        F.col("conv.id").alias(conv_col), "gaps",
        *[F.regexp_count(marks, F.lit(letter)).cast("long").alias(name)
          for letter, name in (("b", "blank"), ("d", "duplicate"), ("t", "truncated"))],
        F.col("plan.illegal").alias("illegal"), F.col("plan.cost").alias("cost"),
        F.array_join("plan.parts.edits", "").alias("audit"),
        F.zip_with("parts", "plan.parts", lambda part, plan: F.struct(
            part["part"].alias("part"), plan["edits"].alias("edits"), plan["roles"].alias("roles"))).alias("parts"))


def apply_repairs(rows: DataFrame, plans: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                  role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The repaired conversations, in parts: ``conv_col``, part and turns, an array of
    (edit, role, text) in order.  ``plans`` is what :func:`plan_repairs` found for
    the same rows; store it before, so that it is not worked out again."""
    parts = _turns(rows, conv_col, turn_col, role_col, text_col) \
        .groupBy("conv", "part").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "digest", "text"))).alias("rows"))
    planned = plans.select(F.struct(plans[f"`{conv_col}`"].alias("id")).alias("conv"), F.explode("parts").alias("plan")) \
        .select("conv", "plan.*")

    def turn(edit, i):
        # The row of an edit: as many rows were used before as there are edits but inserts.
        row = F.get("rows", F.length(F.replace(F.substring("edits", F.lit(1), i + 1), F.lit("I"))) - 1)
        role = F.substring("roles", i + 1, F.lit(1))
        return F.struct(edit.alias("edit"), F.when(edit == "K", row["role"]).when(role == "u", "user")
                        .otherwise("assistant").alias("role"), F.when(edit == "I", "").otherwise(row["text"]).alias("text"))

    steps = F.transform(F.split("edits", ""), turn)
    return parts.join(planned, ["conv", "part"]).select(
        F.col("conv.id").alias(conv_col), "part", F.filter(steps, lambda t: t["edit"].isin("K", "R", "I")).alias("turns"))
