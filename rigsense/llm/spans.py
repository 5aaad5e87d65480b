"""Finding patterns in text and reporting where they are.

Spans are counted in code points, the end exclusive.  Everything is built from
Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rigsense.llm.tables import SPACE

# The last two words of a text, read backwards, with the space around them.
LAST_WORDS = rf"^[{SPACE}]*+[^{SPACE}]*+[{SPACE}]*+[^{SPACE}]*+"
SPAN_TYPE = "struct<start:int,end:int,value:string,before:string>"
SPAN = f"array<{SPAN_TYPE}>"
GROUP = 256


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def scan(items: Column, carry: Column, step, out_type: str) -> Column:
    """Go through an array in order with a value ``carry`` and gather what each item
    gives: ``step(carry, item)`` is a struct of the next ``carry`` and ``new``, an
    array of outputs.

    Arrays can only grow by being copied.  Outputs are gathered in groups, and groups
    in a list, so the work stays nearly proportional to the number of items."""
    none = F.array().cast(f"array<{out_type}>")

    def one(state, item):
        # What the item before gave is added now, so that no step is computed twice.
        return F.struct(step(state["last"]["carry"], item).alias("last"),
                        F.concat(state["out"], state["last"]["new"]).alias("out"))

    def part(state, group):
        start = F.struct(F.struct(state["last"]["carry"].alias("carry"), none.alias("new")).alias("last"), none.alias("out"))
        return F.struct(
            F.aggregate(group, start, one, lambda r: F.struct(
                r["last"]["carry"].alias("carry"), F.concat(r["out"], r["last"]["new"]).alias("new"))).alias("last"),
            F.concat(state["out"], F.array(state["last"]["new"])).alias("out"))

    groups = F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / GROUP).cast("int")),
                         lambda g: F.slice(items, g * GROUP + 1, GROUP))
    start = F.struct(F.struct(carry.alias("carry"), none.alias("new")).alias("last"),
                     F.array().cast(f"array<array<{out_type}>>").alias("out"))
    return F.when(F.size(items) > 0, F.aggregate(
        groups, start, part, lambda r: F.concat(F.flatten(r["out"]), r["last"]["new"]))).otherwise(none)


def find_spans(text: Column, pattern: str, context: bool = False) -> Column:
    """The leftmost non-overlapping matches of ``pattern``, in order, each with
    its place, its text and, with ``context``, the last two words before it.

    Splitting at the matches gives the pieces between them, so the places are
    running sums of lengths.  Text without a match is scanned only once."""
    def step(carry, pair):
        start = carry["at"] + F.length(pair["piece"])
        end = start + F.length(pair["value"])
        # The words may reach back over earlier matches: the last one's own words, the
        # match and the piece after it always hold the last two.
        def result(before):
            span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"), before.alias("before"))
            tail = F.concat(before, pair["value"]) if context else F.lit("")
            return F.struct(F.struct(end.alias("at"), tail.alias("tail")).alias("carry"), F.array(span).alias("new"))

        if not context:
            return result(F.lit(""))
        return let(F.reverse(F.regexp_extract(F.reverse(F.concat(carry["tail"], pair["piece"])), LAST_WORDS, 0)), result)

    def place(found):
        pieces = F.slice(F.split(text, pattern, -1), 1, F.size(found))
        pairs = F.zip_with(pieces, found, lambda p, v: F.struct(p.alias("piece"), v.alias("value")))
        return let(pairs, lambda x: scan(x, F.struct(F.lit(0).alias("at"), F.lit("").alias("tail")), step, SPAN_TYPE))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(
        F.size(found) > 0, place(found)).otherwise(F.array().cast(SPAN)))


def not_overlapping(spans: Column, others: Column) -> Column:
    """The ``spans`` that share no character with any of ``others``, by their ends.

    Both are put on one line: others at their start, and at equal places after the
    spans that end there.  Of the others before a span's end, the one that reaches
    furthest decides."""
    def events(items, at, late, span):
        return F.transform(items, lambda s: F.struct(
            s[at].alias("at"), F.lit(late).alias("late"), s["end"].alias("end"), span(s).alias("span")))

    def step(reach, event):
        free = (event["late"] == 0) & (reach <= event["span"]["start"])
        return F.struct(F.when(event["late"] == 1, F.greatest(reach, event["end"])).otherwise(reach).alias("carry"),
                        F.when(free, F.array(event["span"])).otherwise(F.array().cast(SPAN)).alias("new"))

    line = F.array_sort(F.concat(events(spans, "end", 0, lambda s: s), events(others, "start", 1, lambda s: F.lit(None).cast(SPAN_TYPE))))
    return F.when((F.size(spans) > 0) & (F.size(others) > 0), let(line, lambda x: scan(x, F.lit(0), step, SPAN_TYPE))).otherwise(spans)


def span_list(kinds: Sequence[tuple[str, Column]]) -> Column:
    """``kind:start:end`` of all spans, by start and then in the order of
    ``kinds``, joined by commas."""
    def ranked(n, kind, spans):
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.lit(n).alias("n"), s["end"].alias("end"), F.lit(kind).alias("kind")))

    parts = [ranked(n, kind, spans) for n, (kind, spans) in enumerate(kinds)]
    return F.array_join(F.transform(F.array_sort(F.concat(*parts)),
                                    lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
