"""Personal data in text: checked patterns, and identifiers found by context.

Four kinds of identifier have a fixed form: e-mail addresses, IPv4 addresses,
payment cards and phone numbers.  Other identifiers (staff numbers, account
names) have none, but they stand in the same contexts.  These are learned by
bootstrapping:

* the identifiers of fixed form are the seeds;
* the two words before an identifier are its lexical pattern, in which any word
  with a digit or an at sign counts as the same.  Patterns and the distinct
  values they precede form a graph;
* a pattern is trusted if enough of its values, in number and in share, are seeds
  or stand after another trusted pattern.  This is repeated until no pattern is
  added.  All values after trusted patterns are reported as kind ``context``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsense.llm.spans import SPAN, find_spans, not_overlapping, span_list
from rigsense.llm.tables import SPACE, documents, stored

# An address can start where no address character stands before it, or right
# after the previous address; trying no other place keeps long words linear.
EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# A word with a digit or an at sign: what an identifier without fixed form looks like.
WORD_WITH_CODE = rf"(?<![^{SPACE}])[^{SPACE}0-9@]*+[0-9@][^{SPACE}]*+"
TWO_WORDS = rf"^([^{SPACE}]++[{SPACE}]++[^{SPACE}]++)[{SPACE}]*+$"

KINDS = ("email", "ip", "card", "phone")
MIN_SEEDS = 5
MIN_CONFIDENCE = 0.8


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_card(span: Column) -> Column:
    digits = _digits(span["value"])
    return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)


def identifier_spans(text: Column) -> dict[str, Column]:
    """Spans of the kinds with a fixed form."""
    return {
        "email": F.when(F.contains(text, F.lit("@")), find_spans(text, EMAIL, context=True))
                  .otherwise(F.array().cast(SPAN)),
        "ip": F.filter(find_spans(text, IP, context=True), lambda s: s["value"].rlike(IP_PARTS)),
        "card": F.filter(find_spans(text, CARD, context=True), _is_card),
        "phone": F.filter(find_spans(text, PHONE, context=True), lambda s: F.length(_digits(s["value"])).between(10, 15)),
    }


def _pattern(before: Column) -> Column:
    """The two words before a value, in lower case; empty if there are fewer.
    Words with codes become ``#``, as in lists and records they are all different."""
    return F.regexp_replace(F.lower(F.regexp_extract(before, TWO_WORDS, 1)), WORD_WITH_CODE, "#")


def trusted_patterns(edges: DataFrame, min_seeds: int = MIN_SEEDS,
                     min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Patterns that reliably precede identifiers, from distinct ``edges``
    (pattern, value, seed).

    A value is known if it is a seed or if a trusted pattern other than the one
    being judged precedes it, so no pattern supports itself.  Patterns with at
    least ``min_seeds`` known values, and a share of ``min_confidence``, are
    trusted.  Known values only ever increase, so this ends."""
    # A pattern with fewer values than that can never be trusted nor support another.
    sizes = stored(edges.groupBy("pattern").agg(F.count("*").alias("n"), F.count_if("seed").alias("seeds"))
                   .where(F.col("n") >= min_seeds), "pattern-sizes")
    unseeded = stored(edges.where("not seed").join(sizes, "pattern", "left_semi").select("pattern", "value"),
                      "pattern-values")

    def reliable(known: Column) -> Column:
        return (known >= min_seeds) & (known >= min_confidence * F.col("n"))

    trusted = stored(sizes.where(reliable(F.col("seeds"))).select("pattern"), "trusted-patterns")
    count, before = trusted.count(), 0
    while count > before:
        marked = trusted.withColumn("own", F.lit(1))
        support = unseeded.join(trusted, "pattern").groupBy("value").agg(F.count("*").alias("support"))
        found = (unseeded.join(support, "value").join(marked, "pattern", "left")
                 .where(F.col("support") > F.coalesce("own", F.lit(0)))
                 .groupBy("pattern").agg(F.count("*").alias("found")))
        known = F.col("seeds") + F.coalesce("found", F.lit(0))
        trusted = stored(sizes.join(found, "pattern", "left").where(reliable(known)).select("pattern"),
                         "trusted-patterns")
        count, before = trusted.count(), count
    return trusted


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       min_seeds: int = MIN_SEEDS, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Personal data of every row: ``id_col``, n_email, n_ip, n_card, n_phone,
    base_sha256 (of the spans of fixed form) and spans (these and ``context``).

    A null text counts as empty, repeated rows each get their row, and other
    input columns are ignored."""
    text = F.coalesce(docs[f"`{text_col}`"], F.lit(""))
    rows = docs.select(docs[f"`{id_col}`"].alias("id"), text.alias("text"))
    found = identifier_spans(F.col("text"))
    scanned = rows.select("id", "text", *[spans.alias(kind) for kind, spans in found.items()],
                          find_spans(F.col("text"), WORD_WITH_CODE, context=True).alias("coded"))
    seeds = F.concat(*[F.col(kind) for kind in KINDS])

    def occurrences(spans, seed):
        return F.transform(spans, lambda s: F.struct(
            _pattern(s["before"]).alias("pattern"), s["value"].alias("value"),
            s["start"].alias("start"), s["end"].alias("end"), F.lit(seed).alias("seed")))

    base = span_list([(kind, F.col(kind)) for kind in KINDS])
    # Texts with equal values in equal places share their occurrences, so these
    # are keyed by content: repeated texts are then judged once.
    table = stored(scanned.select(
        "id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS], base.alias("base"),
        F.when(F.size("coded") > 0, F.sha2("text", 256)).alias("content"),
        F.concat(occurrences(seeds, True), occurrences(not_overlapping(F.col("coded"), seeds), False)).alias("occurrences")),
        "identifier-spans")

    seen = (table.where("content is not null").select("content", F.explode("occurrences").alias("o"))
            .where("o.pattern <> ''"))
    edges = (seen.select("o.pattern", "o.value", "o.seed")
             .groupBy("pattern", "value").agg(F.max("seed").alias("seed")))
    patterns = trusted_patterns(edges, min_seeds=min_seeds, min_confidence=min_confidence)
    extra = (seen.where("not o.seed").select("content", "o.pattern", "o.start", "o.end")
             .join(patterns, "pattern", "left_semi")
             .groupBy("content").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("context")))

    def merged(base_list, context):
        parts = F.transform(F.filter(F.split(base_list, ","), lambda x: x != ""), lambda x: F.struct(
            F.split(x, ":")[1].cast("int").alias("start"), F.lit(0).alias("late"), x.alias("span")))
        found_by_context = F.transform(context, lambda s: F.struct(
            s["start"].alias("start"), F.lit(1).alias("late"),
            F.concat_ws(":", F.lit("context"), s["start"], s["end"]).alias("span")))
        both = F.sort_array(F.concat(
            F.transform(parts, lambda p, i: F.struct(p["start"].alias("start"), p["late"].alias("late"),
                                                     i.alias("n"), p["span"].alias("span"))),
            F.transform(found_by_context, lambda p, i: F.struct(p["start"].alias("start"), p["late"].alias("late"),
                                                                i.alias("n"), p["span"].alias("span")))))
        return F.array_join(F.transform(both, lambda p: p["span"]), ",")

    return (table.join(extra, "content", "left")
            .select(F.col("id").alias(id_col), *[f"n_{kind}" for kind in KINDS],
                    F.sha2("base", 256).alias("base_sha256"),
                    F.when(F.col("context").isNull(), F.col("base"))
                     .otherwise(merged(F.col("base"), F.col("context"))).alias("spans")))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(documents(spark, root))
