"""Dropping lines that a web site repeats on many of its pages.

Menus, notices and footers are the same on most pages of a site and rare
elsewhere.  For each host, the number of pages that contain a line is divided
by the host's number of pages; lines on pages of different content and above a
ratio are boilerplate there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsense.llm.tables import pages, stored

MAX_RATIO = 0.1
MIN_PAGES = 5
MAX_LARGE = 1000  # hosts that can hold so many parts of all pages or more

# Elements that never show text, and elements that end a line.
HIDDEN = r"(?is)<!--.*?-->|<(script|style|head|noscript|template)\b.*?</\1\s*>"
BREAKS = (r"(?i)</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|figcaption|figure|footer|form|"
          r"h[1-6]|header|hr|li|main|nav|ol|option|p|pre|section|table|td|th|tr|ul)\b[^>]*>")
CHARACTERS = {"&nbsp;": " ", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&copy;": "©",
              "&middot;": "·", "&amp;": "&"}


def page_lines(html: Column) -> Column:
    """The visible lines of a page, in order, without mark-up; none for null."""
    text = F.regexp_replace(F.coalesce(html, F.lit("")), HIDDEN, "\n")
    text = F.regexp_replace(F.regexp_replace(text, BREAKS, "\n"), r"<[^>]*>", "")
    for reference, character in CHARACTERS.items():
        text = F.replace(text, F.lit(reference), F.lit(character))
    return F.filter(F.transform(F.split(text, "\n", -1), lambda x: F.trim(F.regexp_replace(x, r"\s+", " "))),
                    lambda x: x != "")


def host_of(url: Column) -> Column:
    """The host of a URL in lower case, null if there is none."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(host != "", host)


def drop_site_lines(lines: DataFrame, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """Split each page's lines by whether its site repeats them.

    ``lines`` has columns (page, host, lines array<string>).  Returns page, host,
    n_lines, n_dropped and text, the other lines joined by line feeds.  A line
    goes if more than ``max_ratio`` of the host's pages have it and not all of these
    are copies of one page; hosts with fewer than ``min_pages`` pages, and pages
    without a host, keep all lines.  Rows with a repeated page id count as one page
    each."""
    table = stored(lines.select(F.monotonically_increasing_id().alias("row"), "page", "host",
                                F.coalesce("lines", F.array()).alias("lines")), "page-lines")
    sizes = stored(table.where("host is not null").groupBy("host").agg(F.count("*").alias("pages")), "host-sizes")
    hosts = sizes.where(F.col("pages") >= min_pages)
    # Lines travel as hashes; the host is part of each hash, so a line that is
    # common on a large site is counted by partial sums and joined by one key.
    keyed = table.where("host is not null").select("host", F.xxhash64("lines").alias("content"), F.explode(
        F.array_distinct(F.transform("lines", lambda x: F.xxhash64("host", x)))).alias("line"))
    repeated = (keyed.groupBy("host", "line").agg(F.count("*").alias("n"), F.min("content").alias("a"), F.max("content").alias("b"))
                .join(hosts, "host").where((F.col("a") != F.col("b")) & (F.col("n") > max_ratio * F.col("pages"))))
    # Each page adds at most its own lines, so a host has at most 1 / max_ratio
    # times its mean number of lines here: a short list.
    lists = repeated.groupBy("host").agg(F.collect_list("line").alias("repeated"))
    # The pages of large hosts are dealt into parts, and each part gets the list.
    # No more than MAX_LARGE hosts can have that share of all pages.
    total = sizes.agg(F.sum("pages")).first()[0] or 0
    large = F.broadcast(sizes.where(F.col("pages") * MAX_LARGE >= total)
                        .select("host", F.ceil(F.col("pages") * MAX_LARGE / max(total, 1)).alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    dealt = table.join(large, "host", "left").withColumn("part", F.pmod(F.xxhash64("row"), parts))
    lists = lists.join(large, "host", "left").select("host", "repeated", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    kept = F.filter("lines", lambda x: ~F.coalesce(F.array_contains("repeated", F.xxhash64("host", x)), F.lit(False)))
    return (dealt.join(lists, ["host", "part"], "left").withColumn("kept", kept)
            .select("page", "host", F.size("lines").cast("long").alias("n_lines"),
                    (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
                    F.array_join("kept", "\n").alias("text")))


def page_text_without_site_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every page's visible text without the lines its site repeats."""
    found = pages(spark, root).select(F.col("page_id").alias("page"), host_of(F.col("url")).alias("host"),
                                      page_lines(F.col("html")).alias("lines"))
    return drop_site_lines(found).withColumnRenamed("page", "page_id")
