"""The main text of web pages, separated from boilerplate by a minimum cut.

A page becomes a list of text blocks.  Judging each block by itself misreads
short paragraphs and wordy menus, so all blocks of a page are labelled together:

* a classifier gives each block a cost for either label, from its place in the
  document, names of the elements around it, its length and its links;
* neighbours, and the more so neighbours close to each other in the element
  tree, pay a price for different labels.

The cheapest labelling is a minimum cut between a source (content) and a sink
(boilerplate), found by maximum flow.  Pages are independent of each other.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsense.llm.tables import pages

BLOCK_TAGS = frozenset("""address article aside blockquote body button caption center dd details dialog dir div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p
    pre search section select summary table tbody td textarea tfoot th thead tr ul""".split())
HIDDEN_TAGS = frozenset("annotation annotation-xml canvas datalist head iframe noscript object script style svg template title".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
CLOSES_P = BLOCK_TAGS - {"body", "html", "button", "caption", "legend", "option", "tbody", "td", "tfoot", "th", "thead", "tr"}
CLOSES_ITSELF = {"li": "ul ol menu dir", "option": "select datalist", "tr": "table", "td": "tr table", "th": "tr table",
                 "dd": "dl", "dt": "dl"}
BOILERPLATE_TAGS = frozenset("aside button dialog fieldset footer menu nav search select textarea".split())
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|login|masthead|"
    r"menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo\w*|recommend\w*|related|replies|respond|search|share|"
    r"sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
HEADING = re.compile("h[1-6]")
CONTENT_NAMES = re.compile(r"(?:^|[\s_-])(?:article|body|content|entry|main|post|story|text)(?:$|[\s_-])", re.I)

# Costs in the unit of the flow.  Structure outweighs wording.
INSIDE_BOILERPLATE, INSIDE_CONTENT, NAMED_CONTENT = 60, 40, 10
LINKED, LONG, SHORT = 20, 12, 4
NEIGHBOURS, SAME_PARENT = 2, 4


@dataclass
class Block:
    text: str
    parent: int
    content: int = 0
    boilerplate: int = 0


class PageBlocks(HTMLParser):
    """Collects the text blocks of a page with what is known of their place."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        # (tag, number of the block around it, hidden, boilerplate around it, content around it, named content,
        # number of the innermost wrapper)
        self.open: list[tuple[str, int, bool, bool, bool, bool, int]] = [("", 0, False, False, False, False, -1)]
        # Forms and elements named like boilerplate outside any article, each with the one around it.
        self.wrappers: list[int] = []
        self.places: list[tuple[bool, bool, bool, int]] = []
        self.numbers = [0]
        self.count = 0
        # Where in ``open`` the elements of each tag are.
        self.found: dict[str, list[int]] = {}
        self.words: list[str] = []
        self.linked = self.in_link = 0

    def flush(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            _, around, _, *place = self.open[-1]
            block = Block(text, around)
            self.places.append(tuple(place))
            if 2 * self.linked > len(text):
                block.boilerplate += LINKED
            if len(text) >= 80:
                block.content += LONG
            elif not text.endswith((".", "!", "?", ":", "…", "。")):
                block.boilerplate += SHORT
            self.blocks.append(block)
        self.words, self.linked = [], 0

    def judge_places(self) -> None:
        """Add the costs of the blocks' places, once the whole page is read.

        A wrapper is boilerplate unless it holds most of the page's text: of that in
        articles, if there are any, else of all."""
        articles = any(content and not boilerplate for boilerplate, content, _, _ in self.places)
        total, inside = 0, [0] * len(self.wrappers)
        for block, (boilerplate, content, _, wrapper) in zip(self.blocks, self.places, strict=True):
            if not boilerplate and (content or not articles):
                total += len(block.text)
                if wrapper >= 0:
                    inside[wrapper] += len(block.text)
        for n in range(len(inside) - 1, -1, -1):
            if self.wrappers[n] >= 0:
                inside[self.wrappers[n]] += inside[n]
        marked: list[bool] = []
        for n, around in enumerate(self.wrappers):
            marked.append(2 * inside[n] <= total or around >= 0 and marked[around])
        for block, (boilerplate, content, named, wrapper) in zip(self.blocks, self.places, strict=True):
            if boilerplate or wrapper >= 0 and marked[wrapper]:
                block.boilerplate += INSIDE_BOILERPLATE
            elif content:
                block.content += INSIDE_CONTENT
            elif named:
                block.content += NAMED_CONTENT

    def innermost(self, *tags: str) -> int:
        """The place of the last open element with one of the tags, 0 if there is none."""
        return max((self.found[tag][-1] for tag in tags if self.found.get(tag)), default=0)

    def close_element(self, n: int) -> None:
        """End the open element at ``n`` and all inside it."""
        if any(x[0] in BLOCK_TAGS for x in self.open[n:]):
            self.flush()
        self.in_link -= sum(x[0] == "a" for x in self.open[n:])
        for x in self.open[n:]:
            self.found[x[0]].pop()
        del self.open[n:], self.numbers[n:]

    def implied_end(self, tag: str, until: str) -> None:
        n = self.innermost(tag)
        if n and n > self.innermost(*until.split()):
            self.close_element(n)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """A declaration such as ``<![if ...]>`` is a comment, up to the next ``>``."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else len(self.rawdata)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.words.append(" ")
            return
        if tag in CLOSES_P:
            self.implied_end("p", "button table td th caption object")
        if tag in CLOSES_ITSELF:
            for same in (("dd", "dt") if tag in ("dd", "dt") else ("td", "th") if tag in ("td", "th") else (tag,)):
                self.implied_end(same, CLOSES_ITSELF[tag])
        if tag in BLOCK_TAGS:
            self.flush()
        if tag in VOID_TAGS:
            return
        found = dict(attrs)
        names = " ".join(found.get(x) or "" for x in ("class", "role"))
        own_name = (found.get("id") or "").strip()
        _, _, hidden, boilerplate, content, named, wrapper = self.open[-1]
        self.count += 1
        if tag in ("article", "main") and not boilerplate:
            content = True
        elif tag in BOILERPLATE_TAGS or tag == "header" and not content:
            boilerplate = True
        wraps = tag == "form"
        if (names.strip() or own_name) and tag not in ("html", "body", "article", "main") and not HEADING.fullmatch(tag):
            # Ids name places to link to, often by the words of a heading.  They count as a whole only.
            wraps |= bool(BOILERPLATE_NAMES.search(names)) or bool(BOILERPLATE_NAMES.fullmatch(own_name))
            named |= bool(CONTENT_NAMES.search(f"{names} {own_name}"))
        if wraps and content:
            boilerplate = True
        elif wraps:
            self.wrappers.append(wrapper)
            wrapper = len(self.wrappers) - 1
        hidden |= tag in HIDDEN_TAGS or "hidden" in found
        if tag == "body":
            hidden = False
        around = self.numbers[-1] if tag in BLOCK_TAGS else self.open[-1][1]
        self.numbers.append(self.count if tag in BLOCK_TAGS else self.numbers[-1])
        self.found.setdefault(tag, []).append(len(self.open))
        self.open.append((tag, around, hidden, boilerplate, content, named, wrapper))
        self.in_link += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        n = self.innermost(tag)
        if n and (tag in BLOCK_TAGS or n >= self.innermost("td", "th", "table", "article")):
            self.close_element(n)

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.words.append(data)
            if self.in_link > 0:
                self.linked += len(data.strip())


def cheapest_labels(blocks: list[Block]) -> list[bool]:
    """Whether each block is content, at the lowest total cost.

    Flow runs from the source through blocks that lean to content, over the edges
    between neighbours, to blocks that lean to boilerplate.  Once no more fits,
    the blocks that the source still reaches are on its side of the cut."""
    n = len(blocks)
    # What both labels cost alike cancels out; the rest ties a block to one side.
    supply = [b.content - b.boilerplate for b in blocks]
    room: list[dict[int, int]] = [{} for _ in range(n)]
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        for j, price in ((i - 1, NEIGHBOURS), (last.get(block.parent, -1), SAME_PARENT)):
            if j >= 0:
                room[i][j] = room[j][i] = room[i].get(j, 0) + price
        last[block.parent] = i

    while True:
        # Distances from the source, then a blocking flow along shortest paths.
        level = [0 if s > 0 else -1 for s in supply]
        queue = [i for i in range(n) if supply[i] > 0]
        found = False
        for i in queue:
            for j, free in room[i].items():
                if free > 0 and level[j] < 0:
                    level[j] = level[i] + 1
                    queue.append(j)
                    found |= supply[j] < 0
        if not found:
            return [x >= 0 for x in level]
        choices = [iter(list(edges)) for edges in room]
        for start in [i for i in range(n) if supply[i] > 0]:
            path = [start]
            while path and supply[start] > 0:
                at = path[-1]
                if supply[at] < 0:
                    most = min(supply[start], -supply[at], *(room[a][b] for a, b in zip(path, path[1:], strict=False)))
                    for a, b in zip(path, path[1:], strict=False):
                        room[a][b] -= most
                        room[b][a] += most
                    supply[start] -= most
                    supply[at] += most
                    path = [start]
                    continue
                step = next((j for j in choices[at] if room[at][j] > 0 and level[j] == level[at] + 1), None)
                if step is None:
                    path.pop()
                else:
                    path.append(step)


def main_text(html: str | None) -> str:
    """The content blocks of a page in order, with an empty line between them."""
    parser = PageBlocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    parser.judge_places()
    labels = cheapest_labels(parser.blocks)
    return "\n\n".join(b.text for b, content in zip(parser.blocks, labels, strict=True) if content)


def main_text_of(html: Column) -> Column:
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None)
    return extract(html)


def extract_main_text(table: DataFrame, html_col: str = "html") -> DataFrame:
    """page_id, url, text and n_chars of every page; the text is empty if the page
    is null or has no content."""
    return (table.select("page_id", "url", main_text_of(table[f"`{html_col}`"]).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(pages(spark, root))
