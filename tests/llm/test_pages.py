import itertools
import random

from pyspark.sql import functions as F

from rigsense.llm.main_text import Block, cheapest_labels, extract_main_text, main_text
from rigsense.llm.site_lines import drop_site_lines, host_of, page_lines
from rigsense.llm.tables import pages

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><p>no";</script></head><body>
<header><a href=/>Site name</a></header><nav><ul><li><a href=a>One<li><a href=b>Two</ul></nav><div class="cookie-notice">We use cookies on
this site to make it work for you, and for nothing else at all, so please agree.</div><!-- <p>no</p> -->
<article><h1>A &amp; B</h1><p><b>First &lt;para&gt;<br>goes   on</b><p>Ok.<p>Third&nbsp;one&#33;<form><input><button>Send</button></form>
<div class="ad">Buy this</div><div id="comments"><p>A reader writes a long comment that looks like an article's own text, in whole sentences.</p></div>
</article><aside>More</aside><footer>&copy; me</footer>"""


def test_main_text_of_a_page():
    assert main_text(PAGE) == "A & B\n\nFirst <para> goes on\n\nOk.\n\nThird one!"


def test_main_text_without_an_article_element():
    long = "This sentence belongs to the text and is long enough to look like one, as it says more than a menu does."
    html = f"<div><a href=1>Home</a></div><div><p>{long}</p><p>Yes</p><p>{long}</p></div><div><a href=2>Next</a></div>"
    assert main_text(html) == f"{long}\n\nYes\n\n{long}"


def test_main_text_inside_a_wrapper_of_the_whole_page():
    long = "This sentence belongs to the text and is long enough to look like one, as it says more than a menu does."
    related = f'<div class="related"><article><p>{long[:90]}</p></article></div>'
    for start, end in (("<form>", "</form>"), ('<div class="with-sidebar">', "</div>")):
        assert main_text(f"{start}<nav>Home</nav><article><p>{long}</p></article>{end}{related}") == long
        assert main_text(f"{start}<nav>Home</nav><p>{long}</p><p>{long}</p><div class='ad'>Buy</div>{end}") == f"{long}\n\n{long}"


def test_main_text_keeps_all_of_the_article():
    long = "This sentence belongs to the text and is long enough to look like one, as it says more than a menu does."
    parts = {"<![foo[x]]>": "", "<![if IE]><![endif]>": "", '<h2 id="search-and-replace">Search and replace</h2>': "Search and replace",
             f'<section id="related-work"><h2>Related work</h2><p>{long}</p></section>': f"Related work\n\n{long}",
             f"<p>{long} Let <math><mi>x</mi><annotation>\\x</annotation></math> be a number.</p>": f"{long} Let x be a number."}
    for html, text in parts.items():
        want = "\n\n".join(x for x in (long, text, long) if x)
        assert main_text(f"<nav>Home</nav><article><p>{long}</p>{html}<p>{long}</p></article><div id='sidebar'>More</div>") == want
    assert main_text("<![") == main_text("<![foo") == ""
    # Deep nesting takes time in proportion.
    assert main_text("<p><button>" + "<div>" * 100_000 + f"</x>{long}</button><article><p>{long}") == long


def test_labels_have_the_lowest_cost():
    def cost(blocks, labels):
        total = sum(b.boilerplate if x else b.content for b, x in zip(blocks, labels, strict=True))
        last = {}
        for i, b in enumerate(blocks):
            for j, price in ((i - 1, 2), (last.get(b.parent, -1), 4)):
                total += price * (j >= 0 and labels[i] != labels[j])
            last[b.parent] = i
        return total

    rng = random.Random(1)
    for _ in range(150):
        blocks = [Block("", rng.randrange(3), rng.randrange(12), rng.randrange(12)) for _ in range(rng.randrange(1, 9))]
        best = min(cost(blocks, labels) for labels in itertools.product([False, True], repeat=len(blocks)))
        assert cost(blocks, cheapest_labels(blocks)) == best


def test_odd_pages(spark):
    many = "<p>x" * 30_000
    deep = "<div>" * 3000 + "deep text. " * 20
    rows = [(1, None, None), (2, "u", ""), (3, "u", "<"), (4, "u", "plain text, no mark-up at all, but long enough to be taken for an article's own words."),
            (5, "u", "<article>" + many), (6, "u", deep), (6, "u", deep), (7, "u", "<p>&#0;&bogus;&#xZZ;</b></i><!-- open")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as text")).collect()
    found = {r["page_id"]: r for r in got}
    assert len(got) == len(rows) and [found[n]["text"] for n in (1, 2)] == ["", ""]
    assert found[4]["text"].startswith("plain text") and found[5]["text"].count("x") == 30_000
    assert all(r["n_chars"] == len(r["text"]) for r in got)


def test_main_text_is_the_article_on_all_pages(spark, small_root):
    for r in extract_main_text(pages(spark, small_root)).join(pages(spark, small_root).select("page_id", "html"), "page_id").collect():
        inside = r["html"].split("<article>")[1].split("</article>")[0]
        assert "".join(r["text"].split()) == "".join(main_text(f"<article>{inside}</article>").split())
        assert r["text"] and "©" not in r["text"]


def test_lines_of_a_page(spark):
    rows = [(PAGE,), (None,), ("",), ("<p>a<br>b</p>",)]
    found = [r[0] for r in spark.createDataFrame(rows, "html string").select(page_lines(F.col("html"))).collect()]
    assert found[0][:4] == ["Site name", "One", "Two", "We use cookies on"] and "A & B" in found[0]
    assert found[1:] == [[], [], ["a", "b"]]


def test_hosts(spark):
    urls = {"https://A.b/c": "a.b", "http://u:p@x.y:80?q": "x.y", "nothing": None, None: None, "ftp://h": "h"}
    found = spark.createDataFrame([(u,) for u in urls], "u string").select(host_of(F.col("u"))).collect()
    assert [r[0] for r in found] == list(urls.values())


def test_lines_go_by_their_share_of_the_site(spark):
    rows = [(n, "big", ["menu", f"own {n}", "half" if n % 2 else "other", "menu"]) for n in range(100)]
    rows += [(100 + n, "small", ["menu", "text"]) for n in range(3)] + [(200, None, ["menu"]), (201, "big", None), (None, "big", [])]
    got = {r["page"]: r for r in drop_site_lines(spark.createDataFrame(rows, "page long, host string, lines array<string>"), 0.6).collect()}
    assert got[7]["text"] == "own 7\nhalf" and (got[7]["n_lines"], got[7]["n_dropped"]) == (4, 2)
    assert got[100]["text"] == "menu\ntext" and got[200]["text"] == "menu"
    assert len(got) == 106 and got[201]["text"] == "" == got[None]["text"]
    strict = drop_site_lines(spark.createDataFrame(rows, "page long, host string, lines array<string>"), 0.4)
    assert strict.where("page = 7").first()["text"] == "own 7"


def test_small_sites_keep_the_lines_of_single_pages(spark):
    rows = [(10 * size + n, f"site{size}", ["menu", f"own {n}"]) for size in range(5, 10) for n in range(size)]
    got = drop_site_lines(spark.createDataFrame(rows, "page long, host string, lines array<string>")).collect()
    assert {r["page"]: r["text"] for r in got} == {page: lines[1] for page, _, lines in rows}


def test_site_lines_equal_a_plain_count(spark):
    rng = random.Random(9)
    rows = [(n, f"h{min(rng.randrange(12), 5)}" if n % 20 else None, rng.choices("abcdefghijklmnop", k=rng.randrange(9))) for n in range(300)]
    rows += [(n + 1000, host, lines) for n, host, lines in rows[::3]] + [(5000 + n, "copies", ["own", str(n // 2)]) for n in range(16)]
    got = {r["page"]: r["text"] for r in drop_site_lines(
        spark.createDataFrame(rows, "page long, host string, lines array<string>"), 0.3).collect()}
    sites = {}
    for _, host, lines in rows:
        sites.setdefault(host, []).append(tuple(lines))
    for page, host, lines in rows:
        def repeated(line, site=sites[host]):
            having = [x for x in site if line in x]
            return len(set(having)) > 1 and len(having) > 0.3 * len(site)
        kept = lines if host is None or len(sites[host]) < 5 else [x for x in lines if not repeated(x)]
        assert got[page] == "\n".join(kept)
    assert got[5000] == got[5001] == "0"


def test_a_page_that_exists_twice_keeps_its_lines(spark):
    rows = [(n, "site", ["menu", f"text {max(n, 1)}", f"more {max(n, 1)}"]) for n in range(16)]
    got = drop_site_lines(spark.createDataFrame(rows, "page long, host string, lines array<string>")).collect()
    assert {r["page"]: r["text"] for r in got} == {n: f"text {max(n, 1)}\nmore {max(n, 1)}" for n in range(16)}
