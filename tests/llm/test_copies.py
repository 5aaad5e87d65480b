import numpy as np
import pytest
from pyspark.sql import functions as F

from rigsense.llm.components import connected_components
from rigsense.llm.exact_copies import drop_copies, mark_copies
from rigsense.llm.simhash import drop_near_copies, fingerprint, group_near_copies, near_links, tile_forest
from rigsense.llm.tables import documents
from tests.llm import brute

ODD = [(5, "a  b\tc", "x", 1), (3, "a b c", "x", 2), (9, "a b c", None, 3), (9, "a b c", None, 3), (4, None, "y", 4),
       (2, "", "y", 5), (7, " ", "y", 6), (8, "A b c", "y", 7), (11, "word " * 50_000, "z", 8), (None, "a b c", "z", 9)]
SCHEMA = "doc_id long, text string, digest string, place int"  # the last two clash with working columns


def expected_groups(rows):
    groups = {}
    for row in rows:
        groups.setdefault(brute.SPACE.sub(" ", row[1] or ""), []).append(row[0])
    return groups


@pytest.mark.parametrize("heavy", [1, 2, 1000])
def test_marks_copies_whatever_counts_as_frequent(spark, heavy):
    got = mark_copies(spark.createDataFrame(ODD, SCHEMA), heavy=heavy).collect()
    assert len(got) == len(ODD)
    for text, ids in expected_groups(ODD).items():
        rows = [r for r in got if r["text_sha256"] == brute.sha(text)]
        assert sorted(str(r["doc_id"]) for r in rows) == sorted(map(str, ids))
        assert {r["group_size"] for r in rows} == {len(ids)}
        assert {r["keep_id"] for r in rows} == {min(i for i in ids if i is not None)}
        assert [r["doc_id"] for r in rows if r["kept"]] == [min(i for i in ids if i is not None)]


@pytest.mark.parametrize("heavy", [1, 1000])
def test_dropping_keeps_one_whole_row_of_each_text(spark, heavy):
    docs = spark.createDataFrame(ODD, SCHEMA)
    got = drop_copies(docs, heavy=heavy)
    assert got.schema == docs.schema
    assert sorted(r["doc_id"] for r in got.collect()) == [2, 3, 7, 8, 11]


def test_marks_of_all_documents_equal_grouping(spark, small_root):
    docs = documents(spark, small_root)
    got = {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in mark_copies(docs).collect()}
    for ids in expected_groups([(r["doc_id"], r["text"]) for r in docs.collect()]).values():
        assert {got[i] for i in ids} == {(min(ids), len(ids))}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mark_copies(docs).count() == 0
    assert drop_copies(docs).count() == 0
    assert group_near_copies(docs).count() == 0
    assert drop_near_copies(docs).count() == 0


def test_fingerprints_follow_the_definition():
    for text in ["", None, "one", "One  two", "a b c", "a b c d e f a b c", "é Ü ß\x0bword\x85x", "x " * 70_000]:
        assert fingerprint(text) % (1 << 64) == brute.fingerprint(text)


def test_near_copies_of_all_documents_equal_all_pairs(spark, small_root):
    docs = documents(spark, small_root)
    prints = {r["doc_id"]: brute.fingerprint(r["text"]) for r in docs.collect()}
    got = group_near_copies(docs).collect()
    assert {r["doc_id"]: int(r["fingerprint"], 16) for r in got} == prints
    assert {r["doc_id"]: r["component_id"] for r in got} == brute.components(prints, 2)


def test_near_copies_with_odd_rows(spark):
    got = group_near_copies(spark.createDataFrame(ODD, SCHEMA))
    groups = {}
    for r in got.collect():
        groups.setdefault(r["component_id"], []).append(r["doc_id"])
    assert {k: sorted(map(str, v)) for k, v in groups.items()} == {
        3: ["3", "5", "8", "9", "9", "None"], 2: ["2", "4", "7"], 11: ["11"]}
    kept = drop_near_copies(spark.createDataFrame(ODD, SCHEMA)).collect()
    assert sorted(str(r["doc_id"]) for r in kept) == ["11", "2", "3"]


def test_near_copies_go_by_row(spark):
    words, others = " ".join(f"w{n}" for n in range(300)), " ".join(f"v{n}" for n in range(300))
    rows = [(1, words), (2, words), (2, others), (None, words), (None, "no id at all"), (None, "no id at all"), (5, "x y"), (5, "x y")]
    kept = drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, kept)) == sorted(f"Row(doc_id={i}, text={t!r})" for i, t in [
        (1, words), (2, others), (None, "no id at all"), (5, "x y")])


def chained_prints(count, seed=5):
    """Fingerprints in chains: each differs from one before it in up to three bits."""
    rng = np.random.default_rng(seed)
    prints = [int(x) for x in rng.integers(0, 1 << 63, 20)]
    while len(prints) < count:
        base = prints[rng.integers(len(prints))]
        for bit in rng.integers(0, 64, rng.integers(1, 4)):
            base ^= 1 << int(bit)
        prints.append(base)
    return sorted(set(prints))


def test_tile_forest_connects_what_close_pairs_connect():
    prints = chained_prints(1500)
    a, b = tile_forest(np.array(prints, np.uint64))
    assert len(a) < len(prints)
    found = {p: p for p in prints}
    for x, y in zip(a.tolist(), b.tolist(), strict=True):
        assert found[x] == x
        found[x] = y
    want = brute.components(dict(enumerate(prints)), 2)
    groups, expected = {}, {}
    for n, p in enumerate(prints):
        groups.setdefault(found[p], set()).add(n)
        expected.setdefault(want[n], set()).add(n)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected.values()))


@pytest.mark.parametrize("tile_rows", [8, 64, 4096])
def test_links_do_not_depend_on_tiles(spark, tile_rows):
    """Small tiles are dealt into parts; the groups stay the same."""
    prints = [p - (1 << 64) if p >> 63 else p for p in chained_prints(300)]
    links = near_links(spark.createDataFrame([(p,) for p in prints], "print long"), tile_rows=tile_rows)
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    want = brute.components({p: p % (1 << 64) for p in prints}, 2)
    assert {p: got.get(p, p) for p in prints} == want


@pytest.mark.parametrize("hub_links", [7, 1 << 20])
def test_components_of_chains_stars_and_repeats(spark, hub_links):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 560)]
    links = chain + star + star + [(7, 7), (900, 901), (901, 900)]
    got = {r["node"]: r["component"]
           for r in connected_components(spark.createDataFrame(links, "a long, b long"), hub_links).collect()}
    assert got == ({i: 100 for i in range(100, 161)} | {i: 500 for i in range(500, 560)} | {900: 900, 901: 900})


def test_hot_text_is_decided_before_the_shuffle(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"),
                                    F.when(F.col("id") % 3 == 0, "same").otherwise(F.col("id").cast("string")).alias("text"))
    got = mark_copies(docs, heavy=4)
    assert got.where("kept").count() == 2001
    assert got.where("group_size = 1000 and keep_id = 0").count() == 1000
