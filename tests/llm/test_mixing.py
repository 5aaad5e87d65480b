from collections import Counter
from fractions import Fraction

import pytest

from rigsense.llm.mixing import Schedule, in_mixed_order, mix_sources
from rigsense.llm.tables import documents


@pytest.mark.parametrize("weights", [{"a": 1, "b": 1, "c": 1}, {"a": 0.5, "b": 0.3, "c": 0.2}, {"a": 1.0},
                                     {"a": 0.00001, "b": 0.7, "c": 0.1 + 0.2}, {str(n): n + 5.1 for n in range(37)}])
def test_sources_stay_near_their_exact_weights_for_ever(weights):
    schedule, slots = Schedule(weights), 100_000
    total = sum(Fraction(weight) for weight in weights.values())
    taken = []
    for name, weight in weights.items():
        share, block = Fraction(weight) / total, 0
        while (slot := schedule.slot(name, block)) < slots:
            # Just before and just after the block runs.
            assert abs(block - float(share * slot)) < 2 and abs(block + 1 - float(share * (slot + 1))) < 2
            taken.append(slot)
            block += 1
    assert sorted(taken) == list(range(slots))


def test_late_blocks_need_no_earlier_ones():
    schedule = Schedule({"a": 1, "b": 1, "c": 1})
    assert all(abs(schedule.slot(name, 10**12) - 3 * 10**12) < 9 for name in "abc")


def rows_of(sizes):
    return [(n, source, "x") for n, source in enumerate(s for s, size in sizes.items() for _ in range(size))]


def test_mix_follows_weights_and_keeps_every_row(spark):
    docs = spark.createDataFrame(rows_of({"hot": 9000, "b": 700, "c": 600, None: 5}), "doc_id long, source string, slot string")
    got = mix_sources(docs, {"hot": 0.6, "b": 0.2, "c": 0.1}, block_rows=10).select("row.*", "mix_source", "place", "balanced").collect()
    assert sorted(r["doc_id"] for r in got) == list(range(10305))
    mixed = mix_sources(docs, {"hot": 0.6, "b": 0.2, "c": 0.2}, block_rows=10).where("row.source is not null")
    order = mixed.selectExpr("row.source", "slot", "place", "balanced").orderBy("slot", "place").collect()
    share, done = {"hot": 0.6, "b": 0.2, "c": 0.2}, Counter()
    exact = mix_sources(docs.where("source is not null"), share, block_rows=10)
    order = exact.selectExpr("row.source", "slot", "place", "balanced").orderBy("slot", "place").collect()
    for n, r in enumerate([r for r in order if r["balanced"]], 1):
        done[r["source"]] += 1
        # One block by the schedule and the part of a block now being filled.
        assert all(abs(done[s] - w * n) < 20 for s, w in share.items())
    assert done.total() > 2500
    places = Counter((r["source"], r["place"]) for r in order)
    assert max(places.values()) == 1 and max(p for s, p in places if s == "hot") == 8999


def test_small_sources_share_a_place(spark):
    docs = spark.createDataFrame(rows_of({"big": 5000} | {f"s{n}": 1 for n in range(300)}), "doc_id long, source string, h string")
    got = mix_sources(docs, period=50).groupBy("mix_source").count().collect()
    assert {r["mix_source"]: r["count"] for r in got} == {"big": 5000, "(other)": 300}


def test_small_sources_keep_their_own_weights(spark):
    sizes = {f"s{n}": 16 for n in range(300)} | {f"t{n}": 64 for n in range(100)}
    docs = spark.createDataFrame(rows_of(sizes), "doc_id long, source string, h string")
    got = mix_sources(docs, period=50).orderBy("slot", "place").select("row.*", "mix_source", "place", "balanced").collect()
    assert sorted(r["doc_id"] for r in got) == list(range(len(got))) and {r["mix_source"] for r in got} == {"(other)"}
    assert [r["place"] for r in got] == list(range(len(got)))
    # Until the first source runs out, weights are 4 and 8 rows in every 2000.
    done = Counter()
    for n, r in enumerate(got[:7500], 1):
        done[r["source"]] += 1
        if n % 500 == 0:
            assert all(abs(done[s] - n * size ** 0.5 / 2000) < 1.5 for s, size in sizes.items())
    assert 7000 < sum(r["balanced"] for r in got) <= 8100


def test_pool_weighs_as_much_as_its_sources(spark):
    docs = spark.createDataFrame(rows_of({"big": 10_000} | {f"s{n}": 4 for n in range(150)}), "doc_id long, source string, h string")
    got = mix_sources(docs, period=100, block_rows=1).where("balanced").groupBy("mix_source").count().collect()
    count = {r["mix_source"]: r["count"] for r in got}
    assert abs(count["(other)"] / count["big"] - 3) < 0.1


def test_order_of_documents_is_the_mix(spark, small_root):
    docs = documents(spark, small_root)
    got = in_mixed_order(docs)
    assert got.schema == docs.schema
    want = mix_sources(docs).orderBy("slot", "place").select("row.doc_id").collect()
    assert [r["doc_id"] for r in got.collect()] == [r["doc_id"] for r in want]


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, None, "x"), (None, None, "x"), (1, "a", "x"), (1, "a", "x")], "doc_id long, source string, row string")
    assert sorted(map(str, in_mixed_order(docs).collect())) == sorted(map(str, docs.collect()))
    assert in_mixed_order(docs.limit(0)).count() == 0
