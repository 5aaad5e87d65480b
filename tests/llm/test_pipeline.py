import corpus_pipeline
from rigsense.llm.tables import documents, stored


def test_stages_keep_one_document_of_each_group_and_their_columns(spark, small_root):
    docs = documents(spark, small_root)
    extra = spark.createDataFrame([(-1, None, None, None, 0), (-2, "123 !!", "en", "x", 6)], docs.schema)
    current = docs.union(extra)
    counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        current = stage(spark, current, small_root)
        assert current.schema == docs.schema
        counts.append(current.count())
    assert counts[0] == docs.count() > counts[1] >= counts[2] == counts[3]


def test_run_returns_tokens_of_what_is_left(spark, small_root):
    got = corpus_pipeline.run(spark, small_root)
    assert got.where("n_tokens > 0").count() == got.count() == got.select("doc_id").distinct().count() > 100


def test_encoded_documents_keep_their_place_in_the_mix(spark):
    docs = spark.range(400).selectExpr("399 - id as doc_id", "repeat(sha2(string(id), 256), int(1 + id / 20)) as text", "id as at")
    mixed = stored(docs.repartitionByRange(4, "at").sortWithinPartitions("at").drop("at"), "mixed")
    assert len(mixed.inputFiles()) == 4
    got = corpus_pipeline.encode(spark, mixed, "").select("doc_id", "place").collect()
    assert [r["place"] for r in got] != list(range(400))
    assert sorted((r["place"], r["doc_id"]) for r in got) == [(n, 399 - n) for n in range(400)]
