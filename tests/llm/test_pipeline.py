import corpus_pipeline
from subscope.llm import contamination, exact_copies, near_copies


def test_each_stage_takes_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, before = docs.schema, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).checkpoint()
        assert docs.schema == columns, name
    assert 0 < docs.count() < before
    assert exact_copies.find(docs).where("not kept").count() == 0
    found = contamination.find(docs, spark.read.parquet(f"{sf001}/benchmark.parquet"))
    assert found.where("exists(spans, x -> x.stop - x.start >= 10)").count() == 0
    assert near_copies.find(docs).where("not kept").count() <= 2  # cut texts may come to resemble each other
    pieces = corpus_pipeline.pack_sequences(spark, docs, sf001)
    assert pieces.select("doc_id").distinct().count() == docs.count()


def test_no_documents_and_no_ids(spark, none, keyless, sf001):
    for docs, left in (none, 0), (keyless, 6):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, sf001).checkpoint()
        assert docs.count() == left and (corpus_pipeline.pack_sequences(spark, docs, sf001).count() > 0) == (left > 0)


def test_odd_documents(spark, odd, none, sf001):
    odd = odd.selectExpr("doc_id", "text", "'en' as lang", "part", "words", "print")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        odd = stage(spark, odd, sf001).checkpoint()
    assert {r["doc_id"] for r in odd.collect()} == {6, 7, 8, 9, 10, 12}


def test_rows_are_judged_by_themselves(spark, sf001):
    """Of equal rows one stays, with and without an id, and different texts may share an id."""
    text = lambda k: " ".join(f"word{k}x{i}" for i in range(40))
    rows = [(1, text(1), "en")] * 2 + [(None, text(2), None)] * 2 + [(3, text(3), "en"), (3, text(4), None), (3, "...", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).checkpoint()
    assert sorted(docs.collect(), key=str) == sorted({(i, t, "en") for i, t, _ in rows if t != "..."}, key=str)
