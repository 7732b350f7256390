"""The cuts of repeated lines grow with the texts, so no machine may hold all of them."""

import corpus_pipeline
from stockflow.llm.repeated_lines import without_repeated_lines


def test_cuts_are_not_broadcast(spark):
    line = "these eight words stand in each text here"
    docs = spark.createDataFrame([(i, f"{line}\nown line {i}") for i in range(20)], "doc_id long, text string")
    cut = without_repeated_lines(docs)
    assert "Broadcast" not in cut._jdf.queryExecution().executedPlan().toString()
    assert {r["doc_id"]: (r["text"], r["removed_lines"]) for r in cut.collect()} == {
        i: (f"own line {i}" if i else f"{line}\nown line 0", int(i > 0)) for i in range(20)}


def test_the_pipeline_does_not_broadcast_cuts(spark):
    docs = spark.createDataFrame([(1, "one line that stands here twice in all texts", 44)], "doc_id long, text string, n_chars long")
    cut = corpus_pipeline.lines(spark, docs, "")
    assert "Broadcast" not in cut._jdf.queryExecution().executedPlan().toString()
    assert cut.collect() == docs.collect()
