"""Every stage of the corpus pipeline on odd rows.  All texts are made up for the test."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline

STORY = "\n".join(f"The {n}th line of this story tells about a walk of {n * 7} miles along the river." for n in range(1, 30))
#: Extra columns with names that a stage may want for itself.
SCHEMA = "removed_lines string, doc_id long, text string, score int, label string, weight long, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def docs(spark):
    texts = [STORY, STORY, STORY + " The end.", None, "", " \n ", "word " * 40_000, STORY.upper(), "short"]
    rows = [("kept", i, t, 3, "x", None, None, None, len(t) if t else None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_on_odd_rows(spark, docs, name, stage):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = stage(spark, docs, root)
    assert stage(spark, docs.where("false"), root).count() == 0
    ids = {r.doc_id for r in out.select("doc_id").collect()}
    if name == "packing":
        assert ids == set(range(9))
        return
    assert out.columns == docs.columns
    assert {tuple(r) for r in out.select("removed_lines", "score", "label").distinct().collect()} <= {("kept", 3, "x")}
    if name == "lines":
        assert ids == set(range(9)) and out.where("doc_id = 0 AND n_chars = length(text)").count() == 1
    if name == "near_duplicates":
        assert 3 in ids and len(ids & {0, 1, 2}) == 1
    if name == "decontamination":
        assert ids == set(range(9))


def test_language_mix(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    mix = corpus_pipeline.language_mix(spark, root).toPandas()
    assert mix.groupby("step").share.sum().round(9).eq(1).all() and list(mix.stage.unique()) == [
        "documents", *(name for name, _ in corpus_pipeline.STAGES)]
    docs = spark.read.parquet(f"{root}/documents.parquet").toPandas()
    sizes = docs.text.str.len().groupby(docs.lang).sum()
    first = mix[mix.step == 0].set_index("lang")
    assert all(abs(first.share[k] - v / sizes.sum()) < 1e-9 for k, v in sizes.items())
    assert mix.groupby("step").documents.sum().is_monotonic_decreasing
