"""Models fitted on bounded samples mean the same for small and large tables.

All texts and labels here are made up for the tests.
"""

from __future__ import annotations

import random

from stockflow.llm import compression_quality, decision_rules


def labelled(spark, rows):
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(rows)], "doc_id long, text string")
    return docs, spark.createDataFrame([(i, y) for i, (_, y) in enumerate(rows)], "doc_id long, quality int")


def test_rules_are_precise_on_the_full_mix_of_labels(spark):
    """A quarter of the texts with symbols are good, but few of them are left in an even sample."""
    plain, odd = "some plain words in a row", "some #### words in a row"
    rows = [(odd, 0)] * 600 + [(odd if i % 17 == 0 else plain, 1) for i in range(3600)]
    assert decision_rules.fit_rules(*labelled(spark, rows), per_class=600) == []


def test_scores_keep_the_full_mix_of_labels(spark):
    """Texts that say nothing about their label score as high as the share of good ones."""
    rng = random.Random(6)
    rows = [(" ".join(f"w{rng.randrange(900)}" for _ in range(60)), int(i % 7 > 0)) for i in range(2100)]
    docs, labels = labelled(spark, rows)
    model = compression_quality.fit_compression(docs, labels, per_class=300)
    scores = compression_quality.score_quality(docs, model).toPandas().score
    assert abs(scores.mean() - 6 / 7) < 0.06
