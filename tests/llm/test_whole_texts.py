"""What tells texts apart counts wherever it stands in them.  All texts are made up."""

from __future__ import annotations

import random

import numpy as np

from stockflow.llm import compression_quality


def test_quality_learns_from_the_end_of_long_texts(spark):
    rng = random.Random(8)

    def text(ending: str) -> str:
        words = [f"w{rng.randrange(5000)}" for _ in range(1800)]
        return " ".join(words + [f"{ending}{rng.randrange(40)}" for _ in range(900)])

    rows = [(i, text("spam-offer-" if i % 2 else "calm-chapter-"), 1 - i % 2) for i in range(120)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = compression_quality.fit_compression(frame, frame.select("doc_id", "quality"))
    scores = compression_quality.score_quality(frame, model).toPandas().set_index("doc_id").score
    assert np.mean([(scores[i] >= 0.5) == bool(y) for i, _, y in rows]) > 0.95
