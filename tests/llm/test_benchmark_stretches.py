"""Stretches of matched words against trying all of them, and passages that must not hide each other.

All texts are made up for the tests.
"""

from __future__ import annotations

import numpy as np

from stockflow.llm.decontamination import benchmark_overlaps, best_stretch


def test_best_stretch_equals_trying_all():
    rng = np.random.default_rng(1)
    for _ in range(300):
        words = np.flatnonzero(rng.random(60) < rng.choice([0.2, 0.6, 0.9]))
        if len(words):
            first, length, matched = best_stretch(words, 70)
            assert matched == max(b - a + 1 for a in range(len(words)) for b in range(a, len(words))
                                  if 100 * (b - a + 1) >= 70 * (words[b] - words[a] + 1))
            assert matched == ((words >= first) & (words < first + length)).sum() and 100 * matched >= 70 * length


def test_changed_passages_equal_plain_comparison(spark):
    """Words of items are replaced, added and removed; what counts is found word by word."""
    rng = np.random.default_rng(2)
    items = {k: [f"i{k}w{n}" for n in range(59)] for k in range(6)}
    docs, want = [], set()
    for i in range(120):
        k = int(rng.integers(6))
        passage = [items[k][a:a + int(n)] for a, n in zip((0, 20, 39), rng.choice([0, 5, 12, 20], 3))]
        words = [f"d{i}a{n}" for n in range(rng.integers(0, 30))]
        for part in passage:
            if len(part) > 15 and rng.random() < 0.5:
                part = [w if n % 7 != 6 else f"r{i}{n}" for n, w in enumerate(part)]
            words += part + [f"d{i}x{n}" for n in range(rng.choice([0, 1, 25]))]
        docs.append((i, " ".join(words)))
        # Equal places at one alignment, in runs that a seed of six words or a spaced one proves.
        at = {w: n for n, w in enumerate(items[k])}
        lines = {}
        for n, w in enumerate(words):
            if w in at:
                lines.setdefault(n - at[w], []).append(n)
        if any(best_stretch(np.array(x), 70)[2] >= 13 for x in lines.values()):
            want.add((i, k))
    bench = spark.createDataFrame([(k, " ".join(w)) for k, w in items.items()], "item_id long, text string")
    got = benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), bench)
    assert {(r.doc_id, r.item_id) for r in got.collect()} == want and 20 < len(want) < 110


def test_a_second_passage_hides_nothing(spark):
    item = [f"w{n}" for n in range(59)]
    gap = [f"x{n}" for n in range(19)]
    texts = [item[:20], item[:20] + gap + item[39:], item[:20] + gap, item[39:] + item[:20], gap + item]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert {r.doc_id for r in benchmark_overlaps(docs, bench).collect()} == set(range(5))
