"""Targets against repeated resharing, and the laws of the mix.  All rows are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stockflow.llm.source_mixing import mixed_documents, mixing_targets, text_quality

DOCS = "doc_id long, source string, text string, words long, taken string, band string"


def reshared(sizes, weights=(1, 2, 3), most=3):
    """Share by weight, stop at the limits, and share the excess again until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    left, open_, target = sum(sizes.values()), set(sizes), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * unit > most * sizes[s]}
        for s in full or open_:
            target[s] = most * sizes[s] if full else weight[s] * unit
        left -= sum(target[s] for s in full)
        open_ = open_ - full if full else set()
    return target


@pytest.mark.parametrize("seed", range(4))
def test_targets_equal_resharing(spark, seed):
    rng = random.Random(seed)
    sizes = {s: rng.choice([0, 1, 10, 500, 10_000]) * rng.randrange(1, 9)
             for s in ["a", "B", "é", "z", "", None, "src10", "src2", "日"][: 3 + 2 * seed]}
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    want = reshared(sizes)
    got = {r.source: r.target for r in mixing_targets(rows).collect()}
    assert got == {s: pytest.approx(t, rel=1e-9, abs=1e-6) for s, t in want.items()}
    assert sum(got.values()) == pytest.approx(sum(sizes.values()))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    made = [(i, rng.choices(["hot", "b", "c", None, "tiny"], [60, 20, 15, 10, 1])[0], "x",
             rng.choice([0, 1, 20, 300, 300, None]), "t", "b") for i in range(3000)]
    return made + [(9000, "b", None, 40_000, None, None), (9001, "wordless", "", 0, None, None)] + made[:3]


def taken(docs, **options):
    return mixed_documents(docs, F.col("words"), F.lit(1.0), **options)


@pytest.mark.parametrize("bands", [1, 64, 1 << 16])
def test_each_source_gives_its_target(spark, rows, bands):
    docs = spark.createDataFrame(rows, DOCS).repartition(7)
    got = taken(docs, bands=bands).collect()
    assert len(got) == len(rows)
    by_source = defaultdict(list)
    for r in got:
        by_source[r.source].append(r)
    want = reshared({s: sum(r.size for r in of) for s, of in by_source.items()})
    for s, of in by_source.items():
        total = sum(r.size for r in of)
        assert sum(r.taken for r in of) == round(of[0].target)
        assert of[0].target == pytest.approx(want[s], abs=1e-6) and of[0].source_size == total
        copies = round(of[0].target) // max(total, 1)
        assert all(copies * r.size <= r.taken <= min(copies + 1, 3) * r.size for r in of)
        assert sum(r.taken not in (copies * r.size, (copies + 1) * r.size) for r in of) <= 1
    again = taken(docs.repartition(3, "words"), bands=bands).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_better_documents_are_drawn_more_often(spark):
    docs = spark.createDataFrame([(i, "a" if i < 2000 else "b", "", 10, "", "") for i in range(4000)], DOCS)
    good = F.when(F.col("doc_id") % 2 == 0, 4.0).otherwise(1.0)
    got = mixed_documents(docs, F.col("words"), good).where("source = 'a'").collect()
    drawn = [sum(r.taken for r in got if r.doc_id % 2 == k) for k in (0, 1)]
    assert drawn[0] > 1.5 * drawn[1] > 0


def test_no_documents_and_quality(spark):
    assert taken(spark.createDataFrame([], DOCS)).count() == 0
    texts = ["One line.\nAnother one.", "same\nsame\nsame\nsame", "$$ ## || <>", "", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "text string")
           .select(text_quality(F.col("text"))).collect()]
    assert got[0] == 1 and got[1] == 0.25 and got[2] < 0.2 and got[3] == 1 and got[4] == 0.01
