"""Matching of made-up records whose partners are known."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from stockflow.operators.linkage import match_chances, matched_pairs, one_to_one


def test_chances_separate_two_kinds_of_pairs():
    """Pairs made up of 800 matches, which mostly agree, and 4,000 others, which rarely do."""
    rng = random.Random(1)
    counts: dict[str, int] = {}
    for match in [True] * 800 + [False] * 4000:
        p = "".join("-" if rng.random() < 0.05 else str(int(rng.random() < (0.92 if match else 0.15))) for _ in range(6))
        counts[p] = counts.get(p, 0) + 1
    chances = match_chances(counts)
    assert chances["111111"] > 0.99 and chances["000000"] < 0.01 and chances["111110"] > chances["111000"]
    assert abs(sum(chances[p] * n for p, n in counts.items()) - 800) < 60
    assert match_chances({}) == {}


def test_each_side_is_used_once(spark):
    pairs = [(1, 1, 0.9, 0.0), (1, 2, 0.8, 0.0), (2, 1, 0.85, 0.0), (2, 2, 0.7, 0.0), (3, 2, 0.75, 0.0), (3, 9, 0.6, 0.0)]
    got = one_to_one(spark.createDataFrame(pairs, "a long, b long, chance double, near double"))
    assert {(r.a, r.b) for r in got.collect()} == {(1, 1), (3, 2)}
    same = [(a, b, 0.9, 0.0) for a in range(12) for b in range(12)]  # equal rows on both sides
    got = one_to_one(spark.createDataFrame(same, "a long, b long, chance double, near double")).collect()
    assert len(got) == len({r.a for r in got}) == len({r.b for r in got}) == 12


def test_partners_are_found_despite_wrong_values(spark):
    rng = random.Random(2)
    people = [(i, rng.randrange(40), rng.randrange(60), rng.randrange(25), rng.randrange(9)) for i in range(1500)]
    later = []
    for i, *values in people[:1200]:
        if rng.random() < 0.2:
            values[rng.randrange(4)] = None if rng.random() < 0.3 else 99
        later.append((i, *values))
    schema = "id long, born int, street int, job int, school int"
    agree = {c: F.col(c) == F.col(f"other_{c}") for c in ("born", "street", "job", "school")}
    got = matched_pairs(spark.createDataFrame(people, schema), spark.createDataFrame(later, schema),
                        [["born", "street"], ["job", "street"], ["born", "job"]], agree, F.lit(0.0)).collect()
    twins = {i: p for i, *p in people}
    right = sum(r.a == r.b or twins[r.a] == twins[r.b] for r in got)
    assert right >= 0.9 * len(got) and right >= 0.9 * 1200
    empty = spark.createDataFrame([], schema)
    assert matched_pairs(empty, empty, [["born"]], agree, F.lit(0.0)).count() == 0
