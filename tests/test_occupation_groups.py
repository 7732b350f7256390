"""Planted groups of occupations are found again.  All hires are made up for the tests."""

from __future__ import annotations

import random

from stockflow.operators.communities import linked_groups
from stockflow.plans.occupation_groups import occupation_communities, shared_places


def test_planted_groups(spark):
    """Three groups of ten occupations, each hired mostly in its own third of 45 municipalities."""
    rng = random.Random(5)
    hires = [(f"{g}{i:02d}", m, rng.randrange(15, 30) if m % 3 == g else rng.randrange(1, 6))
             for g in range(3) for i in range(10) for m in range(45)]
    frame = spark.createDataFrame(hires, "occupation string, municipality int, n long")
    seen = []
    for parts in (3, 7):
        labels = linked_groups(shared_places(frame.repartition(parts))).collect()
        groups = {}
        for r in labels:
            groups.setdefault(r.label, set()).add(r.node)
        assert sorted(map(sorted, groups.values())) == [[f"{g}{i:02d}" for i in range(10)] for g in range(3)]
        seen.append(sorted(map(tuple, labels)))
    assert seen[0] == seen[1]


def test_two_nodes_do_not_swap_for_ever(spark):
    links = spark.createDataFrame([("x", "y", 5), ("p", "q", 5), ("q", "r", 5), ("r", "p", 5)], "a string, b string, weight long")
    labels = {r.node: r.label for r in linked_groups(links).collect()}
    assert labels["x"] == labels["y"] and labels["p"] == labels["q"] == labels["r"] != labels["x"]
    assert linked_groups(links.where("false")).count() == 0


def test_communities_of_the_tables(spark, small_dir):
    rows = occupation_communities(spark, small_dir).collect()
    assert len(rows) == len({r.occupation for r in rows}) > 10
    sizes = {}
    for r in rows:
        sizes[r.community] = sizes.get(r.community, 0) + 1
    assert all(sizes[r.community] == r.members and r.hires > 0 for r in rows)
