"""Texts that share long passages: the search drops those without a partner and loses no link.  All texts are made up."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from stockflow.llm import bag_minhash


@pytest.fixture(scope="module")
def texts():
    """Sixty texts with a passage in common, and for every fourth a copy with a few other words."""
    rng = random.Random(11)
    passage = [f"p{rng.randrange(900)}" for _ in range(120)]
    found = [passage + [f"w{rng.randrange(10 ** 6)}" for _ in range(rng.randint(40, 90))] for _ in range(60)]
    for words in found[::4]:
        copy = list(words)
        for place in rng.sample(range(len(copy)), rng.randint(1, 6)):
            copy[place] = f"c{rng.randrange(10 ** 6)}"
        found.append(copy)
    found.append(found[1] + found[1][:30])  # some shingles twice
    return [" ".join(words) for words in found]


def test_links_in_a_crowded_bucket_equal_brute_force(spark, texts, monkeypatch):
    monkeypatch.setattr(bag_minhash, "PART_TEXTS", 8)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    named = docs.select(F.col("doc_id").alias("first"), F.lit(200).alias("size"), F.col("doc_id").alias("label"),
                        F.lit(1).alias("bucket"))
    bags = [bag_minhash.shingles(text) for text in texts]
    want = {(a, b) for a, b in combinations(range(len(texts)), 2) if bag_minhash.overlap(bags[a], bags[b]) >= 0.8}
    partners = []
    choose = bag_minhash.possible_partners
    monkeypatch.setattr(bag_minhash, "possible_partners",
                        lambda *args: partners.append(choose(*args)) or partners[-1])
    found = {tuple(sorted(row)) for row in bag_minhash.remaining_links(named, docs, 0.8).collect()}
    assert found == want and 10 < len(want) < 20
    kept = {row["first"] for row in partners[0].collect()}
    assert {i for pair in want for i in pair} <= kept and len(kept) < 40
