"""Finding the same thing in two tables that share no identifier.

Pairs are only compared if they agree on all columns of one of several passes, so a wrong
value in one column does not hide a pair.  How much each agreement says is learned from the
pairs themselves: expectation maximisation over the counts of agreement patterns, a table
whose size depends on the number of compared columns only.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.storage import persist


def compared_pairs(left: DataFrame, right: DataFrame, passes: list[list[str]],
                   agreements: dict[str, Column], nearness: Column) -> DataFrame:
    """Candidate pairs ``a``, ``b`` (ids) with their agreement ``pattern`` and ``near``.

    Both tables have an ``id`` and the columns that passes and comparisons name; those of the
    right one are called ``other_...`` in ``agreements`` and ``nearness``.  A pattern has one
    sign per comparison: 1 agrees, 0 does not, - unknown.
    """
    right = right.select(*[F.col(c).alias(f"other_{c}") for c in right.columns])
    signs = F.concat(*[F.coalesce(test.cast("int").cast("string"), F.lit("-")) for test in agreements.values()])
    found = None
    for k, keys in enumerate(passes):
        same = [F.col(c) == F.col(f"other_{c}") for c in keys]
        earlier = F.lit(False)
        for before in passes[:k]:  # a pair counts in the first pass that finds it
            every = F.lit(True)
            for c in before:
                every &= F.coalesce(F.col(c) == F.col(f"other_{c}"), F.lit(False))
            earlier |= every
        pairs = left.join(right, same).where(~earlier).select(
            F.col("id").alias("a"), F.col("other_id").alias("b"), signs.alias("pattern"), nearness.alias("near"))
        found = pairs if found is None else found.unionByName(pairs)
    return found


def match_chances(patterns: dict[str, int], rounds: int = 200) -> dict[str, float]:
    """The chance that a pair with each pattern is a match, learned from how often patterns occur."""
    if not patterns:
        return {}
    signs = np.array([list(p) for p in patterns])
    agree, known = signs == "1", signs != "-"
    n = np.array(list(patterns.values()), float)
    if_match, if_not, share = np.full(agree.shape[1], 0.9), np.full(agree.shape[1], 0.2), 0.5
    for _ in range(rounds):
        chances = [np.prod(np.where(known, np.where(agree, p, 1 - p), 1), 1) for p in (if_match, if_not)]
        match = share * chances[0] / (share * chances[0] + (1 - share) * chances[1])
        share = np.clip((n * match).sum() / n.sum(), 1e-6, 1 - 1e-6)
        if_match, if_not = (np.clip(((n * w)[:, None] * agree).sum(0) / np.maximum(((n * w)[:, None] * known).sum(0), 1e-9),
                                    1e-4, 1 - 1e-4) for w in (match, 1 - match))
    return dict(zip(patterns, match.tolist()))


def one_to_one(pairs: DataFrame) -> DataFrame:
    """The pairs in which both sides are each other's best, then those of what is left, and so on.

    Best is the highest ``chance``, then ``near``; equal rows are told apart by a hash, so that
    many pairs settle in each round.
    """
    spark = pairs.sparkSession
    order = [F.desc("chance"), F.desc("near"), F.xxhash64("a", "b"), F.col("a"), F.col("b")]
    left, chosen = persist(spark, pairs, "open_pairs"), None
    while not left.isEmpty():
        best = [F.row_number().over(Window.partitionBy(side).orderBy(*order)) == 1 for side in "ab"]
        agreed = persist(spark, left.select("*", best[0].alias("first"), best[1].alias("second"))
                         .where("first AND second").select(*left.columns), "agreed_pairs")
        chosen = agreed if chosen is None else chosen.unionByName(agreed)
        left = persist(spark, left.join(agreed.select("a"), "a", "left_anti").join(agreed.select("b"), "b", "left_anti")
                       .select(*left.columns), "open_pairs")
    return left if chosen is None else chosen


def matched_pairs(left: DataFrame, right: DataFrame, passes: list[list[str]], agreements: dict[str, Column],
                  nearness: Column, least: float = 0.5) -> DataFrame:
    """``a``, ``b`` and ``chance`` of pairs that are likelier a match than not, each id at most once."""
    spark = left.sparkSession
    pairs = persist(spark, compared_pairs(left, right, passes, agreements, nearness), "compared_pairs")
    counts = {r["pattern"]: r["count"] for r in pairs.groupBy("pattern").count().collect()}  # at most 3 ** comparisons
    chances = spark.createDataFrame(list(match_chances(counts).items()), "pattern string, chance double")
    likely = pairs.join(F.broadcast(chances.where(F.col("chance") >= least)), "pattern")
    return one_to_one(likely.select("a", "b", "chance", "near")).select("a", "b", "chance")
