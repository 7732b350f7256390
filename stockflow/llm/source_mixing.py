"""A training mix that gives each source its share of all words.

Sources get target sizes by weight, limited to a few times what they hold.  A source whose
target exceeds its size gives all its documents once or more; the rest of the target is
filled by weighted sampling without replacement.  Each document draws a waiting time with
its quality as the rate, and the earliest ones are taken until their words fill the target.

Waiting times are cut into bands whose sizes are summed first.  That tells for each source
the one band in which its target is reached, so only the documents of that band need to be
sorted, however large the source is.  Everything runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.storage import broadcast_if_small, persist, read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Characters that prose rarely has.
SYMBOL = r"[#*$%&|<>]"


def mixing_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    Sources in the order of their names, null last, take the ``weights`` in turn.  Targets
    are in proportion to the weights and add up to the size of all sources; what exceeds
    ``most`` times a source's size is shared out again among the others.

    Sources are filled up in the order in which they reach their limit.  The amount per unit
    of weight rises while sources are limited and falls after that, so the largest one holds.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))  # one row per source
    weight = F.element_at(F.array(*map(F.lit, weights)), (place - 1) % len(weights) + 1)
    limit = most * F.col("source_size")
    filled = Window.orderBy(limit / F.col("weight"), F.asc_nulls_last("source"))
    earlier = F.coalesce(F.sum(limit).over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    later = F.sum("weight").over(filled.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return (sizes.withColumn("weight", weight)
            .withColumn("unit", (F.sum("source_size").over(everything) - earlier) / later)
            .withColumn("unit", F.max("unit").over(everything))
            .select("source", "source_size",
                    F.least(limit.cast("double"), F.col("unit") * F.col("weight")).alias("target")))


def text_quality(text: Column) -> Column:
    """A sampling weight from 0.01 to 1: the share of distinct lines, less the more symbols there are."""
    lines = F.split(text, "\n")
    symbols = F.regexp_count(text, F.lit(SYMBOL)) / F.greatest(F.length(text), F.lit(1))
    weight = F.size(F.array_distinct(lines)) / F.size(lines) / (1 + 20 * symbols)
    return F.coalesce(F.greatest(weight, F.lit(0.01)), F.lit(0.01))


def mixed_documents(docs: DataFrame, size: Column, quality: Column, weights: tuple[int, ...] = (1, 2, 3),
                    most: int = 3, seed: int = 1, bands: int = 1 << 16) -> DataFrame:
    """How much of each document the mix takes.

    Returns doc_id, source, size, source_size, target and taken, one row per document.  All
    documents of a source are taken equally often, and some once more; the document at which
    the target is reached gives only its first words, so a source gives its rounded target
    exactly.  ``quality`` is above 0: the rate at which a document is drawn.  The same seed
    and rows give the same mix, whatever their order.  A null source is a source; a null or
    negative size counts as 0, and so do sources without words.  Rows with the same doc_id
    are drawn together.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    # 52 bits, never 0 or 1.
    chance = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / (1 << 52)
    rows = (docs.select("doc_id", "source", F.coalesce(F.greatest(size, F.lit(0)), F.lit(0)).cast("bigint").alias("size"),
                        (-F.log(chance) / quality).alias("wait"))
            .withColumn("band", F.least(F.floor((1 - F.exp(-F.col("wait"))) * bands), F.lit(bands - 1))))
    rows = persist(spark, rows, "mix-documents")
    banded = persist(spark, rows.groupBy("source", "band").agg(F.sum("size").alias("size")), "mix-bands")
    targets = mixing_targets(banded.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)

    words = F.round("target").cast("bigint")
    held = F.greatest("source_size", F.lit(1))
    targets = targets.withColumn("copies", F.floor(words / held)).withColumn("rest", words % held)
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("band"))
    # The band in which the rest of the target is reached, and what is left to take in it.
    reached = (banded.withColumn("before", upto - F.col("size")).withColumnRenamed("source", "of")
               .join(F.broadcast(targets.select(F.col("source").alias("of_target"), "rest")),  # one row per source
                     F.col("of").eqNullSafe(F.col("of_target")))
               .where((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("size")))
               .select("of", F.col("band").alias("last"), (F.col("rest") - F.col("before")).alias("left")))
    plan = targets.join(reached, F.col("source").eqNullSafe(F.col("of")), "left").select(
        F.col("source").alias("of"), "source_size", "target", "copies",
        F.coalesce("last", F.lit(-1)).alias("last"), "left")
    plan = broadcast_if_small(persist(spark, plan, "mix-plan"))

    planned = rows.join(plan, F.col("source").eqNullSafe(F.col("of")))
    order = Window.partitionBy("source").orderBy("wait", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    room = F.col("left") - F.coalesce(F.sum("size").over(order), F.lit(0))
    once_more = [(F.col("band") != F.col("last"),
                  F.when(F.col("band") < F.col("last"), F.col("size")).otherwise(0)),
                 (F.col("band") == F.col("last"), F.least("size", F.greatest(room, F.lit(0))))]
    parts = [planned.where(which).select("doc_id", "source", "size", "source_size", "target",
                                         (F.col("copies") * F.col("size") + more).alias("taken"))
             for which, more in once_more]
    return parts[0].unionByName(parts[1])


def weighted_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mix over all documents, measured in words."""
    docs = read_table(spark, sf_dir, "documents")
    return (mixed_documents(docs, F.regexp_count("text", F.lit(WORD)), text_quality(F.col("text")))
            .select("doc_id", "size", "source_size", "target", "taken"))
