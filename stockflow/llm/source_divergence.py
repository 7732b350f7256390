"""How the word use of each source differs from its language and from the other sources.

Every source of a language gets a smoothed share for each of the language's frequent terms.
Terms with the same pair of counts have the same shares, so terms are first grouped into
cells of equal counts: a difference is worked out once per cell and weighted by the number
of terms in it.  Cells are also what is ranked.  Cumulative cell sizes tell which of them
reach the report, cells of equal value count as one, and only those are expanded to terms.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.storage import broadcast_if_small, persist, read_table

#: ASCII capitals become small letters, all other ASCII characters but letters separate terms.
TERM_BYTES = bytes(c if c >= 128 or chr(c).islower() else c + 32 if chr(c).isupper() else 32
                   for c in range(256))
GROUP = ["lang", "source"]
#: Distinct terms that a task holds before it passes them on.
HELD_TERMS = 500_000


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` (uses) and ``docs`` (documents), in parts to be summed."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses, users = {}, {}

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), found in uses.items():
                texts = [[lang] * len(found), [source] * len(found), [t.decode() for t in found]]
                counts = [list(found.values()), [users[lang, source][t] for t in found]]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(x, pa.string()) for x in texts), *(pa.array(x, pa.int64()) for x in counts)],
                    names=[*GROUP, "term", "n", "docs"])
            uses.clear()
            users.clear()

        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns[:2]), batch.column(2)):
                terms = text.as_py().encode().translate(TERM_BYTES).split()
                uses.setdefault((lang, source), Counter()).update(terms)
                users.setdefault((lang, source), Counter()).update(set(terms))
            if sum(map(len, uses.values())) > HELD_TERMS:
                yield from rows()
        yield from rows()

    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in (*GROUP, "text")])
    return texts.mapInArrow(count, "lang string, source string, term string, n bigint, docs bigint")


def frequent_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """Uses ``n`` of each term in each source, and ``lang_n`` in its language.

    Only terms that at least ``min_docs`` documents of the language hold.  One shuffle by
    language and term serves both sums.
    """
    terms = Window.partitionBy("lang", "term")
    return (term_counts(docs).repartition("lang", "term")
            .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
            .withColumn("lang_n", F.sum("n").over(terms))
            .withColumn("lang_docs", F.sum("docs").over(terms))
            .where(F.col("lang_docs") >= min_docs).select(*GROUP, "term", "n", "lang_n"))


def share(n: str, total: str) -> Column:
    """The smoothed share of a term in billionths, in exact arithmetic; ``total`` includes the smoothing."""
    return F.expr(f"1 + (1000000000 * cast({n} + 5 as decimal(20,0)))"
                  f" div cast(greatest({total}, 1) as decimal(20,0))")


def group_totals(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """For each occurring source of a language: ``terms`` kept there, ``total`` and ``lang_total``."""
    groups = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in GROUP]).distinct()
    langs = kept.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_n"))
    uses = kept.groupBy(*GROUP).agg(F.sum("n").alias("n"))
    return (groups.join(uses, GROUP, "left").join(langs, "lang", "left").na.fill(0)
            .select(*GROUP, "terms", (F.col("n") + 5 * F.col("terms")).alias("total"),
                    (F.col("lang_n") + 5 * F.col("terms")).alias("lang_total")))


def overused_terms(kept: DataFrame, groups: DataFrame, most: int) -> DataFrame:
    """The ``most`` terms of each source whose share exceeds the language's by most."""
    spark = kept.sparkSession
    cells = (kept.groupBy(*GROUP, "n", "lang_n").agg(F.count("*").alias("size"))
             .join(broadcast_if_small(groups), GROUP)
             .withColumn("value", share("n", "total") - share("lang_n", "lang_total"))
             .where("value > 0").select(*GROUP, "n", "lang_n", "size", "value"))
    cells = persist(spark, cells, "divergence-cells")
    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"))
    # Every value stands for at least one term, so `most` values are enough.
    values = (cells.groupBy(*GROUP, "value").agg(F.sum("size").alias("size"))
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)
              .withColumn("before", F.sum("size").over(order) - F.col("size"))
              .where(F.col("before") < most).select(*GROUP, "value", "before"))
    chosen = persist(spark, cells.join(values, [*GROUP, "value"]).drop("size"), "divergence-cells")
    terms = kept.join(broadcast_if_small(chosen), [*GROUP, "n", "lang_n"])
    place = F.row_number().over(Window.partitionBy(*GROUP, "value").orderBy("term"))
    return (terms.withColumn("place", place).where(F.col("place") <= most)
            .withColumn("rank", (F.col("before") + F.col("place")).cast("int"))
            .where(F.col("rank") <= most)
            .select(*GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank"))


def source_distances(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """For each source, every other source of its language by summed difference of shares.

    A pair's cells come from the terms that both use.  Terms that only one of them or neither
    uses are never listed: their cells are what remains of each source's and the language's terms.
    """
    a, b = (groups.select("lang", F.col("source").alias(x), F.col("total").alias(f"{x}_total"), "terms")
            for x in "ab")
    pairs = persist(kept.sparkSession, a.join(b.drop("terms"), "lang").where("a < b"), "source-pairs")
    few = broadcast_if_small(pairs.select("lang", "a", "b"))
    left, right = (kept.select("lang", "term", F.col("source").alias(x), F.col("n").alias(f"n{x}"))
                   for x in "ab")
    both = (left.join(right, ["lang", "term"]).where("a < b")
            .groupBy("lang", "a", "b", "na", "nb").agg(F.count("*").alias("size")))
    used = kept.groupBy(*GROUP, "n").agg(F.count("*").alias("size"))
    one = [used.withColumnRenamed("source", x).join(few, ["lang", x])
           .select("lang", "a", "b", F.col("n").alias("n1"), F.lit(x).alias("x"), "size") for x in "ab"]

    def cell(na: Column | int, nb: Column | int, size: Column) -> Column:
        return F.struct(*[(v if isinstance(v, Column) else F.lit(v)).cast("bigint").alias(k)
                          for k, v in (("na", na), ("nb", nb), ("size", size))])

    na, nb, n1, size = map(F.col, ("na", "nb", "n1", "size"))
    parts = [(both, F.array(cell(na, nb, size), cell(na, 0, -size), cell(0, nb, -size), cell(0, 0, size))),
             (one[0], F.array(cell(n1, 0, size), cell(0, 0, -size))),
             (one[1], F.array(cell(0, n1, size), cell(0, 0, -size))),
             (pairs, F.array(cell(0, 0, F.col("terms"))))]
    cells = None
    for rows, made in parts:
        rows = rows.select("lang", "a", "b", F.inline(made))
        cells = rows if cells is None else cells.unionByName(rows)
    value = F.abs(share("na", "a_total") - share("nb", "b_total"))
    sums = (cells.groupBy("lang", "a", "b", "na", "nb").agg(F.sum("size").alias("size")).where("size > 0")
            .join(broadcast_if_small(pairs), ["lang", "a", "b"])
            .groupBy("lang", "a", "b").agg(F.sum(value * F.col("size")).alias("value")))
    sums = pairs.select("lang", "a", "b").join(sums, ["lang", "a", "b"], "left").na.fill(0, ["value"])
    ways = F.array(*[F.struct(F.col(x).alias("source"), F.col(y).alias("item")) for x, y in ("ab", "ba")])
    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    return (sums.select("lang", "value", F.inline(ways))
            .select(*GROUP, F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank")))


def source_divergence(docs: DataFrame, min_docs: int = 30, most: int = 50) -> DataFrame:
    """Ranked differences of each (lang, source): ``part`` 'pair' and ``part`` 'term'.

    Columns lang, source, part, item, value and rank.  'pair' has each other source of the
    language with the sum of differences over all kept terms; 'term' the at most ``most``
    terms that the source uses more than its language, with that difference.  Equal values
    rank by the item's bytes.  A null lang, source or text counts as ''; a source without
    terms still has its pairs; a language without kept terms has differences of 0; an empty
    table gives no rows.  Repeated rows count each time.
    """
    spark = docs.sparkSession
    kept = persist(spark, frequent_terms(docs, min_docs), "source-terms")
    groups = persist(spark, group_totals(docs, kept), "source-totals")
    return source_distances(kept, groups).unionByName(overused_terms(kept, groups, most))


def divergent_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Terms and pairs of all sources, over all documents."""
    return source_divergence(read_table(spark, sf_dir, "documents"))
