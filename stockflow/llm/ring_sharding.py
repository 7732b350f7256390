"""Even shards from a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns several nodes on a ring of cells.  A row hashes to a cell and asks
the next node clockwise; when that node's shard is full, the row goes on clockwise to
the next shard with room.  Rows of one arc are taken in ring order, so the plan only
needs the row count of each cell: a table whose size is bounded by ``cells`` whatever
the number of rows.  Everything runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.storage import read_table

PIECE = "array<struct<arc:int,shard:int,first:bigint,past:bigint,slot:bigint>>"


def _deal_arc(state: Column, arc: Column, owners: Column) -> Column:
    """Deal one arc's rows to the shards clockwise of it, as far as each has room."""
    order = F.array_distinct(F.concat(F.slice(owners, arc["arc"] + 1, F.size(owners)),
                                      F.slice(owners, F.lit(1), arc["arc"])))
    start = F.struct(arc["n"].alias("left"), state["free"].alias("free"),
                     state["pieces"].alias("pieces"))

    def ask(s: Column, shard: Column) -> Column:
        room = F.get(s["free"], shard)
        taken = F.least(s["left"], room)
        first = arc["n"] - s["left"]
        piece = F.struct(arc["arc"].alias("arc"), shard.alias("shard"), first.alias("first"),
                         (first + taken).alias("past"),
                         (F.get(state["caps"], shard) - room).alias("slot"))
        return F.when(taken > 0, F.struct(
            (s["left"] - taken).alias("left"),
            F.transform(s["free"], lambda f, i: F.when(i == shard, f - taken).otherwise(f))
            .alias("free"),
            F.concat(s["pieces"], F.array(piece)).alias("pieces"))).otherwise(s)

    dealt = F.aggregate(order, start, ask)
    return F.struct(dealt["free"].alias("free"), state["caps"].alias("caps"),
                    dealt["pieces"].alias("pieces"))


def ring_plan(counts: DataFrame, shards: int, virtual_nodes: int, cells: int,
              slack: float) -> DataFrame:
    """For each used cell: its rows' first rank in its arc, and the pieces of that arc."""
    spark = counts.sparkSession
    nodes = (spark.range(shards * virtual_nodes)
             .select((F.col("id") % shards).cast("int").alias("shard"),
                     F.floor(F.col("id") / shards).alias("number"))
             .withColumn("at", F.pmod(F.xxhash64(F.lit("node"), "shard", "number"), F.lit(cells)))
             .agg(F.sort_array(F.collect_list(F.struct("at", "shard"))).alias("nodes")))
    # The ring and the counts have at most `cells` and `shards * virtual_nodes` rows.
    arcs = (counts.crossJoin(F.broadcast(nodes))
            .withColumn("arc", (F.size(F.filter("nodes", lambda x: x["at"] < F.col("cell")))
                                % (shards * virtual_nodes)).cast("int"))
            .withColumn("before", F.sum("n").over(Window.partitionBy("arc").orderBy("cell"))
                        - F.col("n")))
    sums = arcs.groupBy("arc").agg(F.sum("n").alias("n"), F.first("nodes").alias("nodes"))
    whole = sums.agg(F.sort_array(F.collect_list(F.struct("arc", "n"))).alias("arcs"),
                     F.sum("n").alias("total"), F.first("nodes").alias("nodes"))
    even = F.floor(F.col("total") / shards)
    caps = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.greatest(
        even + F.when(s < F.col("total") % shards, 1).otherwise(0),
        F.floor(F.col("total") * (1 + slack) / shards)).cast("bigint"))
    owners = F.transform("nodes", lambda x: x["shard"])
    dealt = F.aggregate(
        "arcs",
        F.struct(F.col("caps").alias("free"), F.col("caps"),
                 F.array().cast(PIECE).alias("pieces")),
        lambda s, a: _deal_arc(s, a, F.col("owners")))
    pieces = (whole.withColumn("caps", caps).withColumn("owners", owners)
              .select(F.inline(dealt["pieces"]))
              .groupBy("arc").agg(F.collect_list(F.struct("shard", "first", "past", "slot"))
                                  .alias("pieces")))
    return arcs.select("cell", "arc", "before").join(pieces, "arc").drop("arc")


def ring_shards(docs: DataFrame, key: str, carry: list[Column], shards: int = 16,
                virtual_nodes: int = 64, cells: int = 8192, slack: float = 0.0) -> DataFrame:
    """Add ``shard`` and ``slot`` (gapless from 0 in each shard) to every row.

    Returns the key, the ``carry`` columns, ``shard`` and ``slot``; other columns of
    ``docs`` are neither read nor shuffled.  With ``slack`` 0 the row counts of any two
    shards differ by at most one; a positive slack lets a shard hold that share more than
    the mean, which moves fewer rows when shards are added.  Equal keys share a cell and
    are ordered by the carried columns, so the key should be mostly distinct.  A null key
    is one more key.  An empty table gives an empty result.
    """
    cell = F.pmod(F.xxhash64(F.col(key)), F.lit(cells))
    counts = docs.select(cell.alias("cell")).groupBy("cell").agg(F.count("*").alias("n"))
    plan = ring_plan(counts, shards, virtual_nodes, cells, slack)
    rows = docs.select(F.col(key).alias("_key"), cell.alias("cell"),
                       F.struct(*carry).alias("_carry"))
    rank = F.row_number().over(Window.partitionBy("cell").orderBy(
        F.xxhash64("_key"), "_key", "_carry"))
    piece = F.filter("pieces", lambda p: (p["first"] <= F.col("rank"))
                     & (F.col("rank") < p["past"]))[0]
    return (rows.withColumn("rank", rank)
            .join(F.broadcast(plan), "cell")  # at most `cells` rows
            .withColumn("rank", F.col("before") + F.col("rank") - 1)
            .withColumn("piece", piece)
            .select(F.col("_key").alias(key), "_carry.*", F.col("piece.shard").alias("shard"),
                    (F.col("piece.slot") + F.col("rank") - F.col("piece.first")).alias("slot")))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 16 shards whose row counts differ by at most one."""
    text = F.coalesce("text", F.lit(""))
    sizes = [(F.octet_length(text) + 1).cast("bigint").alias("size"),
             F.crc32(text.cast("binary")).alias("text_crc32")]
    return (ring_shards(read_table(spark, sf_dir, "documents"), "doc_id", sizes)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
