"""From raw documents to packed training sequences.

Each stage takes the documents that the one before has kept, written as Parquet, and
returns a DataFrame:

1. ``quality``: texts that the compression classifier rejects go.
2. ``lines``: lines that earlier documents already have are cut from the texts.
3. ``near_duplicates``: one document of each group of near copies stays.
4. ``decontamination``: documents that hold benchmark items go.
5. ``packing``: the rest becomes token sequences of one length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.llm.bag_minhash import near_duplicate_classes
from stockflow.llm.compression_quality import fit_compression, held_out, without_rejected
from stockflow.llm.decontamination import benchmark_overlaps
from stockflow.llm.packing import pack_documents
from stockflow.llm.repeated_lines import without_repeated_lines
from stockflow.storage import broadcast_if_small, persist, read_table, work_dir


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is in ``ids``."""
    ids = persist(docs.sparkSession, ids.select("doc_id").distinct(), "dropped-ids")
    return docs.join(broadcast_if_small(ids), "doc_id", "left_anti").select(docs.columns)


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = fit_compression(docs, read_table(spark, sf_dir, "labels"),
                            where=~held_out(F.col("doc_id")))
    return without_rejected(docs, model)


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``n_chars``, if there, follows the text; no row goes, also where no line is left."""
    cut = without_repeated_lines(docs, count="_removed_lines")
    n_chars = F.when(F.col("_removed_lines") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))
    return (cut.withColumn("n_chars", n_chars) if "n_chars" in docs.columns else cut).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _without(docs, near_duplicate_classes(docs).where("doc_id <> class_id"))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _without(docs, benchmark_overlaps(docs, read_table(spark, sf_dir, "benchmark")))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row per piece, with its token ids, sequence and offset."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
                          with_ids=True)


STAGES = [("quality", quality), ("lines", lines), ("near_duplicates", near_duplicates),
          ("decontamination", decontamination), ("packing", packing)]


def stage_results(spark: SparkSession, sf_dir: str) -> Iterator[tuple[str, DataFrame]]:
    """The documents of a folder, then what each stage makes of them, written to shared storage and read again."""
    docs = read_table(spark, sf_dir, "documents")
    yield "documents", docs
    for name, stage in STAGES:
        path = work_dir(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        yield name, docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed pieces."""
    *_, (_, packed) = stage_results(spark, sf_dir)
    return packed


def language_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of text per language before and after each stage.

    One row per stage (``step`` from 0 for the documents as they come) and language: its
    documents and its share of all characters, or of all tokens once they are packed.  It shows
    a stage that removes more of one language than of the others.
    """
    mix, before = None, None
    for step, (name, docs) in enumerate(stage_results(spark, sf_dir)):
        if "lang" in docs.columns:
            size, before = F.length("text"), docs.select("doc_id", "lang")
        else:
            size, docs = F.col("length"), docs.join(before, "doc_id")
        rows = docs.groupBy("lang").agg(F.count_distinct("doc_id").alias("documents"),
                                        F.coalesce(F.sum(size), F.lit(0)).alias("size"))
        rows = rows.select(F.lit(step).alias("step"), F.lit(name).alias("stage"), "lang", "documents",
                           F.try_divide("size", F.sum("size").over(Window.partitionBy())).alias("share"))
        mix = rows if mix is None else mix.unionByName(rows)
    return mix
