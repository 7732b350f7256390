"""Documents that contain benchmark items, found by spaced seeds.

A seed hashes the words at the marked places of a fixed mask and ignores those between,
so it still matches when words there were replaced.  Seeds of documents and of benchmark
items are joined; all matches of one document and item at the same alignment then prove
which of the item's words are there.  A long enough stretch, nearly all proven, counts
as contamination.

Before the join a fixed-size filter of the benchmark's seeds drops nearly all document
seeds where they arise, so the shuffle carries matches only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.words import sequence_hashes, word_hashes
from stockflow.storage import broadcast_if_small, persist, read_table

#: Places that count in a seed (1) and places that may differ (0).
MASKS = ("111111", "1110111", "11011011", "1101010011")
#: Words are runs of ASCII letters and digits and of any other alphabet's bytes.
WORD_BYTES = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])
FILTER_BITS = 24


def text_seeds(text: str | None) -> list[np.ndarray]:
    """The seed hashes of each mask at every word of a whole text, in lower case."""
    words = word_hashes((text or "").lower().encode(), WORD_BYTES)
    return [sequence_hashes(words, [i for i, c in enumerate(mask) if c == "1"]) + np.uint64(k)
            for k, mask in enumerate(MASKS)]


def _slots(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two places of each seed in the filter."""
    last = np.uint64((1 << FILTER_BITS) - 1)
    return seeds & last, (seeds >> np.uint64(FILTER_BITS)) & last


def seed_table(texts: DataFrame, id_col: str, keep: np.ndarray | None = None) -> DataFrame:
    """``seed``, ``id_col``, ``at`` (word number) and ``mask``; only seeds that pass ``keep``."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = None if keep is None else np.unpackbits(keep)
        for batch in batches:
            ids, found, places, masks = [], [], [], []
            for row, text in enumerate(batch.column(1)):
                for k, seeds in enumerate(text_seeds(text.as_py())):
                    at = np.arange(len(seeds))
                    if table is not None:
                        at = np.flatnonzero(table[_slots(seeds)[0]])
                        at = at[table[_slots(seeds[at])[1]] > 0]
                    if len(at):
                        ids.append(np.full(len(at), row))
                        found.append(seeds[at].view(np.int64))
                        places.append(at)
                        masks.append(np.full(len(at), k))
            if ids:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found)), batch.column(0).take(pa.array(np.concatenate(ids))),
                     pa.array(np.concatenate(places), pa.int64()), pa.array(np.concatenate(masks), pa.int32())],
                    names=["seed", id_col, "at", "mask"])

    kind = texts.schema[id_col].dataType.simpleString()
    return texts.select(id_col, "text").mapInArrow(
        emit, f"seed bigint, `{id_col}` {kind}, at bigint, mask int")


def seed_filter(seeds: DataFrame) -> np.ndarray:
    """A packed table of 2**FILTER_BITS bits with the places of all ``seeds`` set."""
    last = (1 << FILTER_BITS) - 1
    places = seeds.select(F.explode(F.array(
        F.col("seed").bitwiseAND(F.lit(last)),
        F.shiftright("seed", FILTER_BITS).bitwiseAND(F.lit(last)))).alias("place")).distinct()
    table = np.zeros(1 << FILTER_BITS, np.uint8)
    table[places.toPandas()["place"].to_numpy(np.int64)] = 1  # at most 2**FILTER_BITS rows
    return np.packbits(table)


def best_stretch(words: np.ndarray, min_percent: int) -> tuple[int, int, int]:
    """First word, length and matched words of the stretch with most of the sorted ``words``.

    At least ``min_percent`` of a stretch are matched.  From the k-th to the m-th matched word
    that holds if ``level[m] + 100 >= level[k] + min_percent``, where level falls with every gap.
    """
    level = 100 * np.arange(len(words)) - min_percent * words
    highest = np.maximum.accumulate(level[::-1])  # of this and all later words, last word first
    last = len(words) - 1 - np.searchsorted(highest, level - 100 + min_percent)
    first = int(np.argmax(last - np.arange(len(words))))
    last = int(last[first])
    return int(words[first]), int(words[last] - words[first] + 1), last - first + 1


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, min_words: int = 13,
                       min_percent: int = 70) -> DataFrame:
    """One row per document and benchmark item that overlap.

    Columns: doc_id, item_id, first_word and n_words (the stretch in the document) and
    matched_words (those proven equal by a seed).  Of all stretches whose words are matched to
    ``min_percent``, the one with most matched words is returned if these are ``min_words`` or
    more, so further copied passages never hide one.  Case and punctuation do not matter.
    Null texts have no words; an item of fewer than ``min_words`` words never matches.  Rows
    with one doc_id count as one document, those with one item_id as one item.
    """
    spark = docs.sparkSession
    items = persist(spark, seed_table(benchmark, "item_id").select(
        "seed", "item_id", F.col("at").alias("item_at"), "mask").distinct(), "benchmark-seeds")
    hits = seed_table(docs, "doc_id", seed_filter(items)).drop("mask")
    offsets = F.element_at(F.array(*[
        F.array(*[F.lit(i).cast("bigint") for i, c in enumerate(m) if c == "1"]) for m in MASKS]),
        F.col("mask") + 1)
    words = (hits.join(broadcast_if_small(items), "seed")
             .groupBy("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
             .agg(F.sort_array(F.array_distinct(F.flatten(F.collect_set(
                 F.transform(offsets, lambda o: F.col("at") + o))))).alias("words"))
             .where(F.size("words") >= min_words).select("doc_id", "item_id", "words"))

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([best_stretch(w.values.to_numpy(), min_percent) for w in batch.column(2)], np.int64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], *(pa.array(c) for c in found.reshape(-1, 3).T)],
                names=["doc_id", "item_id", "first_word", "n_words", "matched_words"])

    kinds = [f"{c} {words.schema[c].dataType.simpleString()}" for c in ("doc_id", "item_id")]
    best = F.max_by(F.struct("first_word", "n_words", "matched_words"),
                    F.struct("matched_words", -F.col("first_word")))
    return (words.mapInArrow(stretches, ", ".join(kinds) + ", first_word bigint, n_words bigint, matched_words bigint")
            .where(F.col("matched_words") >= min_words)
            .groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*"))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document and benchmark item that overlap, over all documents."""
    return benchmark_overlaps(read_table(spark, sf_dir, "documents"),
                              read_table(spark, sf_dir, "benchmark"))
