"""Byte strings of 200 bytes that occur more than once in a corpus, found and removed.

The search is prefix doubling over text positions: strings are told apart by short
prefixes first, those that are unique drop out, and the rest is compared by pairs of
prefix ranks, with prefixes doubled until two of them cover the wanted length.  A rank
here is a 64-bit fingerprint, which is equal exactly where a sorted rank would be.

To rank every byte would take many times the size of the text.  So positions are first
handled in blocks.  In each 200-byte window the ``PREFIX``-byte string with the smallest
hash is the anchor, and neighbouring windows with one anchor form a block.  Equal windows
have equal anchors at equal distances, hence:

1. a block whose anchor string is unique holds no repeated window;
2. a block whose whole text, all its windows together, stands elsewhere is repeated
   throughout;
3. only the windows of other blocks, at the edges of repeats, are ranked one by one.
   Of equal blocks that such a window may match, one takes part for all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.words import fingerprints, mix, running_sums, sliding_order
from stockflow.storage import broadcast_if_small, persist, read_table

PREFIX = 128


def blocks(sums: np.ndarray, length: int, prefix: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first window and end of the windows of each block, for a text's running sums."""
    n = len(sums) - 1
    if n < length:
        return (np.zeros(0, np.int64),) * 3
    least, width, span = sliding_order(sums, prefix), length - prefix + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[:span - width], least[width - span:])
    edges = np.flatnonzero(least[1:] != least[:-1]) + 1
    starts = np.concatenate(([0], edges))
    anchors = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return anchors, starts, np.concatenate((edges, [len(least)]))


def block_ranks(raw: bytes, length: int, prefix: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of each block's anchor string and of its whole text around the anchor."""
    sums = running_sums(raw)
    anchors, starts, ends = blocks(sums, length, prefix)
    whole = fingerprints(sums, starts, ends - 1 + length) + (anchors - starts).astype(np.uint64)
    return fingerprints(sums, anchors, anchors + prefix), whole


def window_ranks(raw: bytes, chosen: np.ndarray, length: int, prefix: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and rank of every window of the ``chosen`` blocks.

    Prefixes double in width, each ranked by the pair of its halves, until two of them cover
    the window.  The window's rank pairs those at its start and at the offset where the
    second one ends with it.
    """
    sums = running_sums(raw)
    _, starts, ends = blocks(sums, length, prefix)
    sizes = (ends - starts)[chosen]
    at = np.repeat(starts[chosen] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())

    def ranks(first: np.ndarray, width: int) -> np.ndarray:
        if width == prefix:
            return fingerprints(sums, first, first + prefix)
        return mix(ranks(first, width // 2) * np.uint64(3) + ranks(first + width // 2, width // 2))

    width = prefix
    while 2 * width < length:
        width *= 2
    return at, mix(ranks(at, width) * np.uint64(3) + ranks(at + length - width, width))


def _rows(docs: DataFrame, arrays_of: Callable[..., tuple[np.ndarray, ...]], schema: str) -> DataFrame:
    """doc_id and one row for each element of the arrays that ``arrays_of`` gives per row.

    It gets the text as bytes and the values of all further columns of ``docs``.
    """
    names = ["doc_id", *(c.split()[0] for c in schema.split(", "))]

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts, held = [], [], 0
            for i in range(len(batch)):
                raw = (batch.column(1)[i].as_py() or "").encode()
                arrays = arrays_of(raw, *(batch.column(c)[i] for c in range(2, batch.num_columns)))
                ids.append(np.full(len(arrays[0]), i))
                parts.append(arrays)
                held += len(arrays[0])
                if held > 200_000 or i == len(batch) - 1:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(np.concatenate(ids))),
                         *(pa.array(np.concatenate(p)) for p in zip(*parts))], names=names)
                    ids, parts, held = [], [], 0

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(emit, f"doc_id {kind}, {schema}")


def _array(value: pa.Scalar) -> np.ndarray:
    return value.values.to_numpy(zero_copy_only=False).astype(np.int64) if value.is_valid \
        else np.zeros(0, np.int64)


def repeated_blocks(texts: DataFrame, length: int, prefix: int) -> DataFrame:
    """Per document: ``whole``, its repeated blocks, and ``open``, the blocks to look into."""
    def ranks(raw: bytes) -> tuple[np.ndarray, ...]:
        anchor, whole = block_ranks(raw, length, prefix)
        return np.arange(len(anchor), dtype=np.int32), anchor.view(np.int64), whole.view(np.int64)

    spark = texts.sparkSession
    rows = _rows(texts, ranks, "block int, anchor bigint, whole bigint")
    shared = rows.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    # Most blocks end here: their anchor string is unique.
    left = persist(spark, rows.join(shared, "anchor"), "shared-blocks")
    place = F.xxhash64("doc_id", "block")
    kinds = persist(spark, left.groupBy("anchor", "whole").agg(
        F.count("*").alias("n"), F.min(place).alias("one")), "block-kinds")
    edges = kinds.where("n = 1").select("anchor").distinct().withColumn("edge", F.lit(True))
    found = left.join(kinds, ["anchor", "whole"]).join(edges, "anchor", "left")
    return found.groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("n") > 1, F.col("block"))).alias("whole"),
        F.collect_list(F.when(F.col("edge") & (place == F.col("one")), F.col("block"))).alias("open"))


def removed_bytes(raw: bytes, whole: np.ndarray, windows: np.ndarray, length: int,
                  prefix: int) -> list[tuple[int, int]]:
    """The maximal runs of bytes that repeated blocks and windows cover."""
    _, starts, ends = blocks(running_sums(raw), length, prefix)
    first = np.concatenate((starts[whole], windows))
    past = np.concatenate((ends[whole] - 1, windows)) + length
    order = np.argsort(first, kind="stable")
    first, past = first[order], np.maximum.accumulate(past[order])
    new = np.flatnonzero(np.concatenate(([True], first[1:] > past[:-1])))
    return list(zip(first[new].tolist(), past[np.concatenate((new[1:], [len(past)])) - 1].tolist()))


def repeated_spans(docs: DataFrame, length: int = 200, prefix: int = PREFIX) -> DataFrame:
    """``doc_id``, ``text``, and the block and window numbers from which spans follow."""
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    marks = persist(spark, repeated_blocks(texts, length, prefix), "repeated-blocks")

    def ranks(raw: bytes, chosen: pa.Scalar) -> tuple[np.ndarray, ...]:
        at, rank = window_ranks(raw, _array(chosen), length, prefix)
        return at, rank.view(np.int64)

    open_blocks = persist(spark, marks.where("size(open) > 0").select("doc_id", "open"), "open-blocks")
    windows = _rows(texts.join(broadcast_if_small(open_blocks), "doc_id"), ranks,
                    "at bigint, rank bigint")
    twice = windows.groupBy("rank").agg(F.count("*").alias("n")).where("n > 1").select("rank")
    edges = persist(spark, windows.join(twice, "rank").groupBy("doc_id")
                    .agg(F.collect_list("at").alias("windows")), "repeated-windows")
    return (texts.join(broadcast_if_small(marks.select("doc_id", "whole")), "doc_id", "left")
            .join(broadcast_if_small(edges), "doc_id", "left"))


def without_repeated_bytes(docs: DataFrame, length: int = 200, prefix: int = PREFIX) -> DataFrame:
    """``doc_id``, ``n_bytes``, removed ``spans`` (start, end) and ``kept``, the bytes left.

    A byte goes if it lies in a string of ``length`` UTF-8 bytes that also starts anywhere
    else, in the same text or another; every copy goes.  Matches never cross texts, and all
    are judged on the input.  Null texts count as empty.  doc_id must be unique.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, kept = [], [], []
            for text, whole, windows in zip(*batch.columns[1:]):
                raw = (text.as_py() or "").encode()
                whole, windows = _array(whole), _array(windows)
                gone = removed_bytes(raw, whole, windows, length, prefix) \
                    if len(whole) or len(windows) else []
                edges = [0, *(x for span in gone for x in span), len(raw)]
                sizes.append(len(raw))
                spans.append([{"start": a, "end": b} for a, b in gone])
                kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(spans, kind),
                 pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return repeated_spans(docs, length, prefix).mapInArrow(
        cut, f"doc_id {kind}, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary")


def deduplicated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For all documents, how much repeats elsewhere and a digest of the rest."""
    cut = without_repeated_bytes(read_table(spark, sf_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"),
                      F.size("spans").cast("bigint").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
