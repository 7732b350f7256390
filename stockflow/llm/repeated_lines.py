"""Runs of lines that occur earlier in the corpus, found by winnowing and removed.

In every shortest run of lines with at least ``min_words`` words, the line with the
smallest hash is a fingerprint.  So any repeated run of that length holds a fingerprint
that repeats too, and only repeated fingerprints need a look at their neighbours.  From
each one the match grows both ways over every shortest run that holds it; a run that
stands earlier elsewhere is removed, and overlapping runs are removed as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from stockflow.llm.words import PLACES, mix
from stockflow.storage import persist, read_table

LINES = "doc_id {kind}, line_no array<int>, hashes array<bigint>, words array<int>"


def text_lines(text: str | None) -> tuple[list[int], list[int], list[int]]:
    """Number, hash and word count of each line with a word; white space at its ends is ignored."""
    numbers, hashes, words = [], [], []
    for i, line in enumerate((text or "").encode().split(b"\n")):
        if line := line.strip():
            numbers.append(i)
            hashes.append(xxhash.xxh3_64_intdigest(line) - (1 << 63))
            words.append(len(line.split()))
    return numbers, hashes, words


def run_ends(words: np.ndarray, min_words: int) -> np.ndarray:
    """For each line, the end of the shortest run from it with ``min_words`` words (0: none)."""
    total = np.concatenate(([0], np.cumsum(words)))
    ends = np.searchsorted(total, total[:-1] + min_words)
    return np.where(ends < len(total), ends, 0)


def fingerprints(hashes: np.ndarray, words: np.ndarray, min_words: int) -> np.ndarray:
    """The places of the smallest hash of every shortest run, without repeats."""
    ends = run_ends(words, min_words)
    starts = np.flatnonzero(ends)
    best, ends = starts.copy(), ends[starts]
    for step in range(1, int((ends - starts).max(initial=0))):
        other = np.minimum(starts + step, len(words) - 1)
        best = np.where((starts + step < ends) & (hashes[other] < hashes[best]), other, best)
    return np.unique(best)


def shortest_runs(hashes: np.ndarray, words: np.ndarray, held: np.ndarray,
                  min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First line, end and hash of every shortest run, to either side, that holds a ``held`` line."""
    n = len(words)
    right = run_ends(words, min_words)
    left = run_ends(words[::-1], min_words)[::-1]
    starts = np.concatenate((np.flatnonzero(right), n - left[left > 0]))
    ends = np.concatenate((right[right > 0], np.flatnonzero(left) + 1))
    marks = np.zeros(n + 1, np.int64)
    marks[held + 1] = 1
    marks = np.cumsum(marks)
    inside = marks[ends] > marks[starts]
    spans = np.unique(np.stack((starts[inside], ends[inside]), 1), axis=0)
    starts, ends = spans[:, 0], spans[:, 1]
    total = np.zeros(len(starts), np.uint64)
    values = mix(hashes.view(np.uint64))
    for step in range(int((ends - starts).max(initial=0))):
        on = starts + step < ends
        total[on] = mix(total[on] * PLACES[0] + values[starts[on] + step])
    return starts, ends, total.view(np.int64)


def _numbers(value: pa.Scalar) -> np.ndarray:
    return value.values.to_numpy(zero_copy_only=False)


def line_table(docs: DataFrame) -> DataFrame:
    """doc_id and the arrays of :func:`text_lines`."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_lines(t.as_py()) for t in batch.column(1)]
            columns = list(zip(*rows)) or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.list_(k)) for c, k in
                                    zip(columns, (pa.int32(), pa.int64(), pa.int32())))],
                names=["doc_id", "line_no", "hashes", "words"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(split, LINES.format(kind=kind))


def _explode(table: DataFrame, rows_of, schema: str) -> DataFrame:
    """One row for each element of the arrays that ``rows_of`` gives for a row of ``table``."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts = [], []
            for i in range(len(batch)):
                columns = rows_of(*(_numbers(batch.column(c)[i]) for c in range(1, batch.num_columns)))
                if len(columns[0]):
                    ids.append(np.full(len(columns[0]), i))
                    parts.append(columns)
            if ids:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.concatenate(ids))),
                     *(pa.array(np.concatenate(c)) for c in zip(*parts))],
                    names=names)

    kind = table.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", *(c.split()[0] for c in schema.split(", "))]
    return table.mapInArrow(emit, f"doc_id {kind}, {schema}")


def repeated_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """doc_id, first and past (places among the lines with a word) of runs that stand earlier."""
    marks = _explode(lines.select("doc_id", "hashes", "words"),
                     lambda h, w: (lambda at: (h[at], at))(fingerprints(h, w, min_words)),
                     "mark bigint, at bigint")
    twice = marks.groupBy("mark").agg(F.count("*").alias("n")).where("n > 1").select("mark")
    held = marks.join(twice, "mark").groupBy("doc_id").agg(F.collect_set("at").alias("held"))
    runs = _explode(lines.join(held, "doc_id").select("doc_id", "hashes", "words", "held"),
                    lambda h, w, at: shortest_runs(h, w, at, min_words),
                    "first bigint, past bigint, run bigint")
    runs = persist(lines.sparkSession, runs, "line-runs")
    earliest = (runs.groupBy("run").agg(F.min(F.struct("doc_id", "first")).alias("earliest"),
                                        F.count("*").alias("n")).where("n > 1"))
    return (runs.join(earliest, "run")
            .where(F.struct("doc_id", "first") > F.col("earliest")).select("doc_id", "first", "past"))


def without_repeated_lines(docs: DataFrame, min_words: int = 8, count: str = "removed_lines") -> DataFrame:
    """``docs`` with later copies of repeated lines cut from ``text``, and their number in ``count``.

    Order is by doc_id and place in the text; the first copy stays.  A run of lines counts
    as repeated from ``min_words`` words on.  All other columns and rows stay, also where
    nothing is left of a text.  Null texts stay null and empty texts empty; rows with a null
    doc_id stay as they are.  doc_id must be unique.  A column that is named as ``count`` is replaced.
    """
    spark, docs = docs.sparkSession, docs.drop(count)
    lines = persist(spark, line_table(docs.where("doc_id IS NOT NULL")), "text-lines")
    runs = repeated_runs(lines, min_words).groupBy("doc_id").agg(
        F.collect_set(F.struct("first", "past")).alias("_runs"))
    cuts = persist(spark, runs.join(lines.select("doc_id", "line_no"), "doc_id")
                   .select("doc_id", "_runs", "line_no"), "line-cuts")
    cuts = cuts.hint("merge")  # they grow with the texts, and their files tell little of their size in memory
    names = docs.columns
    joined = docs.join(cuts.select("doc_id", "_runs", F.col("line_no").alias("_line_no")),
                       "doc_id", "left").select(*names, "_runs", "_line_no")
    place = names.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = [], []
            for text, runs, numbers in zip(batch.column(place), batch.column(len(names)),
                                           batch.column(len(names) + 1)):
                text, gone = text.as_py(), set()
                if runs.is_valid:
                    numbers = _numbers(numbers)
                    for run in runs.as_py():
                        gone.update(numbers[run["first"]:run["past"]].tolist())
                    text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
                texts.append(text)
                removed.append(len(gone))
            columns = batch.columns[:len(names)]
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, pa.int64())],
                                             names=[*names, count])

    return joined.mapInArrow(cut, StructType([*docs.schema.fields,
                                              StructField(count, LongType())]))


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the lines that earlier documents or lines already have."""
    return without_repeated_lines(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "text", "removed_lines")
