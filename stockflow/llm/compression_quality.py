"""Text quality from how well a text compresses with good and with bad examples.

Two zstandard dictionaries are built from labelled texts.  A text's blocks are
compressed with each; the difference of the sizes, relative to their sum, says which
examples the text resembles.  That difference and the overall compression rate go
through a logistic calibration fitted on labelled texts that the dictionaries have not
seen, which gives a score from 0 (bad) to 1 (good).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.samples import labelled_sample
from stockflow.storage import persist, read_table

BLOCK = 1024
LEVEL = 3


@dataclass(frozen=True)
class CompressionModel:
    """Dictionaries of bad and good texts and the calibration's weights."""

    bad: bytes
    good: bytes
    weights: tuple[float, float, float]

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for data in (self.bad, self.good):
            words = zstandard.ZstdCompressionDict(data)
            words.precompute_compress(level=LEVEL)
            made.append(zstandard.ZstdCompressor(dict_data=words, write_content_size=False,
                                                 write_checksum=False, write_dict_id=False))
        return made


def size_features(text: str | None, compressors: list[zstandard.ZstdCompressor]) -> tuple[float, float]:
    """The normalised size difference and the compression rate of a whole text."""
    raw = (text or "").encode()
    blocks = [raw[i:i + BLOCK] for i in range(0, max(len(raw), 1), BLOCK)]
    bad, good = (sum(len(c.compress(b)) for b in blocks) for c in compressors)
    return (bad - good) / (bad + good), (bad + good) / (2 * (len(raw) + 20))


def spread_parts(text: str | None, most: int) -> list[bytes]:
    """At most ``most`` parts of half a block, at even distances from the text's start to its end."""
    raw = (text or "").encode()
    starts = range(0, len(raw), BLOCK // 2)
    chosen = np.unique(np.linspace(0, len(starts) - 1, min(most, len(starts))).round().astype(int))
    return [raw[starts[i]:starts[i] + BLOCK // 2] for i in chosen]


def _dictionary(parts: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(size, parts).as_bytes()
    except zstandard.ZstdError:  # too few examples to select from: take them as they are
        return b"".join(parts)[:size] or b"\n" * 8


def _logistic(x: np.ndarray, y: np.ndarray, weights: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    weights = weights / weights.mean()
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (weights * p * (1 - p))[:, None]) + ridge * np.eye(len(w)),
                               x.T @ (weights * (y - p)) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit_compression(docs: DataFrame, labels: DataFrame, label: str = "quality",
                    where: Column | None = None, per_class: int = 3000,
                    parts_per_text: int = 16, dictionary_bytes: int = 65_536) -> CompressionModel:
    """Fit on at most ``per_class`` texts of each label.

    Only ids for which ``where`` holds are used.  Half of the texts build the
    dictionaries, with ``parts_per_text`` parts from all over each text.  The whole texts of
    the other half are compressed for the calibration, where rows are weighted to the full mix of
    labels, so that a score means the same for small and large tables.  Without labelled texts the model scores
    every text near 0.5.
    """
    spark = docs.sparkSession
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2))
    sample = persist(spark, labelled_sample(labels, label, per_class, where).withColumn("half", half),
                     "labelled-sample")

    def texts(which: int) -> DataFrame:
        return docs.select("doc_id", "text").join(
            F.broadcast(sample.where(F.col("half") == which)), "doc_id").select("doc_id", "label", "weight", "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [spread_parts(t.as_py(), parts_per_text) for t in batch.column(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(parts, pa.list_(pa.binary()))],
                                             names=["doc_id", "label", "parts"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    examples = (texts(0).mapInArrow(cut, f"doc_id {kind}, label int, parts array<binary>").toPandas()
                .sort_values("doc_id"))
    bad, good = (_dictionary([bytes(part) for parts in examples["parts"][examples["label"] == k] for part in parts],
                             dictionary_bytes) for k in (0, 1))
    plain = CompressionModel(bad, good, (0.0, 0.0, 0.0))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = plain.compressors()
        for batch in batches:
            sizes = np.array([size_features(t.as_py(), tools) for t in batch.column(3)]).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *map(pa.array, sizes.T.copy())],
                                             names=["doc_id", "label", "weight", "difference", "rate"])

    rest = (texts(1).mapInArrow(measure, f"doc_id {kind}, label int, weight double, difference double, rate double")
            .toPandas().sort_values("doc_id"))
    if not len(rest):
        return plain
    x = np.column_stack((np.ones(len(rest)), rest["difference"], rest["rate"]))
    mean, spread = x[:, 1:].mean(0), x[:, 1:].std(0) + 1e-9
    x[:, 1:] = (x[:, 1:] - mean) / spread
    w = _logistic(x, rest["label"].to_numpy(float), rest["weight"].to_numpy(float))
    slopes = w[1:] / spread
    return CompressionModel(bad, good, (float(w[0] - slopes @ mean), *map(float, slopes)))


def quality_scores(texts: pa.Array, model: CompressionModel,
                   tools: list[zstandard.ZstdCompressor]) -> np.ndarray:
    bias, difference, rate = model.weights
    x = np.array([size_features(t.as_py(), tools) for t in texts]).reshape(-1, 2)
    return 1 / (1 + np.exp(-np.clip(bias + x[:, 0] * difference + x[:, 1] * rate, -30, 30)))


def score_quality(docs: DataFrame, model: CompressionModel, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` for every row, from the whole text alone; null counts as empty."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = model.compressors()
        for batch in batches:
            scores = quality_scores(batch.column(1), model, tools)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)],
                                             names=[id_col, "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(score, f"`{id_col}` {kind}, score double")


def without_rejected(docs: DataFrame, model: CompressionModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose ``text`` scores at least ``threshold``, with all their columns."""
    place = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = model.compressors()
        for batch in batches:
            yield batch.filter(pa.array(quality_scores(batch.column(place), model, tools) >= threshold))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: Column) -> Column:
    """A fixed third of all ids that no model is fitted on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality score, with the third that the fit has not seen marked."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_compression(docs, read_table(spark, sf_dir, "labels"),
                            where=~held_out(F.col("doc_id")))
    return score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
