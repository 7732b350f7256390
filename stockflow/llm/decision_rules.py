"""Quality rules learned as an ordered decision list over text statistics.

Sequential covering looks for low-quality documents: it grows a conjunction of
thresholds on one part of the labelled rows, prunes it on the other, keeps it if it is
precise there, removes the rows it covers and starts again.  The list is emitted as one
``CASE WHEN`` expression, so the rules read as a person would write them and run inside
Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.samples import labelled_sample
from stockflow.llm.words import NOT_SPACE, fingerprints, running_sums, sequence_hashes, word_spans
from stockflow.storage import read_table

SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 8
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
              "n_capitals"]

#: What the rules may test: shares, so that they mean the same for short and long texts.
FEATURES = {
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "mean_word_length": ("word_chars", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
}


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The counts of ``STATISTICS`` for one whole text; all zero for null."""
    raw = (text or "").encode()
    starts, ends = word_spans(raw)
    n = len(starts)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    chars = len(text or "") - (len(raw) - int(NOT_SPACE[np.frombuffer(raw, np.uint8)].sum()))
    words = fingerprints(running_sums(raw), starts, ends)
    windows = sequence_hashes(words, list(range(WINDOW)))
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    repeated = 0
    if len(twice):
        at = np.flatnonzero(np.isin(windows, twice))
        edges = np.zeros(n + 1, np.int64)
        np.add.at(edges, at, 1)
        np.add.at(edges, at + WINDOW, -1)
        repeated = int((np.cumsum(edges) > 0).sum())
    return (n, chars, len(raw) - len(raw.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
            repeated, len(lines), len(raw) - len(raw.translate(None, CAPITALS)))


def with_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the text's statistics, one row for each input row."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_statistics(t.as_py()) for t in batch.column(1)]
            columns = list(zip(*rows)) or [[] for _ in STATISTICS]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in columns)],
                names=[id_col, *STATISTICS])

    two = docs.select(id_col, text_col)
    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, " + ", ".join(
        f"{c} bigint" for c in STATISTICS)
    return two.mapInArrow(count, schema)


def feature(name: str) -> Column:
    """One feature as a Spark expression over the statistics; 0 where it has no base."""
    part, whole = FEATURES[name]
    return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double")),
                      F.lit(0.0)).alias(name)


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        x = values[self.feature]
        return x >= self.threshold if self.above else x < self.threshold

    def column(self) -> Column:
        x = feature(self.feature)
        return x >= self.threshold if self.above else x < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<'} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _covered(rule: Rule, values: dict[str, np.ndarray], among: np.ndarray) -> np.ndarray:
    for condition in rule:
        among = among & condition.holds(values)
    return among


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, good: np.ndarray, among: np.ndarray,
          steps: int, longest: int) -> Rule:
    """Add the condition with the best information gain until only bad rows are covered.

    ``bad`` and ``good`` hold each row's weight in its own class and 0 in the other.
    """
    rule: list[Condition] = []
    while len(rule) < longest:
        p, n = bad[among].sum(), good[among].sum()
        if not p or not n:
            break
        base, best, gain = np.log2(p / (p + n)), None, 1e-9
        for name, x in values.items():
            for cut in np.unique(np.quantile(x[among], np.linspace(0, 1, steps)).round(6)):
                for above in (True, False):
                    inside = among & (x >= cut if above else x < cut)
                    q, m = bad[inside].sum(), good[inside].sum()
                    if q and q * (np.log2(q / (q + m)) - base) > gain:
                        gain = q * (np.log2(q / (q + m)) - base)
                        best = Condition(name, above, float(cut))
        if best is None:
            break
        rule.append(best)
        among = among & best.holds(values)
    return tuple(rule)


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, weights: np.ndarray | None = None,
                precision: float = 0.9, most_rules: int = 12, longest: int = 4,
                steps: int = 48) -> list[Rule]:
    """An ordered list of conjunctions, each covering bad rows with the given precision.

    Every third row is kept for pruning and for the test of precision.  Rows count by their
    ``weights``, scaled to a mean of 1.  No labelled rows, or none that are bad, give an
    empty list.
    """
    weights = np.ones(len(bad)) if weights is None or not len(bad) else weights / weights.mean()
    bad, good = weights * bad, weights * ~bad
    prune = np.arange(len(bad)) % 3 == 0
    left = np.ones(len(bad), bool)
    rules: list[Rule] = []
    while len(rules) < most_rules:
        rule = _grow(values, bad, good, left & ~prune, steps, longest)
        scored = []
        for size in range(1, len(rule) + 1):
            hit = _covered(rule[:size], values, left & prune)
            p, n = bad[hit].sum(), good[hit].sum()
            scored.append(((p - n) / max(p + n, 1), (p + 1) / (p + n + 1), p, -size))
        if not scored:
            break
        worth, exact, found, size = max(scored)
        if not found or exact < precision:
            break
        rules.append(rule[:-size])
        left &= ~_covered(rules[-1], values, left)
    return rules


def rules_column(rules: list[Rule]) -> Column:
    """True where no rule fires: the first rule that covers a row rejects it."""
    verdict = None
    for rule in rules:
        test = rule[0].column()
        for condition in rule[1:]:
            test = test & condition.column()
        verdict = F.when(test, False) if verdict is None else verdict.when(test, False)
    return F.lit(True) if verdict is None else verdict.otherwise(True)


def fit_rules(docs: DataFrame, labels: DataFrame, label: str = "quality",
              per_class: int = 8000) -> list[Rule]:
    """Learn the list from at most ``per_class`` documents of each label, weighted to the full mix."""
    sample = labelled_sample(labels, label, per_class)
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample.select("doc_id")), "doc_id")
    rows = (with_statistics(chosen).join(F.broadcast(sample), "doc_id")
            .select("doc_id", "label", "weight", *map(feature, FEATURES)).toPandas()
            .sort_values("doc_id", ignore_index=True))
    return learn_rules({f: rows[f].to_numpy(float) for f in FEATURES}, rows["label"].to_numpy() == 0,
                       rows["weight"].to_numpy(float))


def apply_rules(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Every document's statistics, the base check and the verdict.

    ``base_failed`` marks texts of under 20 words or with over 30 % of their words in
    repeated windows of eight; they are never kept.  Null and empty texts fail it.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (with_statistics(docs).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & rules_column(rules)))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with the verdict of the rules learned from ``labels.quality``."""
    docs = read_table(spark, sf_dir, "documents")
    rules = fit_rules(docs, read_table(spark, sf_dir, "labels"))
    return apply_rules(docs, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")
