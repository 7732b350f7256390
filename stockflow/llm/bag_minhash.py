"""Near-duplicate documents by BagMinHash signatures of their word shingles.

A document is a multiset of five-word shingles.  Each shingle's weight axis is cut into
octaves (0,1], (1,2], (2,4], ...; each octave has a Poisson process of hashed points
whose rate is its width.  Points above the shingle's weight do not count.  A signature
place keeps the identity of its earliest point, so two documents agree there with a
chance equal to their weighted Jaccard similarity (sum of smaller over sum of larger
counts).  Bands of the signature give candidate pairs, and the shingles themselves
decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.components import component_labels
from stockflow.llm.words import (PLACES, fingerprints, mix, running_sums, sequence_hashes,
                                 word_spans)
from stockflow.storage import broadcast_if_small, persist, read_table

SHINGLE = 5
BANDS, ROWS = 24, 5
#: Texts, and shingles in them, of one part of a bucket; and the columns of a table of common shingles.
PART_TEXTS, PART_SHINGLES, COLUMNS = 256, 4_000_000, 4096
#: Counters, as a power of two, that tell common shingles from rare ones.
COUNTER_BITS = 16
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes and their counts; a shorter text is one shingle, an empty one none."""
    raw = (text or "").encode()
    starts, ends = word_spans(raw)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    words = fingerprints(running_sums(raw), starts, ends)
    return np.unique(sequence_hashes(words, list(range(min(SHINGLE, len(words))))), return_counts=True)


def _unit(x: np.ndarray) -> np.ndarray:
    """Hashes as numbers in (0, 1]."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1) * 2.0 ** -53


def signature(items: np.ndarray, weights: np.ndarray, places: int) -> np.ndarray:
    """The identity of the earliest point of each place; items need a weight of 1 or more."""
    octaves = [(items, weights, 0, 1, np.uint64(1))]
    low = 1
    while (heavy := weights > low).any():
        octaves.append((items[heavy], weights[heavy], low, low, np.uint64(low + 1)))
        low *= 2
    earliest = np.full(places, np.inf)
    identity = np.zeros(places, np.uint64)
    # So many points fill all places nearly always; if not, the processes go on.
    enough = int(1.5 * places * np.log(places))
    for members, counts, low, width, salt in octaves:
        seeds = mix(members * (2 * salt + np.uint64(1)))
        time = np.zeros(len(seeds))
        drawn = 0
        while len(seeds):
            more = 1 + enough // len(seeds)
            numbers = np.arange(drawn, drawn + more, dtype=np.uint64) + np.uint64(1)
            points = mix(seeds[:, None] + numbers * _STEP)
            steps = -np.log(_unit(points)) / width
            steps[:, 0] += time
            times = np.cumsum(steps, axis=1)
            time = times[:, -1]
            drawn += more
            other = mix(points + _STEP)
            target = (other % np.uint64(places)).astype(np.int64)
            counted = times < earliest[target]
            if width > 1:
                counted &= low + np.ceil(width * _unit(mix(other))) <= counts[:, None]
            when, where, what = times[counted], target[counted], points[counted]
            np.minimum.at(earliest, where, when)
            won = when == earliest[where]
            identity[where[won]] = what[won]
            going = time < earliest.max()
            seeds, counts, time = seeds[going], counts[going], time[going]
    return identity


def overlap(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Exact weighted Jaccard similarity of two shingle multisets."""
    _, left, right = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = np.minimum(a[1][left], b[1][right]).sum()
    return float(common / max(a[1].sum() + b[1].sum() - common, 1))


def band_table(docs: DataFrame) -> DataFrame:
    """doc_id, ``copy`` (a hash of the whole text), ``bands`` and ``size`` (in shingles) of every document."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salts = np.arange(BANDS, dtype=np.uint64) * _STEP
        for batch in batches:
            copies, bands, sizes = [], [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                copies.append(xxhash.xxh3_128_digest(text.encode()))
                items, counts = shingles(text)
                sizes.append(int(counts.sum()))
                if len(items):
                    places = signature(items, counts, BANDS * ROWS).reshape(BANDS, ROWS)
                    bands.append(mix((places * PLACES[:ROWS]).sum(1, dtype=np.uint64) + salts)
                                 .view(np.int64))
                else:
                    bands.append([])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(copies, pa.binary()), pa.array(bands, pa.list_(pa.int64())),
                 pa.array(sizes, pa.int64())],
                names=["doc_id", "copy", "bands", "size"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        sign, f"doc_id {kind}, copy binary, bands array<bigint>, size bigint")


def verified_pairs(pairs: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """The rows (a, b) of ``pairs`` whose texts are similar enough."""
    spark = docs.sparkSession
    ids = persist(spark, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(),
                  "candidate-ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = [shingles(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([b[0].tobytes() for b in bags], pa.binary()),
                 pa.array([b[1].astype("<i4").tobytes() for b in bags], pa.binary())],
                names=["doc_id", "items", "counts"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    bags = persist(spark, docs.select("doc_id", "text").join(broadcast_if_small(ids), "doc_id").mapInArrow(
        count, f"doc_id {kind}, items binary, counts binary"), "shingle-bags")

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def bag(items: pa.Scalar, counts: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
            return np.frombuffer(items.as_buffer(), np.uint64), np.frombuffer(counts.as_buffer(), "<i4")

        for batch in batches:
            same = [overlap(bag(*row[:2]), bag(*row[2:])) >= threshold
                    for row in zip(*batch.columns[2:])]
            yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    left = bags.toDF("a", "a_items", "a_counts")
    right = bags.toDF("b", "b_items", "b_counts")
    return (pairs.join(left, "a").join(right, "b")
            .select("a", "b", "a_items", "a_counts", "b_items", "b_counts")
            .mapInArrow(decide, f"a {kind}, b {kind}"))


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest doc_id among all documents it is linked to.

    Equal texts share a class (so all empty and null texts do), and one of them stands for
    all.  In each band bucket every document is first compared with hubs instead of with all
    others: the ends of a fixed random order, then the document with the most links, again and
    again while over a tenth of the comparisons link.  That joins most of a family at little cost.  Where a
    bucket still spans several classes, all texts of different classes are compared (see
    :func:`remaining_links`), so no two similar texts that share a bucket stay apart.  Rows
    with a null doc_id are left out; doc_id must be unique.
    """
    spark = docs.sparkSession
    docs = docs.where("doc_id IS NOT NULL")
    signed = persist(spark, band_table(docs), "band-signatures")
    firsts = signed.groupBy("copy").agg(F.min("doc_id").alias("first"),
                                        F.min_by("bands", "doc_id").alias("bands"),
                                        F.min_by("size", "doc_id").alias("size"))
    firsts = persist(spark, firsts, "distinct-texts")
    rows = firsts.select("first", "size", F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = persist(spark, rows.join(shared, "bucket"), "band-buckets")

    order = F.xxhash64("first")
    ends = members.groupBy("bucket").agg(F.min_by("first", order).alias("one"),
                                         F.max_by("first", order).alias("other"))
    tried = persist(spark, _pairs(members.join(ends, "bucket")
                                  .select("first", F.explode(F.array("one", "other")).alias("hub"))),
                    "candidate-pairs")
    links = persist(spark, verified_pairs(tried, docs, threshold), "links")
    labels = component_labels(links)
    while True:
        linked = links.select(F.explode(F.array("a", "b")).alias("first")).groupBy("first").count()
        named = persist(spark, _labelled(members, labels).join(linked, "first", "left")
                        .select("first", "bucket", "label", F.coalesce("count", F.lit(0)).alias("degree")),
                        "labelled-buckets")
        hubs = (named.groupBy("bucket")
                .agg(F.max_by(F.struct(F.col("first").alias("hub"), F.col("label").alias("hub_label")),
                              F.struct("degree", "first")).alias("h"),
                     F.min("label").alias("low"), F.max("label").alias("high"))
                .where("low < high"))
        near = _pairs(named.join(hubs.select("bucket", "h.*"), "bucket").where("label <> hub_label"))
        fresh = persist(spark, near.join(tried, ["a", "b"], "left_anti"), "candidate-pairs")
        found = persist(spark, verified_pairs(fresh, docs, threshold), "links")
        linking = found.count()
        if linking:
            tried = tried.unionByName(fresh)
            links = links.unionByName(found)
            labels = component_labels(links)
        if 10 * linking <= fresh.count():
            break
    found = persist(spark, remaining_links(_labelled(members, labels), docs, threshold), "links")
    if not found.isEmpty():
        labels = component_labels(links.unionByName(found))
    classes = firsts.join(labels.withColumnRenamed("node", "first"), "first", "left").select(
        "copy", F.coalesce("label", "first").alias("class_id"))
    return signed.select("doc_id", "copy").join(classes, "copy").select("doc_id", "class_id")


def common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many hashes each array of ``left`` has in common with each of ``right``; none repeats in an array."""
    flat = [np.concatenate(side) for side in (left, right)]
    shared = np.intersect1d(*flat)
    cells = []
    for side, hashes in zip((left, right), flat):
        row = np.repeat(np.arange(len(side)), [len(x) for x in side])
        column = np.searchsorted(shared, hashes)
        known = np.flatnonzero(column < len(shared))
        known = known[shared[column[known]] == hashes[known]]
        known = known[np.argsort(column[known], kind="stable")]
        cells.append((row[known], column[known]))
    common = np.zeros((len(left), len(right)))
    for start in range(0, len(shared), COLUMNS):
        width, tables = min(COLUMNS, len(shared) - start), []
        for (row, column), count in zip(cells, common.shape):
            a, b = np.searchsorted(column, (start, start + width))
            tables.append(np.zeros((count, width), np.float32))
            tables[-1][row[a:b], column[a:b] - start] = 1
        common += tables[0] @ tables[1].T
    return common


def first_shingles(hashes: np.ndarray, seen: np.ndarray, threshold: float) -> np.ndarray:
    """So many of a text's rarest shingles that every similar text has one of them among its own.

    Two sets whose similarity is the threshold ``t`` share at least ``t * n`` of the ``n`` members of
    either, so the first ``n - t * n`` and one more of each, in any fixed order, have one in common.
    """
    kept = len(hashes) - int(np.ceil(threshold * len(hashes) - 1e-9)) + 1
    common = seen[(hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
    return hashes[np.lexsort((hashes, common))[:kept]]


def possible_partners(texts: DataFrame, threshold: float) -> DataFrame:
    """``first`` of the ``texts`` (first, label, hashes) that can be similar to one of another label.

    Only texts that share one of their rarest shingles can be.  Texts that have nothing but common
    passages with each other drop out here, without being compared.  Shingles are counted by the first
    bits of their hashes: a rare one that looks common costs time, never a link.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for hashes in batch.column(0):
                places = np.frombuffer(hashes.as_buffer(), np.uint64) >> np.uint64(64 - COUNTER_BITS)
                total += np.bincount(places.astype(np.int64), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["place", "n"])

    seen = np.zeros(1 << COUNTER_BITS, np.int64)
    for row in (texts.select("hashes").mapInArrow(count, "place bigint, n bigint")
                .groupBy("place").agg(F.sum("n").alias("n")).collect()):  # one row per counter at most
        seen[row.place] = row.n

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rare = [first_shingles(np.frombuffer(x.as_buffer(), np.uint64), seen, threshold).view(np.int64)
                    for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(rare, pa.list_(pa.int64()))],
                                             names=["first", "label", "rare"])

    kind = texts.schema["first"].dataType.simpleString()
    rare = persist(texts.sparkSession, texts.select("first", "label", "hashes").mapInArrow(
        choose, f"first {kind}, label {kind}, rare array<bigint>"), "rare-shingles")
    rare = rare.select("first", "label", F.explode("rare").alias("shingle"))
    shared = (rare.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high"))
              .where("low < high"))
    return rare.join(shared, "shingle", "left_semi").select("first").distinct()


def crowded_buckets(named: DataFrame, over: int) -> DataFrame:
    """Buckets of several classes and over so many texts, with the number of parts that each is dealt into.

    ``mains`` parts hold the bucket's largest class ``main``, and ``others`` parts the rest; a bucket
    that fits into one part has no ``main``.
    """
    rank = F.struct("n", "label")
    sizes = named.groupBy("bucket", "label").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    totals = sizes.groupBy("bucket").agg(
        F.count("*").alias("classes"), F.sum("n").alias("n"), F.sum("size").alias("size"),
        F.max_by("label", rank).alias("main"), F.max("n").alias("main_n"),
        F.max_by("size", rank).alias("main_size")).where(f"classes > 1 AND n > {over}")

    def parts(n: Column, size: Column) -> Column:
        return F.ceil(F.greatest(n / PART_TEXTS, size / PART_SHINGLES))

    one = parts(F.col("n"), F.col("size")) == 1
    return persist(named.sparkSession, totals.select(
        "bucket", F.when(~one, F.col("main")).alias("main"),
        F.when(one, 1).otherwise(parts(F.col("n") - F.col("main_n"), F.col("size") - F.col("main_size")))
        .alias("others"),
        F.when(one, 0).otherwise(parts(F.col("main_n"), F.col("main_size"))).alias("mains")), "crowded-buckets")


def remaining_links(named: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of classes with similar texts, from all pairs of texts that share a bucket.

    ``named`` has ``first``, its ``size`` and ``label``, and ``bucket``.  Buckets of up to
    three texts are left out, as comparing them with two hubs covers all pairs.  A large
    bucket first loses the texts that can have no partner (see :func:`possible_partners`).
    What stays is dealt into parts of bounded size, and each pair of parts is one group of
    work; only parts of the bucket's largest class are not compared with each other.
    """
    spark = docs.sparkSession
    named = persist(spark, named, "labelled-buckets")
    crowded = crowded_buckets(named, over=3)
    ids = persist(spark, named.join(broadcast_if_small(crowded), "bucket", "left_semi")
                  .select(F.col("first").alias("doc_id")).distinct(), "candidate-ids")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every occurrence of a shingle gets its own hash, so that common counts are common hashes."""
        for batch in batches:
            hashes = []
            for text in batch.column(1):
                items, counts = shingles(text.as_py())
                before = np.repeat(np.cumsum(counts) - counts, counts)
                again = (np.arange(len(before)) - before).astype(np.uint64)
                hashes.append((np.repeat(items, counts) + again * _STEP).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(hashes, pa.binary())],
                                             names=["first", "hashes"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    bags = persist(spark, docs.select("doc_id", "text").join(broadcast_if_small(ids), "doc_id").mapInArrow(
        number, f"first {kind}, hashes binary"), "shingle-bags")

    large, other = (crowded.where(f"others + mains {size} 1").select("bucket") for size in (">", "="))
    if not large.isEmpty():
        inside = named.join(broadcast_if_small(large), "bucket")
        partners = persist(spark, possible_partners(
            inside.select("first", "label").distinct().join(bags, "first"), threshold), "possible-partners")
        named = persist(spark, named.join(broadcast_if_small(other), "bucket", "left_semi").unionByName(
            inside.join(broadcast_if_small(partners), "first", "left_semi")), "labelled-buckets")
        crowded = crowded_buckets(named, over=1)

    place = F.xxhash64("first", "bucket")
    rows = (named.join(broadcast_if_small(crowded), "bucket")
            .withColumn("part", F.when(F.col("label") == F.col("main"), F.col("others") + F.pmod(place, "mains"))
                        .otherwise(F.pmod(place, "others")))
            .withColumn("with", F.explode(F.sequence(F.lit(0).cast("bigint"), F.when(
                F.col("part") < F.col("others"), F.col("others") + F.col("mains")).otherwise(F.col("others")) - 1)))
            .select("first", "label", "bucket", "part", F.least("part", "with").alias("low"),
                    F.greatest("part", "with").alias("high")))
    rows = persist(spark, rows, "bucket-parts")

    def compare(group: pa.Table) -> pa.Table:
        labels = group["label"].combine_chunks()
        codes = labels.dictionary_encode().indices.to_numpy()
        part = group["part"].to_numpy()
        left, right = (np.flatnonzero(part == group[side][0].as_py()) for side in ("low", "high"))
        pairs = np.zeros((0, 2), np.int64)
        if len(left) and len(right) and codes.any():
            hashes = [np.frombuffer(x.as_buffer(), np.uint64) for x in group["hashes"]]
            count = np.array([len(x) for x in hashes])
            common = common_counts([hashes[i] for i in left], [hashes[i] for i in right])
            either = count[left][:, None] + count[right] - common
            alike = (common / np.maximum(either, 1) >= threshold) & (codes[left][:, None] != codes[right])
            i, j = np.nonzero(alike)
            _, firsts = np.unique(codes, return_index=True)
            pairs = firsts[np.unique(np.sort(np.stack((codes[left[i]], codes[right[j]]), 1), 1), axis=0)]
        return pa.table({"a": labels.take(pa.array(pairs[:, 0])), "b": labels.take(pa.array(pairs[:, 1]))})

    return (rows.join(bags, "first").groupBy("bucket", "low", "high")
            .applyInArrow(compare, f"a {kind}, b {kind}").distinct())


def _labelled(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """``rows`` with the class of each ``first``; an unlinked text is its own class."""
    return (rows.join(labels.withColumnRenamed("node", "first"), "first", "left")
            .withColumn("label", F.coalesce("label", "first")))


def _pairs(rows: DataFrame) -> DataFrame:
    """Distinct pairs a < b of the columns ``first`` and ``hub``."""
    return (rows.where("first <> hub")
            .select(F.least("first", "hub").alias("a"), F.greatest("first", "hub").alias("b")).distinct())


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with the class of near copies that they belong to."""
    return near_duplicate_classes(read_table(spark, sf_dir, "documents"))
