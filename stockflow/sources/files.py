"""Monthly file manifests, parallel fetch, and header-aware delimited scans.

- :func:`manifest` lists one row per month with the feed's file address.
- :func:`fetch_files` copies every address to shared storage from the
  executors (one task per group of addresses), writing each file under a
  temporary name and renaming it on success, so a retried task never
  leaves a partial file; it returns the size or the error of each file.
- :func:`scan_delimited` reads ``;``-separated UTF-8 text files whose
  headers differ in column order (or lack columns) and binds every field by
  its header name, in a single distributed job: each line is split and
  zipped with its file's header, so no file's order can swap columns.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.dates import feed_url, month_series
from stockflow.sources.text_files import split_fields
from stockflow.storage import small_side

FETCH_SCHEMA = "url string, path string, size_bytes bigint, error string"


def manifest(spark: SparkSession, feed: str, start: str, end: str, base_uri: str) -> DataFrame:
    """One row per month from ``start`` to ``end`` (``yyyy-MM``, both included).

    Columns: date, year, month, month2 (two digits), url.  An unknown feed
    gives no rows; reversed bounds raise an error when evaluated.
    """
    months = spark.range(1).select(F.explode(month_series(start, end)).alias("date"))
    months = months.select("date", F.year("date").alias("year"), F.month("date").alias("month"),
                           F.format_string("%02d", F.month("date")).alias("month2"))
    with_url = months.withColumn("url", feed_url(F.lit(feed), F.col("year"), F.col("month2"),
                                                 base_uri))
    return with_url.where(F.col("url").isNotNull())


def _fetch_batches(dest_dir: str, timeout: float):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import urllib.request

        from pyarrow import fs as pafs

        dest_fs, dest_root = pafs.FileSystem.from_uri(
            dest_dir if "://" in dest_dir else f"file://{os.path.abspath(dest_dir)}")
        for pdf in batches:
            out = []
            for url, name in zip(pdf["url"], pdf["name"]):
                target = f"{dest_root.rstrip('/')}/{name}"
                partial = f"{target}.part-{uuid.uuid4().hex[:8]}"
                try:
                    dest_fs.create_dir(target.rsplit("/", 1)[0], recursive=True)
                    size = 0
                    with urllib.request.urlopen(url, timeout=timeout) as src, \
                            dest_fs.open_output_stream(partial) as dst:
                        while True:
                            chunk = src.read(1 << 20)
                            if not chunk:
                                break
                            dst.write(chunk)
                            size += len(chunk)
                    dest_fs.move(partial, target)
                    out.append((url, target, size, None))
                except Exception as exc:  # one file's failure must not stop the others
                    try:
                        dest_fs.delete_file(partial)
                    except Exception:
                        pass
                    out.append((url, None, None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["url", "path", "size_bytes", "error"])
    return fetch


def fetch_files(urls: DataFrame, dest_dir: str, partitions: int | None = None,
                timeout: float = 600.0) -> DataFrame:
    """Copy each ``url`` (with a relative target ``name``) to ``dest_dir``.

    Without a ``name`` column the last path segment of the URL is used.
    Returns url, path, size_bytes and error per address.
    """
    if "name" not in urls.columns:
        urls = urls.withColumn("name", F.element_at(F.split("url", "/"), -1))
    spark = urls.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (urls.select("url", "name").repartition(n, "url")
            .mapInPandas(_fetch_batches(dest_dir, timeout), FETCH_SCHEMA))


def scan_delimited(spark: SparkSession, root: str, headers: DataFrame,
                   columns: list[str] | None = None) -> DataFrame:
    """Lines of the text files under ``root``, bound by header name.

    ``headers`` has ``source_file`` (the path relative to ``root``) and
    ``header`` (the file's header line).  Each data line is split, quoted
    fields whole, and paired with its file's header names; the header line
    itself is dropped.  Returns ``source_file`` plus one string column per name in
    ``columns`` (default: every name seen in a header), NULL where a file
    lacks that column.  Empty fields are NULL.
    """
    base = root.rstrip("/")
    plain = re.sub(r"^\w+:(//[^/]*)?(?=/)", "", base)
    text = (spark.read.option("recursiveFileLookup", "true").option("encoding", "UTF-8")
            .text(base).select(F.col("value").alias("line"),
                               F.col("_metadata.file_path").alias("_path")))
    # The file path relative to the root is the file's source name.
    decoded = F.url_decode(F.replace("_path", F.lit("+"), F.lit("%2B")))
    text = text.withColumn("source_file", F.regexp_extract(decoded, re.escape(plain) + "/(.*)$", 1))
    # One row per file: broadcast while the file count is within bound.
    if columns is None:
        names = headers.select(F.explode(F.split("header", ";")).alias("n")).distinct()
        columns = [r["n"] for r in names.collect()]

    def place(name: str) -> Column:
        """Where a header has a name; -1 if it is not there once."""
        names = F.split("header", ";")
        once = F.size(F.filter(names, lambda n: n == name)) == 1
        return F.when(once, F.array_position(names, F.lit(name)).cast("int") - 1).otherwise(-1)

    places = F.array(*map(place, columns)).alias("_places")
    hdr = small_side(headers.select("source_file", "header", places))
    rows = text.join(hdr, "source_file").where("line <> header")
    rows = rows.select("source_file", "_places", split_fields(F.col("line")).alias("_f"))
    # A place of -1 or past the end of a short line gives NULL.
    return rows.select("source_file", *(F.nullif(F.get("_f", F.get("_places", F.lit(i))), F.lit("")).alias(name)
                                        for i, name in enumerate(columns)))
