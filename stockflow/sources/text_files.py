"""Delivered ``;``-separated text files, read by header name.

``text_files`` holds one row per delivery with the file's whole text.  Lines end at LF or
CRLF; a byte-order mark and empty lines are ignored, and the first line left is the
header.  A quoted field may hold the separator.  A file is readable if its header has
every required name exactly once; the other files are reported and skipped, and a line
with too few or too many fields never stops a file.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.sources.landings import BAD_HEADER, EXPECTED_HEADER, REQUIRED_HEADER, SUPERSEDED, USED

EMPTY = "empty"


def plain_name(name: str) -> str:
    """A header name without accents, as the movements table spells its columns."""
    return unicodedata.normalize("NFD", name).encode("ascii", "ignore").decode()


def split_fields(line: Column) -> Column:
    """The fields of one line; quotes around a field are dropped."""
    found = F.regexp_extract_all(F.concat(F.lit(";"), line),
                                 F.lit(r';(?:"[^"]*(?:"[^;]*|$)|[^;]*)'), F.lit(0))
    fields = F.transform(found, lambda m: F.when(
        m.startswith(';"'), F.regexp_extract(m, ';"([^"]*)', 1)).otherwise(
        F.substring(m, F.lit(2), F.length(m))))
    return F.when(F.contains(line, F.lit('"')), fields).otherwise(F.split(line, ";"))


def _count(names: Column, name: Column) -> Column:
    return F.size(F.filter(names, lambda n: n == name))


def scanned_files(text_files: DataFrame) -> DataFrame:
    """Add ``lines`` (header first), ``names`` and ``missing`` (required names not there once)."""
    content = F.regexp_replace(F.coalesce("content", F.lit("")), "^﻿", "")
    lines = F.filter(F.split(content, r"\r?\n"), lambda x: x != "")
    missing = F.filter(F.array(*map(F.lit, REQUIRED_HEADER)),
                       lambda n: _count(F.col("names"), n) != 1)
    header = F.coalesce(F.get("lines", F.lit(0)), F.lit(""))
    return (text_files.withColumn("lines", lines).drop("content")
            .withColumn("names", split_fields(header)).withColumn("missing", missing))


def movement_lines(text_files: DataFrame) -> DataFrame:
    """One row per data line of every readable file, with the columns of ``movements``.

    A field is NULL if its column is absent, the line too short, or the text empty or NA.
    """
    files = scanned_files(text_files).where(F.size("missing") == 0)
    places = F.array(*[F.when(_count(F.col("names"), F.lit(n)) == 1,
                              F.array_position("names", F.lit(n)).cast("int") - 1).otherwise(-1)
                       for n in EXPECTED_HEADER])
    rows = (files.withColumn("places", places)
            .select("file_id", "path", "feed", "file_month", "places",
                    F.posexplode(F.slice("lines", F.lit(2), F.size("lines"))).alias("at", "line"))
            .withColumn("fields", split_fields(F.col("line"))))
    values = [F.when(F.col("places")[i] >= 0, F.get("fields", F.col("places")[i]))
              for i in range(len(EXPECTED_HEADER))]
    return rows.select(
        F.col("file_id").alias("landing_id"), F.col("path").alias("source_file"),
        (F.col("at") + 1).cast("bigint").alias("line_no"), "feed", "file_month",
        *[F.when(~v.isin("", "NA"), v).alias(plain_name(n)) for n, v in zip(EXPECTED_HEADER, values)])


def scan_report(text_files: DataFrame) -> DataFrame:
    """One status row per delivery with its counts of data lines and malformed lines."""
    files = scanned_files(text_files)
    has_text, readable = F.size("lines") > 0, F.size("missing") == 0
    latest = Window.partitionBy("path").orderBy(F.desc("readable"), F.desc("arrived_at"), F.desc("file_id"))
    width = F.size("names")
    sizes = F.transform(F.slice("lines", F.lit(2), F.greatest(F.size("lines") - 1, F.lit(0))),
                        lambda x: F.size(split_fields(x)))
    counted = files.select(
        "file_id", "path", "feed", "file_month", "arrived_at", has_text.alias("has_text"),
        (has_text & readable).alias("readable"), F.array_join("missing", ",").alias("missing"),
        width.alias("width"), sizes.alias("sizes")).withColumn("place", F.row_number().over(latest))
    status = (F.when(~F.col("has_text"), EMPTY).when(~F.col("readable"), BAD_HEADER)
              .when(F.col("place") > 1, SUPERSEDED).otherwise(USED))

    def lines_where(test) -> Column:
        return F.size(F.filter("sizes", test)).cast("bigint")

    return counted.select(
        "file_id", "path", "feed", F.col("file_month").cast("int").alias("file_month"),
        status.alias("status"), F.when(status == BAD_HEADER, F.col("missing")).alias("reason"),
        F.size("sizes").cast("bigint").alias("lines"),
        lines_where(lambda n: n < F.col("width")).alias("short_lines"),
        lines_where(lambda n: n > F.col("width")).alias("long_lines"))


def landing_log(text_files: DataFrame) -> DataFrame:
    """The deliveries as rows of ``landed_files``; names that occur twice are left out of the header."""
    files = scanned_files(text_files)
    once = F.filter("names", lambda n: _count(F.col("names"), n) == 1)
    return files.select(
        F.col("file_id").alias("landing_id"), F.col("path").alias("source_file"), "feed", "file_month",
        F.col("arrived_at").alias("landed_at"),
        F.greatest(F.size("lines") - 1, F.lit(0)).cast("bigint").alias("line_count"),
        F.array_join(once, ";").alias("header"),
        F.when(F.size("lines") == 0, "no text").alias("error"))
