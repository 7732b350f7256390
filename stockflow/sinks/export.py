"""Export of the panel: Parquet partitioned by year and one workbook per year.

Workbooks are written by executors, one task per (year, part), where a part
holds at most one worksheet of rows (1,048,576 rows including the header).
The rows are written once, as sorted Parquet; a row's place in its year comes
from its place in its file, so no year is gathered into one task to be numbered.
Spark makes the text of every row; a workbook's task only puts rows together.  Each task writes its own file through Arrow's
filesystem layer, so the folder may be local or on shared storage.
"""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from collections.abc import Iterable
from xml.sax.saxutils import escape

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from stockflow.functions.dates import report_file_name
from stockflow.storage import persist

# Rows of one worksheet, header included.
SHEET_ROWS = 1_048_576


def row_xml(frame: DataFrame, columns: list[str]) -> Column:
    """One row of a worksheet: numbers as they are, anything else as text, nothing for NULL."""
    cells = []
    for name in columns:
        value = F.col(name).cast("string")
        if not isinstance(frame.schema[name].dataType, NumericType):
            for sign, reference in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
                value = F.replace(value, F.lit(sign), F.lit(reference))
            cell = F.concat(F.lit('<c t="inlineStr"><is><t>'), value, F.lit("</t></is></c>"))
        else:
            cell = F.concat(F.lit("<c><v>"), value, F.lit("</v></c>"))
        cells.append(F.coalesce(cell, F.lit("<c/>")))
    return F.concat(F.lit("<row>"), *cells, F.lit("</row>"))


_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    '</Types>')
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
    'relationships/officeDocument" Target="xl/workbook.xml"/></Relationships>')
_WORKBOOK = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
    '<sheets><sheet name="panel" sheetId="1" r:id="rId1"/></sheets></workbook>')
_WORKBOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
    'relationships/worksheet" Target="worksheets/sheet1.xml"/></Relationships>')


def workbook_bytes(columns: list[str], rows: Iterable[str]) -> bytes:
    """A one-sheet XLSX workbook: a row of column names, then ``rows`` from :func:`row_xml`."""
    head = "".join(f'<c t="inlineStr"><is><t>{escape(c)}</t></is></c>' for c in columns)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as z:
        z.writestr("[Content_Types].xml", _CONTENT_TYPES)
        z.writestr("_rels/.rels", _ROOT_RELS)
        z.writestr("xl/workbook.xml", _WORKBOOK)
        z.writestr("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS)
        z.writestr("xl/worksheets/sheet1.xml", "".join([
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
            f"<sheetData><row>{head}</row>", *rows, "</sheetData></worksheet>"]))
    return buf.getvalue()


def read_workbook(data: bytes) -> pd.DataFrame:
    """Read back a workbook written by :func:`workbook_bytes` (numbers as int)."""
    import xml.etree.ElementTree as ET

    ns = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        root = ET.fromstring(z.read("xl/worksheets/sheet1.xml"))
    table = []
    for row in root.iter(f"{{{ns['m']}}}row"):
        vals = []
        for c in row:
            v = c.find("m:v", ns)
            t = c.find("m:is/m:t", ns)
            vals.append(t.text if t is not None else (int(v.text) if v is not None else None))
        table.append(vals)
    return pd.DataFrame(table[1:], columns=table[0])


def _write_bytes(path: str, data: bytes) -> None:
    from pyarrow import fs as pafs

    filesystem, inner = pafs.FileSystem.from_uri(path if "://" in path else f"file://{path}")
    parent = inner.rsplit("/", 1)[0]
    filesystem.create_dir(parent, recursive=True)
    with filesystem.open_output_stream(inner) as out:
        out.write(data)


def write_sorted(panel: DataFrame, path: str, order: list[Column]) -> None:
    """The panel as Parquet by year; a month's rows lie in one file, in ``order``.

    A month has at most one row per cell, so no task gets more than the cells there are.
    """
    (panel.repartition("year", "month").sortWithinPartitions("year", "month", *order)
     .write.partitionBy("year").parquet(path))


def numbered_rows(spark: SparkSession, path: str, schema: str, per_part: int) -> DataFrame:
    """Rows written by :func:`write_sorted`, with their place in the year ``_ord`` and its ``_rows``.

    A row's place in its file is known to the reader.  With the number of rows of each month,
    that gives its place in the year, so the rows are neither sorted nor written again.
    """
    rows = spark.read.schema(schema).parquet(path).withColumn("_index", F.col("_metadata.row_index"))
    year = Window.partitionBy("_year")
    months = (rows.groupBy(F.col("year").alias("_year"), F.col("month").alias("_month"))
              .agg(F.count("*").alias("_n"), F.min("_index").alias("_first"))
              .withColumn("_rows", F.sum("_n").over(year))
              .withColumn("_before", F.sum("_n").over(year.orderBy(F.asc_nulls_last("_month"))) - F.col("_n")))
    months = F.broadcast(months)  # one row per month
    at = F.col("_before") + F.col("_index") - F.col("_first")
    return (rows.join(months, F.col("year").eqNullSafe(F.col("_year")) & F.col("month").eqNullSafe(F.col("_month")))
            .withColumn("_ord", at).withColumn("_part", F.floor(at / per_part).cast("int")))


def export_workbooks(spark: SparkSession, path: str, schema: str, out_dir: str, first_year: int, as_of: dt.date,
                     columns: list[str], sheet_rows: int = SHEET_ROWS) -> DataFrame:
    """Write one workbook per year (split beyond one sheet) of the sorted rows in ``path``.

    Returns ``year, part, path, rows`` per written file.
    """
    per_file = sheet_rows - 1
    out_dir = out_dir.rstrip("/")

    def write(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_ord")
        year = pdf["year"].iloc[0]
        part = int(pdf["_part"].iloc[0])
        year_txt = "null" if pd.isna(year) else str(int(year))
        split = pdf["_rows"].iloc[0] > per_file
        name = report_file_name(first_year, as_of, year_txt,
                                ext=f"part{part:03d}.xlsx" if split else "xlsx")
        target = f"{out_dir}/year={year_txt}/{name}"
        _write_bytes(target, workbook_bytes(columns, pdf["_xml"]))
        return pd.DataFrame({"year": [None if pd.isna(year) else int(year)], "part": [part],
                             "path": [target], "rows": [len(pdf)]})

    rows = numbered_rows(spark, path, schema, per_file)
    rows = rows.select("year", "_ord", "_part", "_rows", row_xml(rows, columns).alias("_xml"))
    return rows.groupBy("year", "_part").applyInPandas(write, "year int, part int, path string, rows bigint")


def export_panel(spark: SparkSession, panel: DataFrame, out_dir: str, first_year: int,
                 as_of: dt.date, columns: list[str], order: list[Column]) -> DataFrame:
    """Parquet by year under ``<out>/parquet`` and workbooks under ``<out>/xlsx``.

    The rows are computed and written once; the workbooks are made from the written rows, in
    the order of year, month and ``order``.  Returns one row per year: ``year, rows, files``.
    """
    kept = panel.where(F.col("year").isNull() | (F.col("year") >= first_year)).select(*columns)
    write_sorted(kept, f"{out_dir}/parquet", order)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    files = export_workbooks(spark, f"{out_dir}/parquet", schema, f"{out_dir}/xlsx", first_year, as_of, columns)
    files = persist(spark, files, "export_files")
    return files.groupBy("year").agg(F.sum("rows").cast("bigint").alias("rows"),
                                     F.count(F.lit(1)).cast("int").alias("files"))
