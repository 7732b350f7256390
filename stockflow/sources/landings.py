"""The landing log: which landed file attempt supplies the lines of a file.

Each row of ``landed_files`` is one attempt to land a movement file.  An
attempt is usable when it did not fail and its header names all columns the
pipeline binds.  Per source file only the latest usable attempt (greatest
``landed_at``, then ``landing_id``) is used; earlier usable ones are
superseded, so a re-landed file replaces its earlier lines instead of adding
to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Header names the pipeline binds, in the publisher's spelling and in the
# order the status reason lists missing ones.
REQUIRED_HEADER = [
    "uf",
    "competênciamov",
    "município",
    "saldomovimentação",
    "graudeinstrução",
    "raçacor",
    "sexo",
    "valorsaláriofixo",
]

# Full header of a current movement file, in the publisher's order.
EXPECTED_HEADER = [
    "competênciamov",
    "uf",
    "município",
    "seção",
    "subclasse",
    "saldomovimentação",
    "cbo2002ocupação",
    "graudeinstrução",
    "idade",
    "horascontratuais",
    "raçacor",
    "sexo",
    "tipomovimentação",
    "indtrabintermitente",
    "tamestabjan",
    "valorsaláriofixo",
]

USED, FAILED, BAD_HEADER, SUPERSEDED = "used", "failed", "bad_header", "superseded"


def header_names(header: Column) -> Column:
    """Header line split on ``;`` (an empty array for a NULL header)."""
    return F.coalesce(F.split(header, ";"), F.array().cast("array<string>"))


def missing_names(header: Column, names: list[str] = REQUIRED_HEADER) -> Column:
    """Names of ``names`` absent from the header, in the order of ``names``."""
    present = header_names(header)
    wanted = F.array(*[F.lit(n) for n in names])
    return F.filter(wanted, lambda n: ~F.array_contains(present, n))


def classify_landings(landed_files: DataFrame) -> DataFrame:
    """Landing log with ``status`` and ``reason`` (no movement scan).

    The window runs over the landing log only, which holds one row per file
    attempt, so its per-file partitions are tiny.
    """
    missing = missing_names(F.col("header"))
    lf = (
        landed_files
        .withColumn("_missing", missing)
        .withColumn("_usable", F.col("error").isNull() & (F.size("_missing") == 0))
    )
    latest_first = Window.partitionBy("source_file").orderBy(
        F.col("_usable").desc(), F.col("landed_at").desc(), F.col("landing_id").desc())
    lf = lf.withColumn("_rank", F.row_number().over(latest_first))
    status = (
        F.when(F.col("error").isNotNull(), F.lit(FAILED))
        .when(~F.col("_usable"), F.lit(BAD_HEADER))
        .when(F.col("_rank") > 1, F.lit(SUPERSEDED))
        .otherwise(F.lit(USED))
    )
    reason = (
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when(~F.col("_usable"), F.array_join("_missing", ","))
    )
    return lf.withColumn("status", status).withColumn("reason", reason).drop(
        "_missing", "_usable", "_rank")


def used_landings(landed_files: DataFrame, first_month: int | None = None,
                  last_month: int | None = None) -> DataFrame:
    """``landing_id`` and ``source_file`` of the landings whose lines are used."""
    lf = landed_files
    if first_month is not None:
        lf = lf.where(F.col("file_month").between(first_month, last_month))
    return (classify_landings(lf.select("landing_id", "source_file", "file_month", "landed_at",
                                        "header", "error"))
            .where(F.col("status") == USED)
            .select("landing_id", "source_file"))


def usable_landings(landed_files: DataFrame) -> DataFrame:
    """The landings that did not fail and whose header has all required names."""
    return landed_files.where(F.col("error").isNull() & (F.size(missing_names(F.col("header"))) == 0))


def landings_in_use(landed_files: DataFrame) -> DataFrame:
    """Each usable landing with the time during which it supplied its file's lines.

    Columns landing_id, source_file, ``used_from`` (its ``landed_at``) and ``used_until``, when
    the next usable landing of the file replaced it (NULL if none did).  A landing replaced at
    the moment it arrived was never in use.
    """
    order = Window.partitionBy("source_file").orderBy("landed_at", "landing_id")
    return usable_landings(landed_files).select(
        "landing_id", "source_file", F.col("landed_at").alias("used_from"),
        F.lead("landed_at").over(order).alias("used_until"))


def landing_line_counts(movements: DataFrame) -> DataFrame:
    """Distinct ``line_no`` per landing; repeated lines of a landing count once."""
    return (movements.select("landing_id", "line_no").dropDuplicates()
            .groupBy("landing_id").agg(F.count("line_no").alias("lines")))


def ingest_status(landed_files: DataFrame, movements: DataFrame) -> DataFrame:
    """One status row per landing attempt, with its distinct line count."""
    counts = landing_line_counts(movements)
    status = classify_landings(landed_files)
    return (
        status.join(counts, "landing_id", "left")
        .select(
            F.col("landing_id").cast("bigint"),
            "source_file",
            "feed",
            F.col("file_month").cast("int"),
            "status",
            "reason",
            F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        )
    )
