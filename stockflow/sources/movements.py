"""Typed movement lines of the used landings.

Every job that counts or sums movement lines starts here: the raw lines are
restricted to the used landings and the file-month window (both pushed
before any shuffle), typed with the rules of :mod:`stockflow.functions`, and
lines delivered twice for one landing and line number are counted once.

At scale the only shuffle deals the lines by ``(landing_id, line_no)``, which
spreads evenly whatever the skew of files or municipalities; callers
filter (for example by state) before it through ``where``.  The number of parts follows
the size of the table, so a part fits in the memory of a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.codes import code_int, label_movement, parse_wage, period_code
from stockflow.sources.landings import used_landings
from stockflow.storage import plan_bytes, small_side

#: Bytes of movement files whose lines one task compares.
PART_BYTES = 4 << 20

# Typed columns of a movement line, from the raw (ASCII) field names.
TYPED = {
    "period": lambda: period_code("competenciamov"),
    "state": lambda: code_int("uf"),
    "municipality": lambda: code_int("municipio"),
    "education": lambda: code_int("graudeinstrucao"),
    "race": lambda: code_int("racacor"),
    "sex": lambda: code_int("sexo"),
    "net": lambda: code_int("saldomovimentacao"),
    "wage": lambda: parse_wage("valorsalariofixo"),
}

# Raw fields kept as trimmed text.
TRIMMED = {
    "section_raw": "secao",
    "occupation_raw": "cbo2002ocupacao",
    "age_raw": "idade",
    "movement_type": "tipomovimentacao",
    "intermittent_raw": "indtrabintermitente",
    "size_raw": "tamestabjan",
    "wage_raw": "valorsalariofixo",
    "hours_raw": "horascontratuais",
}


def type_lines(raw: DataFrame) -> DataFrame:
    """Add the typed and trimmed columns to raw movement lines."""
    cols = [F.col(c) for c in ("landing_id", "source_file", "line_no", "feed", "file_month")]
    cols += [fn().alias(name) for name, fn in TYPED.items()]
    cols += [F.trim(F.col(src)).alias(name) for name, src in TRIMMED.items()]
    typed = raw.select(*cols)
    return typed.withColumn("movement", label_movement("net"))


def deal_lines(lines: DataFrame, by: list[str], table_bytes: int | None) -> DataFrame:
    """``lines`` hashed on ``by`` before anything is compared, in more parts for a larger table."""
    if table_bytes is None:
        return lines.repartition(*by)
    least = lines.sparkSession.sparkContext.defaultParallelism
    return lines.repartition(max(least, -(-table_bytes // PART_BYTES)), *by)


def typed_lines(movements: DataFrame, landed_files: DataFrame, first_month: int | None,
                last_month: int | None, where: Column | None = None,
                dedupe: bool = True, columns: list[str] | None = None,
                used: DataFrame | None = None, deal_by: list[str] | None = None,
                few: bool = False) -> DataFrame:
    """Typed lines of used landings in the file-month window, each line once.

    ``used`` names other landings (``landing_id``) to read than those in use now.

    ``where`` is a predicate over typed columns applied before the
    de-duplication (copies are equal in every field, so this is safe).
    Without a window (``first_month`` None) all file months are read.

    With ``columns``, only ``landing_id``, ``line_no`` and those columns are
    kept and repeated lines are removed with a ``distinct`` over them: since
    repeated ``(landing_id, line_no)`` lines are copies, this equals keeping
    one line per pair, and it plans as a hash aggregate.

    Copies meet in one task.  ``deal_by`` names the columns that decide which (default
    ``landing_id`` and ``line_no``), so that a later grouping by them needs no other shuffle.
    Pass ``few`` if little of the table is read; then the session chooses the number of tasks.
    """
    if used is None:
        used = used_landings(landed_files, first_month, last_month)
    used = small_side(used.select("landing_id").distinct())
    raw = movements
    if first_month is not None:
        raw = raw.where(F.col("file_month").between(first_month, last_month))
    raw = raw.join(used, "landing_id", "left_semi")
    lines = type_lines(raw)
    if where is not None:
        lines = lines.where(where)
    if dedupe:
        deal_by, size = deal_by or ["landing_id", "line_no"], None if few else plan_bytes(movements)
    if columns is not None:
        keep = ["landing_id", "line_no", *[c for c in columns if c not in ("landing_id", "line_no")]]
        if not dedupe:
            return lines.select(*keep)
        # The label follows from the net, so it need not travel.
        narrow = [c for c in keep if c != "movement" or "net" not in keep]
        lines = deal_lines(lines.select(*narrow), deal_by, size).distinct()
        return lines.withColumn("movement", label_movement("net")).select(*keep) if narrow != keep else lines
    if dedupe:
        lines = deal_lines(lines, deal_by, size).dropDuplicates(["landing_id", "line_no"])
    return lines
