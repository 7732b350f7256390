"""Data-quality jobs: landing log checks, line validation, census checks.

Validation writes two tables, the typed valid lines and the rejected lines
(quarantine), under a folder the caller names (by default a fresh folder in
the shared checkpoint location), and returns both read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.params import DEFAULT, Params
from stockflow.sources import landings as L
from stockflow.sources.movements import typed_lines
from stockflow.storage import persist, read_table, small_side, table_version


# ------------------------------------------------------------- landing log

def header_drift_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per landing with a header: missing and extra names, order and required check."""
    lf = read_table(spark, sf_dir, "landed_files").where(F.col("header").isNotNull())
    names = F.split(F.col("header"), ";")
    expected = F.array(*[F.lit(n) for n in L.EXPECTED_HEADER])
    missing = F.filter(expected, lambda n: ~F.array_contains(names, n))
    extra = F.filter(names, lambda n: ~F.array_contains(expected, n))
    present_in_header_order = F.filter(names, lambda n: F.array_contains(expected, n))
    present_in_expected_order = F.filter(expected, lambda n: F.array_contains(names, n))
    required_missing = L.missing_names(F.col("header"))
    return lf.select(
        "landing_id", "source_file",
        F.array_join(missing, ",").alias("missing"),
        F.array_join(extra, ",").alias("extra"),
        (present_in_header_order != present_in_expected_order).alias("reordered"),
        (F.size(required_missing) == 0).alias("required_ok"))


def relanding_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Files landed more than once, with counts and the landing in use."""
    status = L.classify_landings(read_table(spark, sf_dir, "landed_files"))
    return (status.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("landings"),
        F.count("error").cast("bigint").alias("failed"),
        F.max(F.when(F.col("status") == L.USED, F.col("landing_id"))).alias("used_landing_id"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"))
        .where(F.col("landings") >= 2))


def exact_duplicate_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(landing, line) pairs stored more than once, with their number of copies."""
    m = read_table(spark, sf_dir, "movements")
    return (m.groupBy("landing_id", "line_no").agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
            .where(F.col("copies") > 1))


def landing_completeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Declared against found lines for each used landing."""
    lf = read_table(spark, sf_dir, "landed_files")
    used = L.classify_landings(lf).where(F.col("status") == L.USED).select(
        "landing_id", "source_file", F.col("line_count").alias("expected"))
    m = read_table(spark, sf_dir, "movements").join(
        small_side(used.select("landing_id")), "landing_id", "left_semi")
    found = (m.select("landing_id", "line_no").dropDuplicates()
             .groupBy("landing_id").agg(F.count("line_no").alias("found"),
                                        F.max("line_no").alias("max_line")))
    out = used.join(found, "landing_id", "left")
    fnd = F.coalesce(F.col("found"), F.lit(0)).cast("bigint")
    complete = (F.col("expected").isNotNull() & (fnd == F.col("expected"))
                & ((fnd == 0) | (F.col("max_line") == F.col("expected"))))
    return out.select("landing_id", "source_file", F.col("expected").cast("bigint"),
                      fnd.alias("found"), F.col("max_line").cast("bigint"),
                      F.coalesce(complete, F.lit(False)).alias("complete"))


# ---------------------------------------------------------- line validation

VALID_COLUMNS = ["landing_id", "line_no", "feed", "file_month", "period", "state", "municipality",
                 "education", "race", "sex", "net", "wage", "reject_reason"]


def reject_reason() -> Column:
    """First failing check of a typed line, in a fixed order; NULL if valid."""
    return (F.when(F.col("period").isNull(), F.lit("period"))
            .when(F.col("state").isNull(), F.lit("state"))
            .when(F.col("municipality").isNull(), F.lit("municipality"))
            .when(~F.coalesce(F.col("net").isin(1, -1), F.lit(False)), F.lit("net"))
            .when(F.col("wage_raw").isNotNull() & F.col("wage").isNull(), F.lit("wage")))


def validated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every line of the used landings (all months), typed, with ``reject_reason``."""
    ls = typed_lines(read_table(spark, sf_dir, "movements"),
                     read_table(spark, sf_dir, "landed_files"), None, None,
                     columns=["source_file", "feed", "file_month", "period", "state",
                              "municipality", "education", "race", "sex", "net", "wage",
                              "wage_raw"])
    return ls.select("landing_id", "line_no", "source_file", "feed",
                     F.col("file_month").cast("int"), "period", "state", "municipality",
                     "education", "race", "sex", "net", "wage",
                     reject_reason().alias("reject_reason"))


def write_validation(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """All checked lines, written once and read back.

    The folder holds the typed table under ``status=typed`` and the quarantine table under
    ``status=quarantine``.  Without ``out_dir`` it is a work folder that later calls reuse.
    """
    status = F.when(F.col("reject_reason").isNull(), "typed").otherwise("quarantine")
    checked = validated_lines(spark, sf_dir).withColumn("status", status)
    if out_dir:
        checked.write.partitionBy("status").parquet(out_dir)
        return spark.read.parquet(out_dir)
    return persist(spark, checked, "validated_lines", partition_by=["status"],
                   key=table_version(spark, sf_dir, "movements", "landed_files"))


def movement_validation(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid and rejected lines, read back from the two written tables."""
    return write_validation(spark, sf_dir, out_dir).select(*VALID_COLUMNS)


def movement_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rejected lines per file and reason, with the first rejected line number."""
    return (write_validation(spark, sf_dir).where(F.col("status") == "quarantine")
            .groupBy("source_file", "reject_reason")
            .agg(F.count(F.lit(1)).cast("bigint").alias("lines"),
                 F.min("line_no").cast("bigint").alias("first_line")))


# ----------------------------------------------------------------- census

CENSUS_CODES = {
    "education": [str(i) for i in range(1, 12)] + ["-1"],
    "sex": ["1", "2", "-1"],
    "race": ["1", "2", "4", "6", "8", "9", "-1"],
}


def census_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of census rows per year, state and problem (a row may have several)."""
    jl = read_table(spark, sf_dir, "job_links")

    def bad(col: str, allowed: list[str]) -> Column:
        return ~F.coalesce(F.col(col).isin(*allowed), F.lit(False))

    checks = [
        ("active_flag", bad("vinculo_ativo_3112", ["0", "1"])),
        ("municipality", ~F.coalesce(F.col("id_municipio").rlike(r"^[0-9]{7}$"), F.lit(False))),
        ("education", bad("grau_instrucao_apos_2005", CENSUS_CODES["education"])),
        ("sex", bad("sexo", CENSUS_CODES["sex"])),
        ("race", bad("raca_cor", CENSUS_CODES["race"])),
    ]
    problems = F.filter(F.array(*[F.when(c, F.lit(name)) for name, c in checks]),
                        lambda x: x.isNotNull())
    return (jl.select("ano", "sigla_uf", F.explode(problems).alias("problem"))
            .groupBy("ano", "sigla_uf", "problem")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows")))


def census_six_digit(col: str = "id_municipio") -> Column:
    head = F.substring(F.trim(F.col(col)), 1, 6)
    return F.when(head.rlike(r"^[0-9]{6}$"), head.cast("int"))


def census_turnover_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Yearly links, hires, separations and turnover per state and municipality."""
    jl = read_table(spark, sf_dir, "job_links")
    out = jl.groupBy("ano", "sigla_uf", census_six_digit().alias("municipality")).agg(
        F.count(F.lit(1)).cast("bigint").alias("links"),
        F.count(F.when(F.col("mes_admissao").between(1, 12), F.lit(1))).cast("bigint").alias("hires"),
        F.count(F.when(F.col("mes_desligamento").between(1, 12), F.lit(1))).cast("bigint")
        .alias("separations"))
    return out.withColumn("turnover",
                          (F.least("hires", "separations") / F.col("links")).cast("double"))


def census_pay_by_cell(spark: SparkSession, sf_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Mean monthly pay of active links per cell for the baseline year."""
    from stockflow.sources.census import recoded_cells

    jl = read_table(spark, sf_dir, "job_links")
    kept = jl.where((F.col("ano") == params.census_year)
                    & (F.col("sigla_uf") == params.census_state)
                    & (F.col("vinculo_ativo_3112") == "1"))
    return (kept.select(*recoded_cells(kept), "valor_remuneracao_media")
            .groupBy("municipality", "education", "race", "sex")
            .agg(F.count(F.lit(1)).cast("bigint").alias("links"),
                 F.avg("valor_remuneracao_media").cast("double").alias("mean_pay")))


def municipality_code_crosswalk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Census six-digit prefixes against typed feed codes, with row counts per side."""
    from stockflow.functions.codes import code_int

    census = (read_table(spark, sf_dir, "job_links")
              .select(census_six_digit().alias("municipality"))
              .where(F.col("municipality").isNotNull())
              .groupBy("municipality").agg(F.count(F.lit(1)).alias("census_rows")))
    feeds = (read_table(spark, sf_dir, "movements")
             .select(code_int("municipio").alias("municipality"))
             .where(F.col("municipality").isNotNull())
             .groupBy("municipality").agg(F.count(F.lit(1)).alias("feed_lines")))
    out = census.join(feeds, "municipality", "full")
    return out.select(
        "municipality",
        F.col("census_rows").isNotNull().alias("in_census"),
        F.col("feed_lines").isNotNull().alias("in_feeds"),
        F.coalesce("census_rows", F.lit(0)).cast("bigint").alias("census_rows"),
        F.coalesce("feed_lines", F.lit(0)).cast("bigint").alias("feed_lines"))
