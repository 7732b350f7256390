"""The yearly census of job links, recoded to the feeds' cell codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.codes import (
    census_education,
    census_municipality,
    census_race,
    census_sex,
)

CELL = ["municipality", "education", "race", "sex"]


def recoded_cells(job_links: DataFrame) -> list:
    return [
        census_municipality("id_municipio").alias("municipality"),
        census_education("grau_instrucao_apos_2005").alias("education"),
        census_race("raca_cor").alias("race"),
        census_sex("sexo").alias("sex"),
    ]


def active_links(job_links: DataFrame, year: int, state: str) -> DataFrame:
    """Links of one census year and state active on 31 December, recoded.

    The three filters are plain comparisons on stored columns, so they reach
    the Parquet scan; only five columns are read.
    """
    kept = job_links.where(
        (F.col("ano") == year) & (F.col("sigla_uf") == state)
        & (F.col("vinculo_ativo_3112") == "1"))
    return kept.select(F.col("ano").cast("int").alias("year"), *recoded_cells(kept))


def census_baseline(job_links: DataFrame, year: int, state: str) -> DataFrame:
    """Opening stock per year and cell: the number of active links.

    NULL codes form their own groups; repeated rows each count.  The count
    is a partial-then-final hash aggregate, so only per-cell counts shuffle.
    """
    return (active_links(job_links, year, state)
            .groupBy("year", *CELL).agg(F.count(F.lit(1)).cast("bigint").alias("stock")))


def census_baseline_by_state(job_links: DataFrame, uf_codes: DataFrame, year: int) -> DataFrame:
    """Baseline of every state of ``uf_codes``, with the numeric ``state``."""
    states = F.broadcast(uf_codes.select(F.col("id_uf").cast("int").alias("state"), "sigla_uf"))
    kept = job_links.where((F.col("ano") == year) & (F.col("vinculo_ativo_3112") == "1"))
    kept = kept.join(states, "sigla_uf")
    return (kept.select("state", F.col("ano").cast("int").alias("year"), *recoded_cells(kept))
            .groupBy("state", "year", *CELL)
            .agg(F.count(F.lit(1)).cast("bigint").alias("stock")))
