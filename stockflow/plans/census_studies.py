"""How long jobs last and why pay differs, from the yearly census of job links."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.storage import read_table, small_side

MEASURES = ["education", "age", "age_squared", "tenure", "hours"]

TENURE_SURVIVAL_SQL = """
WITH sections AS (SELECT subclasse, min(secao) AS section FROM activity_sections GROUP BY subclasse),
seen AS (
  SELECT section, floor(tempo_emprego)::BIGINT + 1 AS last, mes_desligamento BETWEEN 1 AND 12 IS TRUE AS ends,
         CASE WHEN mes_desligamento BETWEEN 1 AND 12 THEN mes_desligamento ELSE 12 END AS months
  FROM job_links LEFT JOIN sections ON subclasse = cnae_2_subclasse
  WHERE isfinite(tempo_emprego) AND tempo_emprego >= 0),
at_risk AS (
  SELECT section, unnest(range(greatest(1, last - months + 1), last + 1)) AS month, last, ends FROM seen),
counts AS (
  SELECT section, month, count(*) AS at_risk, count(*) FILTER (ends AND month = last) AS ended
  FROM at_risk GROUP BY section, month)
SELECT section, month, at_risk, ended,
       product(1 - ended / at_risk) OVER (PARTITION BY section ORDER BY month) AS survival
FROM counts
"""


def _finite(column: str) -> Column:
    value = F.col(column)
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf"))


def section_of_subclass(sections: DataFrame) -> DataFrame:
    """One section per activity subclass, the first by letter if there are several."""
    return sections.groupBy(F.col("subclasse").alias("cnae_2_subclasse")).agg(F.min("secao").alias("section"))


def survival_table(spells: DataFrame, group: str) -> DataFrame:
    """Product-limit estimate of how long spells last.

    ``spells`` has the group, ``first`` and ``last`` (the months of the spell in which it was
    seen) and ``ended`` (whether it ended in its last month, or went on unseen).  Equal spells
    are counted first, so what is spread over months no longer grows with the rows.
    """
    spread = (spells.groupBy(group, "first", "last", "ended").agg(F.count("*").alias("n"))
              .select(group, "last", "ended", "n", F.explode(F.sequence("first", "last")).alias("month")))
    risks = spread.groupBy(group, "month").agg(
        F.sum("n").alias("at_risk"),
        F.coalesce(F.sum(F.when(F.col("ended") & (F.col("month") == F.col("last")), F.col("n"))), F.lit(0))
        .alias("ended"))
    order = Window.partitionBy(group).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return risks.select(group, "month", "at_risk", "ended",
                        F.product(1 - F.col("ended") / F.col("at_risk")).over(order).alias("survival"))


def job_tenure_survival(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of jobs that outlast each month, per industry section.

    A census row shows a job during the months of one year; jobs that had not ended by
    December count as at risk up to then.
    """
    links = read_table(spark, sf_dir, "job_links").where(_finite("tempo_emprego") & (F.col("tempo_emprego") >= 0))
    ended = F.coalesce(F.col("mes_desligamento").between(1, 12), F.lit(False))
    last = F.floor("tempo_emprego").cast("bigint") + 1
    months = F.when(ended, F.col("mes_desligamento")).otherwise(12)
    sections = small_side(section_of_subclass(read_table(spark, sf_dir, "activity_sections")))
    spells = links.join(sections, "cnae_2_subclasse", "left").select(
        "section", F.greatest(F.lit(1).cast("bigint"), last - months + 1).alias("first"), last.alias("last"),
        ended.alias("ended"))
    return survival_table(spells, "section")


def _explained(rows: pd.Series, measures: int) -> float | None:
    """What the men's coefficients make of the difference in means; None if they are not unique."""
    spread = np.zeros((measures + 1, measures + 1))
    for i, j in combinations_with_replacement(range(measures + 1), 2):
        spread[i, j] = spread[j, i] = rows[f"c{i}{j}"]
    size = np.sqrt(np.diag(spread))
    if not (size[:measures] > 0).all():
        return None
    scaled = spread[:measures, :measures] / np.outer(size[:measures], size[:measures])
    if np.linalg.eigvalsh(scaled)[0] < 1e-11:  # one measure follows from the others
        return None
    slopes = np.linalg.solve(scaled, spread[:measures, measures] / size[:measures]) / size[:measures]
    return float(slopes @ [rows[f"m{i}"] - rows[f"w{i}"] for i in range(measures)])


def gap_decomposition(people: DataFrame, groups: list[str], measures: list[str], value: str = "pay",
                      man: str = "man", min_men: int = 30) -> DataFrame:
    """Split the men's lead in ``value`` into what ``measures`` explain and the rest.

    Least squares needs only the means and covariances of each group's men.  Spark merges
    these from all tasks, so a group of any size is one small row when its equations are solved.
    """
    columns = [*measures, value]
    men, women = F.col(man), ~F.col(man)
    sums = [F.count(F.when(men, 1)).alias("men"), F.count(F.when(women, 1)).alias("women")]
    for i, c in enumerate(columns):
        sums += [F.avg(F.when(men, F.col(c))).alias(f"m{i}"), F.avg(F.when(women, F.col(c))).alias(f"w{i}")]
    sums += [F.covar_pop(F.when(men, F.col(columns[i])), F.when(men, F.col(columns[j]))).alias(f"c{i}{j}")
             for i, j in combinations_with_replacement(range(len(columns)), 2)]
    last = len(measures)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            enough = (batch["men"] >= min_men) & (batch["women"] > 0)
            explained = [_explained(row, last) if ok else None for ok, (_, row) in zip(enough, batch[numbers].iterrows())]
            yield batch[["key", "men", "women", "gap"]].assign(explained=pd.Series(explained, batch.index, dtype=float))

    # The groups travel as one value, so that their types and nulls stay as they are.
    table = people.groupBy(*groups).agg(*sums).withColumn("gap", F.col(f"m{last}") - F.col(f"w{last}"))
    numbers = [c for c in table.columns if c[1:].isdigit()]
    solved = table.withColumn("key", F.to_json(F.struct(*groups))).mapInPandas(
        solve, "key string, men bigint, women bigint, gap double, explained double")
    kinds = ", ".join(f"`{g}` {people.schema[g].dataType.simpleString()}" for g in groups)
    explained = F.when(~F.isnan("explained"), F.col("explained"))
    return solved.select(F.from_json("key", kinds).alias("g"), "men", "women",
                         F.when(~F.isnan("gap"), F.col("gap")).alias("gap"), explained.alias("explained")).select(
        *[F.col(f"g.{g}").alias(g) for g in groups], "men", "women", "gap", "explained",
        (F.col("gap") - F.col("explained")).alias("unexplained"))


def wage_gap_decomposition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The pay gap between men and women per census year and state, explained and unexplained."""
    education = F.col("grau_instrucao_apos_2005")
    links = read_table(spark, sf_dir, "job_links").where(
        (F.col("vinculo_ativo_3112") == "1") & F.col("sexo").isin("1", "2")
        & education.isin(*map(str, range(1, 12))) & _finite("valor_remuneracao_media")
        & (F.col("valor_remuneracao_media") > 0) & _finite("tempo_emprego")
        & F.col("idade").isNotNull() & F.col("quantidade_horas_contratadas").isNotNull())
    age = F.col("idade").cast("double")
    people = links.select(
        F.col("ano").cast("int").alias("ano"), "sigla_uf", (F.col("sexo") == "1").alias("man"),
        F.log("valor_remuneracao_media").alias("pay"), education.cast("double").alias("education"), age.alias("age"),
        (age * age).alias("age_squared"), F.col("tempo_emprego").cast("double").alias("tenure"),
        F.col("quantidade_horas_contratadas").cast("double").alias("hours"))
    return gap_decomposition(people, ["ano", "sigla_uf"], MEASURES)
