"""The same job link in two yearly censuses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.operators.linkage import matched_pairs

#: What stays the same for most jobs from one year to the next.
STEADY = {"municipality": "id_municipio", "occupation": "cbo_2002", "education": "grau_instrucao_apos_2005",
          "race": "raca_cor", "hours": "quantidade_horas_contratadas", "sex": "sexo", "activity": "cnae_2_subclasse",
          "contract": "tipo_vinculo"}
#: Tenure and age tell jobs apart best; the rest of a pass keeps the number of pairs low.
PASSES = [["tenure", "age", "sex", "activity"], ["tenure", "age", "municipality", "occupation"],
          ["age", "sex", "activity", "municipality", "occupation", "hours"]]


def _shown(links: DataFrame, years: int) -> DataFrame:
    """A census as it would look ``years`` later, with its ``id``."""
    return links.select("id", *[F.trim(F.col(c).cast("string")).alias(name) for name, c in STEADY.items()],
                        F.round(F.col("tempo_emprego") + 12 * years, 1).alias("tenure"),
                        (F.col("idade") + years).alias("age"), F.col("valor_remuneracao_media").alias("pay"))


def match_links(earlier: DataFrame, later: DataFrame, years: int = 1) -> DataFrame:
    """Pairs of the same job in two censuses ``years`` apart.

    Both are rows of ``job_links`` with a unique ``id``.  Returns ``a`` and ``b`` (ids), each at
    most once, and ``chance``, how likely the pair is one job.  Nulls say nothing for or against.
    """
    change = F.abs(F.log(F.greatest("other_pay", F.lit(1.0)) / F.greatest("pay", F.lit(1.0))))
    agreements = {name: F.col(name) == F.col(f"other_{name}") for name in (*STEADY, "tenure")}
    return matched_pairs(_shown(earlier, years), _shown(later, 0), PASSES, agreements | {"pay": change < 0.15},
                         F.coalesce(-change, F.lit(-1.0)))
