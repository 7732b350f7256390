"""Code tables: the census code dictionary and the activity directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.codes import repair_text

# Census columns whose codes the panel labels.
DICTIONARY_COLUMNS = ["sexo", "raca_cor", "grau_instrucao_apos_2005"]


def dictionary_codes(code_dictionary: DataFrame) -> DataFrame:
    """Dictionary rows of the sex, race and education census columns.

    The match is exact (case matters); repeated rows stay repeated.
    """
    return code_dictionary.where(F.col("nome_coluna").isin(*DICTIONARY_COLUMNS)).select(
        "id_tabela", "nome_coluna", "chave", "cobertura_temporal", "valor")


def activity_sections_clean(activity_sections: DataFrame) -> DataFrame:
    """Distinct (section, description) pairs, then the ``Água`` repair.

    The repair runs after the distinct, so two pairs that differ only in the
    broken spelling both remain.
    """
    return (activity_sections.select("secao", "descricao_secao").distinct()
            .select("secao", repair_text("descricao_secao").alias("descricao_secao")))
