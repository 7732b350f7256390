"""Bounded samples of labelled documents, for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(labels: DataFrame, label: str, per_class: int,
                    where: Column | None = None) -> DataFrame:
    """At most ``per_class`` ids of each label (0 and 1), chosen by a hash of the id.

    Columns ``doc_id``, ``label`` and ``weight``, the number of labelled ids that a row stands
    for, so that weighted rows keep the mix of labels of the whole table.  Unlabelled rows are
    left out, and a repeated id counts once, with its lowest label.  The size bound makes the
    result safe to broadcast.
    """
    rows = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
    if where is not None:
        rows = rows.where(where)
    rows = rows.groupBy("doc_id").agg(F.min("label").alias("label"))
    weights = rows.groupBy("label").agg(F.greatest(F.count("*") / per_class, F.lit(1.0)).alias("weight"))
    parts = [rows.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id")
             .limit(per_class) for k in (0, 1)]
    return (parts[0].unionByName(parts[1]).join(F.broadcast(weights), "label")
            .select("doc_id", "label", "weight"))
