"""Bounded samples of labelled documents for the models that are fitted on the driver."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int, label_column: str = "quality",
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(label, text) of at most ``per_class`` documents with label 0 and as many with label 1.

    The choice follows a hash of the id, so it is the same in every run.
    """
    known = labels.where(F.col(id_column).isNotNull()).groupBy(id_column).agg(
        F.max(label_column).cast("int").alias("label"))
    chosen = reduce(DataFrame.unionByName, [
        known.where(F.col("label") == label).orderBy(F.xxhash64(id_column), id_column).limit(per_class)
        for label in (0, 1)])
    return docs.select(id_column, F.col(text_column).cast("string").alias("text")) \
        .join(F.broadcast(chosen), id_column).select("label", "text")
