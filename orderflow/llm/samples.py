"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column | str, folds: int) -> Column:
    """Remainder of the CRC-32 of an id written as text; a null id counts as an empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int,
                    size: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``size`` labelled documents outside one fold.

    The sample is drawn by hash, half of it from each label value as far as there are rows.
    Only ids and labels are sorted for it; texts of the chosen rows alone are then read.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(
        F.col("label").isin(0, 1) & (fold("doc_id", folds) != held_out)).dropDuplicates(["doc_id"])
    order = F.xxhash64("doc_id")
    chosen = known.where("label = 0").orderBy(order).limit(size // 2).unionByName(
        known.where("label = 1").orderBy(order).limit(size // 2))
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(chosen), "doc_id")
