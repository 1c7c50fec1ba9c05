"""Prepare a corpus of documents for training: filter, deduplicate, decontaminate and mix.

Each stage takes the session, the documents that the stage before it kept, and the
folder with the other tables. It is written as Parquet before the next one starts, so
that a lost executor costs a part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.llm.decontamination import drop_leaking_documents
from orderflow.llm.line_templates import drop_shared_lines
from orderflow.llm.quality_classifier import keep_good_documents
from orderflow.llm.shingle_join import drop_near_duplicates
from orderflow.llm.source_mixing import mixed_corpus
from orderflow.llm.texts import read_table, save

STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaking_documents),
    ("source mixing", mixed_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the mixed corpus."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
