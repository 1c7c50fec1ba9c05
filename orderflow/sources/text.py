"""Header-led text files: line scans and the strict typed load of fact CSV files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.columns import nullif_empty
from orderflow.schemas import FACT_FIELDS
from orderflow.sources.lines import read_landed_files


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Physical lines of every text file under ``path``, each file's first line skipped.

    The first line counts as the header whatever it holds; blank lines are kept.
    """
    return read_landed_files(spark, path).where(F.col("line_no") > 1).select("line")


_PATTERNS = {
    "date": r"^\d{4}-\d{2}-\d{2}$",
    "bigint": r"^[+-]?\d{1,19}$",
    "double": r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$",
}


def _typed_field(text: Column, kind: str) -> tuple[Column, Column]:
    """(typed value, is-valid flag) for one field; empty text is NULL and valid."""
    v = nullif_empty(text)
    if kind == "string":
        return v, F.lit(True)
    if kind == "date":
        typed = F.try_to_date(v, "yyyy-MM-dd")
    else:
        typed = v.try_cast(kind)
    ok = v.isNull() | (v.rlike(_PATTERNS[kind]) & typed.isNotNull())
    return typed, ok


def parse_fact_lines(lines: DataFrame) -> DataFrame:
    """Typed fact columns plus ``_valid`` for every line (25 fields, all parsable)."""
    parts = F.split(F.col("line"), ",", -1)
    typed, oks = [], [F.size(parts) == len(FACT_FIELDS)]
    for i, (name, kind, _) in enumerate(FACT_FIELDS):
        value, ok = _typed_field(F.get(parts, i), kind)
        typed.append(value.alias(name))
        oks.append(ok)
    return lines.select(*typed, reduce(lambda a, b: a & b, oks).alias("_valid"))


def load_csv_strict(spark: SparkSession, path: str) -> DataFrame:
    """Load fact CSV files into typed rows, failing on any malformed line.

    Validation is one eager pass over every line and every field, so the load
    fails even when a caller later reads only some columns or a few rows; the
    typed rows are then read lazily.
    """
    parsed = parse_fact_lines(scan_lines(spark, path))
    bad = parsed.agg(F.count_if(~F.col("_valid")).alias("bad")).first()["bad"]
    if bad:
        raise ValueError(f"{bad} malformed line(s) in {path}; nothing loaded")
    return parsed.drop("_valid")
