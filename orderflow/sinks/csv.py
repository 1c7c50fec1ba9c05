"""CSV staging files of the fact: header-led, comma-joined, never quoted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.columns import double_text, format_csv_line
from orderflow.schemas import FACT_FIELDS

FACT_HEADER = ",".join(name for name, _, _ in FACT_FIELDS)


def fact_as_text(df: DataFrame) -> DataFrame:
    """One ``line`` per fact row: values as text in fact order, NULL as empty."""
    texts = []
    for name, kind, _ in FACT_FIELDS:
        c = F.col(name)
        texts.append(double_text(c) if kind == "double" else c.cast("string"))
    return df.select(format_csv_line(texts).alias("line"))


def write_csv(df: DataFrame, path: str) -> None:
    """Write fact rows as text files that each start with the fact header line.

    The single text column is named after the header, so Spark's CSV writer
    puts that header at the top of every file. The writer's separator is a
    control character that never occurs in the text, and quoting and trimming
    are off, so each line is written exactly as built. ``path`` must not exist
    yet; nothing already there is replaced.
    """
    lines = fact_as_text(df).withColumnRenamed("line", FACT_HEADER)
    (lines.write.mode("errorifexists")
     .option("header", True).option("sep", "\u0001").option("quote", "")
     .option("quoteAll", False).option("escapeQuotes", False)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("emptyValue", "").option("nullValue", "")
     .csv(path))
