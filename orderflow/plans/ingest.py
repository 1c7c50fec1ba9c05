"""Jobs over raw landed extract lines: parsing, validation, the fact from text, upserts."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.columns import nullif_empty, split_fields, strip_quotes
from orderflow.plans.fact import build_order_fact
from orderflow.schemas import EXTRACT_TABLES, INPUT_COLUMNS
from orderflow.session import work_path
from orderflow.sinks.latest import latest_per_key, merge_latest_into, read_latest
from orderflow.sources.lines import (
    extract_name, mark_headers, parse_lines, parse_quoted, read_landed_files, with_fields,
)
from orderflow.sources.tables import Tables

VERSION = ["landed_at", "file_name", "line_no"]


def parse_extract_lines(spark: SparkSession, source) -> DataFrame:
    """Plain-dialect parse of every landed line: header dropped, quotes deleted, split on commas."""
    return parse_lines(Tables.of(spark, source).extract_lines)


PARSE_EXTRACT_LINES_SQL = """
WITH h AS (SELECT file_name, min(line_no) AS hn FROM extract_lines GROUP BY 1),
d AS (SELECT l.* FROM extract_lines l JOIN h ON l.file_name = h.file_name
      WHERE l.line_no <> h.hn AND l.line <> '')
SELECT line_id, file_name, regexp_extract(file_name, '([^/]*)_[^_/]*$', 1) AS extract, line_no,
       CAST(len(string_split(replace(replace(line, '"', ''), '''', ''), ',')) AS INTEGER) AS n_fields,
       string_split(replace(replace(line, '"', ''), '''', ''), ',') AS fields
FROM d
"""


def parse_extracts_quoted(spark: SparkSession, source) -> DataFrame:
    """Quote-aware parse: records may span lines and quoted commas stay in their value."""
    return parse_quoted(Tables.of(spark, source).extract_lines)


# --- the order fact from raw lines ------------------------------------------------

# Fields each extract's kept lines must have (the highest position the fact reads).
_REQUIRED_WIDTH = {"order_items": 7, "shop_sellers": 4, "shop_products": 2,
                   "shop_customers": 5}
_DECIMAL_FIELDS = {"order_items": ["price", "freight_value"], "order_payments": ["payment_value"]}
_INTEGER_FIELDS = {"order_payments": ["payment_sequential", "payment_installments"]}


def _strict(value: Column, kind: str) -> Column:
    return value.try_cast(kind)


def typed_extract(marked: DataFrame, table: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed input table from parsed landed lines (``extract``, ``is_data``, ``fields``).

    ``keep`` names further columns of the parsed lines to carry along.

    An unparsable number fails the job. The check sits on the key column, which every later step reads,
    so column pruning cannot drop it; it restates which lines are kept, so the
    optimizer may evaluate it before or after the filters with the same result.
    """
    extract = {v: k for k, v in EXTRACT_TABLES.items()}[table]
    cols = INPUT_COLUMNS[table]
    kept = (F.col("extract") == extract) & F.col("is_data")
    rows = marked.where(kept)
    picked = [nullif_empty(F.get(F.col("fields"), i)).alias(c) for i, c in enumerate(cols)]
    rows = rows.select(*picked, "n_fields", *{"file_name": 1, "line_no": 1, "is_data": 1, "extract": 1, **dict.fromkeys(keep)})
    if table == "order_reviews":
        rows = rows.where((F.col("n_fields") >= 3) & (F.length("order_id") == 32))
    bad = F.lit(False)
    typed = {}
    for c in _DECIMAL_FIELDS.get(table, []):
        typed[c] = _strict(F.col(c), "decimal(18,2)")
        bad = bad | (F.col(c).isNotNull() & typed[c].isNull())
    for c in _INTEGER_FIELDS.get(table, []):
        typed[c] = _strict(F.col(c), "bigint")
        bad = bad | (F.col(c).isNotNull() & typed[c].isNull())
    key = cols[0] if table != "order_reviews" else "order_id"
    checked_key = F.when(kept & bad, F.raise_error(F.concat(
        F.lit(f"bad {extract} line: "), F.col("file_name"), F.lit(":"),
        F.col("line_no").cast("string")))).otherwise(F.col(key))
    return rows.select(*[checked_key.alias(c) if c == key else typed.get(c, F.col(c)).alias(c)
                         for c in cols], *keep)


def checked_lines(parsed: DataFrame, *keep: str) -> DataFrame:
    """Parsed lines in which a kept line that lacks a used field fails the job.

    Write them with all columns before they are joined: a filter that Spark derives from a
    join could otherwise drop the line first.
    """
    width = F.create_map(*[F.lit(x) for extract, table in EXTRACT_TABLES.items() if table in _REQUIRED_WIDTH
                           for x in (extract, _REQUIRED_WIDTH[table])])
    short = F.col("is_data") & (F.col("n_fields") < F.coalesce(F.try_element_at(width, F.col("extract")), F.lit(0)))
    checked = F.when(short, F.raise_error(F.concat(
        F.lit("missing fields in "), F.col("file_name"), F.lit(":"), F.col("line_no").cast("string")))
    ).otherwise(F.col("fields"))
    return parsed.select("extract", "file_name", "line_no", "is_data", checked.alias("fields"), "n_fields", *keep)


def _stage(parsed: DataFrame, path: str) -> DataFrame:
    """Store parsed lines partitioned by extract, so that each typed input reads its own part."""
    rows = checked_lines(parsed)
    rows.write.mode("errorifexists").partitionBy("extract").parquet(path)
    return parsed.sparkSession.read.schema(rows.schema).parquet(path)


def stage_marked_lines(lines: DataFrame, path: str) -> DataFrame:
    """Parse every landed line once and store it partitioned by extract."""
    return _stage(with_fields(mark_headers(lines)).withColumn(
        "is_data", ~F.col("is_header") & (F.col("line") != "")), path)


def stage_quoted_records(lines: DataFrame, path: str) -> DataFrame:
    """Quote-aware records of every landed file, stored partitioned by extract."""
    return _stage(parse_quoted(lines).withColumn("is_data", F.lit(True)), path)


def tables_from_lines(spark: SparkSession, lines: DataFrame,
                      staging_path: str | None = None, dialect: str = "plain") -> Tables:
    """The seven typed inputs built from landed extract lines (parsed once, staged).

    ``dialect="plain"`` cuts every line at every comma after deleting quotes;
    ``dialect="quoted"`` reads standard CSV records, so quoted commas and line
    breaks stay inside their value.
    """
    path = staging_path or work_path(spark, "parsed_lines")
    if dialect == "quoted":
        marked = stage_quoted_records(lines, path)
    elif dialect == "plain":
        marked = stage_marked_lines(lines, path)
    else:
        raise ValueError(f"unknown dialect {dialect!r}")
    return Tables(spark, frames={t: typed_extract(marked, t) for t in EXTRACT_TABLES.values()})


def order_fact_from_lines(spark: SparkSession, source,
                          partition_date: "str | dt.date | None" = None,
                          staging_path: str | None = None, dialect: str = "plain") -> DataFrame:
    """The order fact built from the seven landed extracts' raw CSV lines."""
    lines = Tables.of(spark, source).extract_lines
    return build_order_fact(tables_from_lines(spark, lines, staging_path, dialect),
                            partition_date)


def tables_from_files(spark: SparkSession, paths: dict[str, str]) -> Tables:
    """The seven typed inputs from CSV files of any name, one path (file or folder) per table.

    The first line of each file is its header. A path without any data line is an error.
    """
    extracts = {table: extract for extract, table in EXTRACT_TABLES.items()}
    if set(paths) != set(extracts):
        raise ValueError(f"give one path for each of {', '.join(sorted(extracts))}")
    parts = []
    for table, path in paths.items():
        lines = read_landed_files(spark, path).where((F.col("line_no") > 1) & (F.col("line") != ""))
        if lines.isEmpty():
            raise ValueError(f"no data lines in {path}")
        parts.append(lines.select(
            F.lit(extracts[table]).alias("extract"), "file_name", "line_no", F.lit(True).alias("is_data"),
            split_fields(strip_quotes("line")).alias("fields")).withColumn("n_fields", F.size("fields")))
    staged = _stage(reduce(DataFrame.unionByName, parts), work_path(spark, "parsed_files"))
    return Tables(spark, frames={table: typed_extract(staged, table) for table in paths})


# --- validation -----------------------------------------------------------------

def validate_extract_lines(lines: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Per file: header, blank, data and malformed line counts.

    A data line is malformed when its field count differs from its header's.
    With ``quarantine_path`` the malformed lines are written there (file_name,
    line_no, line) before the summary is returned.
    """
    marked = with_fields(mark_headers(lines))
    header = marked.groupBy("file_name").agg(
        F.max_by("n_fields", F.col("is_header").cast("int")).alias("header_fields"))
    classified = marked.join(header, "file_name").withColumn(
        "kind", F.when(F.col("is_header"), "header").when(F.col("line") == "", "blank")
        .when(F.col("n_fields") != F.col("header_fields"), "bad").otherwise("good"))
    if quarantine_path:
        (classified.where(F.col("kind") == "bad").select("file_name", "line_no", "line")
         .write.mode("errorifexists").parquet(quarantine_path))
    return classified.groupBy("file_name").agg(
        F.any_value("extract").alias("extract"),
        F.max("landed_at").cast("timestamp").alias("landed_at"),
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(F.col("kind") == "blank").alias("blank_lines"),
        F.count_if(F.col("kind").isin("bad", "good")).alias("data_lines"),
        F.max("header_fields").cast("int").alias("header_fields"),
        F.count_if(F.col("kind") == "bad").alias("bad_lines"))


def extract_line_validation(spark: SparkSession, source,
                            quarantine_path: str | None = None) -> DataFrame:
    """Check landed files and quarantine lines whose field count differs from the header."""
    path = quarantine_path or work_path(spark, "quarantine")
    return validate_extract_lines(Tables.of(spark, source).extract_lines, path)


EXTRACT_LINE_VALIDATION_SQL = """
WITH h AS (SELECT file_name, min(line_no) AS hn FROM extract_lines GROUP BY 1),
p AS (SELECT l.*, l.line_no = h.hn AS is_header,
             len(string_split(replace(replace(line, '"', ''), '''', ''), ',')) AS nf
      FROM extract_lines l JOIN h ON l.file_name = h.file_name),
hf AS (SELECT file_name, nf AS header_fields FROM p WHERE is_header)
SELECT p.file_name, regexp_extract(p.file_name, '([^/]*)_[^_/]*$', 1) AS extract,
       max(landed_at) AS landed_at, count(*) AS total_lines,
       count(*) FILTER (WHERE NOT is_header AND line = '') AS blank_lines,
       count(*) FILTER (WHERE NOT is_header AND line <> '') AS data_lines,
       CAST(max(hf.header_fields) AS INTEGER) AS header_fields,
       count(*) FILTER (WHERE NOT is_header AND line <> '' AND nf <> hf.header_fields) AS bad_lines
FROM p JOIN hf ON p.file_name = hf.file_name GROUP BY p.file_name
"""


# --- current-state upserts -------------------------------------------------------

ORDER_VERSION_COLUMNS = INPUT_COLUMNS["shop_orders"] + ["landed_at", "file_name"]
SELLER_DIMENSION_COLUMNS = INPUT_COLUMNS["shop_sellers"] + ["landed_at"]


def landed_versions(lines: DataFrame, extract: str, columns: list[str]) -> DataFrame:
    """Parsed rows of one extract with their landing version columns."""
    rows = parse_lines(lines.where(extract_name("file_name") == extract), keep=("landed_at",))
    return rows.select(*[F.expr(f"nullif(get(fields, {i}), '')").alias(c)
                         for i, c in enumerate(columns)], "landed_at", "file_name", "line_no")


def merge_landed(spark: SparkSession, lines: DataFrame, extract: str, columns: list[str],
                 table_path: str, output_columns: list[str]) -> DataFrame:
    """Merge an extract's landed batches into a current table, one landing day at a time.

    The list of landing days is the only thing brought to the driver. Each
    day's lines are selected with a range on ``landed_at``, which the Parquet
    scan can use to skip row groups; a file's lines share one landing time, so
    every file is parsed whole.
    """
    days = [r[0] for r in lines.select(F.to_date("landed_at").alias("d")).distinct()
            .orderBy("d").collect()]
    for day in days:
        start = F.lit(str(day)).cast("timestamp")
        day_lines = lines.where((F.col("landed_at") >= start)
                                & (F.col("landed_at") < start + F.expr("INTERVAL 1 DAY")))
        batch = landed_versions(day_lines, extract, columns).where(F.col(columns[0]).isNotNull())
        merge_latest_into(spark, batch, table_path, columns[0], VERSION)
    if not days:
        current = latest_per_key(
            landed_versions(lines, extract, columns).where(F.col(columns[0]).isNotNull()),
            columns[0], VERSION)
    else:
        current = read_latest(spark, table_path)
    # Landing times are kept as read while ordering versions; the output gives
    # them as session-zone timestamps.
    return current.withColumn("landed_at", F.col("landed_at").cast("timestamp")).select(
        *output_columns)


def order_updates_merge(spark: SparkSession, source, table_path: str | None = None) -> DataFrame:
    """Current orders table: each order id keeps its latest landed version, whole row."""
    lines = Tables.of(spark, source).extract_lines
    path = table_path or work_path(spark, "current_orders")
    return merge_landed(spark, lines, "orders_extract", INPUT_COLUMNS["shop_orders"], path,
                        ORDER_VERSION_COLUMNS)


def seller_dimension_upsert(spark: SparkSession, source,
                            table_path: str | None = None) -> DataFrame:
    """Current seller dimension; the latest landed row per seller id wins."""
    lines = Tables.of(spark, source).extract_lines
    path = table_path or work_path(spark, "seller_dimension")
    return merge_landed(spark, lines, "sellers_extract", INPUT_COLUMNS["shop_sellers"], path,
                        SELLER_DIMENSION_COLUMNS)


def _latest_sql(extract: str, columns: list[str], out: list[str]) -> str:
    picks = ", ".join(f"nullif(fields[{i + 1}], '') AS {c}" for i, c in enumerate(columns))
    return f"""
WITH p AS ({PARSE_EXTRACT_LINES_SQL}),
v AS (SELECT {picks}, l.landed_at, p.file_name, p.line_no
      FROM p JOIN extract_lines l ON p.line_id = l.line_id WHERE p.extract = '{extract}'),
r AS (SELECT *, row_number() OVER (PARTITION BY {columns[0]}
                                   ORDER BY landed_at DESC, file_name DESC, line_no DESC) AS rn
      FROM v WHERE {columns[0]} IS NOT NULL)
SELECT {', '.join(out)} FROM r WHERE rn = 1
"""


ORDER_UPDATES_MERGE_SQL = _latest_sql("orders_extract", INPUT_COLUMNS["shop_orders"],
                                      ORDER_VERSION_COLUMNS)
SELLER_DIMENSION_UPSERT_SQL = _latest_sql("sellers_extract", INPUT_COLUMNS["shop_sellers"],
                                          SELLER_DIMENSION_COLUMNS)


def _typed_sql(extract: str, table: str) -> str:
    casts = {c: "DECIMAL(18,2)" for c in _DECIMAL_FIELDS.get(table, [])}
    casts.update({c: "BIGINT" for c in _INTEGER_FIELDS.get(table, [])})
    picks = ", ".join(
        f"CAST(nullif(fields[{i + 1}], '') AS {casts[c]}) AS {c}" if c in casts
        else f"nullif(fields[{i + 1}], '') AS {c}"
        for i, c in enumerate(INPUT_COLUMNS[table]))
    where = f"extract = '{extract}'"
    if table == "order_reviews":
        where += " AND n_fields >= 3 AND length(nullif(fields[2], '')) = 32"
    return f"{table} AS (SELECT {picks} FROM parsed WHERE {where})"


def _order_fact_from_lines_sql() -> str:
    from orderflow.plans.fact import ORDER_FACT_SQL
    ctes = ",\n".join(_typed_sql(e, t) for e, t in EXTRACT_TABLES.items())
    return f"WITH parsed AS ({PARSE_EXTRACT_LINES_SQL}),\n{ctes}\n{ORDER_FACT_SQL}"


ORDER_FACT_FROM_LINES_SQL = _order_fact_from_lines_sql()


def order_fact_quoted(spark: SparkSession, source, partition_date=None) -> DataFrame:
    """The order fact from landed lines read as standard CSV (quoted dialect)."""
    return order_fact_from_lines(spark, source, partition_date, dialect="quoted")
