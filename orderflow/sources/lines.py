"""Raw lines of landed CSV extract files.

Each landed file arrives as rows (line_id, file_name, line_no, line, landed_at).
Two dialects turn them into fields:

* plain (the default): drop each file's header and
  empty lines, delete every double quote and apostrophe, cut at every comma.
  Every line is parsed on its own, so the work splits across tasks freely.
* quoted (opt-in): standard CSV, where a quoted field may hold commas and line
  breaks; a record may span several physical lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.functions.columns import nullif_empty, split_fields, strip_quotes
from orderflow.operators.ranking import prefix_max_within_groups, prefix_sum_within_groups

PARSED_COLUMNS = ["line_id", "file_name", "extract", "line_no", "n_fields", "fields"]
LINE_COLUMNS = ["line_id", "file_name", "line_no", "line", "landed_at"]


def read_landed_files(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Landed CSV files as lines: (line_id, file_name, line_no, line, landed_at).

    Files are read as text and split across tasks by byte ranges; folders
    below ``path`` are searched recursively. ``landed_at`` is the file's
    modification time; ``file_name`` is the path after ``root`` when given.
    """
    raw = spark.read.option("recursiveFileLookup", "true").text(path).select(
        "value", F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("_mtime"))
    return number_lines(raw, root)


def number_lines(raw: DataFrame, root: str | None = None) -> DataFrame:
    """Number text lines within their files.

    ``raw`` holds ``value`` and the file path, block start and modification
    time of each line, straight from a file scan. A line's number is its
    position in the block the reader gave it, plus the lines of the file's
    earlier blocks (a small table: one row per block), so large files never
    pass through one task. A scan of unchanged files yields the same splits in
    the same order every time, so the two uses of the scan (block sizes and
    the lines themselves) and any task retry agree on every number.
    """
    raw = raw.select(F.col("value").alias("line"), "_path", "_block",
                     F.col("_mtime").alias("landed_at"),
                     F.monotonically_increasing_id().alias("_mid"))
    blocks = raw.groupBy("_path", "_block").agg(F.min("_mid").alias("_first"),
                                                F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = raw.join(blocks, ["_path", "_block"]).withColumn(
        "line_no", F.col("_mid") - F.col("_first") + F.col("_before") + 1)
    name = F.col("_path")
    if root:
        prefix = root.rstrip("/") + "/"
        name = F.regexp_replace(name, "^(file:)?" + _regex_escape(prefix.removeprefix("file:")), "")
    return numbered.select(F.xxhash64("_path", "line_no").alias("line_id"),
                           name.alias("file_name"), "line_no", "line", "landed_at")


def _regex_escape(text: str) -> str:
    return "".join("\\" + ch if ch in ".^$*+?{}[]\\|()" else ch for ch in text)


def extract_name(file_name: "str | Column") -> Column:
    """The part of a file path after the last slash and before the last underscore."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_extract(c, r"([^/]*)_[^_/]*$", 1)


def header_line_numbers(lines: DataFrame) -> DataFrame:
    """Per file, the line number of its header (the smallest line number).

    A grouped min is combined on the map side, so a very large file costs one
    partial value per task, not a window over the whole file.
    """
    return lines.groupBy("file_name").agg(F.min("line_no").alias("_header_no"))


def with_fields(lines: DataFrame) -> DataFrame:
    """Add ``extract``, ``fields`` and ``n_fields`` to every line (header included)."""
    fields = split_fields(strip_quotes(F.col("line")))
    return (lines.withColumn("extract", extract_name("file_name"))
            .withColumn("fields", fields)
            .withColumn("n_fields", F.size("fields").cast("int")))


def mark_headers(lines: DataFrame) -> DataFrame:
    """Add a boolean ``is_header`` column."""
    headers = header_line_numbers(lines)
    return lines.join(headers, "file_name").withColumn(
        "is_header", F.col("line_no") == F.col("_header_no")).drop("_header_no")


def parse_lines(lines: DataFrame, header_no: int | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Plain-dialect parse: one row per data line, header and empty lines dropped.

    A file's header is its line with the smallest number. Give ``header_no`` where
    ``lines`` may hold only a part of a file. ``keep`` names further columns of
    ``lines`` to carry along.
    """
    if header_no is None:
        data = mark_headers(lines).where(~F.col("is_header"))
    else:
        data = lines.where(F.col("line_no") != header_no)
    return with_fields(data.where(F.col("line") != "")).select(*PARSED_COLUMNS, *keep)


def field(i: int) -> Column:
    """Field i (0-based) of ``fields`` with empty text as NULL; NULL when absent."""
    return nullif_empty(F.get(F.col("fields"), i))


def extract_rows(parsed: DataFrame, extract: str, columns: list[str]) -> DataFrame:
    """Rows of one extract with fields taken by position into ``columns``.

    Extra trailing fields are ignored; missing ones are NULL.
    """
    rows = parsed.where(F.col("extract") == extract)
    return rows.select(*[field(i).alias(c) for i, c in enumerate(columns)],
                       "n_fields", "line_id", "file_name", "line_no")


# Standard CSV field after its comma: a quoted run (doubled quotes inside) with what follows its
# closing quote, or an unquoted run, in which quotes are plain characters.
# Possessive quantifiers keep the matcher from recursing over long values.
_QUOTED, _UNQUOTED = r'"(?:[^"]++|"")*+"[^,]*+', r'(?!")[^,]*+'
_WHOLE_FIELDS = f"^(?:,(?:{_QUOTED}|{_UNQUOTED}))*+"
_CSV_FIELD = f',({_QUOTED}|{_UNQUOTED}|"(?s:.*+))'  # the last: a quote that the file never closes


def _ends_inside(opening: str) -> Column:
    """Whether a quoted field is open after a line that ``opening`` stands before."""
    text = F.concat(F.lit(opening), F.coalesce("line", F.lit("")))
    return F.regexp_replace(text, _WHOLE_FIELDS, "") != ""


def record_starts(lines: DataFrame) -> DataFrame:
    """``file_name``, ``line_no``, ``line`` and ``starts``: 1 where no quoted field is open before the line.

    A line either keeps the state before it, turns it round, or sets it whatever it was.
    So the state before a line is what the last setting line left, turned round once for
    each turning line since then.
    """
    after_outside, after_inside = _ends_inside(","), _ends_inside(',"')
    base = lines.select("file_name", "line_no", "line", (after_outside & ~after_inside).cast("long").alias("_turns"),
                        F.when(after_outside == after_inside, after_inside.cast("long")).alias("_sets"))
    turned = prefix_sum_within_groups(base, ["file_name"], ["line_no"], "_turns", "_turned")
    # The turns up to the setting line are taken out again by adding them to its state.
    last = turned.withColumn("_set", F.col("line_no") * 2 + (F.col("_sets") + F.col("_turned")) % 2)
    state = prefix_max_within_groups(last, ["file_name"], ["line_no"], "_set", "_last_set")
    return state.select("file_name", "line_no", "line",
                        (1 - (F.col("_last_set") + F.col("_turned")) % 2).alias("starts"))


def parse_quoted(lines: DataFrame) -> DataFrame:
    """Quote-aware parse of landed files, one row per CSV record.

    A quote opens a field only at its start; elsewhere in a plain field it is a character
    like others. The state before each line and the running number of record starts are
    worked out piecewise over range partitions, so a very large file is split across
    tasks; only the few lines of one record are joined back together.
    """
    numbered = prefix_sum_within_groups(record_starts(lines), ["file_name"], ["line_no"], "starts", "_record",
                                        inclusive=True)
    headers = header_line_numbers(lines)
    records = (numbered.groupBy("file_name", "_record").agg(
        F.min("line_no").alias("line_no"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))),
                                 lambda s: s["line"]), "\n").alias("text"))
        .join(headers, "file_name")
        .where((F.col("line_no") != F.col("_header_no")) & (F.col("text") != "")))
    fields = F.transform(F.regexp_extract_all(F.concat(F.lit(","), "text"), F.lit(_CSV_FIELD), 1),
                         lambda x: F.translate(x, "\"'", ""))
    return records.select(
        "file_name", extract_name("file_name").alias("extract"), "line_no",
        F.size(fields).cast("int").alias("n_fields"), fields.alias("fields"))
