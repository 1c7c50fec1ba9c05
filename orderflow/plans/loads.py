"""The daily load: build the fact, validate it, and write it to a partitioned table.

Also the CSV staging round trip: export the fact as header-led text files and
load such files back strictly.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators.quality import enforce_required
from orderflow.plans.fact import build_order_fact
from orderflow.plans.ingest import tables_from_files
from orderflow.schemas import REQUIRED_FACT_COLUMNS
from orderflow.session import work_path
from orderflow.sinks.csv import write_csv
from orderflow.sinks.tables import append_table, overwrite_partition, read_fact_table
from orderflow.sources.tables import Tables
from orderflow.sources.text import load_csv_strict, scan_lines


def _resolve_date(spark: SparkSession, partition_date) -> dt.date:
    if partition_date is None:
        return spark.range(1).select(F.current_date()).first()[0]
    if isinstance(partition_date, dt.date):
        return partition_date
    return dt.date.fromisoformat(str(partition_date))


def _new_table(spark: SparkSession, prefix: str) -> tuple[str, str]:
    return f"{prefix}_{uuid.uuid4().hex[:12]}", work_path(spark, prefix)


def checked_batch(spark: SparkSession, source, partition_date) -> DataFrame:
    """The fact batch for a date, with every required column guarded against NULL."""
    fact = build_order_fact(Tables.of(spark, source), partition_date)
    return enforce_required(fact, REQUIRED_FACT_COLUMNS)


def load_order_fact(spark: SparkSession, source, partition_date=None,
                    table_name: str | None = None, location: str | None = None) -> DataFrame:
    """Append the validated fact batch to partition ``partition_date`` of a table.

    The build, the required-value checks and the append are one write job: a
    NULL in a required column fails a task, the job commits nothing, and the
    table stays exactly as it was (a table the run would have created is not
    created). Returns the rows of that partition after the run.
    """
    day = _resolve_date(spark, partition_date)
    if table_name is None:
        table_name, location = _new_table(spark, "order_fact")
    append_table(checked_batch(spark, source, day), table_name, location)
    return read_fact_table(spark, table_name).where(F.col("partition_date") == F.lit(day))


def reload_fact_partition(spark: SparkSession, source, partition_dates=None,
                          table_name: str | None = None,
                          location: str | None = None) -> DataFrame:
    """Rerun-safe load: each date's batch replaces that date's partition wholly.

    Dates are loaded in the given order (default: today). Other partitions are
    untouched, a failed check leaves the table as it was, and a rerun after an
    interrupted run leaves exactly one copy. Returns all rows of the table.
    """
    if table_name is None:
        table_name, location = _new_table(spark, "order_fact")
    for d in partition_dates or [None]:
        day = _resolve_date(spark, d)
        overwrite_partition(checked_batch(spark, source, day), table_name, day, location)
    return read_fact_table(spark, table_name)


def reload_rerun_check(spark: SparkSession, source) -> DataFrame:
    """Reload 2022-01-02, 2022-01-03 and 2022-01-02 again into a new table.

    The result must hold each date's batch exactly once: a self-check that
    reruns converge.
    """
    return reload_fact_partition(spark, source, ["2022-01-02", "2022-01-03", "2022-01-02"])


def export_fact_csv(spark: SparkSession, source, path: str | None = None,
                    partition_date=None) -> DataFrame:
    """Stage the fact as header-led, unquoted CSV files; return the data lines read back."""
    out = path or work_path(spark, "fact_csv")
    write_csv(build_order_fact(Tables.of(spark, source), partition_date), out)
    return scan_lines(spark, out)


def load_fact_csv_strict(spark: SparkSession, source, csv_path: str | None = None,
                         partition_date=None) -> DataFrame:
    """Strictly load fact CSV files into typed rows; any malformed line fails the load.

    Without ``csv_path`` the fact of ``source`` is first staged as CSV, as the
    daily load does before loading it.
    """
    if csv_path is None:
        csv_path = work_path(spark, "fact_csv")
        write_csv(build_order_fact(Tables.of(spark, source), partition_date), csv_path)
    return load_csv_strict(spark, csv_path)


def run_daily_ingest(spark: SparkSession, paths: dict[str, str], table_name: str,
                     partition_date=None, location: str | None = None) -> DataFrame:
    """The whole daily job: build the fact from seven CSV paths, stage it as text, load that strictly.

    ``paths`` names a file or folder for each input table. A path without data lines, a
    malformed staged line or a missing required value fails the run before anything is
    appended. The staged text is removed once the table holds it; after a failed run it
    stays for inspection. Returns all rows of the table.
    """
    day = _resolve_date(spark, partition_date)
    staged = work_path(spark, "daily_fact_csv")  # a new folder of this run
    write_csv(build_order_fact(tables_from_files(spark, paths), day), staged)
    append_table(enforce_required(load_csv_strict(spark, staged), REQUIRED_FACT_COLUMNS), table_name, location)
    folder = spark._jvm.org.apache.hadoop.fs.Path(staged)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    return read_fact_table(spark, table_name)


# --- reference SQL (DuckDB) -------------------------------------------------------

def _reload_sql() -> str:
    from orderflow.plans.fact import _fact_select
    return (_fact_select("DATE '2022-01-02'") + "\nUNION ALL\n"
            + _fact_select("DATE '2022-01-03'"))


def _export_sql() -> str:
    from orderflow.plans.fact import ORDER_FACT_SQL
    from orderflow.schemas import FACT_FIELDS

    def text(name: str, kind: str) -> str:
        if kind == "double":
            # DuckDB prints doubles in their shortest round-trip form.
            return f"coalesce(CAST({name} AS VARCHAR), '')"
        return f"coalesce(CAST({name} AS VARCHAR), '')"
    parts = " || ',' || ".join(text(n, k) for n, k, _ in FACT_FIELDS)
    return f"SELECT {parts} AS line FROM ({ORDER_FACT_SQL}) f"


RELOAD_RERUN_CHECK_SQL = _reload_sql()
EXPORT_FACT_CSV_SQL = _export_sql()
