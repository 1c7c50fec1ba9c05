"""Date-partitioned fact tables in the session catalog."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.schemas import FACT_COLUMNS, fact_ddl


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def ensure_database(spark: SparkSession, name: str,
                    comment: str = "marketplace order facts") -> None:
    """Create the database of a ``database.table`` name when it is missing."""
    if "." in name:
        database = name.rsplit(".", 1)[0]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} COMMENT '{comment}'")


def create_partitioned_table(spark: SparkSession, name: str, location: str | None = None,
                             comment: str = "order fact, one partition per batch date") -> None:
    """Create an empty Parquet table of the fact, partitioned by partition_date."""
    ensure_database(spark, name)
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({fact_ddl()}) USING parquet "
              f"PARTITIONED BY (partition_date) COMMENT '{comment}'{where}")


def append_table(df: DataFrame, name: str, location: str | None = None) -> None:
    """Append a batch by column name; a missing table is created by this same write.

    The batch is written by one job: if any task fails (for example a required
    value check), no file is committed and a table that did not exist is not
    created.
    """
    ensure_database(df.sparkSession, name)
    writer = (df.select(*FACT_COLUMNS).write.mode("append").format("parquet")
              .partitionBy("partition_date"))
    if location and not table_exists(df.sparkSession, name):
        writer = writer.option("path", location)
    writer.saveAsTable(name)


def overwrite_partition(df: DataFrame, name: str, partition_date,
                        location: str | None = None) -> None:
    """Replace partition ``partition_date`` with the batch; others stay untouched.

    Files are staged and only swapped in when the job commits, so a rerun after
    an interrupted run converges to one copy of the batch. A batch without rows
    drops the partition.
    """
    spark = df.sparkSession
    if not table_exists(spark, name):
        append_table(df, name, location)
        return
    partition = f"partition_date = '{partition_date}'"
    files_before = set(spark.table(name).where(partition).inputFiles())
    view = f"_reload_batch_{uuid.uuid4().hex[:12]}"
    batch = df.where(F.col("partition_date") == F.lit(str(partition_date)).cast("date"))
    batch.createOrReplaceTempView(view)
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    # Dynamic mode stages the new files and swaps the partition only when the
    # job commits; a failed or interrupted run leaves the old partition in place.
    spark.conf.set(key, "dynamic")
    try:
        cols = ", ".join(c for c in FACT_COLUMNS if c != "partition_date")
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (partition_date) "
                  f"SELECT {cols}, partition_date FROM {view}")
        # The same files as before: the batch had no rows to swap in for the old ones. Asking the
        # batch itself would build it a second time.
        if files_before and set(spark.table(name).where(partition).inputFiles()) == files_before:
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({partition})")
    finally:
        spark.conf.set(key, previous)
        spark.catalog.dropTempView(view)


def read_fact_table(spark: SparkSession, name: str) -> DataFrame:
    """The table's rows with columns back in fact order (the partition column moves last)."""
    return spark.table(name).select(*FACT_COLUMNS)
