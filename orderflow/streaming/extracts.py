"""Streaming ingestion, upserts and running totals from landed extract files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from orderflow.functions.columns import cast_money, day_of
from orderflow.plans.ingest import ORDER_VERSION_COLUMNS, VERSION
from orderflow.schemas import INPUT_COLUMNS
from orderflow.sinks.latest import merge_latest_into, read_latest
from orderflow.sources.lines import PARSED_COLUMNS, field, number_lines, parse_lines

HEADER_NO = 1  # lines of a file are numbered from 1, whichever batch they come in
BATCH_BYTES = 1 << 30  # of the files that a micro-batch takes

LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])


def read_landed(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None,
                source_format: str = "parquet") -> DataFrame:
    """A stream of landed files; the lines of one may come in several micro-batches.

    A micro-batch takes files up to ``BATCH_BYTES``, so that many small ones don't cost one
    each, or ``files_per_batch`` files if given.
    ``parquet``: files of landed lines with the ``extract_lines`` columns.
    ``text``: the landed CSV files themselves; their lines are numbered per
    micro-batch (see ``lines_of_batch``).
    """
    reader = (spark.readStream.option("maxFilesPerTrigger", files_per_batch) if files_per_batch
              else spark.readStream.option("maxBytesPerTrigger", BATCH_BYTES))
    if source_format == "parquet":
        return reader.schema(LINE_SCHEMA).parquet(landing_dir)
    if source_format == "text":
        return reader.text(landing_dir).select(
            "value", F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.col("_metadata.file_modification_time").alias("_mtime"))
    raise ValueError(f"unknown source format {source_format!r}")


def lines_of_batch(batch: DataFrame, landing_dir: str | None = None) -> DataFrame:
    """A micro-batch as landed lines, numbering raw text lines when needed."""
    if "value" in batch.columns:
        return number_lines(batch, landing_dir)
    return batch


def _glob_root(path: str) -> str:
    """The folder part of a path before any glob character."""
    head = path.split("*")[0].split("?")[0].split("[")[0]
    return head if head == path else head.rsplit("/", 1)[0]


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool,
         landing_dir: str | None = None) -> StreamingQuery:
    root = _glob_root(landing_dir) if landing_dir else None

    def handle(batch: DataFrame, batch_id: int) -> None:
        handler(lines_of_batch(batch, root), batch_id)
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def write_batch_partition(df: DataFrame, path: str, batch_id: int,
                          partition_cols: list[str]) -> None:
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols, "batch_id").parquet(path))


# --- parsed outputs per extract --------------------------------------------------

def start_extract_ingest(spark: SparkSession, landing_dir: str, output_dir: str,
                         checkpoint: str, available_now: bool = True,
                         files_per_batch: int | None = None, source_format: str = "parquet") -> StreamingQuery:
    """Append each landed line, parsed, to the output folder of its extract."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(parse_lines(batch, HEADER_NO), output_dir, batch_id, ["extract"])
    return _run(read_landed(spark, landing_dir, files_per_batch, source_format), handle,
                checkpoint, available_now, landing_dir)


def read_extract_outputs(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(output_dir).select(*PARSED_COLUMNS)


# --- current order status ----------------------------------------------------------

def _order_versions(batch: DataFrame) -> DataFrame:
    parsed = parse_lines(batch, HEADER_NO, ("landed_at",)).where(F.col("extract") == "orders_extract")
    cols = INPUT_COLUMNS["shop_orders"]
    return parsed.select(*[field(i).alias(c) for i, c in enumerate(cols)],
                         "landed_at", "file_name", "line_no").where(F.col("order_id").isNotNull())


def start_order_status_latest(spark: SparkSession, landing_dir: str, table_path: str,
                              checkpoint: str, available_now: bool = True,
                              files_per_batch: int | None = None, source_format: str = "parquet") -> StreamingQuery:
    """Upsert each micro-batch's order versions into the current orders table."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        versions = _order_versions(batch)
        merge_latest_into(batch.sparkSession, versions, table_path, "order_id", VERSION)
    return _run(read_landed(spark, landing_dir, files_per_batch, source_format), handle,
                checkpoint, available_now, landing_dir)


def read_order_status(spark: SparkSession, table_path: str) -> DataFrame:
    current = read_latest(spark, table_path)
    return current.withColumn("landed_at", F.col("landed_at").cast("timestamp")).select(
        *ORDER_VERSION_COLUMNS)


# --- distinct orders per purchase day --------------------------------------------

def start_daily_purchases(spark: SparkSession, landing_dir: str, state_dir: str,
                          checkpoint: str, available_now: bool = True,
                          files_per_batch: int | None = None, source_format: str = "parquet") -> StreamingQuery:
    """Maintain per purchase day the distinct orders and order lines seen so far.

    Each micro-batch stores its (day, order_id, lines) rows under its day and
    batch id, then recomputes the counts of the days it touched from the stored
    rows of those days and merges them into the day table; late lines simply
    update their day.
    """
    pairs_dir, days_dir = f"{state_dir}/pairs", f"{state_dir}/days"

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        orders = parse_lines(batch, HEADER_NO).where(F.col("extract") == "orders_extract")
        pairs = (orders.select(day_of(field(3)).alias("purchase_day"),
                               field(0).alias("order_id"))
                 .groupBy("purchase_day", "order_id").agg(F.count(F.lit(1)).alias("lines")))
        if pairs.isEmpty():
            return
        # Stored by day, so recounting the touched days reads only their folders.
        write_batch_partition(pairs, pairs_dir, batch_id, ["purchase_day"])
        touched = pairs.select("purchase_day").distinct()
        stored = s.read.schema("order_id string, lines bigint, purchase_day string, "
                               "batch_id int").parquet(pairs_dir)
        counts = (stored.join(touched, stored["purchase_day"].eqNullSafe(touched["purchase_day"]),
                              "left_semi")
                  .groupBy("purchase_day").agg(
                      F.countDistinct("order_id").alias("orders"),
                      F.sum("lines").cast("bigint").alias("versions"))
                  .withColumn("batch_id", F.lit(batch_id)))
        merge_latest_into(s, counts.withColumn("purchase_day", F.coalesce(
            "purchase_day", F.lit(""))), days_dir, "purchase_day", ["batch_id"])
    return _run(read_landed(spark, landing_dir, files_per_batch, source_format), handle,
                checkpoint, available_now, landing_dir)


def read_daily_purchases(spark: SparkSession, state_dir: str) -> DataFrame:
    days = read_latest(spark, f"{state_dir}/days")
    return days.select(F.when(F.col("purchase_day") == "", None).otherwise(
        F.col("purchase_day")).alias("purchase_day"), "orders", "versions")


# --- running item totals per seller ------------------------------------------------

def start_seller_item_totals(spark: SparkSession, landing_dir: str, state_dir: str,
                             checkpoint: str, available_now: bool = True,
                             files_per_batch: int | None = None, source_format: str = "parquet") -> StreamingQuery:
    """Per-batch partial totals per seller, stored under the batch id.

    Running totals are the sum of the stored partials (one small row per seller
    and batch), so a replayed batch replaces its partials instead of adding
    them twice.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        items = parse_lines(batch, HEADER_NO).where(
            (F.col("extract") == "order_items_extract") & (F.col("n_fields") >= 7))
        partial = items.groupBy(field(3).alias("seller_id")).agg(
            F.count(F.lit(1)).alias("items"), F.sum(cast_money(field(5))).alias("value"))
        write_batch_partition(partial, state_dir, batch_id, [])
    return _run(read_landed(spark, landing_dir, files_per_batch, source_format), handle,
                checkpoint, available_now, landing_dir)


def read_seller_item_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    try:
        partials = spark.read.parquet(state_dir)
    except AnalysisException:
        return spark.createDataFrame([], "seller_id string, items bigint, value double")
    return partials.groupBy("seller_id").agg(
        F.sum("items").cast("bigint").alias("items"),
        F.sum("value").cast("double").alias("value"))
