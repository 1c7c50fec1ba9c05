"""Reports orders whose payment hasn't landed a day after them, while extract files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderflow.sources.lines import field, with_fields
from orderflow.streaming.extracts import HEADER_NO, read_landed, write_batch_partition

WAIT_HOURS = 24
REPORT = "order_id string, order_landed_at timestamp, due_at timestamp"
_WAITING = "order_id string, order_at timestamp, paid_at timestamp, due_hour bigint, batch_id int"
_HOUR = 3_600_000_000  # microseconds


def first_landings(lines: DataFrame) -> DataFrame:
    """Per order id of a stream of landed lines, when its first order and payment lines landed.

    ``latest`` is its latest landing. All lines without an order id form one row, with a null id.
    """
    is_order, is_payment = (F.col("extract") == f"{x}_extract" for x in ("orders", "payments"))
    order_id = F.when((F.col("line_no") != HEADER_NO) & (is_order | is_payment), field(0))
    return with_fields(lines).select(order_id.alias("order_id"), "extract", "landed_at").groupBy("order_id").agg(
        F.min(F.when(is_order, F.col("landed_at"))).alias("order_at"),
        F.min(F.when(is_payment, F.col("landed_at"))).alias("paid_at"), F.max("landed_at").alias("latest"))


def start_late_payments(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint: str,
                        available_now: bool = True, files_per_batch: int | None = None,
                        wait_hours: float = WAIT_HOURS) -> StreamingQuery:
    """Report each order without a payment ``wait_hours`` after it landed, once also across restarts.

    Lines must come in the order of ``landed_at``. An order is reported as soon as the stream has
    gone on to a later landing than its due time. A payment may land before its order; one that
    lands too late doesn't take the report back. Lines without an order id are ignored.

    Spark's streaming state holds the first landings per order. Each micro-batch stores those that
    it changed under the hour in which the order is due, and reports from the hours that have
    passed since the micro-batch before. So its work follows what lands and what falls due.
    """
    wait = round(wait_hours * _HOUR)
    waiting_dir, clock_dir = f"{output_dir}/waiting", f"{output_dir}/clock"
    due = F.unix_micros("order_at") + wait

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        batch = batch.persist()  # each reading would run the streaming state again
        try:
            before = _clock(s, f"{clock_dir}/{batch_id - 1}") if batch_id else 0
            batch.agg(F.greatest(F.unix_micros(F.max("latest")), F.lit(before)).alias("now")).write.mode(
                "overwrite").parquet(f"{clock_dir}/{batch_id}")
            now = _clock(s, f"{clock_dir}/{batch_id}")
            waiting = batch.where(F.col("order_id").isNotNull() & (due >= before))
            write_batch_partition(waiting.select("order_id", "order_at", "paid_at", F.floor(due / _HOUR).alias("due_hour")),
                                  waiting_dir, batch_id, ["due_hour"])
        finally:
            batch.unpersist()
        passed = s.read.schema(_WAITING).parquet(waiting_dir).where(
            F.col("due_hour").between(before // _HOUR, now // _HOUR) & (due >= before) & (due < now))
        late = passed.groupBy("order_id").agg(F.min("order_at").alias("order_at"), F.min("paid_at").alias("paid_at")).where(
            F.col("paid_at").isNull() | (F.unix_micros("paid_at") > due))
        write_batch_partition(late.select("order_id", F.col("order_at").alias("order_landed_at"),
                                          F.timestamp_micros(due).alias("due_at")), f"{output_dir}/reports", batch_id, [])

    writer = (first_landings(read_landed(spark, landing_dir, files_per_batch)).writeStream.outputMode("update")
              .foreachBatch(handle).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")).start()


def _clock(spark: SparkSession, path: str) -> int:
    """The latest landing that the stream had reached after a micro-batch, in microseconds."""
    return spark.read.schema("now bigint").parquet(path).first()[0]


def read_late_payments(spark: SparkSession, output_dir: str) -> DataFrame:
    """The orders reported so far."""
    return spark.read.schema(REPORT).parquet(f"{output_dir}/reports").select("order_id", "order_landed_at", "due_at")
