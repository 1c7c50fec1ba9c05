"""Landed-line jobs: quarantine contents, idempotent and order-independent merges."""

from pyspark.sql import functions as F

from conftest import data_dir
from orderflow.plans import ingest
from orderflow.schemas import INPUT_COLUMNS
from orderflow.sinks.latest import merge_latest_into, read_latest
from orderflow.sources.lines import parse_lines


def _lines(spark, sf="sf0.01"):
    return spark.read.parquet(f"{data_dir(sf)}/extract_lines.parquet")


def test_quarantine_holds_exactly_the_bad_lines(spark, scratch_dir):
    lines = _lines(spark, "odd")
    summary = ingest.validate_extract_lines(lines, f"{scratch_dir}/q")
    quarantined = spark.read.parquet(f"{scratch_dir}/q")
    assert quarantined.columns == ["file_name", "line_no", "line"]
    assert quarantined.count() == summary.agg(F.sum("bad_lines")).first()[0]
    parsed = parse_lines(lines)
    headers = (lines.groupBy("file_name").agg(F.min_by("line", "line_no").alias("h"))
               .select("file_name", F.size(F.split(F.translate("h", "\"'", ""), ",", -1))
                       .alias("hf")))
    bad = parsed.join(headers, "file_name").where(F.col("n_fields") != F.col("hf"))
    assert sorted(map(tuple, bad.select("file_name", "line_no").collect())) == sorted(
        map(tuple, quarantined.select("file_name", "line_no").collect()))


def test_order_merge_is_idempotent_and_order_independent(spark, scratch_dir):
    lines = _lines(spark)
    cols = INPUT_COLUMNS["shop_orders"]
    once = ingest.order_updates_merge(spark, {"extract_lines": lines}, f"{scratch_dir}/a")
    expected = sorted(map(tuple, once.collect()))
    # Re-apply every landed batch to the merged table: nothing changes.
    versions = ingest.landed_versions(lines, "orders_extract", cols).where(
        F.col("order_id").isNotNull())
    merge_latest_into(spark, versions, f"{scratch_dir}/a", "order_id", ingest.VERSION)
    again = read_latest(spark, f"{scratch_dir}/a").withColumn(
        "landed_at", F.col("landed_at").cast("timestamp")).select(*ingest.ORDER_VERSION_COLUMNS)
    assert sorted(map(tuple, again.collect())) == expected
    # All batches at once, newest first, give the same table.
    merge_latest_into(spark, versions.orderBy(F.col("landed_at").desc()), f"{scratch_dir}/b",
                      "order_id", ingest.VERSION)
    at_once = read_latest(spark, f"{scratch_dir}/b").withColumn(
        "landed_at", F.col("landed_at").cast("timestamp")).select(*ingest.ORDER_VERSION_COLUMNS)
    assert sorted(map(tuple, at_once.collect())) == expected


def test_seller_dimension_latest_wins(spark, scratch_dir):
    out = ingest.seller_dimension_upsert(spark, {"extract_lines": _lines(spark)},
                                         f"{scratch_dir}/s")
    rows = out.collect()
    assert len({r["seller_id"] for r in rows}) == len(rows)
    parsed = parse_lines(_lines(spark)).where(F.col("extract") == "sellers_extract")
    assert len(rows) == parsed.select(F.get("fields", 0)).distinct().count()
