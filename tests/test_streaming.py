"""Streaming jobs: landed files processed across restarts give the batch results."""

import datetime as dt

import pytest

import golden
from orderflow.sources.lines import parse_lines
from orderflow.streaming import extracts, late_payments


def _land(spark, rows, landing, n):
    """Write rows as one Parquet file into the landing folder (moved in atomically)."""
    staging = f"{landing}_staging/{n}"
    spark.createDataFrame(rows, golden.LINE_SCHEMA).coalesce(1).write.parquet(staging)
    jvm = spark._jvm
    src = jvm.org.apache.hadoop.fs.Path(staging)
    fs = src.getFileSystem(spark._jsc.hadoopConfiguration())
    part = [s.getPath() for s in fs.listStatus(src) if s.getPath().getName().startswith("part-")][0]
    fs.rename(part, jvm.org.apache.hadoop.fs.Path(f"{landing}/{n:03d}.parquet"))


@pytest.fixture()
def landed_batches():
    """The golden files, then a later batch re-sending order 2 with a new status."""
    first = golden.landed_lines()
    later = golden.landed_lines(
        {"orders_extract": "order,customer,status,purchase,approved,carrier,delivered,estimated\n"
                           "@2,c2,delivered,2018-02-01 08:00:00,,2018-02-03 09:00:00,"
                           "2018-02-10 10:00:00,2018-02-20 00:00:00"},
        landed_at=dt.datetime(2021, 9, 2, 2, 30))
    later = [(i + 10_000_000, f.replace("20210901", "20210902"), no, line, at)
             for i, f, no, line, at in later]
    by_file = {}
    for r in first:
        by_file.setdefault(r[1], []).append(r)
    return list(by_file.values()), later


def _run_all(spark, scratch_dir, start, read, landed_batches):
    files, later = landed_batches
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    for n, rows in enumerate(files):
        _land(spark, rows, landing, n)
        if n % 3 == 2:  # stop and restart the stream several times
            start(spark, landing, out, ckpt, files_per_batch=2).awaitTermination()
    start(spark, landing, out, ckpt, files_per_batch=2).awaitTermination()
    _land(spark, later, landing, len(files))
    start(spark, landing, out, ckpt, files_per_batch=2).awaitTermination()
    # A restart with nothing new changes nothing.
    start(spark, landing, out, ckpt, files_per_batch=2).awaitTermination()
    all_rows = [r for rows in files for r in rows] + later
    return read(spark, out), spark.createDataFrame(all_rows, golden.LINE_SCHEMA)


def test_ingest_each_line_exactly_once(spark, scratch_dir, landed_batches):
    got, lines = _run_all(spark, scratch_dir, extracts.start_extract_ingest,
                          extracts.read_extract_outputs, landed_batches)
    expected = parse_lines(lines)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_order_status_upsert(spark, scratch_dir, landed_batches):
    got, lines = _run_all(spark, scratch_dir, extracts.start_order_status_latest,
                          extracts.read_order_status, landed_batches)
    rows = {r["order_id"]: r for r in got.collect()}
    assert len(rows) == got.count() == 7
    assert rows["2".zfill(32)]["order_status"] == "delivered"


def test_seller_totals_and_daily_purchases(spark, scratch_dir, landed_batches):
    got, lines = _run_all(spark, scratch_dir, extracts.start_seller_item_totals,
                          extracts.read_seller_item_totals, landed_batches)
    totals = {r[0]: (r[1], r[2]) for r in got.collect()}
    assert totals["s1"] == (8, 79.3) and totals["s2"] == (1, 100.0)
    days, _ = _run_all(spark, f"{scratch_dir}/d", extracts.start_daily_purchases,
                       extracts.read_daily_purchases, landed_batches)
    counts = {r[0]: (r[1], r[2]) for r in days.collect()}
    assert counts["2018-02-01"] == (1, 2)
    assert counts["2018-03-01"] == (5, 5)


def test_ingest_from_landed_csv_text_files(spark, scratch_dir):
    import os
    files = {}
    for _, name, no, line, _ in golden.landed_lines():
        files.setdefault(name, []).append((no, line))
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    os.makedirs(landing)
    names = sorted(files)
    for step, chunk in enumerate([names[:3], names[3:]]):
        for name in chunk:
            tmp = f"{scratch_dir}/{os.path.basename(name)}.part"
            with open(tmp, "w") as fh:
                fh.write("\n".join(line for _, line in sorted(files[name])) + "\n")
            os.rename(tmp, f"{landing}/{os.path.basename(name)}")
        extracts.start_extract_ingest(spark, landing, out, ckpt, files_per_batch=2,
                                      source_format="text").awaitTermination()
    got = extracts.read_extract_outputs(spark, out).select("extract", "line_no", "fields")
    lines = spark.createDataFrame(golden.landed_lines(), golden.LINE_SCHEMA)
    expected = parse_lines(lines).select("extract", "line_no", "fields")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_command_line_stream_once(spark, scratch_dir):
    import os

    from orderflow.__main__ import main
    files = {}
    for _, name, no, line, _ in golden.landed_lines():
        files.setdefault(name, []).append((no, line))
    landing = f"{scratch_dir}/landing"
    os.makedirs(landing)
    for name, rows in files.items():
        with open(f"{landing}/{os.path.basename(name)}", "w") as fh:
            fh.write("\n".join(line for _, line in sorted(rows)) + "\n")
    args = ["stream", "seller-totals", "--landing", landing, "--out", f"{scratch_dir}/out",
            "--checkpoint", f"{scratch_dir}/ckpt", "--once"]
    assert main(args) == 0
    assert main(args) == 0  # a restart with nothing new changes nothing
    totals = {r[0]: (r[1], r[2]) for r in
              extracts.read_seller_item_totals(spark, f"{scratch_dir}/out").collect()}
    assert totals["s1"] == (8, 79.3)


def test_file_landing_in_parts_loses_no_line(spark, scratch_dir):
    rows = golden.landed_lines()
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    for n, part in enumerate((rows[1::2], rows[::2])):  # later lines may come first
        _land(spark, part, landing, n)
        extracts.start_extract_ingest(spark, landing, out, ckpt).awaitTermination()
    expected = parse_lines(spark.createDataFrame(rows, golden.LINE_SCHEMA))
    got = extracts.read_extract_outputs(spark, out)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_many_small_files_share_a_micro_batch(spark, scratch_dir):
    rows = golden.landed_lines()
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    for n in range(9):
        _land(spark, rows[n::9], landing, n)
    query = extracts.start_extract_ingest(spark, landing, out, ckpt)
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 0
    expected = parse_lines(spark.createDataFrame(rows, golden.LINE_SCHEMA))
    assert sorted(map(tuple, extracts.read_extract_outputs(spark, out).collect())) == sorted(map(tuple, expected.collect()))


def test_late_payments_are_reported_once(spark, scratch_dir):
    """Made-up orders: paid in time, before the order, exactly a day later, too late and never."""
    start = dt.datetime(2021, 9, 1, 2, 30)
    events = [(0, "payments", "early"), (1, "orders", "early"), (1, "orders", "soon"), (1, "orders", "just"), (1, "orders", "late"),
              (1, "orders", "never"), (9, "payments", "soon"), (20, "orders", "never"), (25, "payments", "just"),
              (26, "payments", "late"), (40, "orders", "never"), (60, "orders", "late"), (60, "orders", "open"), (84, "payments", "x")]
    landing, out, checkpoint = (f"{scratch_dir}/{x}" for x in ("landing", "out", "checkpoint"))
    for n, hour in enumerate(sorted({e[0] for e in events})):
        at, rows = start + dt.timedelta(hours=hour), []
        for extract in ("orders", "payments"):
            ids = [i for h, e, i in events if (h, e) == (hour, extract)]
            rows += [(1000 * n + len(rows) + k, f"landing/{n}/{extract}_extract_000.csv", k + 1, line, at)
                     for k, line in enumerate(["order,header", *(f"{i},x" for i in ids)] if ids else [])]
        _land(spark, rows, landing, n)
        if n % 2:  # stop and restart
            late_payments.start_late_payments(spark, landing, out, checkpoint, files_per_batch=1).awaitTermination()
    for _ in range(2):
        late_payments.start_late_payments(spark, landing, out, checkpoint).awaitTermination()
    first = start + dt.timedelta(hours=1)
    assert sorted(map(tuple, late_payments.read_late_payments(spark, out).collect())) == [
        (i, first, first + dt.timedelta(hours=24)) for i in ("late", "never")]


def test_payments_landing_with_other_files_are_not_missed(spark, scratch_dir):
    """Made-up orders, whose payments land at the same moment as files of an earlier micro-batch."""
    start = dt.datetime(2021, 9, 1, 2, 30)
    landings = [(0, "orders", ["paid", "open"]), (0, "payments", ["paid"]), (24, "orders", ["other"]), (24, "payments", ["other"]),
                (25, "sellers", ["s"])]
    landing, out, checkpoint = (f"{scratch_dir}/{x}" for x in ("landing", "out", "checkpoint"))
    for n, (hour, extract, ids) in enumerate(landings):
        at = start + dt.timedelta(hours=hour)
        _land(spark, [(100 * n + k, f"landing/{n}/{extract}_extract_000.csv", k + 1, line, at)
                      for k, line in enumerate(["id,header", *(f"{i},x" for i in ids)])], landing, n)
        late_payments.start_late_payments(spark, landing, out, checkpoint).awaitTermination()
        got = [r[0] for r in late_payments.read_late_payments(spark, out).collect()]
        assert got == (["open"] if hour == 25 else [])
