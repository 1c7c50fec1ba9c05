"""Golden fact from raw lines, plain and quoted parsing, column helpers."""

import csv
import io
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import golden
from orderflow.functions.columns import double_text
from orderflow.plans import fact, ingest
from orderflow.sources.lines import parse_lines, parse_quoted


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(golden.landed_lines(), golden.LINE_SCHEMA)


def test_golden_fact_from_lines(spark, lines):
    out = ingest.order_fact_from_lines(spark, {"extract_lines": lines}, "2021-09-01")
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(golden.EXPECTED, key=repr)


def test_golden_date_fill_and_purchase_partition(spark, lines):
    t = ingest.tables_from_lines(spark, lines)
    filled = fact.fact_with_date_fill(spark, t, "2021-09-01")
    o2 = filled.where(F.col("order_status") == "shipped").collect()
    assert {r["order_approved_at"].isoformat() for r in o2} == {"2099-12-31"}
    by_day = fact.fact_by_purchase_date(spark, t).groupBy("partition_date").count().collect()
    assert {r[0].isoformat(): r[1] for r in by_day} == {"2018-01-02": 4, "2018-02-01": 2}


def test_bad_number_fails_the_lines_job(spark, lines):
    bad = lines.unionByName(spark.createDataFrame(
        [(1, "landing/20210901/order_items_extract_000.csv", 99,
          "3".zfill(32) + ",1,p1,s1,2018-03-05 08:00:00,abc,1.00", None)], golden.LINE_SCHEMA))
    with pytest.raises(Exception, match="bad order_items_extract line"):
        ingest.order_fact_from_lines(spark, {"extract_lines": bad}).count()


@pytest.mark.parametrize("line", ["@1", "@1,3,p1", "@1,3,p1,s1,2018-03-05 08:00:00,1.00", "   "])
def test_item_lines_without_a_used_field_fail_the_lines_job(spark, lines, line):
    short = lines.unionByName(spark.createDataFrame(
        [(1, "landing/20210901/order_items_extract_000.csv", 99, golden.expand(line), None)], golden.LINE_SCHEMA))
    with pytest.raises(Exception, match="missing fields"):
        ingest.order_fact_from_lines(spark, {"extract_lines": short}).count()


def test_plain_parse_keeps_empty_fields_and_splits_quoted_commas(spark, lines):
    parsed = parse_lines(lines).where(F.col("extract") == "sellers_extract").orderBy("line_no")
    rows = [r["fields"] for r in parsed.collect()]
    assert rows[0] == ["s1", "13450", "santa barbara doeste", "SP"]
    assert rows[1] == ["s2", "93310", "novo hamburgo", " rio grande do sul", "RS"]


def _python_csv(text):
    """Brute-force reference: Python's csv module over the joined file text."""
    records = list(csv.reader(io.StringIO(text, newline="")))
    return [[f.replace('"', "").replace("'", "") for f in rec] for rec in records if rec]


def test_quoted_parse_matches_python_csv(spark):
    # Made-up file contents with quoted commas, doubled quotes and line breaks.
    text = ('id,city,note\n'
            '1,"a, b","he said ""hi"""\n'
            '2,plain,"two\nlines, here"\n'
            '\n'
            "3,d'oeste,\n")
    rows = [(i, "landing/x/sellers_extract_000.csv", i, line, None)
            for i, line in enumerate(text.split("\n"), start=1)]
    df = spark.createDataFrame(rows, golden.LINE_SCHEMA)
    got = [r["fields"] for r in parse_quoted(df).orderBy("line_no").collect()]
    assert got == _python_csv(text)[1:]


def test_stray_quotes_match_python_csv_on_random_files(spark):
    # Made-up files of few characters, so that quotes stand in every position.
    rng, files = random.Random(5), {"stray": 'id,note\n1,5" pipe,x\n2,"a ""b"" c"d"e,\n3,y'}
    for i in range(300):
        files[f"f{i}"] = "h,h\n" + "".join(rng.choice('ab"",,\n') for _ in range(rng.randrange(40)))
    rows = [(0, f"landing/x/{name}_000.csv", no, line, None)
            for name, text in files.items() for no, line in enumerate(text.split("\n"), start=1)]
    got = defaultdict(list)
    for r in parse_quoted(spark.createDataFrame(rows, golden.LINE_SCHEMA)).orderBy("file_name", "line_no").collect():
        got[r.extract].append(r.fields)
    for name, text in files.items():
        assert got[name] == _python_csv(text)[1:], text


def test_double_text_matches_python_repr(spark):
    values = [30.3, 5.0, 0.1, 12345678.9, 1e7, 123456789012.25, -2.5e8, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(double_text("v")).collect()]
    assert got == [repr(v) for v in values]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_quoted_parse_matches_python_csv_on_landed_files(spark, sf):
    from conftest import data_dir
    lines = spark.read.parquet(f"{data_dir(sf)}/extract_lines.parquet")
    got = {(r["file_name"], r["line_no"]): r["fields"] for r in parse_quoted(lines).collect()}
    pdf = lines.toPandas().sort_values(["file_name", "line_no"])
    expected = {}
    for name, g in pdf.groupby("file_name"):
        text = "\n".join(g.line)
        starts, depth = [], 0
        for no, line in zip(g.line_no, g.line):
            if depth % 2 == 0:
                starts.append(no)
            depth += line.count('"')
        # csv.reader gives an empty row for an empty line outside quotes
        records = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
        kept = [no for no, line in zip(g.line_no, g.line) if no in starts and line != ""]
        assert len(kept) == len(records)
        for no, rec in zip(kept, records):
            if no != g.line_no.min():
                expected[(name, no)] = [f.replace('"', "").replace("'", "") for f in rec]
    assert got.keys() == expected.keys()
    assert all(got[k] == expected[k] for k in got)


def test_quoted_equals_plain_for_files_without_quotes(spark):
    from conftest import data_dir
    lines = spark.read.parquet(f"{data_dir('sf0.01')}/extract_lines.parquet")
    quoted_files = {r[0] for r in lines.where(F.col("line").contains('"'))
                    .select("file_name").distinct().collect()}
    plain = {(r["file_name"], r["line_no"]): r["fields"] for r in parse_lines(lines).collect()
             if r["file_name"] not in quoted_files}
    quoted = {(r["file_name"], r["line_no"]): r["fields"] for r in parse_quoted(lines).collect()
              if r["file_name"] not in quoted_files}
    assert plain == quoted


def test_golden_fact_with_quoted_dialect(spark, lines):
    out = ingest.order_fact_from_lines(spark, {"extract_lines": lines}, "2021-09-01",
                                       dialect="quoted")
    rows = out.collect()
    # The quoted comma stays in the city; the review with a line break is whole.
    assert {r["seller_state"] for r in rows if r["seller_id"] == "s2"} == {"RS"}
    assert {r["seller_city"] for r in rows if r["seller_id"] == "s2"} == {
        "novo hamburgo, rio grande do sul"}
    assert len(rows) == 6


def test_read_landed_files_numbers_lines(spark, scratch_dir):
    import os
    from orderflow.sources.lines import read_landed_files
    expected = set()
    for _, name, no, line, _ in golden.landed_lines():
        expected.add((name, no, line))
    by_file = {}
    for name, no, line in sorted(expected):
        by_file.setdefault(name, []).append(line)
    for name, body in by_file.items():
        target = os.path.join(scratch_dir, name)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", newline="") as fh:
            fh.write("\n".join(body) + "\n")
    got = read_landed_files(spark, f"{scratch_dir}/landing/*", root=scratch_dir)
    rows = {(r["file_name"], r["line_no"], r["line"]) for r in got.collect()}
    assert rows == expected
    fact_rows = ingest.order_fact_from_lines(spark, {"extract_lines": got}, "2021-09-01")
    assert sorted(map(tuple, fact_rows.collect()), key=repr) == sorted(golden.EXPECTED, key=repr)


def test_read_landed_files_across_split_blocks(spark, scratch_dir):
    import os
    from orderflow.sources.lines import read_landed_files
    body = [f"line {i:04d},{'x' * (i % 7)}" for i in range(1, 400)]
    os.makedirs(f"{scratch_dir}/landing/20210901", exist_ok=True)
    with open(f"{scratch_dir}/landing/20210901/orders_extract_000.csv", "w") as fh:
        fh.write("\n".join(body) + "\n")
    key = "spark.sql.files.maxPartitionBytes"
    previous = spark.conf.get(key)
    spark.conf.set(key, "512")  # force many byte-range blocks for one file
    try:
        got = read_landed_files(spark, f"{scratch_dir}/landing/*", root=scratch_dir)
        rows = sorted((r["line_no"], r["line"]) for r in got.collect())
    finally:
        spark.conf.set(key, previous)
    assert rows == [(i, line) for i, line in enumerate(body, start=1)]


def test_purchase_date_partitions_are_written(spark, lines, scratch_dir):
    import os
    t = ingest.tables_from_lines(spark, lines)
    fact.fact_by_purchase_date(spark, t, f"{scratch_dir}/by_day").count()
    folders = sorted(d for d in os.listdir(f"{scratch_dir}/by_day") if d.startswith("partition_date="))
    assert folders == ["partition_date=2018-01-02", "partition_date=2018-02-01"]


def test_composite_key_round_trip(spark):
    from orderflow.functions.columns import composite_key, split_key
    rows = [("o1", "p1", "s1", "2018-01-06 11:00:00"), ("o2", None, "s2", "2018-01-06 18:00:00")]
    df = spark.createDataFrame(rows, "order_id string, product_id string, seller_id string, "
                                     "shipping_limit_date string")
    names = df.columns
    packed = df.select(composite_key(*names).alias("k"))
    assert [r[0] for r in packed.collect()] == [
        "o1,p1,s1,2018-01-06 11:00:00", "o2,,s2,2018-01-06 18:00:00"]
    back = packed.select(*split_key(F.col("k"), names)).collect()
    assert [tuple(r) for r in back] == rows


def test_name_key_folds_case_spaces_and_accents(spark):
    from orderflow.functions.columns import name_key
    names = ["  São Paulo ", "SAO PAULO", "sao paulo", "Açaí", "Ñandú", "Øster"]
    df = spark.createDataFrame([(n,) for n in names], "c string")
    got = [r[0] for r in df.select(name_key("c")).collect()]
    assert got == ["sao paulo", "sao paulo", "sao paulo", "acai", "nandu", "øster"]
