"""Load semantics: validation failures leave tables unchanged, reruns converge."""

import uuid

import pytest
from pyspark.sql import functions as F

import golden
from conftest import data_dir
from orderflow.plans.ingest import tables_from_files
from orderflow.plans import fact, ingest, loads
from orderflow.schemas import EXTRACT_TABLES


def _name():
    return f"t_{uuid.uuid4().hex[:10]}"


def test_failed_load_creates_nothing(spark, scratch_dir):
    # The odd tables carry NULL required values (for example review scores).
    name = _name()
    with pytest.raises(Exception, match="required column"):
        loads.load_order_fact(spark, data_dir("odd"), "2022-01-02", name,
                              f"{scratch_dir}/t").collect()
    assert not spark.catalog.tableExists(name)


def test_failed_append_leaves_table_unchanged(spark, scratch_dir):
    name = _name()
    first = loads.load_order_fact(spark, data_dir("sf0.001"), "2022-01-02", name,
                                  f"{scratch_dir}/t")
    before = first.count()
    with pytest.raises(Exception, match="required column"):
        loads.load_order_fact(spark, data_dir("odd"), "2022-01-03", name)
    assert spark.table(name).count() == before


def test_plain_rerun_appends_again(spark, scratch_dir):
    name = f"facts_{uuid.uuid4().hex[:6]}.{_name()}"
    one = loads.load_order_fact(spark, data_dir("sf0.001"), "2022-01-02", name,
                                f"{scratch_dir}/t").count()
    two = loads.load_order_fact(spark, data_dir("sf0.001"), "2022-01-02", name).count()
    assert two == 2 * one


def test_reload_replaces_only_its_partition(spark, scratch_dir):
    name = _name()
    folder = data_dir("sf0.001")
    loads.reload_fact_partition(spark, folder, ["2022-01-02", "2022-01-03"], name,
                                f"{scratch_dir}/t")
    out = loads.reload_fact_partition(spark, folder, ["2022-01-02"], name)
    per_day = {r[0].isoformat(): r[1] for r in out.groupBy("partition_date").count().collect()}
    n = fact.order_fact(spark, folder).count()
    assert per_day == {"2022-01-02": n, "2022-01-03": n}
    with pytest.raises(Exception, match="required column"):
        loads.reload_fact_partition(spark, data_dir("odd"), ["2022-01-03"], name)
    per_day = {r[0].isoformat(): r[1] for r in
               spark.table(name).groupBy("partition_date").count().collect()}
    assert per_day == {"2022-01-02": n, "2022-01-03": n}


def test_reload_converges_after_interrupted_run(spark, scratch_dir):
    name = _name()
    folder = data_dir("sf0.001")
    loads.reload_fact_partition(spark, folder, ["2022-01-02"], name, f"{scratch_dir}/t")
    n = spark.table(name).count()
    # A run that stops midway: its batch fails partway through the write.
    broken = fact.order_fact(spark, folder, "2022-01-02").withColumn(
        "order_id", F.when(F.col("itens_count") > 1, F.raise_error(F.lit("stopped")))
        .otherwise(F.col("order_id")))
    from orderflow.sinks.tables import overwrite_partition
    with pytest.raises(Exception):
        overwrite_partition(broken, name, "2022-01-02")
    out = loads.reload_fact_partition(spark, folder, ["2022-01-02"], name)
    assert out.count() == n
    # A batch without rows leaves no old rows behind.
    overwrite_partition(fact.order_fact(spark, folder, "2022-01-02").limit(0), name, "2022-01-02")
    assert spark.table(name).count() == 0


def test_strict_load_round_trip_and_failures(spark, scratch_dir):
    folder = data_dir("sf0.001")
    path = f"{scratch_dir}/csv"
    lines = loads.export_fact_csv(spark, folder, path, "2022-01-02")
    assert lines.count() == fact.order_fact(spark, folder).count()
    back = loads.load_fact_csv_strict(spark, folder, path)
    original = fact.order_fact(spark, folder, "2022-01-02")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, original.collect()))
    # A file with one malformed line fails the whole load, even for one column.
    bad = f"{scratch_dir}/bad"
    header = ",".join(original.columns)
    good = lines.first()["line"]
    rows = [header, good, good.replace("2022-01-02", "2022-01", 1)]
    spark.createDataFrame([(r,) for r in rows], "value string").coalesce(1).write.text(bad)
    with pytest.raises(ValueError):
        loads.load_fact_csv_strict(spark, folder, bad).select("order_id").limit(1).collect()
    extra = f"{scratch_dir}/extra"
    spark.createDataFrame([(header,), (good + ",x",)], "value string").coalesce(1).write.text(extra)
    with pytest.raises(ValueError):
        loads.load_fact_csv_strict(spark, folder, extra).count()
    blank = f"{scratch_dir}/blank"
    spark.createDataFrame([(header,), (good,), ("",), (good,)], "value string").coalesce(1).write.text(blank)
    with pytest.raises(ValueError):
        loads.load_fact_csv_strict(spark, folder, blank).count()


def test_command_line_builds_fact_from_landed_files(spark, scratch_dir):
    import os

    import golden
    from orderflow.__main__ import main
    by_file = {}
    for _, name, no, line, _ in golden.landed_lines():
        by_file.setdefault(name, []).append((no, line))
    for name, rows in by_file.items():
        target = os.path.join(scratch_dir, "in", name)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w") as fh:
            fh.write("\n".join(line for _, line in sorted(rows)) + "\n")
    name = _name()
    assert main(["from-files", "--landing", f"{scratch_dir}/in", "--table", name,
                 "--date", "2021-09-01", "--location", f"{scratch_dir}/t"]) == 0
    assert spark.table(name).count() == len(golden.EXPECTED)


def test_created_table_takes_appends_in_fact_order(spark, scratch_dir):
    from orderflow.schemas import FACT_COLUMNS
    from orderflow.sinks.tables import create_partitioned_table
    name = _name()
    create_partitioned_table(spark, name, f"{scratch_dir}/t")
    assert spark.table(name).count() == 0
    assert spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(
        "col_name = '# Partition Information'").count() == 1
    out = loads.load_order_fact(spark, data_dir("sf0.001"), "2022-01-02", name)
    assert out.columns == FACT_COLUMNS
    assert out.count() == fact.order_fact(spark, data_dir("sf0.001")).count()


def test_command_line_reload_and_export(spark, scratch_dir):
    from orderflow.__main__ import main
    folder = data_dir("sf0.001")
    name = _name()
    for _ in range(2):
        assert main(["reload", "--tables", folder, "--table", name, "--date", "2022-01-02",
                     "--location", f"{scratch_dir}/t"]) == 0
    n = fact.order_fact(spark, folder).count()
    assert spark.table(name).count() == n
    assert main(["export", "--tables", folder, "--out", f"{scratch_dir}/csv",
                 "--date", "2022-01-02"]) == 0
    assert spark.read.text(f"{scratch_dir}/csv").count() > n


def test_daily_job_from_seven_paths(spark, scratch_dir):
    files = {}
    for _, name, no, line, _ in golden.landed_lines():
        files.setdefault(extract_of(name), []).append((no, line))
    paths = {}
    for i, (extract, table) in enumerate(EXTRACT_TABLES.items()):
        paths[table] = f"{scratch_dir}/any name {i}.txt"
        with open(paths[table], "w") as out:
            out.write("\n".join(line for _, line in sorted(files[extract])) + "\n")
    name = f"daily_{uuid.uuid4().hex[:8]}"
    rows = loads.run_daily_ingest(spark, paths, name, "2022-01-02", f"{scratch_dir}/fact")
    lines = spark.createDataFrame(golden.landed_lines(), golden.LINE_SCHEMA)
    expected = ingest.order_fact_from_lines(spark, {"extract_lines": lines}, "2022-01-02")
    assert rows.count() > 0
    assert sorted(map(repr, rows.collect())) == sorted(map(repr, expected.collect()))
    items = open(paths["order_items"]).read()
    for short in ("x", "x,1,p1", "   "):
        open(paths["order_items"], "w").write(items + short + "\n")
        with pytest.raises(Exception, match="missing fields"):
            loads.run_daily_ingest(spark, paths, name, "2022-01-03", f"{scratch_dir}/fact")
    open(paths["order_items"], "w").write(items.replace(items.split("\n")[0], "", 1))  # a blank line as header
    assert tables_from_files(spark, paths).items.count() == items.count("\n") - 1
    open(paths["shop_orders"], "w").write("order,customer\n")
    with pytest.raises(ValueError, match="no data lines"):
        loads.run_daily_ingest(spark, paths, name, "2022-01-03", f"{scratch_dir}/fact")
    assert spark.table(name).count() == len(expected.collect())
    spark.sql(f"DROP TABLE {name}")


def extract_of(file_name):
    return file_name.rsplit("/", 1)[-1].rsplit("_", 1)[0]


def test_replacing_a_partition_builds_its_batch_once(spark, scratch_dir):
    from orderflow.sinks.tables import overwrite_partition
    name = _name()
    batch = fact.order_fact(spark, data_dir("sf0.001"), "2022-01-02").limit(20)
    overwrite_partition(batch, name, "2022-01-02", f"{scratch_dir}/table")
    built = f"{scratch_dir}/built"

    def seen(status):
        with open(built, "a") as file:
            file.write("x")
        return True
    counted = batch.where(F.udf(seen, "boolean")("order_status"))
    overwrite_partition(counted, name, "2022-01-02")
    with open(built) as file:
        assert spark.table(name).count() == len(file.read()) == 20
    spark.sql(f"DROP TABLE {name}")
