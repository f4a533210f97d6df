"""Hand-worked cases and properties of the operators, on small rows the tests build."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from benchlake.functions.settings import KERNEL_COLUMNS, scheduler_ok
from benchlake.plans import analysis, experiments, runs, timings
from benchlake.plans.retail import queries as Q
from benchlake.sources import flatfiles


def test_flat_line_latin1_and_trailing_empty(spark):
    line = "1|CÔTE||".encode("latin-1")  # made-up shard line for the test
    df = spark.createDataFrame([("t_1_1.dat", 1, bytearray(line))], "file_name string, line_no int, line binary")
    text = F.decode(F.col("line"), "ISO-8859-1")
    fields = df.select(flatfiles.split_line(text).alias("f")).first()["f"]
    assert fields == ["1", "CÔTE", ""]


def test_flat_file_reader_round_trip(spark, scratch):
    path = f"{scratch}/inventory_1_2.dat"
    with open(path, "wb") as fh:
        fh.write("2451547|10|0|575|\n2451547|20|1||\n".encode("latin-1"))
    rows = flatfiles.read_flat_table(spark, path, "inventory").orderBy("inv_item_sk").collect()
    assert [tuple(r) for r in rows] == [(2451547, 10, 0, 575), (2451547, 20, 1, None)]


def test_flat_lines_reject_wrong_field_count(spark):
    df = spark.createDataFrame([("inventory_1_1.dat", 1, bytearray(b"1|2|3|"))],
                               "file_name string, line_no int, line binary")
    with pytest.raises(Exception):
        flatfiles.parse_flat_lines(df, "inventory").collect()


def test_shard_routing(spark):
    df = spark.createDataFrame([("web_sales_1_2.dat",), ("web_sales.dat",), ("README.txt",)], "file_name string")
    got = {r.file_name: r.t for r in df.select("file_name", flatfiles.shard_table(F.col("file_name")).alias("t")).collect()}
    assert got == {"web_sales_1_2.dat": "web_sales", "web_sales.dat": None, "README.txt": None}


def test_time_lines(spark):
    # made-up query output for the test: an echoed file name, an error, two timed statements
    text = "generated_queries/14.sql\nTime: 1234.567 ms (00:01.235)\nERROR:  canceled\nTime: 5 ms\nTime:x 9 ms\n"
    logs = spark.createDataFrame(
        [("h", "r", 1, dt.datetime(2025, 1, 1), "14.out", text)],
        "host string, revision string, scale int, pass_started_at timestamp, query_file string, log_text string")
    rows = timings.extract_timings(logs).orderBy("statement").collect()
    assert [(r.query, r.statement, r.elapsed_ms) for r in rows] == [
        (14, 1, Decimal("1234.567")), (14, 2, Decimal("5.000"))]


def test_timing_csv_round_trip(spark, scratch):
    t = spark.createDataFrame([("REL_15_STABLE", 1, 3, Decimal("12.500"))],
                              "revision string, scale int, query int, elapsed_ms decimal(15,3)")
    timings.write_timing_csv(t, f"{scratch}/csv")
    back = timings.read_timing_csv(spark, f"{scratch}/csv").collect()
    assert [tuple(r) for r in back] == [("REL_15_STABLE", 1, 3, Decimal("12.500"))]
    # A <revision>_<scale>.csv file splits at the last underscore.
    with open(f"{scratch}/REL_15_STABLE_1.csv", "w") as fh:
        fh.write("7,1.5\n")
    named = timings.read_timing_csv(spark, f"{scratch}/REL_15_STABLE_1.csv").collect()
    assert [tuple(r) for r in named] == [("REL_15_STABLE", 1, 7, Decimal("1.500"))]


def test_huge_pages_and_truncation(spark):
    m = spark.createDataFrame([(1, "x", 8.0, 4)], "vm_id long, instance_type string, memory_gib double, ncpu int")
    r = experiments.derived_limits(m).first()
    assert (r.memory_bytes, r.huge_pages, r.readers) == (8 * 2 ** 30, 3277, 3)
    assert spark.range(1).select(F.lit(22.5).cast("long").alias("v")).first().v == 22


def _axes(spark, rows):
    return spark.createDataFrame(rows, "grid_id long, axis_no int, setting string, value_no int, value string")


def test_grid_expansion_laws(spark):
    rows = [(1, 1, "disk_kernel_queue_depth", 1, "16"), (1, 1, "disk_kernel_queue_depth", 2, "32"),
            (1, 2, "disk_kernel_io_scheduler", 1, "mq-deadline"), (1, 2, "disk_kernel_io_scheduler", 2, "none"),
            (1, 3, "disk_kernel_mqdeadline_writes_starved", 1, "2"),
            (1, 3, "disk_kernel_mqdeadline_writes_starved", 2, "1"),
            (1, 3, "disk_kernel_mqdeadline_writes_starved", 2, "1")]  # a repeated axis value
    g = experiments.expand_grid(_axes(spark, rows)).orderBy("ordinal").collect()
    assert len(g) == 2 * 2 * 2
    assert [r.ordinal for r in g] == list(range(1, 9))
    r1, r2 = g[0].asDict(), g[1].asDict()
    assert {k for k in r1 if r1[k] != r2[k]} == {"ordinal", "kernel_mqdeadline_writes_starved"}
    assert g[0].kernel_read_ahead_kb is None
    valid = experiments.valid_agenda(experiments.expand_grid(_axes(spark, rows)))
    # 'none' rows lose the option and collapse: 2 depths x (2 deadline + 1 none).
    assert valid.count() == 6
    assert valid.filter(~scheduler_ok()).count() == 0


def test_grid_counts_on_data(spark, sf001):
    g = experiments.plan_setting_grid(spark, sf001)
    counts = {r.grid_id: r["count"] for r in g.groupBy("grid_id").count().collect()}
    assert counts == {1: 2592, 2: 12}
    v = experiments.plan_valid_grid(spark, sf001)
    assert {r.grid_id: r["count"] for r in v.groupBy("grid_id").count().collect()} == {1: 648, 2: 12}


def _subs(spark, rows):
    from benchlake.sources.tables import SCHEMAS
    return spark.createDataFrame(rows, SCHEMAS["run_submissions"])


def _sub(**kw):
    base = dict(result_file="h-1.json", host="h", arrived_at=dt.datetime(2025, 1, 1), schedtool=None, settings=1,
                workload_id=1, workload_size="small", disk_size_gb=8, disk_device="/dev/x",
                vm_instance_type="a", nr_hw_queues=None, data='{"jobs": []}')
    for s in ("max_sectors_kb", "read_ahead_kb", "queue_depth", "wbt_lat_usec", "nr_requests", "rotational",
              "io_scheduler", "mqdeadline_fifo_batch", "mqdeadline_writes_starved", "bfq_low_latency"):
        base["disk_kernel_" + s] = None
    base.update(kw)
    from benchlake.sources.tables import SCHEMAS
    return tuple(base[f.name] for f in SCHEMAS["run_submissions"].fields)


def test_validation_reasons(spark):
    machines = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b")], "vm_id long, instance_type string")
    disks = spark.createDataFrame([(1, 8), (2, 16), (3, 16)], "disk_id long, size_gb int")
    formulas = spark.createDataFrame([(1,)], "formula_id long")
    rows = [
        _sub(result_file="ok.json"),
        _sub(result_file="ok.json"),  # an exact repeat counts once
        _sub(result_file="kyber.json", disk_kernel_io_scheduler="kyber"),
        _sub(result_file="bfq.json", disk_kernel_io_scheduler="bfq", disk_kernel_mqdeadline_fifo_batch="8"),
        _sub(result_file="bad.json", disk_kernel_queue_depth="1.5", vm_instance_type="b", disk_size_gb=99,
             settings=None, workload_id=None, data="{truncated"),
    ]
    checked = runs.validate_submissions(_subs(spark, rows), machines, disks, formulas)
    got = {r.result_file: r.reasons for r in checked.collect()}
    assert got == {
        "ok.json": [],
        "kyber.json": ["bad_scheduler"],
        "bfq.json": ["bad_scheduler"],
        "bad.json": ["ambiguous_vm", "bad_document", "bad_setting", "missing_workload", "unknown_disk",
                     "unknown_formula"],
    }
    ok = checked.filter("accepted").first()
    assert (ok.kernel_max_sectors_kb, ok.kernel_io_scheduler, ok.kernel_mqdeadline_fifo_batch, ok.schedtool) == (
        512, "none", None, False)


def test_carry_forward(spark):
    df = spark.createDataFrame([("h", 1, "16"), ("h", 2, None), ("h", 3, "0")], "host string, o int, v string")
    plain = runs.carry_forward(df, ["v"], "host", [F.col("o")]).orderBy("o").collect()
    assert [r.v for r in plain] == ["16", "16", "0"]
    falsy = runs.carry_forward(df, ["v"], "host", [F.col("o")], falsy_is_missing=True).orderBy("o").collect()
    assert [r.v for r in falsy] == ["16", "16", "16"]


def test_sessions_match_brute_force(spark):
    import random
    rnd = random.Random(7)
    rows = []
    for host in ("hot", "a", "b"):
        t = 0
        for i in range(400 if host == "hot" else 40):
            t += rnd.choice([60, 3600, 5 * 3600, 6 * 3600, 6 * 3600 + 1, 20 * 3600, 0])
            rows.append((host, dt.datetime(2025, 1, 1) + dt.timedelta(seconds=t), len(rows)))
    df = spark.createDataFrame(rows, "host string, ts timestamp, id long")
    got = {(r.host, r.session_no): (r.started_at, r.ended_at, r.runs)
           for r in analysis.sessionize(df, "host", "ts", "id", 6 * 3600).collect()}
    want = {}
    for host in ("hot", "a", "b"):
        evs = sorted((ts, i) for h, ts, i in rows if h == host)
        sessions, prev = [], None
        for ts, _ in evs:
            if prev is None or (ts - prev).total_seconds() > 6 * 3600:
                sessions.append([ts, ts, 0])
            sessions[-1][1] = ts
            sessions[-1][2] += 1
            prev = ts
        for n, (a, b, c) in enumerate(sessions, 1):
            want[(host, n)] = (a, b, c)
    assert got == want


def test_latency_percentiles_brute_force(spark):
    docs_ = [
        '{"jobs": [{"read": {"clat_ns": {"bins": {"100": 3, "200": 1}}}, "write": {"clat_ns": {"bins": {}}}}]}',
        '{"jobs": [{"read": {"clat_ns": {"bins": {"150": 2, "100": 1}}}, "write": "x"}]}',
    ]
    df = spark.createDataFrame([(1, 1, 1, "s", d) for d in docs_],
                               "vm_id long, disk_id long, workload_id int, workload_size string, data string")
    r = analysis.latency_percentiles(df).collect()
    assert len(r) == 1
    # merged read bins: 100 x4, 150 x2, 200 x1 -> 7 ios
    assert (r[0].ios, r[0].p50_ns, r[0].p90_ns, r[0].p99_ns) == (7, 100, 200, 200)


def test_q21_ratio_rule(spark):
    dd = spark.createDataFrame(
        [(1, dt.date(2000, 3, 1)), (2, dt.date(2000, 3, 20))], "d_date_sk long, d_date date")
    inv = spark.createDataFrame(
        [(1, 1, 0, 100), (2, 1, 0, 80), (1, 2, 0, 100), (2, 2, 0, 190)],
        "inv_date_sk long, inv_item_sk long, inv_warehouse_sk long, inv_quantity_on_hand long")
    t = {"date_dim": dd, "inventory": inv,
         "warehouse": spark.createDataFrame([(0, "W")], "w_warehouse_sk long, w_warehouse_name string"),
         "item": spark.createDataFrame([(1, "I1"), (2, "I2")], "i_item_sk long, i_item_id string")}
    real = {r.i_item_id for r in Q.q21(t).collect()}
    integer = {r.i_item_id for r in Q.q21(t, integer_division=True).collect()}
    assert real == {"I1"} and integer == {"I2"}


def test_bucketed_carry_forward_matches_window(spark, sf001):
    from benchlake.sources.tables import read_table

    subs = read_table(spark, sf001, "run_submissions").dropDuplicates()
    rows = subs.withColumn("ordinal", runs.sweep_ordinal(F.col("result_file")))
    cols = ["disk_kernel_queue_depth", "disk_kernel_bfq_low_latency", "disk_kernel_io_scheduler"]
    order = [F.col("ordinal").asc_nulls_first(), F.col("arrived_at"), F.col("result_file"),
             F.col("data").asc_nulls_first()]
    keep = ["result_file", "arrived_at", "data", *cols]
    plain = runs.carry_forward(rows, cols, "host", order).select(*keep)
    bucketed = runs.carry_forward_bucketed(rows, cols, "host", "ordinal",
                                           ["ordinal", "arrived_at", "result_file", "data"], bucket_size=7).select(*keep)
    assert plain.exceptAll(bucketed).count() == 0 and bucketed.exceptAll(plain).count() == 0
