"""Loading result files, settings sheets and catalogs, and restoring runs."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from benchlake.plans import backup, catalogs, settings_csv
from benchlake.plans.runs import RUN_COLUMNS, append_runs, retry_quarantined, validate_submissions
from benchlake.sources import result_files
from benchlake.sources.tables import Tables

#: Made-up result files: damaged, empty, oddly named, with errors of several types.
FILES = {
    "bm-a-7.json": '{"timestamp_ms": 1736121600123, "jobs": [{"error": 0}, {"error": 5}, {"error": "5"}, {}]}\n',
    "bm-a-8.json": '{"timestamp_ms": 17361216',
    "bm-a-9.json": "",
    "notes 1+1%20.json": '{"jobs": 3}',
    "-2.json": "[1, 2]",
    "b-99999999999999999999.json": '{"jobs": [], "jobs": [{"error": 1.5}]}',
    "c-1.JSON": "{} {}",
}
FINISHED = dt.datetime(2025, 1, 6, 0, 0, 0, 123000)
ROWS = {
    "bm-a-7.json": ("bm-a", 7, True, FINISHED, 4, 1), "bm-a-8.json": ("bm-a", 8, False, None, None, None),
    "bm-a-9.json": ("bm-a", 9, False, None, None, None), "notes 1+1%20.json": (None, None, True, None, None, None),
    "-2.json": ("", 2, True, None, None, None), "b-99999999999999999999.json": ("b", None, True, None, 1, 1),
    "c-1.JSON": (None, None, False, None, None, None),
}


def by_name(df):
    rows = df.withColumn("finished_at", F.col("finished_at").cast("timestamp_ntz")).collect()
    return {r.result_file: (tuple(r)[1:-1], r.data) for r in rows} if len({r.result_file for r in rows}) == len(rows) else rows


def test_result_files_load_once_and_alike_as_a_stream(spark, scratch):
    inbox = Path(scratch, "inbox")
    inbox.mkdir()
    for name, text in FILES.items():
        (inbox / name).write_text(text)
    want = {n: (ROWS[n], FILES[n]) for n in FILES}
    spark.conf.set(result_files.REPEATED_NAMES, True)
    assert by_name(result_files.read_result_files(spark, str(inbox))) == want
    spark.conf.unset(result_files.REPEATED_NAMES)
    assert by_name(result_files.load_result_files(spark, str(inbox), f"{scratch}/out", files_per_batch=2)) == want
    written = {p: p.stat().st_mtime_ns for p in Path(scratch, "out", "files").rglob("*.parquet")}
    (inbox / "late-1.json").write_text("{}")
    assert by_name(result_files.load_result_files(spark, str(inbox), f"{scratch}/out")) == want | {
        "late-1.json": (("late", 1, True, None, None, None), "{}")}
    assert all(p.stat().st_mtime_ns == t for p, t in written.items())


def test_result_files_of_several_folders_load_once(spark, scratch):
    for i, (name, text) in enumerate(FILES.items()):
        Path(scratch, "inbox", str(i % 2)).mkdir(parents=True, exist_ok=True)
        Path(scratch, "inbox", str(i % 2), name).write_text(text)
    targets = {f"{scratch}/inbox/{i}": f"{scratch}/out/{i}" for i in range(2)}
    assert by_name(result_files.load_result_folders(spark, targets)) == {n: (ROWS[n], FILES[n]) for n in FILES}
    Path(scratch, "inbox", "1", "late-1.json").write_text("{}")
    written = set(Path(scratch, "out").rglob("*.parquet"))
    assert len(by_name(result_files.load_result_folders(spark, targets))) == len(FILES) + 1
    assert {p.parts[-4] for p in set(Path(scratch, "out").rglob("*.parquet")) - written} == {"1"}
    assert spark.conf.get(result_files.REPEATED_NAMES, "false") == "false"


def test_settings_csv_in_either_spelling(spark, scratch):
    Path(scratch, "sheet.csv").write_text(
        "disk_size_gb,vm_disk,VM-instance-type,vm_cpus,rotational,kernel_max_sectors_kb,disk_kernel_queue_depth,disk_kernel_read_ahead_kb,"
        "disk_kernel_nr_requests,disk_kernel_wbt_lat_usec,io-scheduler,disk_kernel_mq-deadline_fifo_batch,mq-deadline_writes_starved,"
        "disk_kernel_bfq_low_latency,comment\n"
        "64,m_64,m,x8,0,512,64,128,128,0,none,NULL,,NULL,first\n"
        "64, m_64 ,m,8,0,256,64,128,128,0,mq-deadline,16,2,NULL,last\n"
        "64,m_64,m,8,0,1,64,128,128,0,cfq, NULL,,NULL,unknown scheduler\n"
        ",NULL,m,8,0,1,64,128,128,0,none,NULL,,NULL,no key\n"
        "32,n_32,n,,0,lots,64,128,128,0,bfq,NULL,,1,\"no, number\"\n")
    good = settings_csv.load_settings_csv(spark, f"{scratch}/sheet.csv", f"{scratch}/out")
    assert [tuple(r) for r in good.collect()] == [("m_64", "m", 8, 64, 256, 128, 64, 0, 128, 0, "mq-deadline", 16, 2, None)]
    bad = {r.disk_kernel_max_sectors_kb + str(r.vm_disk): (r.disk_kernel_mqdeadline_fifo_batch, r.reasons)
           for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()}
    assert bad == {"1m_64": (" NULL", ["bad_scheduler", "repeated_key"]), "1NULL": ("NULL", ["bad_key"]), "lotsn_32": ("NULL", ["missing_setting"])}
    Path(scratch, "twice.csv").write_text("vm_disk,queue_depth,disk_kernel_queue_depth\n")
    with pytest.raises(ValueError, match="same column"):
        settings_csv.read_settings_csv(spark, f"{scratch}/twice.csv")


@pytest.mark.parametrize(("column", "value", "reasons"), [
    ("size_gb", 0, ["not_positive"]), ("burst_iops", -1, ["not_positive"]), ("provisioned_tput_mbps", None, ["missing_value"]),
    ("tier_name", None, []), ("size_gb", None, ["missing_value"]), ("disk_id", 0, [])])
def test_disk_rules(spark, column, value, reasons):
    row = {"disk_id": 1, "tier_name": "p", "size_gb": 4, "provisioned_iops": 1, "burst_iops": 1, "provisioned_tput_mbps": 1, "burst_tput_mbps": 1}
    disks = spark.createDataFrame([row | {column: value}], "disk_id long, tier_name string, size_gb int, provisioned_iops int, "
                                  "burst_iops int, provisioned_tput_mbps int, burst_tput_mbps int")
    got = catalogs.check_catalog(disks, "disk", "disk_id", "size_gb", catalogs.DISK_RULES).first()
    assert (got.reasons, got.accepted, got.ambiguous) == (reasons, not reasons, False)


def test_ambiguous_rows_and_several_broken_rules(spark):
    rows = spark.createDataFrame([(1, "a", None, -1), (2, "a", 1, 1), (3, None, 1, 1), (4, None, 1, 1), (5, "A", 0, 0)], "id long, key string, x int, y int")
    rules = [catalogs.positive("x", "y"), catalogs.required("x", "key")]
    got = {r.id: (r.reasons, r.ambiguous) for r in catalogs.check_catalog(rows, "c", "id", "key", rules).collect()}
    assert got == {1: (["missing_value", "not_positive"], True), 2: ([], True), 3: (["missing_value"], False),
                   4: (["missing_value"], False), 5: (["not_positive"], False)}


def test_a_backup_that_repeats_an_id_writes_nothing(spark, scratch):
    columns = {c: F.lit(None).cast("string") for c in RUN_COLUMNS}
    runs = spark.createDataFrame([(3,), (None,), (None,)], "run_id long").withColumns(columns)
    restored = backup.restore_runs(runs, f"{scratch}/run").collect()
    assert sorted((r.run_id, r.restored) for r in restored) == [(3, True), (4, False), (5, False)]
    with pytest.raises(ValueError, match="more than once: 3"):
        backup.restore_runs(runs.union(runs), f"{scratch}/again")
    assert not Path(scratch, "again").exists()


def test_quarantined_runs_are_recovered_once(spark, sf0001, scratch):
    t = Tables(spark, sf0001)
    machines, disks, formulas = t["machine_types"], t["disk_tiers"], t["settings_formulas"]
    full = validate_submissions(t["run_submissions"], machines, disks, formulas)
    before, _ = append_runs(spark, validate_submissions(t["run_submissions"], machines.filter("vm_id % 2 = 0"), disks, formulas), scratch)
    before = {tuple(r) for r in before.select("run_id", "result_file", "arrived_at").collect()}
    found = retry_quarantined(spark, scratch, machines, disks, formulas).collect()
    recovered = [r for r in found if r.recovered]
    assert recovered and all(r.reasons == [] and r.vm_id % 2 for r in recovered)
    assert sorted(r.run_id for r in recovered) == list(range(len(before) + 1, len(before) + len(recovered) + 1))
    after = {tuple(r) for r in spark.read.parquet(f"{scratch}/run").select("run_id", "result_file", "arrived_at").collect()}
    assert before < after and len(after) == full.filter("accepted").count()
    assert spark.read.parquet(f"{scratch}/quarantine").count() == full.filter("not accepted").count() == len(found) - len(recovered)
    assert not any(r.recovered for r in retry_quarantined(spark, scratch, machines, disks, formulas).collect())
