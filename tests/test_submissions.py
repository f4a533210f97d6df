"""Submissions that were once lost or wrongly accepted, and merges after an interruption."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from benchlake.functions.docs import valid_document
from benchlake.plans.runs import QUARANTINE_COLUMNS, VersionedTable, append_runs, validate_submissions
from benchlake.sources.tables import SCHEMAS, Tables


@pytest.mark.parametrize(("text", "valid"), [
    ('{"a":1}', True), ('[1, {"b":[]}]', True), ("3", True), ('{"a":1,"a":2}', True), ('{"a":{"b":1}} ', True),
    ('{"a":1} xyz', False), ('{"a":1', False), ("1,2", False), ('1,"e":2', False), ("", False), ("  ", False), (None, False),
    ('{"a":1}{"b":2}', False), ("{a}", False),
    ('{"12":1,"7" :2}', True), ('{"a\\"12":1}', True), ('{"12":01}', False), ('{"a"12":1}', False), ('["12":1]', False), ('{"12":1,}', False),
])
def test_only_one_whole_json_value_is_valid(spark, text, valid):
    row = spark.createDataFrame([(text,)], "data string").select(valid_document().alias("v")).first()
    assert bool(row.v) is valid


def test_a_large_document_is_valid(spark):
    big = spark.range(1).select(F.concat(F.lit("["), F.repeat(F.lit('"' + "x" * 1024 + '",'), 40 * 1024), F.lit("0]")).alias("data"))
    assert big.select(valid_document().alias("v")).first().v


def test_quarantine_keeps_what_was_sent(spark, sf0001, scratch):
    t = Tables(spark, sf0001)
    # Made up for the test: a queue depth that is no integer.
    sent = t["run_submissions"].limit(1).withColumn("disk_kernel_queue_depth", F.lit("1.5"))
    sent = sent.select([F.col(f.name).cast(f.dataType) for f in SCHEMAS["run_submissions"]])
    checked = validate_submissions(sent, t["machine_types"], t["disk_tiers"], t["settings_formulas"])
    _, rejected = append_runs(spark, checked, scratch)
    assert rejected.columns == QUARANTINE_COLUMNS
    row = rejected.first()
    assert row.disk_kernel_queue_depth == "1.5"
    assert "bad_setting" in row.reasons


def test_merges_go_on_after_an_interrupted_write(spark, scratch):
    table = VersionedTable(spark, scratch)
    table.commit(spark.range(1))
    spark.range(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/v=2")
    assert table.current().count() == 1
    table.commit(spark.range(3))
    assert table.current().count() == 3
