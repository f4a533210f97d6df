"""Jobs over measures of the run documents: right results, and no document read more than once."""

import datetime as dt

import pytest

from benchlake.functions.settings import KERNEL_COLUMNS, SETTINGS
from benchlake.plans import analysis
from benchlake.plans import runs as run_plans

CUT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc).timestamp()


@pytest.fixture(scope="module")
def runs(spark):
    """Made up for the test: 20 runs a day apart around the turn of the year, alike but for the last one's IOPS."""
    kinds = ", ".join(f"{s.column} {'int' if s.numeric else 'string'}" for s in SETTINGS)
    rows = [(i, "h", 1, 2, 3, "4k", *[None] * len(KERNEL_COLUMNS),
             f'{{"timestamp_ms": {int(CUT + 86400 * (i - 10)) * 1000}, "jobs": [{{"read": {{"iops": {900 if i == 19 else 100 + i % 2}}}}}]}}') for i in range(20)]
    return spark.createDataFrame(rows, f"run_id long, host string, vm_id long, disk_id long, workload_id int, workload_size string, {kinds}, data string")


def reads_documents(df):
    return "parse_json" in df._jdf.queryExecution().toString()


def test_predictions_read_each_document_once(runs):
    found = analysis.predict_iops(runs)
    assert not reads_documents(found)
    rows = found.orderBy("run_id").collect()
    assert [r.run_id for r in rows] == list(range(10, 20)) and rows[-1].total_iops == 900
    assert all(r.predicted_iops == pytest.approx((101 * 102) ** 0.5 - 1) for r in rows)


def test_sessions_read_each_document_once(runs):
    found = analysis.sweep_sessions_of(runs)
    assert not reads_documents(found)
    assert [(r.session_no, r.runs) for r in found.orderBy("session_no").collect()] == [(i, 1) for i in range(1, 21)]


def test_sessions_sort_no_documents_for_ids(spark, sf0001, monkeypatch):
    numbered = analysis.sweep_sessions_of(analysis.accepted_runs(spark, sf0001)).collect()
    monkeypatch.setattr(run_plans, "number_runs", None)
    assert sorted(analysis.sweep_sessions(spark, sf0001).collect()) == sorted(numbered) != []


def test_outliers_read_each_document_once(runs):
    found = analysis.outliers(runs)
    assert not reads_documents(found)
    assert [(r.run_id, r.total_iops, r.group_runs) for r in found.collect()] == [(19, 900.0, 20)]


def test_totals_sort_no_documents_for_ids(spark, sf0001, monkeypatch):
    numbered = analysis.accepted_runs(spark, sf0001)
    want = [sorted(f(numbered).collect()) for f in (analysis.outliers, analysis.best_settings_of)]
    monkeypatch.setattr(run_plans, "number_runs", None)
    assert [sorted(f(spark, sf0001).collect()) for f in (analysis.run_metric_outliers, analysis.best_settings)] == want


def test_only_documents_that_share_an_arrival_order_ids(spark):
    """Made up for the test: equal arrivals and names, also null ones, are told apart by their documents."""
    day = dt.datetime(2026, 1, 1)
    rows = [(day, "b", "1"), (day, "a", "3"), (day, "a", "2"), (None, None, "5"), (None, None, "4"), (day + dt.timedelta(1), "a", "0")]
    runs = spark.createDataFrame([(*r, r[2]) for r in rows], "arrived_at timestamp, result_file string, data string, mark string")
    assert [r.mark for r in run_plans.number_measured(runs).orderBy("run_id").collect()] == ["4", "5", "2", "3", "1", "0"]
    alone = run_plans.number_measured(runs.filter("mark in ('0', '1', '3')"))
    assert alone.columns == ["arrived_at", "result_file", "mark", "run_id"]
    assert [r.mark for r in alone.orderBy("run_id").collect()] == ["3", "1", "0"]
