"""Timed runs of the retail query set.

The suite derives the warehouse once (written as Parquet below the job
folder), then runs each query in order.  A query's rows never reach the
driver: the result is written to the ``noop`` sink while an observation
counts its rows, and the wall time around that action is the statement's
time.  A failing query is recorded with status ``error`` and the suite goes
on.  Timing rows are appended per revision and scale.
"""

from __future__ import annotations

import re
import time
from decimal import Decimal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from benchlake.plans.retail.derive import RetailCatalog, write_retail_tables
from benchlake.plans.retail.queries import QUERIES
from benchlake.workspace import job_folder

TIMING_SCHEMA = T.StructType([
    T.StructField("revision", T.StringType()), T.StructField("scale", T.IntegerType()),
    T.StructField("query", T.StringType()), T.StructField("statement", T.IntegerType()),
    T.StructField("status", T.StringType()), T.StructField("row_count", T.LongType()),
    T.StructField("elapsed_ms", T.DecimalType(15, 3)),
])


def suite_order(names) -> list[str]:
    """Query names in ascending query number, ``a`` before ``b``."""
    def key(n: str):
        m = re.match(r"q(\d+)([a-z]*)(?:_|$)", n)
        return (int(m.group(1)), m.group(2)) if m else (10 ** 6, n)
    return sorted(names, key=key)


def time_query(df: DataFrame) -> tuple[str, int | None, Decimal]:
    """Run ``df`` to the ``noop`` sink; return status, row count and wall milliseconds."""
    obs = Observation()
    start = time.perf_counter()
    try:
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format("noop").mode("overwrite").save()
        rows = obs.get["rows"]
        status = "ok"
    except Exception:
        rows, status = None, "error"
    ms = Decimal(f"{(time.perf_counter() - start) * 1000:.3f}")
    return status, rows, ms


def run_suite(spark: SparkSession, catalog, queries=QUERIES, revision: str = "local", scale: int = 1,
              target: str | None = None) -> DataFrame:
    """Run every query once in suite order; one timing row per statement."""
    rows = []
    for name in suite_order(queries):
        try:
            df = queries[name](catalog)
        except Exception:
            rows.append((revision, scale, name, 1, "error", None, Decimal("0.000")))
            continue
        status, count, ms = time_query(df)
        rows.append((revision, scale, name, 1, status, count, ms))
    out = spark.createDataFrame(rows, TIMING_SCHEMA)
    if target:
        out.write.mode("append").partitionBy("revision", "scale").parquet(target)
    return out


def run_query_suite(spark: SparkSession, data_dir: str, revision: str = "local", scale: int = 1) -> DataFrame:
    """Derive the retail tables, run the query set in order, record per-statement timings."""
    root = job_folder(spark, "query_suite")
    stored = write_retail_tables(RetailCatalog(spark, data_dir), f"{root}/tables")
    return run_suite(spark, stored, revision=revision, scale=scale, target=f"{root}/timings")
