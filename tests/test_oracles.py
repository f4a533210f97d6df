"""Jobs against the DuckDB SQL that states their results, over the sf0.01 tables."""

import glob
import os
from pathlib import Path

from decimal import Decimal

import duckdb
import pandas as pd
import pytest

from benchlake.plans import experiments, runs, timings
from benchlake.plans.retail import load

SQL = Path(__file__).resolve().parent.parent / "benchlake" / "plans" / "sql"

CASES = [
    ("machine_derived_limits.sql", experiments.host_derived_limits),
    ("shard_routes.sql", load.route_retail_shards),
    ("duplicate_result_files.sql", runs.find_duplicate_result_files),
    ("dimension_ids.sql", runs.resolve_dimension_ids),
    ("config_sections.sql", experiments.parse_config_sections),
    ("statement_timings.sql", timings.statements),
    ("late_result_files.sql", runs.late_result_files),
    ("run_fact.sql", runs.accepted_runs),
]


def _value(v):
    if v is None or (not isinstance(v, (list, tuple)) and pd.isna(v)):
        return None
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).isoformat()
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, (int, float, Decimal)) or hasattr(v, "dtype"):
        f = float(v)
        return str(int(f)) if f.is_integer() else str(round(f, 6))
    return str(v)


def _canon(df: pd.DataFrame, cols) -> list:
    return sorted((tuple(_value(v) for v in row) for row in df[cols].itertuples(index=False)), key=repr)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(f"{sf001}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM '{f}'")
    return con


@pytest.mark.parametrize("sql_file,job", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, duck, sql_file, job):
    got = job(spark, sf001).toPandas()
    want = duck.execute((SQL / sql_file).read_text()).fetchdf()
    cols = list(got.columns)
    assert _canon(got, cols) == _canon(want, cols)
