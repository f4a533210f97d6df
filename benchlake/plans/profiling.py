"""Post-load statistics of the submissions table, exact or sketched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from benchlake.operators.profile import approx_profile_columns, profile_columns
from benchlake.sources.tables import read_table


def profile_run_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the submissions: rows, nulls, exact distinct values, min and max."""
    return profile_columns(read_table(spark, data_dir, "run_submissions"))


def approx_profile_run_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheap per-column statistics of the submissions with sketched distinct counts."""
    return approx_profile_columns(read_table(spark, data_dir, "run_submissions"))
