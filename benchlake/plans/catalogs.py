"""Checks of the machine and disk catalogs before they are loaded.

The results database declared its rules with the tables.  Here they are data: a
rule names the columns it looks at and when a value breaks it, and any table can
be checked against any list of rules.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from benchlake.sources.tables import Tables


@dataclass(frozen=True)
class Rule:
    """``code`` is the reason given when ``broken`` holds for any of the columns; a null result breaks nothing."""

    code: str
    columns: Sequence[str]
    broken: Callable[[Column], Column]


def required(*columns: str) -> Rule:
    return Rule("missing_value", columns, lambda c: c.isNull())


def positive(*columns: str) -> Rule:
    return Rule("not_positive", columns, lambda c: c <= 0)


DISK_LIMITS = ("provisioned_iops", "burst_iops", "provisioned_tput_mbps", "burst_tput_mbps")
DISK_RULES = (required("disk_id", "size_gb", *DISK_LIMITS), positive("size_gb", *DISK_LIMITS))
MACHINE_RULES = (required(
    "vm_id", "instance_type", "ncpu", "memory_gib", "max_iops", "max_tput_mbps", "default_max_sectors_kb", "default_nr_requests",
    "default_read_ahead_kb", "default_queue_depth", "default_scheduler", "default_wbt_lat_usec"),)


def broken_rules(rules: Sequence[Rule]) -> Column:
    """The sorted codes of the rules that a row breaks, each once."""
    found = [F.when(F.coalesce(rule.broken(F.col(c)), F.lit(False)), F.lit(rule.code)) for rule in rules for c in rule.columns]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*found))))


def check_catalog(rows: DataFrame, name: str, id_col: str, key: str, rules: Sequence[Rule]) -> DataFrame:
    """Every row's broken rules, and whether another row has the same ``key``, so that a lookup by it fails."""
    sizes = rows.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    return rows.join(sizes, F.col(key) == F.col("_key"), "left").select(
        F.lit(name).alias("catalog"), F.col(id_col).cast("bigint").alias("id"), broken_rules(rules).alias("reasons"),
        F.coalesce(F.col("_n") > 1, F.lit(False)).alias("ambiguous"),
    ).select("catalog", "id", "reasons", (F.size("reasons") == 0).alias("accepted"), "ambiguous")


def check_dimension_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check both catalogs of a data folder."""
    t = Tables(spark, data_dir)
    return check_catalog(t["disk_tiers"], "disk", "disk_id", "size_gb", DISK_RULES).union(
        check_catalog(t["machine_types"], "machine", "vm_id", "instance_type", MACHINE_RULES))
