"""Parquet tables of the benchmark data folder, read with declared schemas.

Every table is read with an explicit ``StructType`` so that no job depends on
schema inference, and Parquet column pruning and filter pushdown apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _I, _L, _D, _B, _TS, _BIN = (
    T.StringType(),
    T.IntegerType(),
    T.LongType(),
    T.DoubleType(),
    T.BooleanType(),
    T.TimestampType(),
    T.BinaryType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


#: Names of the ten block-device settings, in the order the results fact keeps them.
SETTING_SUFFIXES = (
    "max_sectors_kb",
    "read_ahead_kb",
    "queue_depth",
    "wbt_lat_usec",
    "nr_requests",
    "rotational",
    "io_scheduler",
    "mqdeadline_fifo_batch",
    "mqdeadline_writes_starved",
    "bfq_low_latency",
)

SCHEMAS: dict[str, T.StructType] = {
    "machine_types": _schema(
        ("vm_id", _L), ("instance_type", _S), ("ncpu", _I), ("memory_gib", _D),
        ("max_data_disks", _I), ("max_iops", _I), ("max_tput_mbps", _D),
        ("burst_iops", _I), ("burst_tput_mbps", _D),
        ("default_max_sectors_kb", _I), ("default_nr_requests", _I),
        ("default_read_ahead_kb", _I), ("default_queue_depth", _I),
        ("default_scheduler", _S), ("default_wbt_lat_usec", _I),
    ),
    "disk_tiers": _schema(
        ("disk_id", _L), ("tier_name", _S), ("size_gb", _I), ("provisioned_iops", _I),
        ("burst_iops", _I), ("provisioned_tput_mbps", _I), ("burst_tput_mbps", _I),
    ),
    "settings_formulas": _schema(("formula_id", _L), ("description", _S), ("created_at", _TS)),
    "host_settings": _schema(
        ("line_no", _I), ("vm_instance_type", _S), ("vm_cpus", _S), ("disk_size_gb", _S),
        ("vm_disk", _S),
        *[(f"disk_kernel_{s}", _S) for s in (
            "rotational", "max_sectors_kb", "queue_depth", "read_ahead_kb", "nr_requests",
            "wbt_lat_usec", "io_scheduler", "mqdeadline_fifo_batch",
            "mqdeadline_writes_starved", "bfq_low_latency")],
    ),
    "grid_axes": _schema(
        ("grid_id", _L), ("axis_no", _I), ("setting", _S), ("value_no", _I), ("value", _S)
    ),
    "config_files": _schema(("file_name", _S), ("body", _S)),
    "run_submissions": _schema(
        ("result_file", _S), ("host", _S), ("arrived_at", _TS), ("schedtool", _B),
        ("settings", _I), ("workload_id", _I), ("workload_size", _S),
        ("disk_size_gb", _I), ("disk_device", _S), ("vm_instance_type", _S),
        ("nr_hw_queues", _I),
        *[(f"disk_kernel_{s}", _S) for s in SETTING_SUFFIXES],
        ("data", _S),
    ),
    "timing_logs": _schema(
        ("log_id", _L), ("host", _S), ("revision", _S), ("scale", _I),
        ("pass_started_at", _TS), ("query_file", _S), ("collected_at", _TS),
        ("log_text", _S),
    ),
    "retail_shards": _schema(("file_name", _S), ("line_no", _I), ("line", _BIN)),
    "retail_dim_shards": _schema(("file_name", _S), ("line_no", _I), ("line", _BIN)),
    "retail_party_shards": _schema(("file_name", _S), ("line_no", _I), ("line", _BIN)),
    "retail_channel_shards": _schema(("file_name", _S), ("line_no", _I), ("line", _BIN)),
    # Shared star-schema tables the retail warehouse is derived from.
    "region": _schema(("r_regionkey", _I), ("r_name", _S)),
    "nation": _schema(("n_nationkey", _I), ("n_name", _S), ("n_regionkey", _I)),
    "customer": _schema(
        ("c_custkey", _L), ("c_name", _S), ("c_nationkey", _I), ("c_acctbal", _D),
        ("c_mktsegment", _S),
    ),
    "supplier": _schema(("s_suppkey", _L), ("s_name", _S), ("s_nationkey", _I), ("s_acctbal", _D)),
    "part": _schema(
        ("p_partkey", _L), ("p_name", _S), ("p_brand", _S), ("p_type", _S), ("p_size", _I),
        ("p_retailprice", _D),
    ),
    "orders": _schema(
        ("o_orderkey", _L), ("o_custkey", _L), ("o_orderstatus", _S), ("o_totalprice", _D),
        ("o_orderdate", T.TimestampNTZType()), ("o_orderpriority", _S),
    ),
    "lineitem": _schema(
        ("l_orderkey", _L), ("l_partkey", _L), ("l_suppkey", _L), ("l_linenumber", _I),
        ("l_quantity", _D), ("l_extendedprice", _D), ("l_discount", _D), ("l_tax", _D),
        ("l_returnflag", _S), ("l_linestatus", _S), ("l_shipdate", T.TimestampNTZType()),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


class Tables:
    """Lazy catalog of a data folder's tables: ``Tables(spark, dir)['orders']``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]
