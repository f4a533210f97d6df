"""Load the retail warehouse from flat-file shards, check it, and lay it out.

Loading replaces the warehouse: every table is rewritten (never appended),
and a table with no shard is still created, empty, with its declared schema.
Validation counts null keys, repeated keys and orphaned foreign keys with
anti joins and aggregates.  The layout step takes the place of secondary
indexes with range-partitioned, sorted Parquet files and bloom filters, so
date and key filters skip files and row groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from benchlake.sources.flatfiles import LAYOUTS, parse_flat_lines, schema_of, shard_table
from benchlake.sources.tables import Tables
from benchlake.workspace import job_folder

#: The store channel's tables; `LAYOUTS` has those of the complete warehouse.
TABLES = ("date_dim", "item", "store_sales", "store_returns", "inventory")


def shard_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All delivered flat-file lines: the fact shards and the dimension shards, as one folder."""
    t = Tables(spark, data_dir)
    return t["retail_shards"].unionByName(t["retail_dim_shards"])


def route_shards(lines: DataFrame) -> DataFrame:
    """One row per file: the table it loads (null if none), its status and line count."""
    return lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines")).select(
        "file_name", shard_table(F.col("file_name")).alias("table_name"),
        F.when(shard_table(F.col("file_name")).isNotNull(), "routed").otherwise("skipped").alias("status"),
        "lines",
    )


def route_retail_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every delivered flat file to the warehouse table it loads, or mark it skipped."""
    return route_shards(shard_lines(spark, data_dir))


def sort_lines(lines: DataFrame) -> DataFrame:
    """Write all lines once, a folder per table, so that loading a table reads its own lines only."""
    path = job_folder(lines.sparkSession, "retail_lines")
    routed = lines.withColumn("table_name", shard_table(F.col("file_name"))).filter("table_name is not null")
    routed.write.partitionBy("table_name").parquet(path)
    schema = T.StructType([*lines.schema, T.StructField("table_name", T.StringType())])
    return lines.sparkSession.read.schema(schema).parquet(path)


def load_table(lines: DataFrame, table: str, target: str) -> int:
    """Replace one table below ``target`` with its parsed lines; returns the rows written."""
    out = f"{target.rstrip('/')}/{table}"
    parse_flat_lines(lines.filter(F.col("table_name") == table), table).write.mode("overwrite").parquet(out)
    return lines.sparkSession.read.schema(schema_of(table)).parquet(out).count()


def load_warehouse(spark: SparkSession, lines: DataFrame, target: str, tables: tuple[str, ...] = TABLES) -> DataFrame:
    """Replace the warehouse below ``target`` with the parsed shard lines.

    Returns one row per table with at least one routed file: files and lines
    routed, and rows written (read back from the written table).
    """
    mine = sort_lines(lines)
    written = spark.createDataFrame([(t, load_table(mine, t, target)) for t in tables], "table_name string, rows_written long")
    stats = mine.groupBy("table_name").agg(F.count_distinct("file_name").alias("files"), F.count(F.lit(1)).alias("lines"))
    return stats.join(F.broadcast(written), "table_name").select("table_name", "files", "lines", "rows_written")


class LoadedWarehouse:
    """Tables of a loaded warehouse folder, read with their declared schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(schema_of(name)).parquet(f"{self.root}/{name}")


def load_retail_warehouse(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Route shards to their tables, parse them and write every table; report the load."""
    target = target or job_folder(spark, "retail_warehouse")
    return load_warehouse(spark, shard_lines(spark, data_dir), target).checkpoint(eager=True)


def _loaded(spark: SparkSession, data_dir: str) -> LoadedWarehouse:
    target = job_folder(spark, "retail_warehouse")
    load_warehouse(spark, shard_lines(spark, data_dir), target).collect()
    return LoadedWarehouse(spark, target)


# ---------------------------------------------------------------------------
# Validation
# ---------------------------------------------------------------------------

KEYS = {
    "date_dim": ["d_date_sk"],
    "item": ["i_item_sk"],
    "store_sales": ["ss_ticket_number", "ss_item_sk"],
    "store_returns": ["sr_ticket_number", "sr_item_sk"],
    "inventory": ["inv_date_sk", "inv_item_sk", "inv_warehouse_sk"],
}
#: Foreign keys: (table, check name, child columns, parent table, parent columns).
FOREIGN_KEYS = [
    ("store_sales", "orphan_ss_sold_date_sk", ["ss_sold_date_sk"], "date_dim", ["d_date_sk"]),
    ("store_sales", "orphan_ss_item_sk", ["ss_item_sk"], "item", ["i_item_sk"]),
    ("store_returns", "orphan_sr_returned_date_sk", ["sr_returned_date_sk"], "date_dim", ["d_date_sk"]),
    ("store_returns", "orphan_sr_item_sk", ["sr_item_sk"], "item", ["i_item_sk"]),
    ("store_returns", "orphan_sr_ticket_number", ["sr_ticket_number", "sr_item_sk"], "store_sales",
     ["ss_ticket_number", "ss_item_sk"]),
    ("inventory", "orphan_inv_date_sk", ["inv_date_sk"], "date_dim", ["d_date_sk"]),
    ("inventory", "orphan_inv_item_sk", ["inv_item_sk"], "item", ["i_item_sk"]),
]


def find_orphans(child: DataFrame, parent: DataFrame, child_keys: list[str], parent_keys: list[str]) -> DataFrame:
    """Child rows whose key columns are all non-null and match no parent row."""
    p = parent.select(*[F.col(k).alias(f"_p{i}") for i, k in enumerate(parent_keys)]).distinct()
    present = None
    for k in child_keys:
        c = F.col(k).isNotNull()
        present = c if present is None else present & c
    cond = None
    for i, k in enumerate(child_keys):
        c = F.col(k) == F.col(f"_p{i}")
        cond = c if cond is None else cond & c
    return child.filter(present).join(p, cond, "left_anti")


def key_checks(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    any_null = None
    for k in keys:
        c = F.col(k).isNull()
        any_null = c if any_null is None else any_null | c
    nulls = df.agg(F.count(F.when(any_null, 1)).alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit("null_key").alias("check_name"), "violations")
    repeated = df.filter(~any_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.count(F.when(F.col("_n") > 1, 1)).alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit("repeated_key").alias("check_name"), "violations")
    return nulls.unionByName(repeated)


def validate_warehouse(w) -> DataFrame:
    """Null keys, repeated keys and orphaned foreign keys of every loaded table."""
    parts = [key_checks(w[t], t, k) for t, k in KEYS.items()]
    for table, name, cols, parent, pcols in FOREIGN_KEYS:
        parts.append(find_orphans(w[table], w[parent], cols, pcols).agg(F.count(F.lit(1)).alias("violations"))
                     .select(F.lit(table).alias("table_name"), F.lit(name).alias("check_name"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_retail_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the shards and check the tables for null, repeated and orphaned keys."""
    return validate_warehouse(_loaded(spark, data_dir))


def orphan_returns(w) -> DataFrame:
    return find_orphans(w["store_returns"], w["store_sales"], ["sr_ticket_number", "sr_item_sk"],
                        ["ss_ticket_number", "ss_item_sk"]).select(
        "sr_ticket_number", "sr_item_sk", "sr_returned_date_sk", "sr_return_amt")


def find_orphan_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store returns whose ticket and item never appear in store sales."""
    return orphan_returns(_loaded(spark, data_dir))


# ---------------------------------------------------------------------------
# Layout
# ---------------------------------------------------------------------------

#: Per table: the columns whose filters skip files, and those that get Parquet
#: bloom filters for point lookups.
LAYOUT = {
    "store_sales": (["ss_sold_date_sk", "ss_item_sk"], ["ss_item_sk", "ss_ticket_number"]),
    "store_returns": (["sr_returned_date_sk", "sr_item_sk"], ["sr_item_sk", "sr_ticket_number"]),
    "inventory": (["inv_date_sk", "inv_item_sk"], ["inv_item_sk"]),
    "date_dim": (["d_date_sk"], []),
    "item": (["i_item_sk"], []),
}
#: Ranges of even size that each column is cut into, as a power of two.
CUTS = 5


def cell_of(df: DataFrame, columns: list[str]) -> Column:
    """A number that rows share when they lie in the same range of every column.

    The ranges' numbers are interleaved bit by bit, so neighbouring cells are close
    in all columns, and a run of cells is narrow in each of them.
    """
    shares = [i / (1 << CUTS) for i in range(1, 1 << CUTS)]
    limits = df.agg(*[F.percentile_approx(c, shares).alias(c) for c in columns]).first()

    def number_in(split: Column, column: str) -> Column:
        return F.coalesce(F.size(F.filter(split, lambda limit: limit <= F.col(column))), F.lit(0))

    cell = F.lit(0)
    for place, column in enumerate(columns):
        split = F.array(*[F.lit(x) for x in sorted(set(limits[column] or []))]).cast("array<bigint>")
        number = number_in(split, column)
        for bit in range(CUTS):
            cell += F.shiftleft(F.shiftright(number, bit).bitwiseAND(1), bit * len(columns) + len(columns) - 1 - place)
    return cell


def cluster_table(df: DataFrame, target: str, columns: list[str], bloom: list[str], files: int | None = None) -> None:
    """Rewrite ``df`` so that a filter on any of ``columns`` skips files, and on the first also row groups.

    Each file covers a run of cells, whose limits its footer records.  Within a
    cell rows are dealt by all columns, so one busy day or item spreads over
    several files.
    """
    order = [cell_of(df, columns), *columns]
    parts = df.repartitionByRange(files, *order) if files else df.repartitionByRange(*order)
    writer = parts.sortWithinPartitions(*columns).write.mode("overwrite")
    for c in bloom:
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
    writer.parquet(target)


def cluster_warehouse(w, target: str) -> LoadedWarehouse:
    for table, (columns, bloom) in LAYOUT.items():
        cluster_table(w[table], f"{target.rstrip('/')}/{table}", columns, bloom)
    return LoadedWarehouse(w.spark, target)


def cluster_retail_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the shards, rewrite every table in a skipping-friendly layout, return store_sales.

    Row counts per table are checked against the loaded tables.
    """
    loaded = _loaded(spark, data_dir)
    clustered = cluster_warehouse(loaded, job_folder(spark, "retail_clustered"))
    for table in LAYOUT:
        before, after = loaded[table].count(), clustered[table].count()
        if before != after:
            raise RuntimeError(f"{table}: {before} rows loaded but {after} rewritten")
    return clustered["store_sales"]
