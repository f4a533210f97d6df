"""The retail query set as SQL text, run on a stored warehouse.

Each query is a file in ``sql/``.  Comment lines of the form ``-- :name = value``
declare its parameters with their defaults.
"""

from __future__ import annotations

import re
import time
from collections.abc import Mapping
from decimal import Decimal
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from benchlake.operators.ranking import add_rank
from benchlake.plans.retail.load import LoadedWarehouse, load_table, shard_lines, sort_lines
from benchlake.plans.retail.suite import suite_order, time_query
from benchlake.sources.flatfiles import LAYOUTS
from benchlake.sources.tables import Tables
from benchlake.workspace import job_folder

PARAMETER = re.compile(r"^-- :(\w+) = (.+)$", re.M)
TIMING_SCHEMA = ("revision string, scale int, phase string, name string, status string, row_count long, elapsed_ms decimal(15,3)")

_BOOKS = {"categories": "array('Books', 'Home', 'Sports')"}
_OPEN = "array(NULL, NULL, NULL)"
#: What the queries ask of a warehouse loaded from flat files: its categories, and the year its inventory covers.
LOADED_PARAMETERS: dict[str, dict[str, str]] = {
    "q12_web_item_revenue_share": _BOOKS,
    "q20_catalog_item_revenue_share": _BOOKS,
    "q98_store_item_revenue_share": _BOOKS,
    "q21_inventory_before_after": {"date": "DATE '1998-03-11'"},
    "q37_catalog_items_in_stock_band": {"start": "DATE '1998-02-01'"},
    "q82_store_items_in_stock_band": {"start": "DATE '1998-02-01'"},
    "q39_inventory_volatile_months": {"year": "1998"},
    "q72_catalog_orders_exceeding_stock": {"year": "1998"},
    "q48_store_quantity_bands": {"education": _OPEN, "country": _OPEN},
}


def statements() -> dict[str, str]:
    """Name and text of every query, in ascending number."""
    texts = {f.stem: f.read_text() for f in Path(__file__).with_name("sql").glob("q*.sql")}
    return {name: texts[name] for name in suite_order(texts)}


def arguments(text: str, given: Mapping[str, str]) -> dict[str, Column]:
    """A query's parameters as SQL values: those given, else its defaults."""
    declared = dict(PARAMETER.findall(text))
    if unknown := given.keys() - declared:
        raise ValueError(f"no such parameter: {', '.join(sorted(unknown))}")
    return {name: F.expr(value) for name, value in (declared | dict(given)).items()}


class Warehouse:
    """Stored retail tables under their own names, in a session that no other query sees."""

    def __init__(self, spark: SparkSession, root: str, tables=tuple(LAYOUTS)):
        self.session = spark.newSession()
        for name in tables:
            self.session.read.parquet(f"{root.rstrip('/')}/{name}").createOrReplaceTempView(name)

    def run(self, text: str, **given: str) -> DataFrame:
        return self.session.sql(text, args=arguments(text, given))


def _elapsed(start: float) -> Decimal:
    return Decimal(f"{(time.perf_counter() - start) * 1000:.3f}")


def time_loads(lines: DataFrame, target: str) -> list[tuple[str, str, str, int | None, Decimal]]:
    """Load every table below ``target``; one that fails is reported and left out."""
    rows, own = [], sort_lines(lines)
    for table in LAYOUTS:
        start = time.perf_counter()
        try:
            status, count = "ok", load_table(own, table, target)
        except Exception:  # whatever is wrong with one table, the others load
            status, count = "error", None
        rows.append(("load", table, status, count, _elapsed(start)))
    return rows


def time_statements(warehouse: Warehouse, texts: Mapping[str, str],
                    parameters: Mapping[str, Mapping[str, str]]) -> list[tuple[str, str, str, int | None, Decimal]]:
    """Run every query once, counting its rows where they are made."""
    rows = []
    for name, text in texts.items():
        start = time.perf_counter()
        try:
            status, count, elapsed = time_query(warehouse.run(text, **parameters.get(name, {})))
        except Exception:  # a query that can't be planned
            status, count, elapsed = "error", None, _elapsed(start)
        rows.append(("query", name, status, count, elapsed))
    return rows


def run_stored_suite(spark: SparkSession, lines: DataFrame, target: str, revision: str = "local", scale: int = 1,
                     texts: Mapping[str, str] | None = None) -> DataFrame:
    """Load the complete warehouse from flat-file lines into ``<target>/tables``, then time every query on it.

    Returns one row per table and per query, and appends them to ``<target>/timings``.
    """
    loads = time_loads(lines, f"{target}/tables")
    warehouse = Warehouse(spark, f"{target}/tables", [name for _, name, status, *_ in loads if status == "ok"])
    rows = loads + time_statements(warehouse, texts or statements(), LOADED_PARAMETERS)
    out = spark.createDataFrame([(revision, scale, *r) for r in rows], TIMING_SCHEMA)
    out.write.mode("append").partitionBy("revision", "scale").parquet(f"{target}/timings")
    return out


def all_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat-file lines of the complete warehouse."""
    t = Tables(spark, data_dir)
    return shard_lines(spark, data_dir).unionByName(t["retail_party_shards"]).unionByName(t["retail_channel_shards"])


def loaded(spark: SparkSession, data_dir: str, tables: tuple[str, ...]) -> tuple[LoadedWarehouse, Warehouse]:
    """Load some tables of a data folder: as DataFrames, and for SQL text."""
    target, lines = job_folder(spark, "retail_warehouse"), sort_lines(all_lines(spark, data_dir))
    for table in tables:
        load_table(lines, table, target)
    return LoadedWarehouse(spark, target), Warehouse(spark, target, tables)


def product_sales_decline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that sold over a tenth less, net of returns, than the year before."""
    channels = ("store", "catalog", "web")
    _, warehouse = loaded(spark, data_dir, ("date_dim", "item", *(f"{c}_{kind}" for c in channels for kind in ("sales", "returns"))))
    return warehouse.run(Path(__file__).with_name("sql").joinpath("product_sales_decline.sql").read_text())


LEVELS = ("i_category", "i_class", "i_brand", "i_item_id", "d_year", "d_moy", "s_store_id")


def top_hierarchy(t, k: int = 100) -> DataFrame:
    """Store sales summed at every level of LEVELS, keeping each category's ``k`` largest sums, ties included.

    ``level`` tells how many of the columns a sum is for, so a null in the data
    differs from a column that isn't used.
    """
    lines = (
        t["store_sales"].join(t["date_dim"], F.col("ss_sold_date_sk") == F.col("d_date_sk"))
        .join(t["item"], F.col("ss_item_sk") == F.col("i_item_sk")).join(t["store"], F.col("ss_store_sk") == F.col("s_store_sk"))
        .select(*LEVELS, F.coalesce(F.col("ss_sales_price") * F.col("ss_quantity"), F.lit(0)).alias("amount"))
    )
    used = sum((1 - F.grouping(c) for c in LEVELS), F.lit(0)).cast("int")
    sums = lines.rollup(*LEVELS).agg(used.alias("level"), F.sum("amount").cast("decimal(28,2)").alias("sales")).filter("level > 0")
    ranked = add_rank(sums.withColumn("_less", -F.col("sales")), ["i_category"], "_less", "sales_rank")
    return ranked.filter(F.col("sales_rank") <= k).select("level", *LEVELS, "sales", "sales_rank")


def top_store_sales_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest store sales of each category, from the whole category down to one item, month and store."""
    return top_hierarchy(loaded(spark, data_dir, ("date_dim", "item", "store", "store_sales"))[0])


def run_query_suite_stored(spark: SparkSession, data_dir: str, revision: str = "local", scale: int = 1) -> DataFrame:
    """Load all flat files of a data folder, then run the query set on the written tables."""
    return run_stored_suite(spark, all_lines(spark, data_dir), job_folder(spark, "stored_suite"), revision, scale)
