"""A deterministic retail warehouse derived from the shared star-schema tables.

The decision-support queries run on a snowflake schema of three sales channels
(store, catalog, web), their returns, inventory and dimensions.  This module
derives that schema, at the scale of the given data, from ``lineitem``,
``orders``, ``part``, ``customer``, ``nation`` and ``region``:

* sales: one line per (order, part), the first by line number, supplier and
  price; ``orderkey % 3`` picks the channel (0 store, 1 catalog, 2 web);
* returns: the sales lines whose return flag is ``R``;
* money is computed in whole cents with integer arithmetic and exposed as
  ``decimal(12,2)``, so every engine derives the same values;
* small dimensions (stores, warehouses, promotions, outlets) are generated
  from ``spark.range`` and have fixed sizes.

Everything is lazy: a query that uses two tables derives only what it reads,
and Catalyst prunes the columns it does not need.  ``write_retail_tables``
materializes the catalog once for repeated querying at scale.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from benchlake.sources.tables import Tables

#: Julian day number of 1970-01-01; date surrogate keys are Julian day numbers.
JULIAN_EPOCH = 2440588
#: d_week_seq counts weeks from this Julian day (1900-01-01 is 2415021).
WEEK_SEQ_ORIGIN = 2415021
FIRST_DAY = _dt.date(1995, 1, 1)
LAST_DAY = _dt.date(2002, 12, 31)
#: Inventory snapshots: one year, weekly, every tenth item, five warehouses.
INVENTORY_YEAR = 2000
N_STORES = N_CALL_CENTERS = N_CATALOG_PAGES = N_WEB_SITES = N_WEB_PAGES = 10
N_WAREHOUSES = 5
N_PROMOTIONS = 20
#: Store states by ``s_store_sk % 7`` and warehouse states by ``w_warehouse_sk``.
STORE_STATES = ["AL", "GA", "IL", "MI", "NY", "TN", "TX"]
WAREHOUSE_STATES = ["CA", "GA", "NY", "TN", "TX"]
#: Marital status codes by ``c_custkey % 5``.
MARITAL_CODES = ["M", "S", "D", "W", "U"]

MONEY = "decimal(12,2)"


def date_sk(day: _dt.date) -> int:
    """The surrogate key of a calendar day."""
    return (day - _dt.date(1970, 1, 1)).days + JULIAN_EPOCH


def money(cents: Column) -> Column:
    """Whole cents (a long) as an exact ``decimal(12,2)``."""
    return (cents.cast("decimal(18,0)") / F.lit(100)).cast(MONEY)


def _pick(values: list[str], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (index + 1).cast("int"))


def _text_id(prefix: str, key: Column) -> Column:
    return F.concat(F.lit(prefix), F.lpad(key.cast("string"), 10, "0"))


def sales_lines(t: Tables) -> DataFrame:
    """All sales lines of the three channels with generic column names, in cents."""
    li = t["lineitem"].select(
        "l_orderkey", "l_partkey", "l_suppkey", "l_linenumber", "l_quantity",
        "l_extendedprice", "l_discount", "l_tax", "l_returnflag",
    )
    orders = t["orders"].select("o_orderkey", "o_custkey", "o_orderdate")
    # Join first: the shuffle on the order key also clusters the dedup below,
    # so keeping the first line per (order, part) adds no exchange.
    first = (
        li.join(orders, li.l_orderkey == orders.o_orderkey)
        .groupBy("l_orderkey", "l_partkey", "o_custkey", "o_orderdate")
        .agg(
            F.min(
                F.struct(
                    "l_linenumber", "l_suppkey", "l_extendedprice", "l_quantity",
                    "l_discount", "l_tax", "l_returnflag",
                )
            ).alias("f")
        )
    )
    qty = F.col("f.l_quantity").cast("long")
    ext = F.round(F.col("f.l_extendedprice") * 100).cast("long")
    disc = F.expr("ext_sales_price * CAST(round(l_discount * 100) AS BIGINT) div 100")
    ship = F.expr("ext_sales_price * CAST(round(l_tax * 100) AS BIGINT) div 100")
    sold = F.datediff(F.to_date("o_orderdate"), F.lit("1970-01-01").cast("date")) + JULIAN_EPOCH
    part, supp = F.col("l_partkey"), F.col("f.l_suppkey")
    return (
        first.select(
            (F.col("l_orderkey") % 3).cast("int").alias("channel"),
            F.col("l_orderkey").alias("order_number"),
            part.alias("item_sk"),
            sold.cast("long").alias("sold_date_sk"),
            supp.alias("suppkey"),
            F.when(part % 50 != 0, F.col("o_custkey")).alias("customer_sk"),
            F.col("o_custkey").alias("addr_sk"),
            qty.alias("quantity"),
            ext.alias("ext_sales_price"),
            F.col("f.l_discount").alias("l_discount"),
            F.col("f.l_tax").alias("l_tax"),
            F.col("f.l_returnflag").alias("returnflag"),
        )
        .withColumn("ship_date_sk", F.col("sold_date_sk") + 1 + (F.col("item_sk") + F.col("suppkey")) % 120)
        .withColumn("sales_price", F.expr("ext_sales_price div quantity"))
        .withColumn("ext_discount_amt", disc)
        .withColumn("ext_ship_cost", ship)
        .withColumn("net_paid", F.col("ext_sales_price") - F.col("ext_discount_amt"))
        .withColumn("wholesale_cost", 80000 + (F.col("item_sk") % 400) * 100)
        .withColumn("net_profit", F.col("net_paid") - F.col("quantity") * F.col("wholesale_cost"))
        .withColumn("outlet_sk", F.col("suppkey") % 10)
        .withColumn("warehouse_sk", F.col("suppkey") % 5)
        .withColumn("promo_sk", F.col("item_sk") % 20)
    )


def _channel_sales(lines: DataFrame, channel: int) -> DataFrame:
    rows = lines.filter(F.col("channel") == channel)
    c = F.col
    common = [
        (c("sold_date_sk"), "sold_date_sk"),
        (c("ship_date_sk"), "ship_date_sk"),
        (c("item_sk"), "item_sk"),
        (c("promo_sk"), "promo_sk"),
        (c("warehouse_sk"), "warehouse_sk"),
        (c("quantity"), "quantity"),
        (money(c("wholesale_cost")), "wholesale_cost"),
        (money(c("sales_price")), "list_price"),
        (money(c("sales_price")), "sales_price"),
        (money(c("ext_discount_amt")), "ext_discount_amt"),
        (money(c("ext_sales_price")), "ext_sales_price"),
        (money(c("ext_discount_amt")), "coupon_amt"),
        (money(c("ext_ship_cost")), "ext_ship_cost"),
        (money(c("net_paid")), "net_paid"),
        (money(c("net_profit")), "net_profit"),
    ]
    if channel == 0:
        prefix = "ss_"
        keys = [
            (c("order_number"), "ticket_number"),
            (c("customer_sk"), "customer_sk"),
            (c("addr_sk"), "cdemo_sk"),
            (c("addr_sk"), "addr_sk"),
            (c("outlet_sk"), "store_sk"),
        ]
    else:
        prefix = "cs_" if channel == 1 else "ws_"
        outlets = (
            [(c("outlet_sk"), "call_center_sk"), (c("outlet_sk"), "catalog_page_sk")]
            if channel == 1
            else [(c("outlet_sk"), "web_site_sk"), (c("outlet_sk"), "web_page_sk")]
        )
        keys = [
            (c("order_number"), "order_number"),
            (c("customer_sk"), "bill_customer_sk"),
            (c("addr_sk"), "bill_cdemo_sk"),
            (c("addr_sk"), "bill_addr_sk"),
            (c("addr_sk"), "ship_addr_sk"),
            *outlets,
        ]
    return rows.select(*[e.alias(prefix + n) for e, n in keys + common])


def _channel_returns(lines: DataFrame, channel: int) -> DataFrame:
    rows = (
        lines.filter((F.col("channel") == channel) & (F.col("returnflag") == "R"))
        .withColumn("return_quantity", 1 + F.col("item_sk") % F.col("quantity"))
        .withColumn("return_cents", F.col("sales_price") * F.col("return_quantity"))
    )
    c = F.col
    common = [
        ((c("ship_date_sk") + 7), "returned_date_sk"),
        (c("item_sk"), "item_sk"),
        (c("return_quantity"), "return_quantity"),
        (money(c("return_cents")), "return_amt"),
        (money(c("return_cents")), "refunded_cash"),
        (money(F.floor(c("return_cents") / 10).cast("long")), "net_loss"),
    ]
    if channel == 0:
        prefix = "sr_"
        keys = [
            (c("order_number"), "ticket_number"),
            (c("customer_sk"), "customer_sk"),
            (c("addr_sk"), "cdemo_sk"),
            (c("addr_sk"), "addr_sk"),
            (c("outlet_sk"), "store_sk"),
        ]
    else:
        prefix = "cr_" if channel == 1 else "wr_"
        outlets = (
            [(c("outlet_sk"), "call_center_sk"), (c("outlet_sk"), "catalog_page_sk"),
             (c("warehouse_sk"), "warehouse_sk")]
            if channel == 1
            else [(c("outlet_sk"), "web_page_sk")]
        )
        keys = [
            (c("order_number"), "order_number"),
            (c("customer_sk"), "returning_customer_sk"),
            (c("customer_sk"), "refunded_customer_sk"),
            (c("addr_sk"), "returning_addr_sk"),
            *outlets,
        ]
    return rows.select(*[e.alias(prefix + n) for e, n in keys + common])


def date_dim(spark: SparkSession) -> DataFrame:
    sk = F.col("id")
    d = F.date_from_unix_date((sk - JULIAN_EPOCH).cast("int"))
    return (
        spark.range(date_sk(FIRST_DAY), date_sk(LAST_DAY) + 1)
        .select(sk.alias("d_date_sk"), d.alias("d_date"))
        .select(
            "d_date_sk",
            F.concat(F.lit("D"), F.col("d_date_sk").cast("string")).alias("d_date_id"),
            "d_date",
            ((F.year("d_date") - 1900) * 12 + F.month("d_date") - 1).cast("int").alias("d_month_seq"),
            (F.expr(f"(d_date_sk - {WEEK_SEQ_ORIGIN}) div 7") + 1).cast("int").alias("d_week_seq"),
            F.year("d_date").alias("d_year"),
            F.month("d_date").alias("d_moy"),
            F.dayofmonth("d_date").alias("d_dom"),
            F.quarter("d_date").alias("d_qoy"),
            F.date_format("d_date", "EEEE").alias("d_day_name"),
        )
    )


def _numbered(df: DataFrame, col: str, out: str) -> DataFrame:
    """Number the distinct values of ``col`` alphabetically from 1.

    The window runs over distinct values only (a dictionary, not the data).
    """
    from pyspark.sql import Window

    return (
        df.select(col).distinct()
        .withColumn(out, F.row_number().over(Window.orderBy(F.col(col).asc_nulls_last())).cast("int"))
    )


def item(t: Tables) -> DataFrame:
    p = t["part"].select(
        F.col("p_partkey").alias("i_item_sk"),
        _text_id("ITEM", F.col("p_partkey")).alias("i_item_id"),
        F.col("p_name").alias("i_item_desc"),
        money(F.col("p_partkey") * 37 % 10000).alias("i_current_price"),
        F.regexp_extract("p_brand", r"([0-9]+)", 1).cast("int").alias("i_brand_id"),
        F.col("p_brand").alias("i_brand"),
        F.regexp_extract("p_name", r"(\S+)\s*$", 1).alias("i_class"),
        F.col("p_type").alias("i_category"),
        F.col("p_size").alias("i_manufact_id"),
    )
    return (
        p.join(_numbered(p, "i_class", "i_class_id"), "i_class", "left")
        .join(_numbered(p, "i_category", "i_category_id"), "i_category", "left")
        .select(
            "i_item_sk", "i_item_id", "i_item_desc", "i_current_price", "i_brand_id",
            "i_brand", "i_class_id", "i_class", "i_category_id", "i_category",
            "i_manufact_id",
        )
    )


def inventory(t: Tables) -> DataFrame:
    """Weekly stock of every tenth item in five warehouses over one year.

    Each item row generates its own snapshots with ``sequence``/``explode``, a
    map-side generator, so the table needs neither a join nor a shuffle.
    """
    start = date_sk(_dt.date(INVENTORY_YEAR, 1, 1))
    end = date_sk(_dt.date(INVENTORY_YEAR, 12, 31))
    first = start + (-start) % 7
    last = end - end % 7
    items = t["part"].select(F.col("p_partkey").alias("inv_item_sk")).filter(F.col("inv_item_sk") % 10 == 0)
    qty = F.expr(
        "(inv_item_sk * 31 + inv_warehouse_sk * 17 + inv_date_sk)"
        " * (inv_date_sk % 97 + inv_item_sk % 89 + 1) % 1000"
    )
    return (
        items.withColumn("inv_date_sk", F.explode(F.sequence(F.lit(first).cast("long"), F.lit(last).cast("long"), F.lit(7).cast("long"))))
        .withColumn("inv_warehouse_sk", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(N_WAREHOUSES - 1).cast("long"))))
        .select("inv_date_sk", "inv_item_sk", "inv_warehouse_sk", qty.alias("inv_quantity_on_hand"))
    )


def retail_customer(t: Tables) -> DataFrame:
    c = t["customer"]
    parts = F.split("c_name", "#")
    return c.select(
        F.col("c_custkey").alias("c_customer_sk"),
        _text_id("CUST", F.col("c_custkey")).alias("c_customer_id"),
        F.col("c_custkey").alias("c_current_cdemo_sk"),
        F.col("c_custkey").alias("c_current_addr_sk"),
        F.element_at(parts, 1).alias("c_first_name"),
        F.element_at(parts, 2).alias("c_last_name"),
    )


def customer_address(t: Tables) -> DataFrame:
    c = t["customer"].select("c_custkey", "c_nationkey")
    n = t["nation"].select("n_nationkey", "n_name", "n_regionkey")
    r = t["region"].select("r_regionkey", "r_name")
    return (
        c.join(n, c.c_nationkey == n.n_nationkey, "left")
        .join(r, F.col("n_regionkey") == r.r_regionkey, "left")
        .select(
            F.col("c_custkey").alias("ca_address_sk"),
            F.col("n_name").alias("ca_state"),
            F.col("r_name").alias("ca_country"),
        )
    )


def customer_demographics(t: Tables) -> DataFrame:
    return t["customer"].select(
        F.col("c_custkey").alias("cd_demo_sk"),
        _pick(MARITAL_CODES, F.col("c_custkey") % 5).alias("cd_marital_status"),
        F.col("c_mktsegment").alias("cd_education_status"),
    )


def _outlets(spark: SparkSession, n: int, sk: str, id_col: str, prefix: str) -> DataFrame:
    return spark.range(n).select(F.col("id").alias(sk), _text_id(prefix, F.col("id")).alias(id_col))


def store(spark: SparkSession) -> DataFrame:
    k = F.col("id")
    return spark.range(N_STORES).select(
        k.alias("s_store_sk"),
        _text_id("STORE", k).alias("s_store_id"),
        F.concat(F.lit("Store "), k.cast("string")).alias("s_store_name"),
        _pick(STORE_STATES, k % 7).alias("s_state"),
        F.concat(F.lit("County "), k.cast("string")).alias("s_county"),
    )


def warehouse(spark: SparkSession) -> DataFrame:
    k = F.col("id")
    return spark.range(N_WAREHOUSES).select(
        k.alias("w_warehouse_sk"),
        F.concat(F.lit("Warehouse "), k.cast("string")).alias("w_warehouse_name"),
        _pick(WAREHOUSE_STATES, k).alias("w_state"),
    )


def promotion(spark: SparkSession) -> DataFrame:
    k = F.col("id")
    flag = F.when(k % 2 == 0, F.lit("N")).otherwise(F.lit("Y"))
    return spark.range(N_PROMOTIONS).select(
        k.alias("p_promo_sk"), flag.alias("p_channel_tv"), flag.alias("p_channel_email")
    )


class RetailCatalog:
    """Lazy catalog of the derived retail tables, keyed by table name."""

    NAMES = (
        "store_sales", "catalog_sales", "web_sales", "store_returns", "catalog_returns",
        "web_returns", "inventory", "date_dim", "item", "customer", "customer_address",
        "customer_demographics", "store", "warehouse", "promotion", "call_center",
        "catalog_page", "web_site", "web_page", "region",
    )

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.tables = Tables(spark, data_dir)
        self._cache: dict[str, DataFrame] = {}

    def _build(self, name: str) -> DataFrame:
        s, t = self.spark, self.tables
        channels = {"store": 0, "catalog": 1, "web": 2}
        if name.endswith("_sales"):
            return _channel_sales(sales_lines(t), channels[name[: -len("_sales")]])
        if name.endswith("_returns"):
            return _channel_returns(sales_lines(t), channels[name[: -len("_returns")]])
        builders = {
            "inventory": lambda: inventory(t),
            "date_dim": lambda: date_dim(s),
            "item": lambda: item(t),
            "customer": lambda: retail_customer(t),
            "customer_address": lambda: customer_address(t),
            "customer_demographics": lambda: customer_demographics(t),
            "store": lambda: store(s),
            "warehouse": lambda: warehouse(s),
            "promotion": lambda: promotion(s),
            "call_center": lambda: _outlets(s, N_CALL_CENTERS, "cc_call_center_sk", "cc_call_center_id", "CC"),
            "catalog_page": lambda: _outlets(s, N_CATALOG_PAGES, "cp_catalog_page_sk", "cp_catalog_page_id", "CP"),
            "web_site": lambda: _outlets(s, N_WEB_SITES, "web_site_sk", "web_site_id", "SITE"),
            "web_page": lambda: _outlets(s, N_WEB_PAGES, "wp_web_page_sk", "wp_web_page_id", "PAGE"),
        }
        if name in builders:
            return builders[name]()
        return t[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self._build(name)
        return self._cache[name]


class StoredCatalog:
    """A catalog of retail tables already written as Parquet below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}")


def write_retail_tables(catalog, target: str, names=RetailCatalog.NAMES) -> StoredCatalog:
    """Materialize the catalog as one Parquet table per name below ``target``."""
    for name in names:
        catalog[name].write.mode("overwrite").parquet(f"{target.rstrip('/')}/{name}")
    return StoredCatalog(catalog.spark, target)


def derive_retail_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the retail warehouse and report each table's row count.

    The tables themselves are available lazily from ``RetailCatalog``; this job
    returns one row per table with its size, so a caller can check the scale.
    """
    cat = RetailCatalog(spark, data_dir)
    counts = [
        cat[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in RetailCatalog.NAMES
    ]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out
