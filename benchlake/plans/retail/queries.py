"""The retail decision-support query set, as DataFrame plans.

Each ``qNN(t, **params)`` takes a table catalog ``t`` (anything that maps a
table name to a DataFrame: ``RetailCatalog`` derives the tables lazily,
``StoredCatalog`` reads written ones) and returns the query's result.  The
three sales channels differ mainly in column prefix, so a query body that
exists for several channels is written once over a ``Channel``.

Plans are written for Catalyst: dimension filters come first so the fact side
joins a small filtered dimension (a broadcast hash join once AQE sees its
size), correlated subqueries become per-key aggregates joined back, and
thresholds against averages are compared by cross-multiplying exact decimal
totals rather than through rounded averages.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from benchlake.operators.ranking import add_rank
from benchlake.operators.rollup import rollup_ranked, rollup_report_order, top

D22 = "decimal(22,2)"
D38 = "decimal(38,2)"


@dataclass(frozen=True)
class Channel:
    name: str
    sales: str
    returns: str
    p: str  # sales column prefix
    r: str  # returns column prefix
    order: str  # ticket or order number column (without prefix)
    customer: str  # the buying customer column (without prefix)

    def s(self, col: str) -> str:
        return self.p + col

    def rt(self, col: str) -> str:
        return self.r + col


STORE = Channel("store", "store_sales", "store_returns", "ss_", "sr_", "ticket_number", "customer_sk")
CATALOG = Channel("catalog", "catalog_sales", "catalog_returns", "cs_", "cr_", "order_number", "bill_customer_sk")
WEB = Channel("web", "web_sales", "web_returns", "ws_", "wr_", "order_number", "bill_customer_sk")
CHANNELS = {c.name: c for c in (STORE, CATALOG, WEB)}


def _day(d) -> _dt.date:
    return d if isinstance(d, _dt.date) else _dt.date.fromisoformat(d)


def dates_between(t, start, end) -> DataFrame:
    """Date rows from ``start`` to ``end``, both inclusive."""
    return t["date_dim"].filter(
        F.col("d_date").between(F.lit(_day(start)), F.lit(_day(end)))
    )


def _window(t, start, days: int) -> DataFrame:
    s = _day(start)
    return dates_between(t, s, s + _dt.timedelta(days=days))


def _sold_in(t, ch: Channel, dates: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Sales of a channel whose sold date is one of ``dates`` (with ``extra`` date columns)."""
    d = dates.select(F.col("d_date_sk").alias("_dsk"), *extra)
    return t[ch.sales].join(d, F.col(ch.s("sold_date_sk")) == F.col("_dsk")).drop("_dsk")


# ---------------------------------------------------------------------------
# Revenue share of items within their class (q98 store, q12 web, q20 catalog)
# ---------------------------------------------------------------------------

def item_revenue_share(t, ch: Channel, categories=("ECONOMY", "PROMO", "SMALL"),
                       start="2000-02-01", days=30, limit: int | None = None) -> DataFrame:
    items = t["item"].filter(F.col("i_category").isin(list(categories))).select(
        "i_item_sk", "i_item_id", "i_item_desc", "i_category", "i_class", "i_current_price"
    )
    sales = _sold_in(t, ch, _window(t, start, days)).select(
        F.col(ch.s("item_sk")).alias("i_item_sk"), F.col(ch.s("ext_sales_price")).alias("price")
    )
    keys = ["i_item_id", "i_item_desc", "i_category", "i_class", "i_current_price"]
    per_item = sales.join(items, "i_item_sk").groupBy(*keys).agg(
        F.sum("price").cast(D22).alias("itemrevenue")
    )
    class_total = F.sum(F.col("itemrevenue").cast("double")).over(Window.partitionBy("i_class"))
    out = per_item.withColumn(
        "revenueratio", F.try_divide(F.col("itemrevenue").cast("double") * 100, class_total)
    ).select(*keys[:4], "i_current_price", "itemrevenue", "revenueratio")
    order = ["i_category", "i_class", "i_item_id", "i_item_desc", "revenueratio"]
    return top(out, order, limit) if limit else out


def q98(t, **kw) -> DataFrame:
    """Store revenue per item in chosen categories over 30 days, with its class share."""
    return item_revenue_share(t, STORE, **kw)


def q12(t, **kw) -> DataFrame:
    """Web revenue per item with its class share, first 100 in report order."""
    return item_revenue_share(t, WEB, limit=100, **kw)


def q20(t, **kw) -> DataFrame:
    """Catalog revenue per item with its class share, first 100 in report order."""
    return item_revenue_share(t, CATALOG, limit=100, **kw)


# ---------------------------------------------------------------------------
# q02: web plus catalog weekly sales against the same week 53 weeks later
# ---------------------------------------------------------------------------

DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
DAY_ABBR = ["sun", "mon", "tue", "wed", "thu", "fri", "sat"]


def q02(t, year: int = 1998) -> DataFrame:
    """Web plus catalog sales per week and weekday, as ratios to 53 weeks later."""
    stacked = t["web_sales"].select(
        F.col("ws_sold_date_sk").alias("sold_date_sk"), F.col("ws_ext_sales_price").alias("price")
    ).unionByName(
        t["catalog_sales"].select(
            F.col("cs_sold_date_sk").alias("sold_date_sk"), F.col("cs_ext_sales_price").alias("price")
        )
    )
    dd = t["date_dim"].select("d_date_sk", "d_week_seq", "d_day_name", "d_year")
    weekly = (
        stacked.join(dd, F.col("sold_date_sk") == F.col("d_date_sk"))
        .groupBy("d_week_seq")
        .agg(*[F.sum(F.when(F.col("d_day_name") == n, F.col("price"))).alias(a)
               for n, a in zip(DAY_NAMES, DAY_ABBR)])
    )

    def side(y: int, suffix: str) -> DataFrame:
        weeks = dd.filter(F.col("d_year") == y).select("d_week_seq")
        return weekly.join(weeks, "d_week_seq").select(
            F.col("d_week_seq").alias("d_week_seq" + suffix),
            *[F.col(a).alias(a + suffix) for a in DAY_ABBR],
        )

    y, z = side(year, "1"), side(year + 1, "2")
    ratios = [
        F.round(F.try_divide(F.col(a + "1"), F.col(a + "2")), 2).cast("double").alias(a + "_ratio")
        for a in DAY_ABBR
    ]
    return y.join(z, F.col("d_week_seq1") == F.col("d_week_seq2") - 53).select(
        F.col("d_week_seq1").cast("int"), *ratios
    )


# ---------------------------------------------------------------------------
# Channel / outlet profit rollups (q05, q77, q80)
# ---------------------------------------------------------------------------

CHANNEL_LABEL = {"store": "store channel", "catalog": "catalog channel", "web": "web channel"}


def _channel_rollup(rows: DataFrame, limit: int = 100) -> DataFrame:
    out = rows.rollup("channel", "id").agg(
        F.sum("sales").cast(D22).alias("sales"),
        F.sum("returns").cast(D22).alias("returns"),
        F.sum("profit").cast(D22).alias("profit"),
    )
    return top(out, ["channel", "id"], limit)


def q05(t, start="2000-08-23", days: int = 14) -> DataFrame:
    """Sales, returns and profit per channel and outlet over 14 days, rolled up."""
    dates = _window(t, start, days).select("d_date_sk")
    zero = F.lit(0).cast("decimal(12,2)")

    def stacked(sales: DataFrame, s_outlet: str, s_date: str, returns: DataFrame,
                r_outlet: str, r_date: str, ch: Channel) -> DataFrame:
        s = sales.select(
            F.col(s_outlet).alias("outlet_sk"), F.col(s_date).alias("date_sk"),
            F.col(ch.s("ext_sales_price")).alias("sales_price"),
            F.col(ch.s("net_profit")).alias("profit"), zero.alias("return_amt"), zero.alias("net_loss"),
        )
        r = returns.select(
            F.col(r_outlet).alias("outlet_sk"), F.col(r_date).alias("date_sk"),
            zero.alias("sales_price"), zero.alias("profit"),
            F.col(ch.rt("return_amt")).alias("return_amt"), F.col(ch.rt("net_loss")).alias("net_loss"),
        )
        return s.unionByName(r).join(dates, F.col("date_sk") == F.col("d_date_sk"))

    def per_outlet(rows: DataFrame, dim: DataFrame, sk: str, text_id: str, label: str, channel: str):
        return (
            rows.join(dim, F.col("outlet_sk") == F.col(sk))
            .groupBy(text_id)
            .agg(
                F.sum("sales_price").alias("sales"),
                F.sum("return_amt").alias("returns"),
                (F.sum("profit") - F.sum("net_loss")).alias("profit"),
            )
            .select(F.lit(CHANNEL_LABEL[channel]).alias("channel"),
                    F.concat(F.lit(label), F.col(text_id)).alias("id"), "sales", "returns", "profit")
        )

    store = per_outlet(
        stacked(t["store_sales"], "ss_store_sk", "ss_sold_date_sk", t["store_returns"],
                "sr_store_sk", "sr_returned_date_sk", STORE),
        t["store"], "s_store_sk", "s_store_id", "store", "store")
    catalog = per_outlet(
        stacked(t["catalog_sales"], "cs_catalog_page_sk", "cs_sold_date_sk", t["catalog_returns"],
                "cr_catalog_page_sk", "cr_returned_date_sk", CATALOG),
        t["catalog_page"], "cp_catalog_page_sk", "cp_catalog_page_id", "catalog_page", "catalog")
    # A web return belongs to the site of its sale, matched on order and item.
    ws_site = t["web_sales"].select(
        F.col("ws_order_number").alias("_o"), F.col("ws_item_sk").alias("_i"), "ws_web_site_sk"
    )
    web_returns = t["web_returns"].join(
        ws_site, (F.col("wr_order_number") == F.col("_o")) & (F.col("wr_item_sk") == F.col("_i")), "left"
    ).withColumn("wr_web_site_sk", F.col("ws_web_site_sk")).drop("_o", "_i", "ws_web_site_sk")
    web = per_outlet(
        stacked(t["web_sales"], "ws_web_site_sk", "ws_sold_date_sk", web_returns,
                "wr_web_site_sk", "wr_returned_date_sk", WEB),
        t["web_site"], "web_site_sk", "web_site_id", "web_site", "web")
    return _channel_rollup(store.unionByName(catalog).unionByName(web))


def q77(t, start="2000-08-23", days: int = 30) -> DataFrame:
    """Channel sales, returns and profit over 30 days from six aggregates, rolled up."""
    dates = _window(t, start, days).select("d_date_sk")

    def agg(df: DataFrame, date_col: str, key: str, out_key: str, a: str, b: str, na: str, nb: str):
        return (
            df.join(dates, F.col(date_col) == F.col("d_date_sk"))
            .groupBy(F.col(key).alias(out_key))
            .agg(F.sum(a).alias(na), F.sum(b).alias(nb))
        )

    ss = agg(t["store_sales"].join(t["store"].select("s_store_sk"), F.col("ss_store_sk") == F.col("s_store_sk")),
             "ss_sold_date_sk", "s_store_sk", "id", "ss_ext_sales_price", "ss_net_profit", "sales", "profit")
    sr = agg(t["store_returns"].join(t["store"].select("s_store_sk"), F.col("sr_store_sk") == F.col("s_store_sk")),
             "sr_returned_date_sk", "s_store_sk", "rid", "sr_return_amt", "sr_net_loss", "returns", "loss")
    store = ss.join(sr, F.col("id") == F.col("rid"), "left").select(
        F.lit(CHANNEL_LABEL["store"]).alias("channel"), "id", "sales",
        F.coalesce("returns", F.lit(0)).alias("returns"),
        (F.col("profit") - F.coalesce("loss", F.lit(0))).alias("profit"),
    )
    cs = agg(t["catalog_sales"], "cs_sold_date_sk", "cs_call_center_sk", "id",
             "cs_ext_sales_price", "cs_net_profit", "sales", "profit")
    cr = agg(t["catalog_returns"], "cr_returned_date_sk", "cr_call_center_sk", "rid",
             "cr_return_amt", "cr_net_loss", "returns", "loss")
    # The catalog branch pairs every call center's sales with every call
    # center's returns total.  Rolled up per call center, that equals the
    # center's sales times the number of return rows, against the returns
    # totals; so a one-row summary of the returns side replaces the pairs.
    cr_total = cr.agg(
        F.count(F.lit(1)).alias("n_cr"), F.sum("returns").alias("returns"), F.sum("loss").alias("loss")
    ).filter(F.col("n_cr") > 0).withColumn("_one", F.lit(1))
    catalog = cs.withColumn("_one", F.lit(1)).join(F.broadcast(cr_total), "_one").select(
        F.lit(CHANNEL_LABEL["catalog"]).alias("channel"), "id",
        (F.col("sales") * F.col("n_cr")).alias("sales"),
        F.col("returns"),
        (F.col("profit") * F.col("n_cr") - F.col("loss")).alias("profit"),
    )
    ws = agg(t["web_sales"].join(t["web_page"].select("wp_web_page_sk"), F.col("ws_web_page_sk") == F.col("wp_web_page_sk")),
             "ws_sold_date_sk", "wp_web_page_sk", "id", "ws_ext_sales_price", "ws_net_profit", "sales", "profit")
    wr = agg(t["web_returns"].join(t["web_page"].select("wp_web_page_sk"), F.col("wr_web_page_sk") == F.col("wp_web_page_sk")),
             "wr_returned_date_sk", "wp_web_page_sk", "rid", "wr_return_amt", "wr_net_loss", "returns", "loss")
    web = ws.join(wr, F.col("id") == F.col("rid"), "left").select(
        F.lit(CHANNEL_LABEL["web"]).alias("channel"), "id", "sales",
        F.coalesce("returns", F.lit(0)).alias("returns"),
        (F.col("profit") - F.coalesce("loss", F.lit(0))).alias("profit"),
    )
    rows = store.unionByName(catalog).unionByName(web).withColumn("id", F.col("id").cast("long"))
    return _channel_rollup(rows)


def q80(t, start="2000-08-23", days: int = 30, min_price: float = 50.0) -> DataFrame:
    """Channel profit for promoted items priced above 50 over 30 days, rolled up."""
    dates = _window(t, start, days)
    items = t["item"].filter(F.col("i_current_price") > min_price).select("i_item_sk")
    promos = t["promotion"].filter(F.col("p_channel_tv") == "N").select("p_promo_sk")

    def branch(ch: Channel, outlet: str, dim: str, sk: str, text_id: str, label: str) -> DataFrame:
        r = t[ch.returns].select(
            F.col(ch.rt("item_sk")).alias("_ri"), F.col(ch.rt(ch.order)).alias("_ro"),
            F.col(ch.rt("return_amt")).alias("_ramt"), F.col(ch.rt("net_loss")).alias("_rloss"),
        )
        s = (
            _sold_in(t, ch, dates)
            .join(items, F.col(ch.s("item_sk")) == F.col("i_item_sk"), "left_semi")
            .join(promos, F.col(ch.s("promo_sk")) == F.col("p_promo_sk"), "left_semi")
            .join(r, (F.col(ch.s("item_sk")) == F.col("_ri")) & (F.col(ch.s(ch.order)) == F.col("_ro")), "left")
            .join(t[dim].select(sk, text_id), F.col(ch.s(outlet)) == F.col(sk))
        )
        return s.groupBy(text_id).agg(
            F.sum(ch.s("ext_sales_price")).alias("sales"),
            F.sum(F.coalesce("_ramt", F.lit(0))).alias("returns"),
            F.sum(F.col(ch.s("net_profit")) - F.coalesce("_rloss", F.lit(0))).alias("profit"),
        ).select(F.lit(CHANNEL_LABEL[ch.name]).alias("channel"),
                 F.concat(F.lit(label), F.col(text_id)).alias("id"), "sales", "returns", "profit")

    rows = (
        branch(STORE, "store_sk", "store", "s_store_sk", "s_store_id", "store")
        .unionByName(branch(CATALOG, "catalog_page_sk", "catalog_page", "cp_catalog_page_sk", "cp_catalog_page_id", "catalog_page"))
        .unionByName(branch(WEB, "web_site_sk", "web_site", "web_site_sk", "web_site_id", "web_site"))
    )
    return _channel_rollup(rows)


# ---------------------------------------------------------------------------
# Customers across channels (q10, q87, q97)
# ---------------------------------------------------------------------------

def q10(t, year: int = 2000, first_month: int = 1, last_month: int = 4) -> DataFrame:
    """Store customers who also bought on the web or by catalog, by demographics."""
    dates = t["date_dim"].filter(
        (F.col("d_year") == year) & F.col("d_moy").between(first_month, last_month)
    )

    def buyers(ch: Channel) -> DataFrame:
        return _sold_in(t, ch, dates).select(F.col(ch.s(ch.customer)).alias("cust"))

    c = t["customer"].select("c_customer_sk", "c_current_cdemo_sk")
    qualified = (
        c.join(buyers(STORE), F.col("c_customer_sk") == F.col("cust"), "left_semi")
        .join(buyers(WEB).unionByName(buyers(CATALOG)), F.col("c_customer_sk") == F.col("cust"), "left_semi")
    )
    cd = t["customer_demographics"].select("cd_demo_sk", "cd_marital_status", "cd_education_status")
    out = (
        qualified.join(cd, F.col("c_current_cdemo_sk") == F.col("cd_demo_sk"))
        .groupBy("cd_marital_status", "cd_education_status")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    return top(out, ["cd_marital_status", "cd_education_status"])


def q87(t, month_seq: int = 1200) -> DataFrame:
    """Customer-days with store purchases but none by catalog or web that day."""
    dates = t["date_dim"].filter(F.col("d_month_seq").between(month_seq, month_seq + 11))
    cust = t["customer"].select("c_customer_sk", "c_last_name", "c_first_name")

    def days(ch: Channel) -> DataFrame:
        return (
            _sold_in(t, ch, dates, ["d_date"])
            .join(cust, F.col(ch.s(ch.customer)) == F.col("c_customer_sk"))
            .select("c_last_name", "c_first_name", "d_date")
        )

    only = days(STORE).subtract(days(CATALOG)).subtract(days(WEB))
    return only.agg(F.count(F.lit(1)).alias("store_only"))


def q97(t, month_seq: int = 1200) -> DataFrame:
    """Customer-item pairs bought only in stores, only by catalog, or in both."""
    dates = t["date_dim"].filter(F.col("d_month_seq").between(month_seq, month_seq + 11))

    def pairs(ch: Channel, flag: str) -> DataFrame:
        return (
            _sold_in(t, ch, dates)
            .select(F.col(ch.s(ch.customer)).alias(f"{flag}_c"), F.col(ch.s("item_sk")).alias(f"{flag}_i"))
            .distinct()
            .withColumn(flag, F.lit(True))
        )

    s, c = pairs(STORE, "in_store"), pairs(CATALOG, "in_catalog")
    j = s.join(c, (F.col("in_store_c") == F.col("in_catalog_c")) & (F.col("in_store_i") == F.col("in_catalog_i")), "full")
    st, ct = F.col("in_store").isNotNull(), F.col("in_catalog").isNotNull()
    return j.agg(
        F.count(F.when(st & ~ct, 1)).alias("store_only"),
        F.count(F.when(~st & ct, 1)).alias("catalog_only"),
        F.count(F.when(st & ct, 1)).alias("store_and_catalog"),
    )


# ---------------------------------------------------------------------------
# Cross-channel brand/class/category sales (q14a, q14b)
# ---------------------------------------------------------------------------

ITEM_KEYS = ["i_brand_id", "i_class_id", "i_category_id"]


def _cross_items(t, year: int) -> tuple[DataFrame, DataFrame]:
    """Items whose brand, class and category sell in all three channels in
    ``year`` .. ``year + 2``, and the (total, count) of quantity * list price
    over those years' sales of all channels (the average as an exact ratio)."""
    years = t["date_dim"].filter(F.col("d_year").between(year, year + 2))
    items = t["item"].select("i_item_sk", *ITEM_KEYS)

    def keys(ch: Channel) -> DataFrame:
        return (
            _sold_in(t, ch, years)
            .join(items, F.col(ch.s("item_sk")) == F.col("i_item_sk"))
            .select(*ITEM_KEYS)
            .distinct()  # few combinations are left before they move
        )

    common = keys(STORE).intersect(keys(CATALOG)).intersect(keys(WEB))
    cond = [items[k].eqNullSafe(common[k]) for k in ITEM_KEYS]
    cross = items.join(common, cond, "left_semi").select("i_item_sk")
    amounts = None
    for ch in (STORE, CATALOG, WEB):
        a = _sold_in(t, ch, years).select(
            (F.col(ch.s("quantity")) * F.col(ch.s("list_price"))).alias("amount")
        )
        amounts = a if amounts is None else amounts.unionByName(a)
    avg = amounts.agg(
        F.sum("amount").alias("avg_total"), F.count("amount").alias("avg_count")
    ).withColumn("_one", F.lit(1))
    return cross, avg


def _above_average(groups: DataFrame, avg: DataFrame) -> DataFrame:
    """Groups whose ``sales`` exceed the average, compared exactly."""
    return (
        groups.withColumn("_one", F.lit(1))
        .join(F.broadcast(avg), "_one")
        .filter(F.col("sales") * F.col("avg_count") > F.col("avg_total"))
        .drop("_one", "avg_total", "avg_count")
    )


def _cross_channel_sales(t, ch: Channel, dates: DataFrame, cross: DataFrame) -> DataFrame:
    items = t["item"].select("i_item_sk", *ITEM_KEYS)
    return (
        _sold_in(t, ch, dates)
        .join(cross, F.col(ch.s("item_sk")) == F.col("i_item_sk"), "left_semi")
        .join(items, F.col(ch.s("item_sk")) == F.col("i_item_sk"))
        .groupBy(*ITEM_KEYS)
        .agg(
            F.sum(F.col(ch.s("quantity")) * F.col(ch.s("list_price"))).alias("sales"),
            F.count(F.lit(1)).alias("number_sales"),
        )
    )


def q14a(t, year: int = 1998) -> DataFrame:
    """Above-average cross-channel brand/class/category sales, rolled up by channel."""
    cross, avg = _cross_items(t, year)
    month = t["date_dim"].filter((F.col("d_year") == year + 2) & (F.col("d_moy") == 11))
    kept = None
    for ch in (STORE, CATALOG, WEB):
        g = _above_average(_cross_channel_sales(t, ch, month, cross), avg).withColumn("channel", F.lit(ch.name))
        kept = g if kept is None else kept.unionByName(g)
    out = kept.rollup("channel", *ITEM_KEYS).agg(
        F.sum("sales").cast(D38).alias("sum_sales"),
        F.sum("number_sales").cast("long").alias("sum_number_sales"),
    )
    return top(out, ["channel", *ITEM_KEYS]).select(
        "channel", *[F.col(k).cast("int") for k in ITEM_KEYS], "sum_sales", "sum_number_sales"
    )


def q14b(t, year: int = 1998) -> DataFrame:
    """Store sales of cross-channel items in one week against the week a year earlier."""
    cross, avg = _cross_items(t, year)
    dd = t["date_dim"]

    def week_of(day: _dt.date) -> DataFrame:
        seq = dd.filter(F.col("d_date") == F.lit(day)).select("d_week_seq")
        return dd.join(seq, "d_week_seq", "left_semi")

    def side(day: _dt.date, p: str) -> DataFrame:
        g = _above_average(_cross_channel_sales(t, STORE, week_of(day), cross), avg)
        return g.select(
            F.lit("store").alias(p + "channel"),
            F.col("i_brand_id").cast("int").alias(p + "brand"),
            F.col("i_class_id").cast("int").alias(p + "class"),
            F.col("i_category_id").cast("int").alias(p + "category"),
            F.col("sales").cast(D38).alias(p + "sales"),
            F.col("number_sales").alias(p + "number_sales"),
        )

    ty = side(_dt.date(year + 1, 12, 11), "ty_")
    ly = side(_dt.date(year, 12, 11), "ly_")
    j = ty.join(ly, (F.col("ty_brand") == F.col("ly_brand")) & (F.col("ty_class") == F.col("ly_class"))
                & (F.col("ty_category") == F.col("ly_category")))
    return top(j, ["ty_brand", "ty_class", "ty_category"])


# ---------------------------------------------------------------------------
# Multi-warehouse orders (q16 catalog, q94 web, q95 web returned)
# ---------------------------------------------------------------------------

def _multi_warehouse_orders(t, ch: Channel) -> DataFrame:
    """Order numbers with rows from two or more warehouses (a per-order aggregate)."""
    return (
        t[ch.sales]
        .groupBy(F.col(ch.s("order_number")).alias("_order"))
        .agg(F.min(ch.s("warehouse_sk")).alias("_wmin"), F.max(ch.s("warehouse_sk")).alias("_wmax"))
        .filter(F.col("_wmin") != F.col("_wmax"))
        .select("_order")
    )


def _order_summary(rows: DataFrame, ch: Channel) -> DataFrame:
    return rows.agg(
        F.count_distinct(ch.s("order_number")).alias("order_count"),
        F.sum(ch.s("ext_ship_cost")).cast(D22).alias("total_shipping_cost"),
        F.sum(ch.s("net_profit")).cast(D22).alias("total_net_profit"),
    )


def multi_warehouse_orders(t, ch: Channel, returned: bool, start="2000-02-01", days: int = 60) -> DataFrame:
    dates = _window(t, start, days).select(F.col("d_date_sk").alias("_ship"))
    shipped = t[ch.sales].join(dates, F.col(ch.s("ship_date_sk")) == F.col("_ship"), "left_semi")
    multi = _multi_warehouse_orders(t, ch)
    returns = t[ch.returns].select(F.col(ch.rt("order_number")).alias("_rorder"))
    rows = shipped.join(multi, F.col(ch.s("order_number")) == F.col("_order"), "left_semi").join(
        returns, F.col(ch.s("order_number")) == F.col("_rorder"), "left_semi" if returned else "left_anti"
    )
    return _order_summary(rows, ch)


def q16(t, **kw) -> DataFrame:
    """Catalog orders shipped from several warehouses and never returned, over 60 days."""
    return multi_warehouse_orders(t, CATALOG, returned=False, **kw)


def q94(t, **kw) -> DataFrame:
    """Web orders shipped from several warehouses and never returned, over 60 days."""
    return multi_warehouse_orders(t, WEB, returned=False, **kw)


def q95(t, **kw) -> DataFrame:
    """Web orders shipped from several warehouses that were returned, over 60 days."""
    return multi_warehouse_orders(t, WEB, returned=True, **kw)


# ---------------------------------------------------------------------------
# Inventory (q21, q37, q82, q39, q72)
# ---------------------------------------------------------------------------

def q21(t, date="2000-03-11", integer_division: bool = False) -> DataFrame:
    """Inventory 30 days either side of a date, for pairs whose stock changed by at most half."""
    d = _day(date)
    dates = dates_between(t, d - _dt.timedelta(days=30), d + _dt.timedelta(days=30)).select("d_date_sk", "d_date")
    inv = (
        t["inventory"]
        .join(dates, F.col("inv_date_sk") == F.col("d_date_sk"))
        .join(t["warehouse"].select("w_warehouse_sk", "w_warehouse_name"), F.col("inv_warehouse_sk") == F.col("w_warehouse_sk"))
        .join(t["item"].select("i_item_sk", "i_item_id"), F.col("inv_item_sk") == F.col("i_item_sk"))
    )
    before = F.col("d_date") < F.lit(d)
    g = inv.groupBy("w_warehouse_name", "i_item_id").agg(
        F.sum(F.when(before, F.col("inv_quantity_on_hand")).otherwise(0)).cast("long").alias("inv_before"),
        F.sum(F.when(~before, F.col("inv_quantity_on_hand")).otherwise(0)).cast("long").alias("inv_after"),
    )
    b, a = F.col("inv_before"), F.col("inv_after")
    if integer_division:
        ok = F.expr("inv_after div inv_before") == 1
    else:
        ok = (3 * a >= 2 * b) & (2 * a <= 3 * b)
    return top(g.filter((b > 0) & ok), ["w_warehouse_name", "i_item_id"])


def items_in_stock_band(t, ch: Channel, price: float = 20, start="2000-02-01", days: int = 60,
                        low: int = 100, high: int = 500) -> DataFrame:
    dates = _window(t, start, days).select("d_date_sk")
    stocked = t["inventory"].filter(F.col("inv_quantity_on_hand").between(low, high)).join(
        dates, F.col("inv_date_sk") == F.col("d_date_sk"), "left_semi"
    ).select("inv_item_sk").distinct()
    sold = t[ch.sales].select(F.col(ch.s("item_sk")).alias("_sold")).distinct()
    out = (
        t["item"].filter(F.col("i_current_price").between(price, price + 30))
        .join(stocked, F.col("i_item_sk") == F.col("inv_item_sk"), "left_semi")
        .join(sold, F.col("i_item_sk") == F.col("_sold"), "left_semi")
        .select("i_item_id", "i_item_desc", "i_current_price")
        .distinct()
    )
    return top(out, ["i_item_id", "i_item_desc"])


def q37(t, **kw) -> DataFrame:
    """Items in a price band with moderate stock over 60 days that also sold by catalog."""
    return items_in_stock_band(t, CATALOG, **kw)


def q82(t, **kw) -> DataFrame:
    """Items in a price band with moderate stock over 60 days that also sold in stores."""
    return items_in_stock_band(t, STORE, **kw)


def q39(t, year: int = 2000, month: int = 1) -> DataFrame:
    """Warehouse items whose stock varies strongly in two consecutive months."""
    dates = t["date_dim"].filter(F.col("d_year") == year).select("d_date_sk", "d_moy")
    monthly = (
        t["inventory"]
        .join(dates, F.col("inv_date_sk") == F.col("d_date_sk"))
        .filter(F.col("d_moy").isin(month, month + 1))
        .groupBy(F.col("inv_warehouse_sk").alias("w_warehouse_sk"), F.col("inv_item_sk").alias("i_item_sk"), "d_moy")
        .agg(
            F.avg(F.col("inv_quantity_on_hand").cast("double")).alias("mean"),
            F.stddev_samp(F.col("inv_quantity_on_hand").cast("double")).alias("stdev"),
        )
        .withColumn("cov", F.when(F.col("mean") != 0, F.col("stdev") / F.col("mean")))
        .filter(F.col("cov") > 1)
    )
    m1 = monthly.filter(F.col("d_moy") == month).select("w_warehouse_sk", "i_item_sk", "d_moy", "mean", "cov")
    m2 = monthly.filter(F.col("d_moy") == month + 1).select(
        "w_warehouse_sk", "i_item_sk", F.col("d_moy").alias("d_moy_2"),
        F.col("mean").alias("mean_2"), F.col("cov").alias("cov_2"),
    )
    return m1.join(m2, ["w_warehouse_sk", "i_item_sk"]).select(
        F.col("w_warehouse_sk").cast("long"), F.col("i_item_sk").cast("long"),
        F.col("d_moy").cast("int"), "mean", "cov", F.col("d_moy_2").cast("int"), "mean_2", "cov_2",
    )


def q72(t, year: int = 2000, min_ship_days: int = 5) -> DataFrame:
    """Catalog lines ordered beyond that week's warehouse stock, with and without promotion."""
    dd = t["date_dim"]
    sold = dd.filter(F.col("d_year") == year).select(
        F.col("d_date_sk").alias("_sold_sk"), F.col("d_date").alias("_sold_date"), "d_week_seq"
    )
    ship = dd.select(F.col("d_date_sk").alias("_ship_sk"), F.col("d_date").alias("_ship_date"))
    sales = (
        t["catalog_sales"]
        .select("cs_item_sk", "cs_quantity", "cs_sold_date_sk", "cs_ship_date_sk", "cs_promo_sk")
        .join(sold, F.col("cs_sold_date_sk") == F.col("_sold_sk"))
        .join(ship, F.col("cs_ship_date_sk") == F.col("_ship_sk"))
        .filter(F.col("_ship_date") > F.date_add(F.col("_sold_date"), min_ship_days))
    )
    inv = t["inventory"].join(
        dd.select(F.col("d_date_sk").alias("_inv_sk"), F.col("d_week_seq").alias("_inv_week")),
        F.col("inv_date_sk") == F.col("_inv_sk"),
    )
    # Equi-join on item and week; the stock comparison is a residual condition.
    pairs = sales.join(
        inv,
        (F.col("cs_item_sk") == F.col("inv_item_sk"))
        & (F.col("d_week_seq") == F.col("_inv_week"))
        & (F.col("inv_quantity_on_hand") < F.col("cs_quantity")),
    )
    promo = t["promotion"].select("p_promo_sk")
    out = (
        pairs.join(t["warehouse"].select("w_warehouse_sk", "w_warehouse_name"), F.col("inv_warehouse_sk") == F.col("w_warehouse_sk"))
        .join(t["item"].select("i_item_sk", "i_item_desc"), F.col("cs_item_sk") == F.col("i_item_sk"))
        .join(promo, F.col("cs_promo_sk") == F.col("p_promo_sk"), "left")
        .groupBy("i_item_desc", "w_warehouse_name", "d_week_seq")
        .agg(
            F.count(F.when(F.col("p_promo_sk").isNull(), 1)).alias("no_promo"),
            F.count(F.when(F.col("p_promo_sk").isNotNull(), 1)).alias("promo"),
            F.count(F.lit(1)).alias("total_cnt"),
        )
        .withColumn("d_week_seq", F.col("d_week_seq").cast("int"))
    )
    return top(out, [F.col("total_cnt").desc(), "i_item_desc", "w_warehouse_name", "d_week_seq"])


# ---------------------------------------------------------------------------
# Best customers and frequent items (q23a, q23b)
# ---------------------------------------------------------------------------

def _best_customer_sales(t, first_year: int, last_year: int, threshold: int, year: int, month: int):
    years = t["date_dim"].filter(F.col("d_year").between(first_year, last_year))
    store_years = _sold_in(t, STORE, years, ["d_date"])
    frequent = (
        store_years.join(t["item"].select("i_item_sk", "i_item_desc"), F.col("ss_item_sk") == F.col("i_item_sk"))
        .groupBy(F.substring("i_item_desc", 1, 30).alias("itemdesc"), "i_item_sk", "d_date")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .filter(F.col("cnt") > threshold)
        .select(F.col("i_item_sk").alias("_freq_item"))
    )
    cust = t["customer"].select("c_customer_sk")
    spend = F.sum(F.col("ss_quantity") * F.col("ss_sales_price"))
    max_sales = (
        store_years.join(cust, F.col("ss_customer_sk") == F.col("c_customer_sk"))
        .groupBy("c_customer_sk").agg(spend.alias("csales"))
        .agg(F.max("csales").alias("tpcds_cmax"))
        .withColumn("_one", F.lit(1))
    )
    best = (
        t["store_sales"].join(cust, F.col("ss_customer_sk") == F.col("c_customer_sk"))
        .groupBy("c_customer_sk").agg(spend.alias("ssales"))
        .withColumn("_one", F.lit(1))
        .join(F.broadcast(max_sales), "_one")
        # ssales > 0.95 * max, compared exactly.
        .filter(F.col("ssales") * 100 > F.col("tpcds_cmax") * 95)
        .select(F.col("c_customer_sk").alias("_best"))
    )
    month_dates = t["date_dim"].filter((F.col("d_year") == year) & (F.col("d_moy") == month))

    def channel(ch: Channel) -> DataFrame:
        return (
            _sold_in(t, ch, month_dates)
            .join(frequent, F.col(ch.s("item_sk")) == F.col("_freq_item"), "left_semi")
            .join(best, F.col(ch.s("bill_customer_sk")) == F.col("_best"), "left_semi")
            .select(
                F.col(ch.s("bill_customer_sk")).alias("customer_sk"),
                (F.col(ch.s("quantity")) * F.col(ch.s("list_price"))).alias("sales"),
            )
        )

    return channel(CATALOG), channel(WEB)


def q23a(t, first_year: int = 1997, last_year: int = 2000, threshold: int = 1,
         year: int = 2000, month: int = 2) -> DataFrame:
    """Catalog and web sales in one month of frequent store items to the best store customers."""
    cat, web = _best_customer_sales(t, first_year, last_year, threshold, year, month)
    return cat.unionByName(web).agg(F.sum("sales").cast(D38).alias("total_sales"))


def q23b(t, first_year: int = 1997, last_year: int = 2000, threshold: int = 1,
         year: int = 2000, month: int = 2) -> DataFrame:
    """The same sales per best customer name, catalog and web groups stacked."""
    cat, web = _best_customer_sales(t, first_year, last_year, threshold, year, month)
    names = t["customer"].select("c_customer_sk", "c_last_name", "c_first_name")

    def by_name(df: DataFrame) -> DataFrame:
        return (
            df.join(names, F.col("customer_sk") == F.col("c_customer_sk"))
            .groupBy("c_last_name", "c_first_name")
            .agg(F.sum("sales").cast(D38).alias("sales"))
        )

    return top(by_name(cat).unionByName(by_name(web)), ["c_last_name", "c_first_name", "sales"])


# ---------------------------------------------------------------------------
# Store price bands and demographic bands (q28, q48)
# ---------------------------------------------------------------------------

Q28_QUANTITY = [(0, 5), (6, 10), (11, 15), (16, 20), (21, 25), (26, 30)]


def q28(t, list_price=(900, 915, 930, 945, 960, 975),
        coupon=(0, 1000, 2000, 3000, 4000, 5000),
        wholesale=(800, 860, 920, 980, 1040, 1100)) -> DataFrame:
    """Mean, count and distinct count of store list prices in six bands, side by side.

    All six bands are conditional aggregates of one scan, not six scans joined
    as one-row results.
    """
    ss = t["store_sales"].select("ss_quantity", "ss_list_price", "ss_coupon_amt", "ss_wholesale_cost")
    aggs = []
    for i, ((qlo, qhi), p, c, w) in enumerate(zip(Q28_QUANTITY, list_price, coupon, wholesale), 1):
        cond = F.col("ss_quantity").between(qlo, qhi) & (
            F.col("ss_list_price").between(p, p + 10)
            | F.col("ss_coupon_amt").between(c, c + 1000)
            | F.col("ss_wholesale_cost").between(w, w + 20)
        )
        lp = F.when(cond, F.col("ss_list_price"))
        aggs += [
            (F.sum(lp).cast("double") / F.count(lp)).alias(f"b{i}_lp"),
            F.count(lp).alias(f"b{i}_cnt"),
            F.count_distinct(lp).alias(f"b{i}_cntd"),
        ]
    return ss.agg(*aggs)


Q48_EDUCATION = [("MACHINERY", 0, 500), ("BUILDING", 500, 1000), ("HOUSEHOLD", 1000, 2000)]
Q48_PROFIT = [(0, 2000), (150, 3000), (50, 25000)]


def q48(t, year: int = 2000) -> DataFrame:
    """Total store quantity for sales in demographic/price and address/profit bands."""
    dates = t["date_dim"].filter(F.col("d_year") == year)
    # The address bands use the first three region names in key order.
    regions = t["region"].select(
        "r_name", F.row_number().over(Window.orderBy("r_regionkey")).alias("region_no")
    ).filter(F.col("region_no") <= len(Q48_PROFIT))
    addr = t["customer_address"].join(
        F.broadcast(regions), F.col("ca_country") == F.col("r_name")
    ).select("ca_address_sk", "region_no")
    cd = t["customer_demographics"].select("cd_demo_sk", "cd_education_status")
    rows = (
        _sold_in(t, STORE, dates)
        .join(cd, F.col("ss_cdemo_sk") == F.col("cd_demo_sk"))
        .join(addr, F.col("ss_addr_sk") == F.col("ca_address_sk"))
    )
    demo = None
    for edu, lo, hi in Q48_EDUCATION:
        c = (F.col("cd_education_status") == edu) & F.col("ss_sales_price").between(lo, hi)
        demo = c if demo is None else demo | c
    place = None
    for i, (lo, hi) in enumerate(Q48_PROFIT, 1):
        c = (F.col("region_no") == i) & F.col("ss_net_profit").between(lo, hi)
        place = c if place is None else place | c
    return rows.filter(demo & place).agg(F.sum("ss_quantity").cast("long").alias("total_quantity"))


# ---------------------------------------------------------------------------
# Returns (q30, q40, q49)
# ---------------------------------------------------------------------------

def q30(t, year: int = 2000, factor_tenths: int = 12) -> DataFrame:
    """Customers whose web returns exceed 1.2 times their state's average returner."""
    dates = t["date_dim"].filter(F.col("d_year") == year).select("d_date_sk")
    addr = t["customer_address"].select("ca_address_sk", "ca_state")
    ctr = (
        t["web_returns"].filter(F.col("wr_returning_customer_sk").isNotNull())
        .join(dates, F.col("wr_returned_date_sk") == F.col("d_date_sk"), "left_semi")
        .join(addr, F.col("wr_returning_addr_sk") == F.col("ca_address_sk"))
        .groupBy(F.col("wr_returning_customer_sk").alias("ctr_customer_sk"), F.col("ca_state").alias("ctr_state"))
        .agg(F.sum("wr_return_amt").alias("ctr_total_return"))
    )
    # Per-state totals, joined back: total > 1.2 * (state sum / state rows).
    state = ctr.groupBy(F.col("ctr_state").alias("_st")).agg(
        F.sum("ctr_total_return").alias("_st_sum"), F.count(F.lit(1)).alias("_st_n")
    )
    kept = ctr.join(state, F.col("ctr_state").eqNullSafe(F.col("_st"))).filter(
        F.col("ctr_total_return") * F.col("_st_n") * 10 > F.col("_st_sum") * factor_tenths
    ).select("ctr_customer_sk", "ctr_state", "ctr_total_return")
    cust = t["customer"].select("c_customer_sk", "c_customer_id", "c_first_name", "c_last_name")
    out = kept.join(cust, F.col("ctr_customer_sk") == F.col("c_customer_sk")).select(
        "c_customer_id", "c_first_name", "c_last_name", "ctr_state",
        F.col("ctr_total_return").cast(D22).alias("ctr_total_return"),
    )
    return top(out, ["c_customer_id", "c_first_name", "c_last_name", "ctr_state", "ctr_total_return"])


def q40(t, date="2000-03-11") -> DataFrame:
    """Catalog sales net of refunds per warehouse state and item, 30 days either side."""
    d = _day(date)
    dates = dates_between(t, d - _dt.timedelta(days=30), d + _dt.timedelta(days=30))
    cr = t["catalog_returns"].select(
        F.col("cr_order_number").alias("_ro"), F.col("cr_item_sk").alias("_ri"), "cr_refunded_cash"
    )
    rows = (
        _sold_in(t, CATALOG, dates, ["d_date"])
        .join(cr, (F.col("cs_order_number") == F.col("_ro")) & (F.col("cs_item_sk") == F.col("_ri")), "left")
        .join(t["warehouse"].select("w_warehouse_sk", "w_state"), F.col("cs_warehouse_sk") == F.col("w_warehouse_sk"))
        .join(t["item"].select("i_item_sk", "i_item_id"), F.col("cs_item_sk") == F.col("i_item_sk"))
    )
    net = F.col("cs_sales_price") - F.coalesce(F.col("cr_refunded_cash"), F.lit(0))
    before = F.col("d_date") < F.lit(d)
    out = rows.groupBy("w_state", "i_item_id").agg(
        F.sum(F.when(before, net).otherwise(0)).cast(D22).alias("sales_before"),
        F.sum(F.when(~before, net).otherwise(0)).cast(D22).alias("sales_after"),
    )
    return top(out, ["w_state", "i_item_id"])


def q49(t, year: int = 2000, month: int = 12, min_return_amt: float = 10000) -> DataFrame:
    """Items in the top ten by quantity or currency return ratio, per channel."""
    dates = t["date_dim"].filter((F.col("d_year") == year) & (F.col("d_moy") == month))
    parts = []
    for ch in (WEB, CATALOG, STORE):
        r = t[ch.returns].filter(F.col(ch.rt("return_amt")) > min_return_amt).select(
            F.col(ch.rt(ch.order)).alias("_ro"), F.col(ch.rt("item_sk")).alias("_ri"),
            F.col(ch.rt("return_quantity")).alias("_rq"), F.col(ch.rt("return_amt")).alias("_ra"),
        )
        s = _sold_in(t, ch, dates).filter(
            (F.col(ch.s("net_profit")) > 1) & (F.col(ch.s("net_paid")) > 0) & (F.col(ch.s("quantity")) > 0)
        )
        per_item = (
            s.join(r, (F.col(ch.s(ch.order)) == F.col("_ro")) & (F.col(ch.s("item_sk")) == F.col("_ri")))
            .groupBy(F.col(ch.s("item_sk")).alias("item"))
            .agg(
                (F.sum(F.coalesce("_rq", F.lit(0))).cast("double")
                 / F.sum(F.coalesce(ch.s("quantity"), F.lit(0))).cast("double")).alias("return_ratio"),
                (F.sum(F.coalesce("_ra", F.lit(0))).cast("double")
                 / F.sum(F.coalesce(ch.s("net_paid"), F.lit(0))).cast("double")).alias("currency_ratio"),
            )
            .withColumn("channel", F.lit(ch.name))
        )
        parts.append(per_item)
    items = parts[0].unionByName(parts[1]).unionByName(parts[2])
    ranked = add_rank(add_rank(items, ["channel"], "return_ratio", "return_rank"), ["channel"], "currency_ratio", "currency_rank")
    out = ranked.filter((F.col("return_rank") <= 10) | (F.col("currency_rank") <= 10)).select(
        "channel", F.col("item").cast("long"), "return_ratio", "return_rank", "currency_rank"
    ).distinct()
    return top(out, ["channel", "return_rank", "currency_rank", "item"])


# ---------------------------------------------------------------------------
# Excess discounts (q32 catalog, q92 web)
# ---------------------------------------------------------------------------

def excess_discount(t, ch: Channel, start="2000-01-01", days: int = 90,
                    factor_tenths: int = 13) -> DataFrame:
    """Sum of discounts above 1.3 times their item's average in the window.

    The correlated subquery is decorrelated into a per-item aggregate joined
    back on the item, and the comparison is made on exact totals.
    """
    s = _sold_in(t, ch, _window(t, start, days)).select(
        F.col(ch.s("item_sk")).alias("item"), F.col(ch.s("ext_discount_amt")).alias("disc")
    )
    per_item = s.groupBy(F.col("item").alias("_item")).agg(
        F.sum("disc").alias("_sum"), F.count("disc").alias("_n")
    )
    excess = s.join(per_item, F.col("item") == F.col("_item")).filter(
        F.col("disc") * F.col("_n") * 10 > F.col("_sum") * factor_tenths
    )
    return excess.agg(F.sum("disc").cast(D22).alias("excess_discount_amount"))


def q32(t, **kw) -> DataFrame:
    """Catalog discounts above 1.3 times the item's 90-day average."""
    return excess_discount(t, CATALOG, **kw)


def q92(t, **kw) -> DataFrame:
    """Web discounts above 1.3 times the item's 90-day average."""
    return excess_discount(t, WEB, **kw)


# ---------------------------------------------------------------------------
# Ranked rollups (q36, q70, q86)
# ---------------------------------------------------------------------------

def q36(t, year: int = 2000) -> DataFrame:
    """Store gross margin over category and class, ranked within the parent level."""
    dates = t["date_dim"].filter(F.col("d_year") == year)
    rows = (
        _sold_in(t, STORE, dates)
        .join(t["store"].select("s_store_sk"), F.col("ss_store_sk") == F.col("s_store_sk"), "left_semi")
        .join(t["item"].select("i_item_sk", "i_category", "i_class"), F.col("ss_item_sk") == F.col("i_item_sk"))
    )
    margin = F.try_divide(F.sum("ss_net_profit").cast("double"), F.sum("ss_ext_sales_price").cast("double"))
    r = rollup_ranked(rows, "i_category", "i_class", {"gross_margin": margin}, "gross_margin", descending=False)
    out = r.select("gross_margin", "i_category", "i_class", "lochierarchy", "rank_within_parent")
    return out.orderBy(*rollup_report_order("i_category", "i_class")).limit(100)


def q86(t, month_seq: int = 1200) -> DataFrame:
    """Web net paid over category and class for twelve months, ranked within the parent."""
    dates = t["date_dim"].filter(F.col("d_month_seq").between(month_seq, month_seq + 11))
    rows = _sold_in(t, WEB, dates).join(
        t["item"].select("i_item_sk", "i_category", "i_class"), F.col("ws_item_sk") == F.col("i_item_sk")
    )
    r = rollup_ranked(rows, "i_category", "i_class", {"total_sum": F.sum("ws_net_paid").cast(D22)},
                      "total_sum", descending=True)
    out = r.select("total_sum", "i_category", "i_class", "lochierarchy", "rank_within_parent")
    return out.orderBy(*rollup_report_order("i_category", "i_class")).limit(100)


def q70(t, month_seq: int = 1200, top_states: int = 5) -> DataFrame:
    """Store profit over state and county for the best states, ranked within the parent."""
    dates = t["date_dim"].filter(F.col("d_month_seq").between(month_seq, month_seq + 11))
    stores = t["store"].select("s_store_sk", "s_state", "s_county")
    rows = _sold_in(t, STORE, dates).join(stores, F.col("ss_store_sk") == F.col("s_store_sk"))
    # States ranked by profit within the same state, as the query states it.
    states = (
        rows.groupBy("s_state").agg(F.sum("ss_net_profit").alias("_p"))
        .withColumn("ranking", F.rank().over(Window.partitionBy("s_state").orderBy(F.col("_p").desc())))
        .filter(F.col("ranking") <= top_states)
        .select(F.col("s_state").alias("_state"))
    )
    kept = rows.join(states, F.col("s_state") == F.col("_state"), "left_semi")
    r = rollup_ranked(kept, "s_state", "s_county", {"total_sum": F.sum("ss_net_profit").cast(D22)},
                      "total_sum", descending=True)
    out = r.select("total_sum", "s_state", "s_county", "lochierarchy", "rank_within_parent")
    return out.orderBy(*rollup_report_order("s_state", "s_county")).limit(100)


# ---------------------------------------------------------------------------
# Monthly deviation and cumulative sales (q47, q51)
# ---------------------------------------------------------------------------

def q47(t, year: int = 2000) -> DataFrame:
    """Store brand months far from their yearly average, with neighbouring months."""
    dd = t["date_dim"].filter(
        (F.col("d_year") == year)
        | ((F.col("d_year") == year - 1) & (F.col("d_moy") == 12))
        | ((F.col("d_year") == year + 1) & (F.col("d_moy") == 1))
    )
    group = ["i_category", "i_brand_id", "s_store_id"]
    monthly = (
        _sold_in(t, STORE, dd, ["d_year", "d_moy"])
        .join(t["item"].select("i_item_sk", "i_category", "i_brand_id"), F.col("ss_item_sk") == F.col("i_item_sk"))
        .join(t["store"].select("s_store_sk", "s_store_id"), F.col("ss_store_sk") == F.col("s_store_sk"))
        .groupBy(*group, "d_year", "d_moy")
        .agg(F.sum("ss_sales_price").alias("sum_sales"))
    )
    yearly = Window.partitionBy(*group, "d_year")
    seq = Window.partitionBy(*group).orderBy("d_year", "d_moy")
    v = (
        monthly.withColumn("_tot", F.sum("sum_sales").over(yearly))
        .withColumn("_n", F.count(F.lit(1)).over(yearly))
        .withColumn("psum", F.lag("sum_sales").over(seq))
        .withColumn("nsum", F.lead("sum_sales").over(seq))
    )
    dev = F.col("sum_sales") * F.col("_n") - F.col("_tot")
    kept = v.filter(
        (F.col("d_year") == year) & (F.col("_tot") > 0) & (F.abs(dev) * 10 > F.col("_tot"))
    ).select(
        "i_category", F.col("i_brand_id").cast("int"), "s_store_id",
        F.col("d_year").cast("int"), F.col("d_moy").cast("int"),
        (F.col("_tot").cast("double") / F.col("_n")).alias("avg_monthly_sales"),
        F.col("sum_sales").cast(D22), F.col("psum").cast(D22), F.col("nsum").cast(D22),
        (dev.cast("double") / F.col("_n")).alias("_dev"),
    )
    return top(kept, ["_dev", "s_store_id", "i_category", "i_brand_id", "d_year", "d_moy"]).drop("_dev")


def q51(t, month_seq: int = 1200) -> DataFrame:
    """Item days on which cumulative web sales exceed cumulative store sales."""
    dates = t["date_dim"].filter(F.col("d_month_seq").between(month_seq, month_seq + 11))
    running = Window.orderBy("d_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def cume(ch: Channel, name: str) -> DataFrame:
        daily = (
            _sold_in(t, ch, dates, ["d_date"])
            .groupBy(F.col(ch.s("item_sk")).alias(f"{name}_item"), F.col("d_date").alias(f"{name}_date"))
            .agg(F.sum(ch.s("sales_price")).alias("_day"))
        )
        w = Window.partitionBy(f"{name}_item").orderBy(f"{name}_date").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        return daily.withColumn(f"{name}_sales", F.sum("_day").over(w)).drop("_day")

    web, store = cume(WEB, "web"), cume(STORE, "store")
    j = web.join(store, (F.col("web_item") == F.col("store_item")) & (F.col("web_date") == F.col("store_date")), "full")
    x = j.select(
        F.coalesce("web_item", "store_item").alias("item_sk"),
        F.coalesce("web_date", "store_date").alias("d_date"),
        "web_sales", "store_sales",
    )
    w = running.partitionBy("item_sk")
    y = x.withColumn("web_cumulative", F.max("web_sales").over(w)).withColumn(
        "store_cumulative", F.max("store_sales").over(w)
    )
    out = y.filter(F.col("web_cumulative") > F.col("store_cumulative")).select(
        F.col("item_sk").cast("long"), "d_date",
        *[F.col(c).cast(D22) for c in ("web_sales", "store_sales", "web_cumulative", "store_cumulative")],
    )
    return top(out, ["item_sk", "d_date"])


#: Every query of the set, in suite order.
QUERIES = {
    "q02_web_catalog_week_ratio": q02,
    "q05_channel_sales_returns_rollup": q05,
    "q10_multichannel_customer_demographics": q10,
    "q12_web_item_revenue_share": q12,
    "q14a_cross_channel_rollup": q14a,
    "q14b_cross_channel_week_vs_last_year": q14b,
    "q16_catalog_multi_warehouse_unreturned": q16,
    "q20_catalog_item_revenue_share": q20,
    "q21_inventory_before_after": q21,
    "q23a_best_customer_frequent_items_total": q23a,
    "q23b_best_customer_frequent_items_by_customer": q23b,
    "q28_store_price_bands": q28,
    "q30_high_web_returners": q30,
    "q32_catalog_excess_discount": q32,
    "q36_store_margin_rollup_rank": q36,
    "q37_catalog_items_in_stock_band": q37,
    "q39_inventory_volatile_months": q39,
    "q40_catalog_sales_net_refunds": q40,
    "q47_store_monthly_deviation": q47,
    "q48_store_quantity_bands": q48,
    "q49_top_return_ratio_items": q49,
    "q51_web_overtakes_store_cumulative": q51,
    "q70_store_profit_state_county_rollup": q70,
    "q72_catalog_orders_exceeding_stock": q72,
    "q77_channel_profit_rollup": q77,
    "q80_promoted_channel_profit_rollup": q80,
    "q82_store_items_in_stock_band": q82,
    "q86_web_net_paid_rollup_rank": q86,
    "q87_store_only_customer_days": q87,
    "q92_web_excess_discount": q92,
    "q94_web_multi_warehouse_unreturned": q94,
    "q95_web_multi_warehouse_returned": q95,
    "q97_store_catalog_customer_item_overlap": q97,
    "q98_store_item_revenue_share": q98,
}
