"""The retail queries as jobs over a data folder.

Each job derives the retail warehouse lazily from the shared tables in
``data_dir`` (see ``derive``) and runs one query of the set with its default
parameters.  To query a written warehouse instead, call the query in
``queries`` with a ``StoredCatalog``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from benchlake.plans.retail import queries as Q
from benchlake.plans.retail.derive import RetailCatalog


def job(query: Callable[..., DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """``query`` with its default parameters, on the warehouse derived from a data folder."""
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return query(RetailCatalog(spark, data_dir))

    run.__doc__ = query.__doc__
    return run


web_catalog_week_ratio = job(Q.q02)
channel_sales_returns_rollup = job(Q.q05)
multichannel_customer_demographics = job(Q.q10)
web_item_revenue_share = job(Q.q12)
cross_channel_rollup = job(Q.q14a)
cross_channel_week_vs_last_year = job(Q.q14b)
catalog_multi_warehouse_unreturned = job(Q.q16)
catalog_item_revenue_share = job(Q.q20)
inventory_before_after = job(Q.q21)
best_customer_frequent_items_total = job(Q.q23a)
best_customer_frequent_items_by_customer = job(Q.q23b)
store_price_bands = job(Q.q28)
high_web_returners = job(Q.q30)
catalog_excess_discount = job(Q.q32)
store_margin_rollup_rank = job(Q.q36)
catalog_items_in_stock_band = job(Q.q37)
inventory_volatile_months = job(Q.q39)
catalog_sales_net_refunds = job(Q.q40)
store_monthly_deviation = job(Q.q47)
store_quantity_bands = job(Q.q48)
top_return_ratio_items = job(Q.q49)
web_overtakes_store_cumulative = job(Q.q51)
store_profit_state_county_rollup = job(Q.q70)
catalog_orders_exceeding_stock = job(Q.q72)
channel_profit_rollup = job(Q.q77)
promoted_channel_profit_rollup = job(Q.q80)
store_items_in_stock_band = job(Q.q82)
web_net_paid_rollup_rank = job(Q.q86)
store_only_customer_days = job(Q.q87)
web_excess_discount = job(Q.q92)
web_multi_warehouse_unreturned = job(Q.q94)
web_multi_warehouse_returned = job(Q.q95)
store_catalog_customer_item_overlap = job(Q.q97)
store_item_revenue_share = job(Q.q98)
