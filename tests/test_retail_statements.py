"""The retail queries as SQL text against the same queries as DataFrames, on written tables."""

from decimal import Decimal

import pytest

from benchlake.plans.retail import derive, queries, statements

#: Queries that find nothing, or too little to tell rules apart, with their defaults on the test data.
ALSO = {
    "q23a_best_customer_frequent_items_total": {"threshold": 0},
    "q23b_best_customer_frequent_items_by_customer": {"threshold": 0, "month": 4},
    "q39_inventory_volatile_months": {"month": 4},
    "q49_top_return_ratio_items": {"month": 3},
}


@pytest.fixture(scope="module")
def stored(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("retail"))
    tables = derive.write_retail_tables(derive.RetailCatalog(spark, sf001), root)
    return tables, statements.Warehouse(spark, root, derive.RetailCatalog.NAMES)


class OfKnownCustomers:
    """The stored tables without store sales to nobody, which the SQL can't place in a demographic band."""

    def __init__(self, tables):
        self.tables = tables

    def __getitem__(self, name):
        table = self.tables[name]
        return table.filter("ss_customer_sk is not null") if name == "store_sales" else table


def rows(df):
    def plain(value):
        return f"{value:.6g}" if isinstance(value, (float, Decimal)) else str(value)

    return df.columns, sorted(tuple(map(plain, r)) for r in df.collect())


def test_parameters_are_declared():
    with pytest.raises(ValueError, match="no such parameter: years"):
        statements.arguments("-- :year = 1", {"years": "2"})
