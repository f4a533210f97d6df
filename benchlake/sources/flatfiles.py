"""Pipe-delimited Latin-1 flat files of the retail warehouse.

Shards are named ``<table>_<child>_<parallel>.dat``; every field is followed
by ``|`` and an empty field is null.  Files can be read straight from a folder
(``read_flat_table``) or arrive as lines in a table (``parse_flat_lines``);
both check the field count and every value, and fail the load on a bad line
rather than loading a partial row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A shard's table is the captured name of this pattern on the whole file name.
SHARD_NAME = r"^([a-z_]+)_[0-9]*_[0-9]*\.dat$"

_B, _M, _S, _D, _I = "bigint", "decimal(12,2)", "string", "date", "int"

def _remote_sales(prefix: str, *outlets: str) -> list[tuple[str, str]]:
    """Sales by catalog or on the web, which are shipped; only their outlets differ."""
    keys = ["sold_date_sk", "ship_date_sk", "item_sk", "bill_customer_sk", "ship_addr_sk", *outlets,
            "warehouse_sk", "promo_sk", "order_number", "quantity"]
    money = ["wholesale_cost", "list_price", "sales_price", "ext_discount_amt", "ext_sales_price", "coupon_amt",
             "ext_ship_cost", "net_paid", "net_profit"]
    return [(f"{prefix}_{n}", _B) for n in keys] + [(f"{prefix}_{n}", _M) for n in money]


def _remote_returns(prefix: str, *outlets: str) -> list[tuple[str, str]]:
    keys = ["returned_date_sk", "item_sk", "returning_customer_sk", "returning_addr_sk", *outlets, "order_number", "return_quantity"]
    return [(f"{prefix}_{n}", _B) for n in keys] + [(f"{prefix}_{n}", _M) for n in ("return_amt", "refunded_cash", "net_loss")]


#: Field layouts of the flat files, in file order.
LAYOUTS: dict[str, list[tuple[str, str]]] = {
    "date_dim": [
        ("d_date_sk", _B), ("d_date_id", _S), ("d_date", _D), ("d_month_seq", _I), ("d_week_seq", _I),
        ("d_year", _I), ("d_moy", _I), ("d_dom", _I), ("d_day_name", _S),
    ],
    "item": [
        ("i_item_sk", _B), ("i_item_id", _S), ("i_item_desc", _S), ("i_current_price", _M),
        ("i_brand_id", _B), ("i_brand", _S), ("i_class_id", _B), ("i_class", _S),
        ("i_category_id", _B), ("i_category", _S), ("i_manufact_id", _B),
    ],
    "store_sales": [
        ("ss_sold_date_sk", _B), ("ss_item_sk", _B), ("ss_customer_sk", _B), ("ss_store_sk", _B),
        ("ss_promo_sk", _B), ("ss_ticket_number", _B), ("ss_quantity", _B), ("ss_wholesale_cost", _M),
        ("ss_list_price", _M), ("ss_sales_price", _M), ("ss_ext_discount_amt", _M),
        ("ss_ext_sales_price", _M), ("ss_coupon_amt", _M), ("ss_net_paid", _M), ("ss_net_profit", _M),
    ],
    "store_returns": [
        ("sr_returned_date_sk", _B), ("sr_item_sk", _B), ("sr_customer_sk", _B), ("sr_store_sk", _B),
        ("sr_ticket_number", _B), ("sr_return_quantity", _B), ("sr_return_amt", _M),
        ("sr_refunded_cash", _M), ("sr_net_loss", _M),
    ],
    "inventory": [
        ("inv_date_sk", _B), ("inv_item_sk", _B), ("inv_warehouse_sk", _B), ("inv_quantity_on_hand", _B),
    ],
    "customer": [
        ("c_customer_sk", _B), ("c_customer_id", _S), ("c_current_cdemo_sk", _B), ("c_current_addr_sk", _B),
        ("c_first_name", _S), ("c_last_name", _S), ("c_birth_year", _I),
    ],
    "customer_address": [
        ("ca_address_sk", _B), ("ca_address_id", _S), ("ca_city", _S), ("ca_county", _S), ("ca_state", _S),
        ("ca_zip", _S), ("ca_country", _S),
    ],
    "customer_demographics": [
        ("cd_demo_sk", _B), ("cd_gender", _S), ("cd_marital_status", _S), ("cd_education_status", _S),
    ],
    "store": [("s_store_sk", _B), ("s_store_id", _S), ("s_store_name", _S), ("s_county", _S), ("s_state", _S)],
    "warehouse": [
        ("w_warehouse_sk", _B), ("w_warehouse_id", _S), ("w_warehouse_name", _S), ("w_county", _S), ("w_state", _S),
    ],
    "promotion": [("p_promo_sk", _B), ("p_promo_id", _S), ("p_channel_tv", _S)],
    "call_center": [("cc_call_center_sk", _B), ("cc_call_center_id", _S)],
    "catalog_page": [("cp_catalog_page_sk", _B), ("cp_catalog_page_id", _S)],
    "web_page": [("wp_web_page_sk", _B), ("wp_web_page_id", _S)],
    "web_site": [("web_site_sk", _B), ("web_site_id", _S)],
    "catalog_sales": _remote_sales("cs", "call_center_sk", "catalog_page_sk"),
    "web_sales": _remote_sales("ws", "web_page_sk", "web_site_sk"),
    "catalog_returns": _remote_returns("cr", "call_center_sk", "catalog_page_sk"),
    "web_returns": _remote_returns("wr", "web_page_sk"),
}


def schema_of(table: str) -> T.StructType:
    return T.StructType([T.StructField(n, T._parse_datatype_string(t), True) for n, t in LAYOUTS[table]])


def shard_table(file_name: Column) -> Column:
    """The table a shard file loads, or null when the name is not a shard's."""
    return F.nullif(F.regexp_extract(file_name, SHARD_NAME, 1), F.lit(""))


def _typed_field(text: Column, name: str, type_: str, where: Column) -> Column:
    value = F.when(text != "", text)
    typed = value.try_cast(type_)
    bad = value.isNotNull() & typed.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit(f"unparsable {name}: "), value, F.lit(" at "), where))) \
        .otherwise(typed).cast(type_).alias(name)


def parse_fields(fields: Column, table: str, where: Column) -> list[Column]:
    """Typed columns of one table from an array of field texts; bad lines raise."""
    layout = LAYOUTS[table]
    n = len(layout)
    check = F.when(
        F.size(fields) != n,
        F.raise_error(F.concat(F.lit(f"{table}: expected {n} fields at "), where)),
    )
    cols = []
    for i, (name, type_) in enumerate(layout):
        text = F.element_at(fields, i + 1)
        if i == 0:
            text = F.coalesce(check.cast("string"), text)
        cols.append(_typed_field(text, name, type_, where))
    return cols


def split_line(text: Column) -> Column:
    """Remove exactly one trailing ``|`` and split on ``|``, keeping empty fields."""
    return F.split(F.regexp_replace(text, r"\|$", ""), r"\|", -1)


def parse_flat_lines(lines: DataFrame, table: str) -> DataFrame:
    """Parse ``(file_name, line_no, line)`` rows of one table's shards; ``line`` is Latin-1 bytes."""
    text = F.decode(F.col("line"), "ISO-8859-1")
    where = F.concat(F.col("file_name"), F.lit(":"), F.col("line_no").cast("string"))
    return lines.select(*parse_fields(split_line(text), table, where))


def read_flat_table(spark: SparkSession, paths: list[str] | str, table: str) -> DataFrame:
    """Read pipe-delimited Latin-1 shard files of ``table`` with its declared layout.

    The CSV reader decodes Latin-1; one extra column absorbs the trailing
    delimiter, and ``FAILFAST`` rejects lines with a wrong field count.
    """
    layout = LAYOUTS[table]
    text_schema = T.StructType(
        [T.StructField(n, T.StringType(), True) for n, _ in layout] + [T.StructField("_pad", T.StringType(), True)]
    )
    raw = (
        spark.read.schema(text_schema)
        .option("sep", "|").option("encoding", "ISO-8859-1").option("mode", "FAILFAST")
        .option("quote", "\u0000").option("nullValue", "").option("emptyValue", "")
        .csv(paths)
    )
    where = F.col("_metadata.file_name")
    pad_ok = F.when(F.col("_pad").isNotNull(), F.raise_error(F.concat(F.lit(f"{table}: extra field in "), where)))
    cols = [_typed_field(F.coalesce(F.col(n), F.lit("")), n, t, where) for n, t in layout]
    first, rest = cols[0], cols[1:]
    return raw.select(F.coalesce(pad_ok.cast(layout[0][1]), first).alias(layout[0][0]), *rest)
