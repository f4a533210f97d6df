"""Post-load column statistics: rows, nulls, distinct values, minimum and maximum.

Counts, minima and maxima of every column come from one aggregation with
map-side partial steps.  Exact distinct counts stack the columns into
``(column, value)`` pairs and de-duplicate those, so no group ever holds a
column's values; the approximate variant uses HyperLogLog sketches instead and
falls back to exact counting only for columns the sketch finds small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_text(c: Column, dtype: T.DataType) -> Column:
    """A value as text in its own order's terms: integers in decimal, booleans
    false/true, timestamps as ISO 8601 UTC with six fraction digits."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        micros = F.unix_micros(c) if isinstance(dtype, T.TimestampType) else F.unix_micros(c.cast("timestamp"))
        secs = F.floor(micros / 1_000_000).cast("long")
        frac = F.lpad((micros - secs * 1_000_000).cast("string"), 6, "0")
        whole = F.date_format(F.to_utc_timestamp(F.timestamp_seconds(secs), F.current_timezone()),
                              "yyyy-MM-dd'T'HH:mm:ss")
        return F.when(c.isNotNull(), F.concat(whole, F.lit("."), frac, F.lit("Z")))
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    return c.cast("string")


def _distinct_key(c: Column, dtype: T.DataType) -> Column:
    """A text that is equal exactly when values are equal (timestamps by instant)."""
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(c).cast("string")
    if isinstance(dtype, T.BinaryType):
        return F.hex(c)
    return c.cast("string")


def _basic(df: DataFrame) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        aggs += [F.count(f.name).alias(f"_n_{f.name}"), F.min(f.name).alias(f"_min_{f.name}"),
                 F.max(f.name).alias(f"_max_{f.name}")]
    one = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"), F.col("_rows").alias("rows"),
            (F.col("_rows") - F.col(f"_n_{f.name}")).alias("nulls"),
            _as_text(F.col(f"_min_{f.name}"), f.dataType).alias("min_value"),
            _as_text(F.col(f"_max_{f.name}"), f.dataType).alias("max_value"),
        )
        for f in df.schema.fields
    ]
    return one.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def _stacked(df: DataFrame, fields: list[T.StructField]) -> DataFrame:
    pairs = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), _distinct_key(F.col(f.name), f.dataType).alias("value"))
        for f in fields
    ])
    return df.select(F.explode(pairs).alias("_p")).select("_p.*").filter(F.col("value").isNotNull())


def exact_distinct(df: DataFrame, fields: list[T.StructField] | None = None) -> DataFrame:
    fields = fields if fields is not None else df.schema.fields
    return _stacked(df, fields).distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls, exact distinct non-null values, min and max as text."""
    basic = _basic(df)
    distinct = exact_distinct(df).withColumnRenamed("column_name", "_c")
    return basic.join(distinct, F.col("column_name") == F.col("_c"), "left").select(
        "column_name", "rows", "nulls", F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
        "min_value", "max_value",
    )


def approx_profile_columns(df: DataFrame, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Per column: exact rows and nulls, approximate distinct count.

    ``approx_count_distinct`` (HyperLogLog++, relative error ``rsd``) runs on
    every column in the one aggregation.  Columns whose estimate is below
    ``exact_below`` are then counted exactly, so small cardinalities are exact;
    only the per-column estimates (one number each) reach the driver to choose
    them.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        aggs += [F.count(f.name).alias(f"_n_{f.name}"),
                 F.approx_count_distinct(_distinct_key(F.col(f.name), f.dataType), rsd).alias(f"_a_{f.name}")]
    one = df.agg(*aggs).checkpoint(eager=True)
    estimates = one.first().asDict()
    small = [f for f in df.schema.fields if estimates[f"_a_{f.name}"] < exact_below]
    rows = one.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col("_rows").alias("rows"),
                 (F.col("_rows") - F.col(f"_n_{f.name}")).alias("nulls"),
                 F.col(f"_a_{f.name}").alias("approx"))
        for f in df.schema.fields
    ])).alias("_r")).select("_r.*")
    if small:
        exact = exact_distinct(df, small).withColumnRenamed("column_name", "_c")
        rows = rows.join(exact, F.col("column_name") == F.col("_c"), "left")
        value = F.when(F.col("_c").isNotNull(), F.col("distinct_values")).otherwise(F.col("approx"))
        value = F.when(F.col("approx") == 0, F.lit(0)).otherwise(F.coalesce(value, F.lit(0)))
    else:
        value = F.col("approx")
    return rows.select("column_name", "rows", "nulls", value.cast("long").alias("approx_distinct"))
