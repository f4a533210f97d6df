"""Ranks within groups of any size, without a window that holds a whole group."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from benchlake.operators.ids import assign_ids


def add_rank(df: DataFrame, by: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``rank() over (partition by ... order by value nulls last)`` as an int.

    All rows are numbered in order, group after group, over many tasks.  A row's
    rank is how far the first row of its value stands from the first of its group.
    """
    order = [*by, F.col(value).asc_nulls_last(), *[c for c in df.columns if c not in (*by, value)]]
    numbered = assign_ids(df, order, "_at")

    def firsts(keys: Sequence[str], first: str) -> DataFrame:
        return numbered.groupBy(*[F.col(k).alias(f"{first}{i}") for i, k in enumerate(keys)]).agg(F.min("_at").alias(first))

    def same(keys: Sequence[str], first: str) -> Column:
        return reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"{first}{i}")) for i, k in enumerate(keys)])

    return (
        numbered.join(firsts([*by, value], "_value"), same([*by, value], "_value"), "left")
        .join(firsts(by, "_group"), same(by, "_group"), "left")
        .select(*df.columns, (F.col("_value") - F.col("_group") + 1).cast("int").alias(name))
    )
