"""Rollups ranked within their parent level, and ordered top-k reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rollup_ranked(
    df: DataFrame,
    parent: str,
    child: str,
    measures: dict[str, Column],
    rank_by: str,
    descending: bool,
) -> DataFrame:
    """``GROUP BY ROLLUP(parent, child)`` with a hierarchy level and a rank.

    ``lochierarchy`` is 0 for (parent, child) rows, 1 for parent subtotals and
    2 for the grand total.  ``rank_within_parent`` ranks rows of the same level
    (and, on level 0, the same parent) by ``rank_by``; equal values share a rank.
    The window runs on the rolled-up rows, whose number is bounded by the
    dimension, not by the facts.
    """
    agg = df.rollup(parent, child).agg(
        *[e.alias(n) for n, e in measures.items()],
        (F.grouping(parent) + F.grouping(child)).cast("int").alias("lochierarchy"),
        F.grouping(child).alias("_g_child"),
    )
    parent_key = F.when(F.col("_g_child") == 0, F.col(parent))
    order = F.col(rank_by).desc_nulls_last() if descending else F.col(rank_by).asc_nulls_last()
    w = Window.partitionBy(F.col("lochierarchy"), parent_key).orderBy(order)
    return agg.withColumn("rank_within_parent", F.rank().over(w).cast("int")).drop("_g_child")


def rollup_report_order(parent: str, child: str) -> list[Column]:
    """Report order of a ranked rollup: deepest subtotal first, then by rank."""
    return [
        F.col("lochierarchy").desc(),
        F.when(F.col("lochierarchy") == 0, F.col(parent)).asc_nulls_last(),
        F.col("rank_within_parent").asc_nulls_last(),
        F.col(child).asc_nulls_last(),
    ]


def top(df: DataFrame, order: Sequence[Column | str], n: int = 100) -> DataFrame:
    """The first ``n`` rows in ``order`` (a ``TakeOrderedAndProject`` top-k)."""
    cols = [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]
    return df.orderBy(*cols).limit(n)
