"""Table layout, ranks and merged settings."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import Window
from pyspark.sql import functions as F

from benchlake.functions.settings import merge_settings
from benchlake.operators.ranking import add_rank
from benchlake.plans.retail.load import cluster_table


def files_with(folder, column, value):
    """How many files may hold the value by their footers, and how many files there are."""
    found = []
    for file in Path(folder).glob("*.parquet"):
        meta = pq.read_metadata(file)
        at = meta.schema.names.index(column)
        stats = [meta.row_group(g).column(at).statistics for g in range(meta.num_row_groups)]
        found.append(any(s.has_min_max and s.min <= value <= s.max for s in stats))
    return sum(found), len(found)


def test_filters_on_either_column_skip_files_and_a_busy_day_is_spread(spark, scratch):
    random.seed(6)
    rows = [(500 if i % 3 == 0 else random.randrange(1000), random.randrange(1000), i) for i in range(30_000)] + [(None, 5, -1), (7, None, -2)]
    sales = spark.createDataFrame(rows, "day long, item long, ticket long")
    cluster_table(sales, f"{scratch}/out", ["day", "item"], ["ticket"], files=32)
    assert sorted(map(repr, spark.read.parquet(f"{scratch}/out").collect())) == sorted(map(repr, sales.collect()))
    for column, value in (("day", 77), ("day", 900), ("item", 77), ("item", 900)):
        read, total = files_with(f"{scratch}/out", column, value)
        assert total == 32 and 1 <= read <= total // 2
    assert files_with(f"{scratch}/out", "day", 500)[0] >= 8
    cluster_table(sales.limit(0), f"{scratch}/empty", ["day", "item"], [])
    assert spark.read.parquet(f"{scratch}/empty").isEmpty()


def test_ranks_are_those_of_a_window(spark):
    random.seed(8)
    rows = [(random.choice(("a", "b", None)), random.choice((None, 0.5, random.random())), i) for i in range(400)]
    df = spark.createDataFrame(rows, "part string, value double, id long").repartition(5)
    want = df.withColumn("n", F.rank().over(Window.partitionBy("part").orderBy(F.col("value").asc_nulls_last())))
    assert sorted(map(repr, add_rank(df, ["part"], "value", "n").collect())) == sorted(map(repr, want.collect()))


def test_the_rightmost_setting_wins(spark):
    maps = spark.sql("select map('a', '1', 'b', '2') x, map('b', null, 'c', '3') y, cast(null as map<string,string>) z, map('c', '4') w")
    assert maps.select(merge_settings(*map(F.col, "xyzw"))).first()[0] == {"a": "1", "b": None, "c": "4"}
    assert maps.select(merge_settings(F.col("z"))).first()[0] == {}
