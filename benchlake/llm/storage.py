"""Reading inputs and keeping intermediate results where every executor sees them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from benchlake.workspace import job_folder


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later stages then start from files: a lost executor costs them nothing, and
    a join sees two plain shuffles, whose hot partitions Spark can split.
    """
    path = job_folder(df.sparkSession, f"llm/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
