"""Result files fetched from benchmark hosts: one JSON document per file.

The folder can be read at once or loaded as a stream, which remembers the files
it has loaded; both give the same rows.  Spark's driver lists a whole folder, so
very many files belong in several folders, which are loaded one after another.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benchlake.functions import docs
from benchlake.streaming.sinks import epoch_paths, write_epoch
from benchlake.workspace import job_folder

FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
REPEATED_NAMES = "spark.sql.variant.allowDuplicateKeys"
#: For small files: thousands are listed, and read, by one task.
SMALL_FILES = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": 64, "spark.sql.files.openCostInBytes": 16_384}
#: Types of a JSON number, by the start of its name.
NUMBERS = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def parse_result_files(files: DataFrame) -> DataFrame:
    """(result_file, data) to one row per file: its host, ordinal and what its document says.

    A name ``<host>-<n>.json`` gives host and ordinal, any other name nulls.
    ``valid``: the text is one JSON document.  finished_at, jobs (how many) and
    failed_jobs (those with an error other than 0) are null where the document is
    invalid or lacks them.
    """
    name = r"(?s)^(.*)-([0-9]+)\.json$"
    named = F.col("result_file").rlike(name)
    failed = F.filter("_jobs", lambda j: F.schema_of_variant(F.try_variant_get(j, "$.error", "variant")).rlike(NUMBERS)
                      & (F.try_variant_get(j, "$.error", "double") != 0))
    return (
        files.withColumn("valid", docs.valid_document("data"))
        .withColumn("_document", F.when(F.col("valid"), docs.parsed("data")))
        .withColumn("_jobs", docs.jobs(F.col("_document")))
        .select(
            "result_file", F.when(named, F.regexp_extract("result_file", name, 1)).alias("host"),
            F.when(named, F.regexp_extract("result_file", name, 2)).try_cast("bigint").alias("ordinal"), "valid",
            docs.finished_at(F.col("_document")).alias("finished_at"),
            F.when(F.col("_jobs").isNotNull(), F.size("_jobs")).alias("jobs"),
            F.when(F.col("_jobs").isNotNull(), F.size(failed)).alias("failed_jobs"), "data")
    )


def texts(files: DataFrame) -> DataFrame:
    """Read files as (result_file, data)."""
    return files.select(F.element_at(F.split("path", "/"), -1).alias("result_file"), F.col("content").cast("string").alias("data"))


def empty_files(files: DataFrame) -> DataFrame:
    """The empty ones among the files of a batch read, as (result_file, data).

    Spark reads no row from an empty file; only its list of files to read has the name.
    """
    found = files.sparkSession.sparkContext._jvm.org.apache.hadoop.util.StringUtils.join("\n", files._jdf.inputFiles())  # a list would come name by name
    names = files.sparkSession.createDataFrame([(unquote(f).rsplit("/", 1)[-1],) for f in found.split("\n") if f], "result_file string")
    return names.join(texts(files), "result_file", "left_anti").withColumn("data", F.lit(""))


def read_result_files(spark: SparkSession, folder: str) -> DataFrame:
    """All result files of ``folder`` as they are now.

    Documents that name a member twice are read by its last value if the session
    sets ``spark.sql.variant.allowDuplicateKeys``, as `load_result_files` does for itself.
    """
    files = spark.read.format("binaryFile").load(folder)
    return parse_result_files(texts(files).union(empty_files(files)))


def load_result_files(spark: SparkSession, folder: str, target: str, files_per_batch: int = 100_000) -> DataFrame:
    """Load the files of ``folder`` that ``target`` does not hold yet; returns all that it holds.

    Each batch is written to a folder of its own, so one that is run again after
    a failure replaces what it wrote.  Empty files have nothing to load; they are
    listed as they are now.
    """
    return load_result_folders(spark, {folder: target}, files_per_batch)


def load_result_folders(spark: SparkSession, targets: dict[str, str], files_per_batch: int = 100_000) -> DataFrame:
    """`load_result_files` for several folders, each with a target of its own; returns all that the targets hold.

    The driver lists the files of one folder at a time and keeps none of the lists.
    """
    loader = spark.newSession()  # its settings are no one else's
    for name, value in {**SMALL_FILES, REPEATED_NAMES: True}.items():
        loader.conf.set(name, value)
    held, empty = [], job_folder(spark, "empty_result_files")
    for folder, target in targets.items():
        def each(batch: DataFrame, epoch: int, target: str = target) -> None:
            write_epoch(parse_result_files(texts(batch)), f"{target}/files", epoch)

        stream = loader.readStream.format("binaryFile").schema(FILE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).load(folder)
        stream.writeStream.foreachBatch(each).option("checkpointLocation", f"{target}/loaded").trigger(availableNow=True).start().awaitTermination()
        held += epoch_paths(spark, f"{target}/files")
        empty_files(loader.read.format("binaryFile").load(folder)).write.mode("append").parquet(empty)
    listed = parse_result_files(spark.read.schema("result_file string, data string").parquet(empty))
    return spark.read.schema(listed.schema).parquet(*held).unionByName(listed) if held else listed
