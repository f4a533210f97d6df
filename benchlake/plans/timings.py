"""Suite timings: per-statement elapsed times from query output logs.

A timed suite pass runs every query of the set once and leaves one output
file per query, with a ``Time: <ms> ms`` line per statement.  These jobs
extract the statements, collate them per revision and scale, and compare and
summarize passes.  Medians are exact; they are per-statement aggregates whose
groups hold one value per pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from benchlake.sources.tables import read_table
from benchlake.workspace import job_folder

PASS = ["host", "revision", "scale", "pass_started_at"]
#: A statement line: ``Time:``, spaces, a decimal number, `` ms``; the rest is ignored.
TIME_LINE = r"(?m)^Time:[ \t]+([0-9]+(?:\.[0-9]+)?) ms"
#: Queries of the suite that run two statements; the others run one.
TWO_STATEMENT_QUERIES = (14, 23, 24, 39)
SUITE_QUERIES = 99


def latest_logs(logs: DataFrame) -> DataFrame:
    """One log per pass and query file: exact repeats count once, the smallest log id wins."""
    best = logs.groupBy(*PASS, "query_file").agg(F.min(F.struct("log_id", "log_text")).alias("_w"))
    return best.select(*PASS, "query_file", F.col("_w.log_id").alias("log_id"), F.col("_w.log_text").alias("log_text"))


def query_number(query_file: Column) -> Column:
    return F.regexp_extract(query_file, r"([0-9]+)\.out$", 1).try_cast("int")


def extract_timings(logs: DataFrame) -> DataFrame:
    """One row per timed statement: ``statement`` numbers the ``Time:`` lines of a file from 1."""
    times = logs.select(
        *PASS, query_number(F.col("query_file")).alias("query"),
        F.posexplode(F.regexp_extract_all(F.col("log_text"), F.lit(TIME_LINE), 1)).alias("_pos", "_ms"),
    )
    return times.select(
        *PASS, "query", (F.col("_pos") + 1).cast("int").alias("statement"),
        F.col("_ms").cast("decimal(15,3)").alias("elapsed_ms"),
    )


def statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_timings(latest_logs(read_table(spark, data_dir, "timing_logs")))


def write_timing_csv(timings: DataFrame, root: str) -> None:
    """Append headerless ``query,ms`` rows to one CSV folder per revision and scale."""
    timings.select("revision", "scale", "query", "elapsed_ms").write.mode("append").partitionBy(
        "revision", "scale").csv(root)


CSV_SCHEMA = T.StructType([
    T.StructField("query", T.IntegerType()), T.StructField("elapsed_ms", T.DecimalType(15, 3)),
])
#: Folder layouts the reader accepts: ``revision=<r>/scale=<s>/`` or a ``<revision>_<scale>.csv`` file or folder.
_PARTITIONED = r"/revision=([^/]+)/scale=([0-9]+)/[^/]*$"
_NAMED = r"/([^/]+)_([0-9]+)\.csv(?:/[^/]*)?$"


def read_timing_csv(spark: SparkSession, root: str) -> DataFrame:
    """Read collated ``query,ms`` CSVs back, labeled with the revision and scale of their folder.

    A ``<revision>_<scale>.csv`` name splits at the last underscore.
    """
    raw = spark.read.schema(CSV_SCHEMA).option("recursiveFileLookup", "true").csv(root)
    path = F.url_decode(F.col("_metadata.file_path"))
    rev = F.coalesce(F.nullif(F.regexp_extract(path, _PARTITIONED, 1), F.lit("")),
                     F.nullif(F.regexp_extract(path, _NAMED, 1), F.lit("")))
    scale = F.coalesce(F.nullif(F.regexp_extract(path, _PARTITIONED, 2), F.lit("")),
                       F.nullif(F.regexp_extract(path, _NAMED, 2), F.lit("")))
    return raw.select(rev.alias("revision"), scale.cast("int").alias("scale"), "query", "elapsed_ms")


def collate_suite_timings(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Per-statement elapsed times of every timed pass, collated per revision and scale.

    The statements are also appended as ``query,ms`` CSV rows, one folder per
    revision and scale, below ``target`` (default: a fresh job folder).
    """
    out = statements(spark, data_dir).checkpoint(eager=True)
    write_timing_csv(out, target or job_folder(spark, "timings_csv"))
    return out


def medians(stmts: DataFrame) -> DataFrame:
    """Exact median time and pass count per revision, scale, query and statement."""
    return stmts.groupBy("revision", "scale", "query", "statement").agg(
        F.median(F.col("elapsed_ms").cast("double")).alias("median_ms"),
        F.count(F.lit(1)).alias("passes"),
    )


def compare_medians(stmts: DataFrame, base: str, other: str, scale: int) -> DataFrame:
    m = medians(stmts.filter((F.col("scale") == scale) & F.col("revision").isin(base, other)))
    b = m.filter(F.col("revision") == base).select("query", "statement", F.col("median_ms").alias("base_median_ms"))
    o = m.filter(F.col("revision") == other).select(
        F.col("query").alias("_q"), F.col("statement").alias("_s"), F.col("median_ms").alias("other_median_ms"))
    j = b.join(o, (F.col("query") == F.col("_q")) & (F.col("statement") == F.col("_s")), "full")
    return j.select(
        F.coalesce("query", "_q").alias("query"), F.coalesce("statement", "_s").alias("statement"),
        "base_median_ms", "other_median_ms",
        F.when(F.col("base_median_ms") != 0, F.col("other_median_ms") / F.col("base_median_ms")).alias("ratio"),
    )


def compare_revision_timings(spark: SparkSession, data_dir: str, base: str = "branch-15",
                             other: str = "branch-16", scale: int = 1) -> DataFrame:
    """Median time of every statement in two revisions at one scale, and their ratio."""
    return compare_medians(statements(spark, data_dir), base, other, scale)


def compare_medians_by_scale(stmts: DataFrame, base: str, other: str) -> DataFrame:
    def side(revision: str, name: str) -> list[Column]:
        ms = F.when(F.col("revision") == revision, F.col("elapsed_ms").cast("double"))
        return [F.count(ms).alias(f"{name}_passes"), F.median(ms).alias(f"{name}_median_ms")]

    m = stmts.filter(F.col("revision").isin(base, other)).groupBy("scale", "query", "statement").agg(
        *side(base, "base"), *side(other, "other"))
    return m.select(
        "scale", "query", "statement", "base_passes", "other_passes", "base_median_ms", "other_median_ms",
        F.when(F.col("base_median_ms") != 0, F.col("other_median_ms") / F.col("base_median_ms")).alias("ratio"))


def compare_revision_timings_all_scales(spark: SparkSession, data_dir: str, base: str = "branch-15",
                                        other: str = "branch-16") -> DataFrame:
    """Median time of every statement in two revisions at each scale, to see whether a change helps at all sizes."""
    return compare_medians_by_scale(statements(spark, data_dir), base, other)


def slowest(stmts: DataFrame, n: int = 10) -> DataFrame:
    m = medians(stmts)
    w = Window.partitionBy("revision", "scale").orderBy(
        F.col("median_ms").desc(), F.col("query").asc(), F.col("statement").asc())
    return m.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n).select(
        "revision", "scale", "rank", "query", "statement", "median_ms", "passes")


def slowest_statements(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ten slowest statements of each revision and scale by median time."""
    return slowest(statements(spark, data_dir), n)


def stability(stmts: DataFrame) -> DataFrame:
    g = stmts.groupBy("revision", "scale", "query", "statement").agg(
        F.count(F.lit(1)).alias("passes"),
        F.avg(F.col("elapsed_ms").cast("double")).alias("mean_ms"),
        F.stddev_samp(F.col("elapsed_ms").cast("double")).alias("stddev_ms"),
    )
    return g.withColumn("stddev_ms", F.when(F.col("passes") > 1, F.col("stddev_ms"))).withColumn(
        "cv", F.when(F.col("mean_ms") != 0, F.col("stddev_ms") / F.col("mean_ms")))


def timing_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How repeatable each statement's time is across passes of a revision and scale."""
    return stability(statements(spark, data_dir))


def pass_summary(logs: DataFrame) -> DataFrame:
    """One row per pass: files, timed statements, total time, error lines, completeness.

    A pass is complete when every query 1 to 99 has a file with its expected
    statements (two for the two-statement queries); otherwise the first query
    without a file shows where it stopped.
    """
    latest = latest_logs(logs)
    per_file = latest.select(
        *PASS, "query_file", query_number(F.col("query_file")).alias("query"),
        F.size(F.regexp_extract_all(F.col("log_text"), F.lit(TIME_LINE), 1)).alias("n_stmt"),
        F.aggregate(
            F.transform(F.regexp_extract_all(F.col("log_text"), F.lit(TIME_LINE), 1), lambda x: x.cast("decimal(15,3)")),
            F.lit(0).cast("decimal(25,3)"), lambda acc, x: (acc + x).cast("decimal(25,3)"),
        ).alias("ms"),
        F.size(F.filter(F.split(F.col("log_text"), r"\n"), lambda l: l.contains("ERROR:"))).alias("n_err"),
    )
    per_query = per_file.groupBy(*PASS, "query").agg(
        F.count(F.lit(1)).alias("files"), F.sum("n_stmt").alias("n_stmt"), F.sum("ms").alias("ms"),
        F.sum("n_err").alias("n_err"),
    )
    # One entry per query of the pass: the map is bounded by the suite size.
    g = per_query.groupBy(*PASS).agg(
        F.sum("files").cast("long").alias("files"),
        F.sum("n_stmt").cast("long").alias("statements"),
        F.sum("ms").cast("decimal(25,3)").alias("total_ms"),
        F.sum("n_err").cast("long").alias("errors"),
        F.map_from_entries(F.collect_list(F.when(F.col("query").isNotNull(), F.struct("query", "n_stmt"))))
        .alias("_by_query"),
    )
    suite = F.sequence(F.lit(1), F.lit(SUITE_QUERIES))

    def expected(q: Column) -> Column:
        return F.when(q.isin(*TWO_STATEMENT_QUERIES), 2).otherwise(1)

    complete = F.forall(suite, lambda q: F.coalesce(F.element_at("_by_query", q) >= expected(q), F.lit(False)))
    missing = F.array_min(F.filter(suite, lambda q: ~F.array_contains(F.map_keys("_by_query"), q)))
    return g.select(*PASS, "files", "statements", "total_ms", "errors",
                    complete.alias("complete"), missing.cast("int").alias("first_missing_query"))


def timing_pass_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each timed suite pass summarized: files, statements, total time, errors, where it stopped."""
    return pass_summary(read_table(spark, data_dir, "timing_logs"))
