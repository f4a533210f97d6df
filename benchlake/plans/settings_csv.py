"""The settings sheet as users write it: a CSV file with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benchlake.functions.settings import SETTINGS, is_integer_text, typed
from benchlake.plans.experiments import SHEET_TEXT, judge_sheet

#: Standard CSV: a quote inside quotes is doubled.
CSV = {"header": True, "escape": '"'}


def sheet_column(name: str) -> str | None:
    """The sheet's column that a header name stands for; None for any other.

    Case, blanks around it, hyphens and underscores don't count, and a setting may
    come with ``disk_kernel_``, ``kernel_`` or no prefix.
    """
    def plain(text: str) -> str:
        return text.strip().lower().replace("-", "").replace("_", "")

    known = {c: c for c in SHEET_TEXT} | {n: s.source for s in SETTINGS for n in (s.column, s.suffix)}
    return {plain(k): c for k, c in known.items()}.get(plain(name))


def read_settings_csv(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a settings CSV as texts, under the sheet's column names and in file order by ``line_no``.

    Columns come in any order; missing ones are null, unknown ones are left out.
    Raises ValueError if two header names stand for one column.
    """
    lines = spark.read.options(**CSV).csv(path)
    found: dict[str, str] = {}
    for name in lines.columns:
        if (column := sheet_column(name)) in found:
            raise ValueError(f"{found[column]!r} and {name!r} are the same column")
        if column:
            found[column] = name
    place = F.struct("_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("line"))
    texts = [F.col(f"`{found[c]}`").alias(c) if c in found else F.lit(None).cast("string").alias(c) for c in SHEET_TEXT]
    return lines.select(place.alias("line_no"), *texts)


def load_settings_csv(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Load a settings CSV into ``<target>/settings``, one typed row per machine type and disk size.

    Lines that break a rule go to ``<target>/quarantine`` with their reasons and
    original texts.  Of several good lines for one ``vm_disk`` the last one counts.
    """
    keys = ("vm_disk", "vm_instance_type", "disk_size_gb")
    judged = judge_sheet(read_settings_csv(spark, path).withColumn("original", F.struct(*SHEET_TEXT)))
    no_key = F.when(F.greatest(*[F.col(k).isNull() for k in keys]), F.array(F.lit("bad_key"))).otherwise(F.array().cast("array<string>"))
    judged = judged.withColumn("reasons", F.array_sort(F.array_union("reasons", no_key)))
    broken = F.size(F.array_remove("reasons", "repeated_key")) > 0
    judged.filter(broken).select("original.*", "reasons").write.parquet(f"{target}/quarantine")
    last = judged.filter(~broken).groupBy("vm_disk").agg(
        F.max(F.struct("line_no", *[c for c in SHEET_TEXT if c != "vm_disk"])).alias("line")).select("vm_disk", "line.*")
    integers = [F.when(is_integer_text(F.col(c)), F.col(c).try_cast("int")).alias(c) for c in ("vm_cpus", "disk_size_gb")]
    last.select("vm_disk", "vm_instance_type", *integers, *[typed(F.col(s.source), s).alias(s.column) for s in SETTINGS]).write.parquet(
        f"{target}/settings")
    return spark.read.parquet(f"{target}/settings")
