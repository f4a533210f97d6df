"""INI configuration texts as a long table of (file, line, section, key, value).

Each file's whole text is one row; ``posexplode(split(...))`` turns it into
numbered lines and the section of a key line is the latest section header
at or before it in the same file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def read_sectioned_config(files: DataFrame, name_col: str = "file_name", body_col: str = "body") -> DataFrame:
    """Parse INI texts into ``file_name, line_no, section, key, value``.

    Blank lines and lines whose first non-blank character is ``;`` or ``#``
    are skipped.  ``[name]`` opens a section (name trimmed).  A line with
    ``=`` gives a key (trimmed text before the first ``=``) and a value
    (trimmed text after it); before any header the section is null.
    """
    lines = files.select(
        F.col(name_col).alias("file_name"),
        F.posexplode(F.split(F.col(body_col), r"\r?\n")).alias("_pos", "_line"),
    ).select(
        "file_name", (F.col("_pos") + 1).cast("int").alias("line_no"), F.trim("_line").alias("_t")
    )
    lines = lines.filter((F.col("_t") != "") & ~F.col("_t").startswith(";") & ~F.col("_t").startswith("#"))
    header = F.when(F.col("_t").rlike(r"^\[.*\]$"), F.trim(F.regexp_extract("_t", r"^\[(.*)\]$", 1)))
    w = Window.partitionBy("file_name").orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tagged = lines.withColumn("_header", header).withColumn(
        "section", F.last("_header", ignorenulls=True).over(w)
    )
    keyed = tagged.filter(F.col("_header").isNull() & F.col("_t").contains("="))
    return keyed.select(
        "file_name", "line_no", "section",
        F.trim(F.substring_index("_t", "=", 1)).alias("key"),
        F.trim(F.expr("substring(_t, instr(_t, '=') + 1)")).alias("value"),
    )


def section_maps(entries: DataFrame) -> DataFrame:
    """One row per (file, section) with its keys as a map; a repeated key keeps its last value."""
    last = entries.groupBy("file_name", "section", "key").agg(F.max_by("value", "line_no").alias("value"))
    return last.groupBy("file_name", "section").agg(
        F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("options")
    )
