"""Choosing device settings from measured runs.

Machines, disks and workloads differ far more than settings do, so runs are
compared by their score: achieved IOPS over the mean of all runs with the same
machine, disk and workload.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from benchlake.functions.settings import KERNEL_COLUMNS, SCHEDULER, SETTINGS
from benchlake.operators.joins import broadcast_if_small
from benchlake.plans.analysis import GROUP, with_totals
from benchlake.plans.runs import accepted_rows
from benchlake.sources.tables import Tables
from benchlake.workspace import checkpoint_root, job_folder

#: Decimal places to which means are compared.
PLACES = 6
#: Which runs speak for a machine and disk: the first kind that there are any of.
EVIDENCE = ("pair", "machine", "disk", "all")


def same(*pairs: tuple[str, str]) -> Column:
    """Equality of columns, nulls included."""
    first, *rest = [F.col(a).eqNullSafe(F.col(b)) for a, b in pairs]
    for c in rest:
        first = first & c
    return first


def scored(runs: DataFrame) -> DataFrame:
    """(runs with ``total_iops``) to the same with ``score``; groups with a mean of 0 have none and drop out."""
    names = [f"_{c}" for c in GROUP]
    means = runs.groupBy(*[F.col(c).alias(n) for c, n in zip(GROUP, names, strict=True)]).agg(F.avg("total_iops").alias("_mean"))
    joined = runs.join(broadcast_if_small(means.filter("_mean <> 0")), same(*zip(GROUP, names, strict=True)))
    return joined.withColumn("score", F.col("total_iops") / F.col("_mean")).drop(*names, "_mean")


def measured_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All accepted runs with their settings and IOPS; documents are read once."""
    checkpoint_root(spark)
    runs = with_totals(accepted_rows(spark, data_dir))
    return runs.select(*GROUP, "settings", *KERNEL_COLUMNS, "total_iops").checkpoint(eager=True)


def interactions(runs: DataFrame) -> DataFrame:
    """How every two settings' values do together, against what each does alone.

    Returns one row per two settings (a before b in the alphabet) and pair of their
    values found in a run: runs, mean_score, and expected_score, the sum of both
    values' own mean scores minus 1.  Values are texts; null is a value of its own.
    """
    texts = {c: F.col(c).cast("string") for c in KERNEL_COLUMNS}
    single = F.explode(F.array(*[F.struct(F.lit(c).alias("setting"), t.alias("value")) for c, t in texts.items()]))
    pair = F.explode(F.array(*[
        F.struct(F.lit(a).alias("setting_a"), texts[a].alias("value_a"), F.lit(b).alias("setting_b"), texts[b].alias("value_b"))
        for a, b in combinations(sorted(texts), 2)]))
    alone = runs.select("score", single.alias("s")).groupBy("s.setting", "s.value").agg(F.avg("score").alias("mean"))
    both = runs.select("score", pair.alias("p")).groupBy("p.setting_a", "p.value_a", "p.setting_b", "p.value_b").agg(
        F.count(F.lit(1)).alias("runs"), F.avg("score").alias("mean_score"))
    for side in "ab":
        own = alone.select(*[F.col(c).alias(f"_{c}_{side}") for c in alone.columns])
        both = both.join(own, same((f"setting_{side}", f"_setting_{side}"), (f"value_{side}", f"_value_{side}")))
    return both.select("setting_a", "value_a", "setting_b", "value_b", "runs", "mean_score",
                       (F.col("_mean_a") + F.col("_mean_b") - 1).alias("expected_score"))


def setting_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pairs of settings help or harm each other, over all accepted runs."""
    return interactions(scored(measured_runs(spark, data_dir)))


def _best(rows: DataFrame, by: list[str], value: str) -> DataFrame:
    """Of (by, value, score, runs), each group's value with the highest mean; ties go to more runs, then the smaller value."""
    order = [F.round("score", PLACES).desc(), F.col("runs").desc(), F.col(value).asc_nulls_last()]
    return rows.withColumn("_n", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).filter("_n = 1").drop("_n")


def draft_sheet(runs: DataFrame, machines: DataFrame, disks: DataFrame) -> DataFrame:
    """The settings sheet that scored runs speak for, one row per machine type and disk size.

    Types and sizes that a catalog holds more than once are left out.  ``evidence``
    says which runs count: those of this machine and disk, else of the machine,
    else of the disk, else all.  They choose the scheduler first; its runs then
    choose every other setting.
    """
    def keys(vm: Column, disk: Column) -> Column:
        nothing = F.lit(None).cast("long")
        sides = {"pair": (vm, disk), "machine": (vm, nothing), "disk": (nothing, disk), "all": (nothing, nothing)}
        return F.explode(F.array(*[F.struct(F.lit(i).alias("kind"), sides[e][0].alias("vm"), sides[e][1].alias("disk"))
                                   for i, e in enumerate(EVIDENCE)])).alias("cell")

    cell = ["kind", "vm", "disk"]
    spread = runs.select(keys(F.col("vm_id"), F.col("disk_id")), "score", *KERNEL_COLUMNS).select("cell.*", "score", *KERNEL_COLUMNS)
    means = [F.avg("score").alias("score"), F.count(F.lit(1)).alias("runs")]
    chosen = _best(spread.groupBy(*cell, SCHEDULER).agg(*means), cell, SCHEDULER)
    named = chosen.select(*[F.col(c).alias(f"_{c}") for c in (*cell, SCHEDULER)])
    others = [c for c in KERNEL_COLUMNS if c != SCHEDULER]
    long = spread.join(broadcast_if_small(named), same(*[(c, f"_{c}") for c in (*cell, SCHEDULER)]), "left_semi").unpivot(
        [*cell, "score"], others, "setting", "value")
    values = _best(long.groupBy(*cell, "setting", "value").agg(*means), [*cell, "setting"], "value")
    wide = values.groupBy(*[F.col(c).alias(f"_{c}") for c in cell]).pivot("setting", others).agg(F.first("value"))
    settings = chosen.join(wide, same(*[(c, f"_{c}") for c in cell])).drop(*[f"_{c}" for c in cell])

    def once(catalog: DataFrame, key: str, *rest: str) -> DataFrame:
        return catalog.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"), *[F.first(c).alias(c) for c in rest]).filter("n = 1").drop("n")

    # The sheet itself has a row for each machine with each disk.
    wanted = once(machines, "instance_type", "vm_id", "ncpu").crossJoin(once(disks, "size_gb", "disk_id"))
    asked = wanted.select("*", keys(F.col("vm_id"), F.col("disk_id"))).select(
        "instance_type", "ncpu", "size_gb", *[F.col(f"cell.{c}").alias(f"_{c}") for c in cell])
    found = asked.join(settings, same(*[(c, f"_{c}") for c in cell]))
    first = found.groupBy("instance_type", "size_gb").agg(F.min_by(F.struct("*"), "kind").alias("row")).select("row.*")
    return first.select(
        F.col("instance_type").alias("vm_instance_type"), F.col("ncpu").alias("vm_cpus"), F.col("size_gb").alias("disk_size_gb"),
        F.concat_ws("_", "instance_type", "size_gb").alias("vm_disk"), *[F.col(s.column).alias(s.source) for s in SETTINGS],
        F.element_at(F.array(*map(F.lit, EVIDENCE)), F.col("kind") + 1).alias("evidence"), "runs", "score")


def draft_settings_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft the next settings sheet from all accepted runs and write it as CSV, nulls as NULL."""
    t = Tables(spark, data_dir)
    sheet = draft_sheet(scored(measured_runs(spark, data_dir)), t["machine_types"], t["disk_tiers"]).checkpoint(eager=True)
    sheet.drop("evidence", "runs", "score").write.option("header", True).option("nullValue", "NULL").csv(f"{job_folder(spark, 'draft_sheet')}/sheet")
    return sheet


def compare_formulas(runs: DataFrame) -> DataFrame:
    """Every two settings formulas on the machines, disks and workloads that both were measured on.

    A formula's result in such a case is its mean IOPS there.  Returns per ordered
    pair the cases, wins and losses, and iops_ratio, the geometric mean of the
    results' ratios where both are above 0.
    """
    results = runs.filter(F.col("settings").isNotNull()).groupBy(*GROUP, F.col("settings").cast("long").alias("formula_id")).agg(
        F.round(F.avg("total_iops"), PLACES).alias("result"))
    other = results.select(*[F.col(c).alias(f"_{c}") for c in GROUP], F.col("formula_id").alias("other_formula_id"), F.col("result").alias("other"))
    ratio = F.when((F.col("result") > 0) & (F.col("other") > 0), F.log("result") - F.log("other"))
    return (
        results.join(other, same(*[(c, f"_{c}") for c in GROUP]) & (F.col("formula_id") != F.col("other_formula_id")))
        .groupBy("formula_id", "other_formula_id")
        .agg(F.count(F.lit(1)).alias("cases"), F.count_if(F.col("result") > F.col("other")).alias("wins"),
             F.count_if(F.col("result") < F.col("other")).alias("losses"), F.exp(F.avg(ratio)).alias("iops_ratio"))
    )


def compare_settings_formulas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all formulas head to head over the accepted runs."""
    return compare_formulas(measured_runs(spark, data_dir))
