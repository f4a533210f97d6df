"""The results warehouse: validate result submissions and load the run fact.

A submission is one fetched result file with the settings it ran under.  The
results database enforced NOT NULL, CHECK and foreign-key constraints on
insert; Parquet tables enforce none, so every rule is a column expression here
and runs before the write.  A rejected submission is kept in a quarantine table
with the names of the rules it broke, never dropped.

Catalog lookups (machine type, disk size, formula) resolve each key once in a
per-key summary of the catalog, so an ambiguous catalog entry is detected
instead of duplicating runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from benchlake.functions import docs
from benchlake.functions.settings import (
    KERNEL_COLUMNS, SCHEDULER, SETTINGS, bad_number, blank_to_null, scheduler_ok, typed,
    with_defaults,
)
from benchlake.llm.storage import stored
from benchlake.operators.ids import assign_ids
from benchlake.operators.joins import broadcast_if_small
from benchlake.sources.tables import Tables, read_table
from benchlake.workspace import checkpoint_root, job_folder

#: Rejection reasons, as the results database's constraints would name them.
REASONS = (
    "bad_setting", "bad_scheduler", "unknown_vm", "ambiguous_vm", "unknown_disk",
    "ambiguous_disk", "unknown_formula", "missing_workload", "bad_document",
)

RUN_COLUMNS = [
    "result_file", "host", "arrived_at", "schedtool", "settings", "workload_id",
    "workload_size", "disk_id", "disk_device", "vm_id", "nr_hw_queues", *KERNEL_COLUMNS, "data",
]


# ---------------------------------------------------------------------------
# Catalog resolution
# ---------------------------------------------------------------------------

def machine_matches(machines: DataFrame) -> DataFrame:
    """One row per instance type: how many catalog rows it has and the id if one."""
    return machines.groupBy(F.col("instance_type").alias("_vm_key")).agg(
        F.count(F.lit(1)).alias("_vm_n"), F.min("vm_id").alias("_vm_min")
    )


def disk_matches(disks: DataFrame) -> DataFrame:
    """One row per disk size: how many catalog rows it has and the id if one."""
    return disks.groupBy(F.col("size_gb").alias("_disk_key")).agg(
        F.count(F.lit(1)).alias("_disk_n"), F.min("disk_id").alias("_disk_min")
    )


def _status(n: Column) -> Column:
    return F.when(n.isNull(), "unknown").when(n > 1, "ambiguous").otherwise("ok")


def resolve_ids(df: DataFrame, machines: DataFrame, disks: DataFrame,
                type_col: str = "vm_instance_type", size_col: str = "disk_size_gb") -> DataFrame:
    """Add ``vm_id``/``vm_status`` and ``disk_id``/``disk_status`` by exact lookup.

    ``ok`` when exactly one catalog row matches, ``unknown`` for none (or a
    null key), ``ambiguous`` for several (the id stays null).
    """
    vm = broadcast_if_small(machine_matches(machines))
    dk = broadcast_if_small(disk_matches(disks))
    out = (
        df.join(vm, F.col(type_col) == F.col("_vm_key"), "left")
        .join(dk, F.col(size_col) == F.col("_disk_key"), "left")
    )
    return out.withColumns({
        "vm_status": _status(F.col("_vm_n")),
        "vm_id": F.when(F.col("_vm_n") == 1, F.col("_vm_min")),
        "disk_status": _status(F.col("_disk_n")),
        "disk_id": F.when(F.col("_disk_n") == 1, F.col("_disk_min")),
    }).drop("_vm_key", "_vm_n", "_vm_min", "_disk_key", "_disk_n", "_disk_min")


def resolve_dimension_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog ids for every instance type and disk size that submissions name."""
    t = Tables(spark, data_dir)
    pairs = t["run_submissions"].groupBy("vm_instance_type", "disk_size_gb").agg(
        F.count(F.lit(1)).alias("submissions")
    )
    return resolve_ids(pairs, t["machine_types"], t["disk_tiers"]).select(
        "vm_instance_type", "disk_size_gb", "vm_id", "vm_status", "disk_id", "disk_status", "submissions"
    )


# ---------------------------------------------------------------------------
# Validation
# ---------------------------------------------------------------------------

def validate_submissions(subs: DataFrame, machines: DataFrame, disks: DataFrame,
                         formulas: DataFrame) -> DataFrame:
    """Distinct submissions with typed settings, resolved ids and rejection reasons.

    Exact repeats of a submission count once.  Setting texts are trimmed and
    the empty string is null; null settings take their defaults; a numeric
    setting must be an integer; the scheduler must be known and carry only its
    own options; machine type and disk size must each match one catalog row;
    the formula must exist; the workload id must be set; the document must be
    JSON.  ``reasons`` lists every broken rule, sorted; ``accepted`` is true
    when it is empty.
    """
    distinct = subs.dropDuplicates()
    raw = {s.column: blank_to_null(s.source) for s in SETTINGS}
    staged = distinct.withColumns({"_raw_" + k: v for k, v in raw.items()})
    bad_setting = F.lit(False)
    for s in SETTINGS:
        bad_setting = bad_setting | bad_number(F.col("_raw_" + s.column), s)
    staged = staged.withColumn("_bad_setting", bad_setting).withColumns({
        s.column: typed(F.col("_raw_" + s.column), s) for s in SETTINGS
    })
    staged = with_defaults(staged)
    known_formulas = broadcast_if_small(
        formulas.select(F.col("formula_id").alias("_formula")).distinct()
    )
    resolved = resolve_ids(staged, machines, disks).join(
        known_formulas, F.col("settings").cast("long") == F.col("_formula"), "left"
    )
    checks = {
        "bad_setting": F.col("_bad_setting"),
        "bad_scheduler": ~scheduler_ok(),
        "unknown_vm": F.col("vm_status") == "unknown",
        "ambiguous_vm": F.col("vm_status") == "ambiguous",
        "unknown_disk": F.col("disk_status") == "unknown",
        "ambiguous_disk": F.col("disk_status") == "ambiguous",
        "unknown_formula": F.col("_formula").isNull(),
        "missing_workload": F.col("workload_id").isNull(),
        "bad_document": ~docs.valid_document("data"),
    }
    reasons = F.array_sort(F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in checks.items()])))
    return (
        resolved.withColumn("reasons", reasons)
        .withColumn("accepted", F.size("reasons") == 0)
        .withColumn("schedtool", F.coalesce(F.col("schedtool"), F.lit(False)))
        .drop("_formula", "_bad_setting", *["_raw_" + c for c in raw])
    )


def _catalogs(t: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    return t["machine_types"], t["disk_tiers"], t["settings_formulas"]


def validated(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return validate_submissions(t["run_submissions"], *_catalogs(t))


def check_run_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every broken rule of each distinct submission, with a digest of its document."""
    return validated(spark, data_dir).select(
        "result_file", "arrived_at",
        F.sha2(F.col("data"), 256).alias("data_sha256"),
        "reasons", "accepted",
    )


# ---------------------------------------------------------------------------
# The run fact
# ---------------------------------------------------------------------------

def run_order() -> list[Column]:
    """Run ids follow arrival, then result file (then the document, for full ties)."""
    return [F.col("arrived_at").asc(), F.col("result_file").asc(), F.col("data").asc_nulls_first()]


#: What is kept of a rejected submission: its settings as they came, not as they were read.
QUARANTINE_COLUMNS = [
    *[c for c in RUN_COLUMNS if c not in ("disk_id", "vm_id") and not c.startswith("kernel_")],
    *[s.source for s in SETTINGS], "vm_instance_type", "disk_size_gb", "reasons",
]


def number_runs(accepted: DataFrame, start: int | Column = 1) -> DataFrame:
    """Accepted rows numbered by arrival, then result file, as ``run_id``."""
    return assign_ids(accepted.select(*RUN_COLUMNS), run_order(), "run_id", start).select(
        "run_id", *RUN_COLUMNS
    )


def accepted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted submissions without run ids, for measures that need none."""
    return validated(spark, data_dir).filter("accepted").select(*RUN_COLUMNS)


def accepted_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run fact built from a data folder's submissions (ids from 1).

    Sorting reads its input twice, so the checked rows are stored first.
    """
    return number_runs(stored(accepted_rows(spark, data_dir), "accepted_runs"))


def number_measured(rows: DataFrame) -> DataFrame:
    """Accepted rows with the ids that ``number_runs`` gives them, but without their documents.

    Only documents that came at the same time under the same name are compared;
    no other is sorted.  ``rows`` are read several times, so store them first.
    """
    key = ["arrived_at", "result_file"]
    shared = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    shared = stored(shared.select(*[F.col(c).alias("_" + c) for c in key], "_n"), "shared_arrivals")
    if shared.isEmpty():
        slim = rows.withColumn("data", F.lit(None).cast("string"))
    else:
        same = F.col("arrived_at").eqNullSafe(F.col("_arrived_at")) & F.col("result_file").eqNullSafe(F.col("_result_file"))
        slim = rows.join(broadcast_if_small(shared), same, "left").withColumn("data", F.when(F.col("_n") > 1, F.col("data")))
    return assign_ids(slim.select(*rows.columns), run_order(), "run_id").drop("data")


def _folders(spark: SparkSession, root: str) -> dict[str, bool]:
    """Names below ``root``, each with whether a finished table lies there; none if there is no such folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return {}
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return {f.getPath().getName(): fs.exists(done(f.getPath(), "_SUCCESS")) for f in fs.listStatus(path)}


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``; None only if nothing was ever written there."""
    folder, name = path.rsplit("/", 1)
    return spark.read.parquet(path) if _folders(spark, folder).get(name) else None


def next_run_id(spark: SparkSession, target: str) -> int:
    """The first free id of the run table below ``target``."""
    existing = _read_or_none(spark, f"{target}/run")
    return 1 if existing is None else (existing.agg(F.max("run_id")).first()[0] or 0) + 1


def append_runs(spark: SparkSession, checked: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Append accepted rows to ``<target>/run`` and rejected ones to ``<target>/quarantine``.

    New run ids continue after the largest ``run_id`` already stored.  Returns
    the two tables as stored after the append.
    """
    run_path, quarantine_path = f"{target}/run", f"{target}/quarantine"
    start = next_run_id(spark, target)
    checkpoint_root(spark)
    checked = checked.checkpoint(eager=True)  # both tables come from one validation
    number_runs(checked.filter("accepted"), start).write.mode("append").parquet(run_path)
    checked.filter(~F.col("accepted")).select(*QUARANTINE_COLUMNS).write.mode("append").parquet(quarantine_path)
    return spark.read.parquet(run_path), spark.read.parquet(quarantine_path)


def ingest_run_results(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Validate submissions, append accepted runs with new ids, quarantine the rest.

    Returns the run table.  ``target`` defaults to a fresh folder below the
    session's checkpoint folder.
    """
    target = target or job_folder(spark, "results")
    runs, _ = append_runs(spark, validated(spark, data_dir), target)
    return runs


def retry_quarantined(spark: SparkSession, target: str, machines: DataFrame, disks: DataFrame, formulas: DataFrame) -> DataFrame:
    """Check the quarantined submissions below ``target`` again, after the catalogs have changed.

    Those that now pass are appended to the run table with new ids; the quarantine
    keeps the others, with their reasons of today.  Returns one row per
    quarantined submission: what was found, and its ids if it was recovered.
    """
    start = next_run_id(spark, target)
    # Numbered, so that submissions which differ only in what the quarantine doesn't keep stay apart.
    held = spark.read.parquet(f"{target}/quarantine").drop("reasons").withColumn("_row", F.monotonically_increasing_id())
    checkpoint_root(spark)
    checked = validate_submissions(held, machines, disks, formulas).withColumn("data_sha256", F.sha2("data", 256)).checkpoint(eager=True)
    found = ["result_file", "arrived_at", "data_sha256", F.col("accepted").alias("recovered"), "reasons"]
    recovered = assign_ids(checked.filter("accepted"), run_order(), "run_id", start)
    rejected = checked.filter("not accepted")
    recovered.select("run_id", *RUN_COLUMNS).write.mode("append").parquet(f"{target}/run")
    rejected.select(*QUARANTINE_COLUMNS).write.mode("overwrite").parquet(f"{target}/quarantine")
    none = [F.lit(None).cast("bigint").alias(c) for c in ("run_id", "vm_id", "disk_id")]
    return recovered.select(*found, "run_id", "vm_id", "disk_id").union(rejected.select(*found, *none))


# ---------------------------------------------------------------------------
# Upsert of re-runs
# ---------------------------------------------------------------------------

MERGE_COLUMNS = [c for c in RUN_COLUMNS]


def latest_per_file(rows: DataFrame) -> DataFrame:
    """One row per result file: the latest arrival; ties go to the larger document.

    A per-key maximum of (arrived_at, data, row) is an aggregate with a
    map-side partial step, so a file delivered many times never gathers all
    its copies in one place.
    """
    rest = [c for c in MERGE_COLUMNS if c not in ("result_file", "arrived_at", "data")]
    best = rows.groupBy("result_file").agg(
        F.max(F.struct(
            F.col("arrived_at"), F.col("data"), *[F.col(c) for c in rest]
        )).alias("_w")
    )
    return best.select("result_file", *[F.col(f"_w.{c}").alias(c) for c in MERGE_COLUMNS if c != "result_file"]) \
        .select(*MERGE_COLUMNS)


class VersionedTable:
    """A Parquet table kept as numbered versions ``<root>/v=<n>``.

    Writing a new version never touches the one being read, so a merge can
    read the current rows and write the merged rows in one job.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _versions(self) -> dict[int, bool]:
        """Version numbers, each with whether its write was finished."""
        return {int(n[2:]): done for n, done in _folders(self.spark, self.root).items() if n.startswith("v=")}

    def current(self) -> DataFrame | None:
        finished = [v for v, done in self._versions().items() if done]
        return self.spark.read.parquet(f"{self.root}/v={max(finished)}") if finished else None

    def commit(self, df: DataFrame) -> DataFrame:
        """Write the next version; a write that was interrupted keeps its number and is passed over."""
        path = f"{self.root}/v={max(self._versions(), default=0) + 1}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)


def merge_runs(table: VersionedTable, incoming: DataFrame) -> DataFrame:
    """Upsert accepted runs keyed by result file; the latest arrival wins.

    Merging the same rows again, or merging them in arrival-ordered pieces,
    leaves the same rows: the winner is a maximum, which is idempotent and
    order-free.
    """
    rows = incoming.select(*MERGE_COLUMNS)
    current = table.current()
    if current is not None:
        rows = current.select(*MERGE_COLUMNS).unionByName(rows)
    return table.commit(latest_per_file(rows))


def merge_rerun_results(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Upsert the accepted submissions into a run table keyed by result file."""
    table = VersionedTable(spark, target or job_folder(spark, "run_by_file"))
    accepted = validated(spark, data_dir).filter("accepted").select(*MERGE_COLUMNS)
    return merge_runs(table, accepted)


# ---------------------------------------------------------------------------
# Submission health: duplicates and late files
# ---------------------------------------------------------------------------

def find_duplicate_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result files delivered more than once: copies, distinct versions, arrival span."""
    subs = read_table(spark, data_dir, "run_submissions")
    copies = subs.groupBy("result_file").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
    ).filter(F.col("copies") > 1)
    versions = subs.dropDuplicates().groupBy(F.col("result_file").alias("_rf")).agg(
        F.count(F.lit(1)).alias("versions")
    )
    return copies.join(versions, F.col("result_file") == F.col("_rf")).select(
        "result_file", "copies", "versions", "first_arrived_at", "last_arrived_at"
    )


def late_result_files(spark: SparkSession, data_dir: str, max_delay_s: int = 3600) -> DataFrame:
    """Result files that reached the inbox more than an hour after their run finished."""
    subs = read_table(spark, data_dir, "run_submissions").select(
        "result_file", "host", "arrived_at", "data"
    ).dropDuplicates()
    with_finish = subs.withColumn("_ms", docs.integer_member(docs.parsed("data"), "$.timestamp_ms")) \
        .filter(F.col("_ms").isNotNull())
    delay = (F.unix_micros("arrived_at") - F.col("_ms") * 1000) / F.lit(1e6)
    return with_finish.select(
        "result_file", "host", F.timestamp_millis("_ms").alias("finished_at"), "arrived_at",
        delay.cast("double").alias("delay_seconds"),
    ).filter(F.col("delay_seconds") > max_delay_s).dropDuplicates(["result_file", "arrived_at", "finished_at", "host"])


# ---------------------------------------------------------------------------
# Carry-forward of settings along a host's sweep
# ---------------------------------------------------------------------------

def sweep_ordinal(result_file: Column) -> Column:
    """The item number of a result file ``<host>-<ordinal>.json``."""
    return F.regexp_extract(result_file, r"-([0-9]+)\.json$", 1).try_cast("long")


def carry_forward(df: DataFrame, cols: list[str], by: str, order: list[Column],
                  falsy_is_missing: bool = False) -> DataFrame:
    """Fill nulls in ``cols`` with the latest earlier non-null value within ``by``.

    With ``falsy_is_missing`` the text ``0`` and the empty string also count as
    missing, as in a loop that only sets truthy values.
    """
    w = Window.partitionBy(by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def present(c: str) -> Column:
        v = F.col(c)
        if falsy_is_missing:
            return F.when(~v.isin("", "0"), v)
        return v

    return df.withColumns({c: F.last(present(c), ignorenulls=True).over(w) for c in cols})


def carry_forward_bucketed(df: DataFrame, cols: list[str], by: str, ordinal: str, order_keys: list[str],
                           bucket_size: int = 1000) -> DataFrame:
    """``carry_forward`` that stays spread out when one key holds most rows.

    Rows are cut into buckets of ``bucket_size`` consecutive ordinals.  Nulls
    are filled within each (key, bucket) by a window; a bucket's carry-in is
    the last non-null value of earlier buckets, found by a window over the
    per-bucket last values, whose number the ordinal range bounds.  Rows are
    ordered by ``order_keys`` ascending, nulls first; the first key must be
    ``ordinal``.
    """
    order = [F.col(k).asc_nulls_first() for k in order_keys]
    b = F.coalesce(F.floor(F.col(ordinal) / bucket_size).cast("long"), F.lit(-1).cast("long"))
    rows = df.withColumn("_bkt", b).withColumn("_ord", F.struct(*[F.col(k) for k in order_keys]))
    filled = rows.withColumns({
        c: F.last(F.col(c), ignorenulls=True).over(
            Window.partitionBy(by, "_bkt").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
        for c in cols
    })
    last_in_bucket = rows.groupBy(F.col(by).alias("_k"), F.col("_bkt").alias("_kb")).agg(*[
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("_ord"))).alias("_l_" + c) for c in cols
    ])
    earlier = Window.partitionBy("_k").orderBy("_kb").rowsBetween(Window.unboundedPreceding, -1)
    carry = last_in_bucket.select("_k", "_kb", *[
        F.last(F.col("_l_" + c), ignorenulls=True).over(earlier).alias("_c_" + c) for c in cols
    ])
    out = filled.join(carry, (F.col(by) == F.col("_k")) & (F.col("_bkt") == F.col("_kb")), "left")
    return out.withColumns({c: F.coalesce(F.col(c), F.col("_c_" + c)) for c in cols}).drop(
        "_k", "_kb", "_bkt", "_ord", *["_c_" + c for c in cols])


def carry_forward_agenda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settings a sweep item leaves unset, filled from the host's previous items.

    Items are ordered by ordinal, then arrival; the fill is bucketed by
    ordinal so a host with most of the submissions is still spread over tasks.
    """
    subs = read_table(spark, data_dir, "run_submissions").dropDuplicates()
    src = [s.source for s in SETTINGS]
    rows = subs.withColumn("ordinal", sweep_ordinal(F.col("result_file")))
    filled = carry_forward_bucketed(rows, src, "host", "ordinal", ["ordinal", "arrived_at", "result_file", "data"])
    return filled.select(
        "result_file", "arrived_at", "host", "ordinal",
        *[F.col(s.source).alias(s.column) for s in SETTINGS],
    )


# ---------------------------------------------------------------------------
# Staged pairs and dimension reloads
# ---------------------------------------------------------------------------

STAGED_SETTINGS = [
    "result_file", "host", "arrived_at", "schedtool", "settings", "workload_id", "workload_size",
    "disk_size_gb", "disk_device", "vm_instance_type", "nr_hw_queues",
    *[s.source for s in SETTINGS],
]


def promote_staging(staging: DataFrame, machines: DataFrame, disks: DataFrame,
                    formulas: DataFrame) -> DataFrame:
    """Turn staged ``(index_data, run_data)`` JSON pairs into checked run rows.

    ``index_data`` holds the settings a run was submitted with (the columns of
    a submission), ``run_data`` its result document.  The pairs go through the
    same rules as direct submissions; the result has ``reasons`` and
    ``accepted`` like ``validate_submissions``.
    """
    from benchlake.sources.tables import SCHEMAS

    schema = SCHEMAS["run_submissions"]
    fields = [f for f in schema.fields if f.name != "data"]
    from pyspark.sql import types as T

    idx = F.from_json(F.col("index_data"), T.StructType(fields), {"mode": "PERMISSIVE"})
    subs = staging.select(idx.alias("_i"), F.col("run_data").alias("data")).select(
        *[F.col(f"_i.{f.name}").alias(f.name) for f in fields], "data"
    )
    return validate_submissions(subs, machines, disks, formulas)


def find_orphan_runs(runs: DataFrame, catalog: DataFrame, run_key: str, catalog_key: str) -> DataFrame:
    """Runs whose non-null ``run_key`` has no row in ``catalog``."""
    keys = catalog.select(F.col(catalog_key).alias("_parent")).distinct()
    return runs.filter(F.col(run_key).isNotNull()).join(
        keys, F.col(run_key) == F.col("_parent"), "left_anti"
    )


def reload_dimension(spark: SparkSession, rows: DataFrame, table: VersionedTable, runs: VersionedTable,
                     run_key: str, catalog_key: str, cascade: bool = False) -> DataFrame:
    """Replace a catalog and report the runs that would lose their parent row.

    Returns one row per such run with ``action`` ``reported`` or ``deleted``.
    The catalog is always replaced; with ``cascade=True`` the orphaned runs are
    also removed from the run table (a new version without them).
    """
    table.commit(rows)
    current = runs.current()
    if current is None:
        schema = "run_id long, result_file string, action string"
        return spark.createDataFrame([], schema)
    orphans = find_orphan_runs(current, rows, run_key, catalog_key).select("run_id", "result_file")
    orphans = orphans.checkpoint(eager=True)
    if cascade:
        runs.commit(current.join(orphans.select("run_id"), "run_id", "left_anti"))
    return orphans.withColumn("action", F.lit("deleted" if cascade else "reported"))
